"""Run DuckDB SQL over the raw tables of an archive folder and compare with Spark rows."""

from __future__ import annotations

import decimal

import duckdb

RAW = ["song_files", "listen_logs", "candidacies", "vote_tallies", "city_census"]


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def canonical(rows):
    return sorted([tuple(_norm(v) for v in r) for r in rows], key=_key)
