"""Table audits: unique keys, non-empty tables, NULLs in required columns and value types.

Parquet tables enforce no constraints, so these audits check the rows.  Each
audit is one aggregate per table; results are unions of one-row aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.checks import number_or_null
from stellate.functions.text import BLANK_CHARACTERS
from stellate.operators.quality import surplus_rows
from stellate.plans import city, election, music, music_bulk
from stellate.sources.archive import RAW_TABLES, read_raw
from stellate.sources.music import parse_events, stage_listen_events


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_surplus(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """One row: table_name, key_column, surplus, passed."""
    return surplus_rows(df, [key]).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "surplus",
        (F.col("surplus") == 0).alias("passed"),
    )


def row_count(table_name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count"
    )


def primary_key_audit(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """One row: NULL keys and surplus rows of ``key``; passes when both are 0."""
    stats = df.agg(
        F.count_if(F.col(key).isNull()).cast("long").alias("null_keys"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(key))).cast("long").alias("surplus"),
    )
    return stats.select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "null_keys", "surplus",
        ((F.col("null_keys") == 0) & (F.col("surplus") == 0)).alias("passed"),
    )


def not_null_audit(table_name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per required column: NULL count and pass flag, from a single aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                               for c in columns]))
    return counts.select(rows.alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.null_count",
        (F.col("r.null_count") == 0).alias("passed"),
    )


# JSON keys of an event line with the type their staging column expects.
EVENT_VALUE_TYPES = [
    ("userId", "int"), ("itemInSession", "int"), ("sessionId", "int"), ("status", "int"),
    ("ts", "long"), ("registration", "double"), ("length", "double"),
]


def column_type_audit(events: DataFrame) -> DataFrame:
    """Per typed event key: values present, and those that do not convert to the type."""
    aggs = []
    for key, kind in EVENT_VALUE_TYPES:
        value = F.col(f"e.{key}")
        present = value.isNotNull() & (F.btrim(value, F.lit(BLANK_CHARACTERS)) != F.lit(""))
        aggs += [F.count_if(present).alias(f"{key}__present"),
                 F.count_if(present & number_or_null(value, kind).isNull()).alias(f"{key}__bad")]
    wide = events.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_name"), F.lit(t).alias("expected_type"),
                 F.col(f"{k}__present").cast("long").alias("present"), F.col(f"{k}__bad").cast("long").alias("bad"))
        for k, t in EVENT_VALUE_TYPES
    ]))
    return wide.select(rows.alias("r")).select("r.*")


# Required columns of the staged events.
REQUIRED_EVENT_COLUMNS = ["auth", "item_in_session", "level", "method", "page", "session_id", "status", "ts"]


# -- archive-level entry points ------------------------------------------------------

def _incremental_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    recs = music.first_records(spark, root)
    songs, artists = music.build_songs(recs), music.build_artists(recs)
    plays = music.play_events(spark, root)
    return {
        "songs": songs,
        "artists": artists,
        "users": music.build_users(plays),
        "time": music.build_time(plays),
        "songplays": music.build_songplays(plays, songs, artists),
    }


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows per declared key of the built dimensions."""
    builders: list[tuple[str, Callable[[SparkSession, str], DataFrame], str]] = [
        ("bulk_songs", music_bulk.bulk_songs, "song_id"),
        ("bulk_artists", music_bulk.bulk_artists, "artist_id"),
        ("bulk_users", music_bulk.bulk_users, "user_id"),
        ("dim_date", election.dim_date, "date"),
        ("dim_candidate", election.dim_candidate, "cpf_number"),
        ("dim_election", election.dim_election, "id"),
        ("dim_location", election.dim_location, "id"),
        ("dim_party", election.dim_party, "id"),
        ("dim_city", city.dim_city, "id"),
    ]
    return _union([key_surplus(name, build(spark, root), key) for name, build, key in builders])


def check_load_successful(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every built table, passing when above zero."""
    tables = _incremental_tables(spark, root)
    named = [(f"incremental_{n}", tables[n]) for n in ["songs", "artists", "users", "time", "songplays"]]
    named += [
        ("dim_date", election.dim_date(spark, root)),
        ("dim_candidate", election.dim_candidate(spark, root)),
        ("dim_election", election.dim_election(spark, root)),
        ("dim_location", election.dim_location(spark, root)),
        ("dim_party", election.dim_party(spark, root)),
        ("dim_city", city.dim_city(spark, root)),
        ("fact_votes", election.fact_votes(spark, root)),
    ]
    return _union([row_count(n, df) for n, df in named]).select(
        "table_name", "row_count", (F.col("row_count") > 0).alias("passed")
    )


def audit_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Declared keys of the incremental tables: never NULL, never repeated."""
    tables = _incremental_tables(spark, root)
    return _union([primary_key_audit(n, tables[n], k) for n, k in
                   [("songs", "song_id"), ("artists", "artist_id"), ("users", "user_id"),
                    ("time", "start_time"), ("songplays", "songplay_id")]])


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required columns of the incremental tables."""
    tables = _incremental_tables(spark, root)
    return _union([
        not_null_audit("songs", tables["songs"], ["title", "duration"]),
        not_null_audit("artists", tables["artists"], ["name"]),
        not_null_audit("time", tables["time"], ["start_time"]),
        not_null_audit("users", tables["users"], ["user_id"]),
        not_null_audit("songplays", tables["songplays"], ["start_time", "user_id"]),
    ])


def audit_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Raw event values that do not convert to their staging types."""
    return column_type_audit(parse_events(read_raw(spark, root, "listen_logs")))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each raw input and of each incremental table."""
    tables = _incremental_tables(spark, root)
    parts = [row_count(n, read_raw(spark, root, n)) for n in RAW_TABLES]
    parts += [row_count(f"incremental_{n}", tables[n]) for n in ["songs", "artists", "users", "time", "songplays"]]
    return _union(parts)


def conform_listen_events(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in the required staged event columns; raises after reporting if any."""
    staged = stage_listen_events(read_raw(spark, root, "listen_logs"))
    report = not_null_audit("staging_events", staged, REQUIRED_EVENT_COLUMNS).drop("table_name")
    rows = report.collect()
    result = spark.createDataFrame(rows, report.schema)
    failed = [r.column_name for r in rows if not r.passed]
    if failed:
        raise ValueError("required staging columns hold NULLs: " + ", ".join(failed))
    return result

