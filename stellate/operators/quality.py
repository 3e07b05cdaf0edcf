"""Data-quality checks on built tables, and a gate that reports then raises.

Parquet tables enforce no key or NOT NULL constraints, so these checks run on
the rows.  All checks of a table share one aggregate; only the results reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_NAMES = ("unique_key", "load_successful")

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


class QualityGateError(RuntimeError):
    """Raised after a gate has reported all results and at least one failed."""


@dataclass(frozen=True)
class CheckResult:
    table_name: str
    check_name: str
    observed: int
    passed: bool


def surplus_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row, ``surplus`` = rows minus distinct key values (NULL is one value)."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("long").alias("surplus"))


def null_count(col: Column) -> Column:
    return F.count_if(col.isNull()).cast("long")


def unique_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """``observed`` surplus rows for ``key``; passes at 0 (an empty table passes)."""
    return run_checks("", df, [("unique_key", key)]).select("observed", "passed")


def run_checks(table_name: str, df: DataFrame, checks: Sequence[tuple[str, Sequence[str] | None]]) -> DataFrame:
    """A result row for each (check, key) of a table, from one aggregate over it for each key.

    ``unique_key`` observes surplus rows and passes at 0; ``load_successful`` observes the
    row count and passes above 0.
    """
    for name, key in checks:
        if name == "unique_key" and not key:
            raise ValueError(f"unique_key on {table_name} needs a key column")
    results = []
    keys = list(dict.fromkeys(tuple(key) for name, key in checks if name == "unique_key")) or [()]
    for number, key in enumerate(keys):
        rows = F.count(F.lit(1)).alias("rows")
        sizes = df.groupBy(*key).agg(rows) if key else df.agg(rows)
        total = F.coalesce(F.sum("rows"), F.lit(0)).cast("long")
        stats = sizes.agg(total.alias("total"), (total - F.count_if(F.col("rows") > 0)).alias("surplus"))
        found = []
        for name, wanted in checks:
            if name == "unique_key" and tuple(wanted) == key:
                found.append((name, F.col("surplus"), F.col("surplus") == 0))
            elif name == "load_successful" and number == 0:
                found.append((name, F.col("total"), F.col("total") > 0))
        structs = [F.struct(F.lit(name).alias("check_name"), observed.alias("observed"), passed.alias("passed"))
                   for name, observed, passed in found]
        results.append(stats.select(F.explode(F.array(*structs)).alias("r")).select(
            F.lit(table_name).alias("table_name"), "r.check_name", "r.observed", "r.passed"))
    return reduce(DataFrame.unionByName, results)


def quality_gate(
    spark: SparkSession, checks: Sequence[tuple[str, DataFrame, str, Sequence[str] | None]]
) -> DataFrame:
    """Run every check and return the results as a small DataFrame.

    ``checks`` holds (table_name, table, check_name, key) tuples.  Names are
    validated before anything runs.  Call ``enforce`` on the result to raise.
    """
    for table_name, _, check_name, _ in checks:
        if check_name not in CHECK_NAMES:
            raise ValueError(f"unknown check {check_name!r} for {table_name}; expected one of {CHECK_NAMES}")
    tables = {t: df for t, df, _, _ in checks}
    union = reduce(DataFrame.unionByName, [
        run_checks(table, df, [(c, k) for t, _, c, k in checks if t == table]) for table, df in tables.items()])
    rows = [CheckResult(r.table_name, r.check_name, int(r.observed), bool(r.passed)) for r in union.collect()]
    return spark.createDataFrame([(r.table_name, r.check_name, r.observed, r.passed) for r in rows], RESULT_SCHEMA)


def enforce(results: DataFrame, what: str = "quality gate") -> DataFrame:
    """Raise ``QualityGateError`` if any result failed; otherwise return ``results``."""
    failed = [f"{r.table_name}.{r.check_name} (observed {r.observed})" for r in results.collect() if not r.passed]
    if failed:
        raise QualityGateError(f"{what} failed: " + ", ".join(failed))
    return results
