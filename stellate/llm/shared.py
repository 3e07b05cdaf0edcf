"""Small helpers of the corpus operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of an archive folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the session's checkpoint folder.

    Later steps read those rows, also after executors were lost.  The folder is
    the one in ``spark.checkpoint.dir``, which a cluster's machines share; only a
    session without one (a single machine) gets a temporary folder.  The shuffle
    files behind ``df`` are not needed any more; Spark deletes them once the JVM
    has collected the plan, which is asked for here rather than left to chance.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    rows = df.checkpoint()
    del df
    context._jvm.System.gc()
    return rows


def ranks_within(df: DataFrame, key: str, order: list[str], rank: str, parts: int = 256) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in no particular order.

    A key may hold most of the rows: each key's rows are dealt to ``parts`` groups,
    which are numbered apart, and each group starts after the groups before it.
    ``df`` is evaluated twice, so it should be cheap or settled.
    """
    dealt = df.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = dealt.groupBy(key, "__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, "__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy(key, "__part").orderBy(*order)
    return (
        dealt.withColumn(rank, F.row_number().over(within) - F.lit(1))
        .join(starts, [key, "__part"])
        .withColumn(rank, F.col("__start") + F.col(rank))
        .drop("__part", "__start")
    )
