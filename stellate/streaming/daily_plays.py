"""Plays and distinct listeners per event day, from a stream of event-log lines.

Exact distinct counts are not a streaming aggregate, so each micro-batch
writes its partial result - one row per (day, user) with a play count - to a
folder named by the batch id, overwriting it if the batch is replayed.  The
report aggregates all partials: plays are summed, users counted distinct.
Days are taken from each line's own ``ts``, so a line that arrives in a later
file still counts in its day.  State is bounded by users x days, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.checks import strict_cast
from stellate.functions.time import epoch_millis_to_timestamp
from stellate.sources.archive import stream_raw
from stellate.sources.music import parse_events, plays
from stellate.sources.tables import scratch_root


def daily_partials(lines: DataFrame) -> DataFrame:
    """(day, user, plays) for a batch of raw event lines; user is NULL when empty."""
    rows = plays(parse_events(lines)).select(
        epoch_millis_to_timestamp(strict_cast(F.col("e.ts"), "long", "ts")).cast("date").alias("day"),
        F.nullif(F.col("e.userId"), F.lit("")).alias("user"),
    )
    return rows.groupBy("day", "user").agg(F.count(F.lit(1)).alias("plays"))


def run_daily_plays(spark: SparkSession, lines_stream: DataFrame, state_root: str) -> DataFrame:
    """Drain ``lines_stream`` into per-batch partials under ``state_root``; return the report."""
    partials_path = f"{state_root}/partials"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        daily_partials(batch).write.mode("overwrite").parquet(f"{partials_path}/batch_id={batch_id}")

    query = (
        lines_stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return daily_report(spark.read.parquet(partials_path))


def daily_report(partials: DataFrame) -> DataFrame:
    """Sum plays and count distinct users per day over all stored partials."""
    return partials.groupBy("day").agg(
        F.sum("plays").cast("long").alias("plays"), F.count_distinct("user").alias("users")
    )


def plays_per_day_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the archive's event log and report plays and listeners per day."""
    return run_daily_plays(spark, stream_raw(spark, root, "listen_logs"), scratch_root(spark, "daily-plays"))
