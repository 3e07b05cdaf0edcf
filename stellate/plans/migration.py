"""Compare two music warehouses column by column before one replaces the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.plans.jobs import new_store, run_music_bulk, run_music_incremental
from stellate.sources.archive import read_raw
from stellate.sources.tables import TableStore

#: What names a row in both warehouses.
SHARED_KEYS = {
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "users": ["user_id"],
    "time": ["start_time"],
    "songplays": ["start_time", "user_id", "session_id"],
}
WHOLE_SECOND = "yyyy-MM-dd HH:mm:ss"


def compared_columns(old: DataFrame, new: DataFrame, key: list[str], ignored: tuple[str, ...] = ()) -> DataFrame:
    """For each column of two tables: their keys, the shared ones, and those with the same values in both.

    A key may have several rows; the sets of its distinct values are compared, NULL being
    a value.  Keys with a NULL part are left out.  The rows are reduced to one per key,
    column and value with a mark for each side, so no set is ever held in memory.
    """
    columns = [c for c in old.columns if c not in key and c not in ignored]

    def values(rows: DataFrame, in_old: bool) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))
        return rows.dropna(subset=key).select(
            *key, F.inline(pairs), F.lit(in_old).alias("in_old"), F.lit(not in_old).alias("in_new")
        )

    sides = [F.bool_or(side).alias(side) for side in ("in_old", "in_new")]
    per_value = values(old, True).unionByName(values(new, False)).groupBy(*key, "column_name", "value").agg(*sides)
    per_key = per_value.groupBy(*key, "column_name").agg(*sides, F.bool_and(F.col("in_old") & F.col("in_new")).alias("equal"))
    counts = per_key.groupBy("column_name").agg(
        F.count_if("in_old").alias("old_keys"),
        F.count_if("in_new").alias("new_keys"),
        F.count_if(F.col("in_old") & F.col("in_new")).alias("shared_keys"),
        F.count_if("equal").alias("equal_keys"),
    )
    every = old.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(counts, "column_name", "left").fillna(0)


def compare_warehouses(old: TableStore, new: TableStore) -> DataFrame:
    """Compare the five music tables of two warehouses; start times count by the second."""

    def table(store: TableStore, name: str) -> DataFrame:
        rows = store.read(name)
        if "start_time" not in rows.columns:
            return rows
        second = F.substring(F.col("start_time").cast("string"), 1, len(WHOLE_SECOND)).cast("timestamp_ntz")
        return rows.withColumn("start_time", second)

    found = [
        compared_columns(table(old, name), table(new, name), key, ("songplay_id",)).select(
            F.lit(name).alias("table_name"), "column_name", "old_keys", "new_keys", "shared_keys", "equal_keys"
        )
        for name, key in SHARED_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, found)


def warehouse_migration_check(spark: SparkSession, root: str) -> DataFrame:
    """Fill an incremental and a set-based warehouse from the archive and compare them."""
    songs, logs = read_raw(spark, root, "song_files"), read_raw(spark, root, "listen_logs")
    old, new = new_store(spark, "music-incremental"), new_store(spark, "music-bulk")
    run_music_incremental(spark, songs, logs, old)
    run_music_bulk(spark, songs, logs, new)
    return compare_warehouses(old, new)
