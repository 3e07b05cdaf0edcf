"""A raw archive: one Parquet table per raw input, all in one folder.

The archive keeps each source the way it arrived: song catalogue files as
(path, body), event-log lines as (path, line_no, line), census lines as
(path, line), and the two electoral extracts split into string columns.
The file-tree readers in ``stellate.sources.files`` produce the same shapes
from JSON and CSV files, so every model accepts either origin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("song_files", "listen_logs", "candidacies", "vote_tallies", "section_electorate", "city_census")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from the archive folder ``root``."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}; expected one of {RAW_TABLES}")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_raw(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read raw table ``name`` as a stream of its Parquet files.

    A table stored as a folder streams file by file.  A table stored as one
    file is addressed through a one-file glob, since the file source expects
    a folder or a pattern.
    """
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}; expected one of {RAW_TABLES}")
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
