"""Music star schema, set-based model: five tables filled from two staging tables.

Staging has nulled blank text and cut text to column width.  Every table is
a plain set-based query over staging, so the five builds are independent.
Unlike the incremental model, the songplays join keeps every matching song
record (duplicate records multiply a play) and dimensions are whole-row
distinct, so a key may repeat when its attributes differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.time import calendar_parts, epoch_millis_to_second, weekday_sunday_zero
from stellate.operators.dedup import keep_first
from stellate.operators.ids import file_line_buckets, number_rows
from stellate.sources.archive import read_raw
from stellate.sources.music import plays, stage_listen_events, stage_songs

SONGPLAY_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
]


def _song_side(staged_songs: DataFrame) -> DataFrame:
    return staged_songs.select(
        F.col("path").alias("song_path"),
        F.col("record_no").alias("song_record_no"),
        F.col("song_id"),
        F.col("artist_id").alias("song_artist_id"),
        F.col("title").alias("song_title"),
        F.col("artist_name").alias("song_artist_name"),
        F.col("duration").alias("song_duration"),
    )


def _play_length(col, float32_length: bool):
    """The play length as compared with song durations (optionally rounded to a 4-byte float)."""
    return col.cast("float").cast("double") if float32_length else col


def match_plays(staged_events: DataFrame, staged_songs: DataFrame, float32_length: bool = False) -> DataFrame:
    """Each play joined to every staged song record with equal title, artist name and duration.

    Unmatched plays are kept once with NULL song columns.  With
    ``float32_length`` the play length is rounded to a 4-byte float first,
    as a 4-byte staging column would store it.
    """
    play_rows = plays(staged_events).withColumn("match_length", _play_length(F.col("length"), float32_length))
    songs = _song_side(staged_songs)
    cond = [
        play_rows["song"] == songs["song_title"],
        play_rows["artist"] == songs["song_artist_name"],
        play_rows["match_length"] == songs["song_duration"],
    ]
    return play_rows.join(songs, cond, "left")


def build_bulk_songplays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """One row per play and matching song record, numbered from 0.

    Ids are dense and independent of partitioning: rows are numbered in
    (path, line_no, matching record) order.
    """
    matched = match_plays(staged_events, staged_songs).select(
        "path",
        "line_no",
        "song_path",
        "song_record_no",
        epoch_millis_to_second(F.col("ts")).alias("start_time"),
        "user_id",
        "level",
        "song_id",
        F.col("song_artist_id").alias("artist_id"),
        F.col("session_id").cast("string").alias("session_id"),
        "location",
        "user_agent",
    )
    order = [F.col("path"), F.col("line_no"), F.col("song_path").asc_nulls_first(),
             F.col("song_record_no").asc_nulls_first()]
    return number_rows(matched, order, file_line_buckets(), "songplay_id", 0).select(*SONGPLAY_COLUMNS)


def play_match_counts(staged_events: DataFrame, staged_songs: DataFrame, float32_length: bool = False) -> DataFrame:
    """Per play (path, line_no): how many staged song records it matches."""
    matched = match_plays(staged_events, staged_songs, float32_length)
    return matched.groupBy("path", "line_no").agg(F.count("song_path").alias("matches"))


def build_bulk_users(staged_events: DataFrame, keep: str = "earliest") -> DataFrame:
    """One row per user from their earliest event on any page (by start second).

    Ties within a second go to the smallest (first_name, last_name, gender,
    level), NULLs last.  ``keep="latest"`` takes the latest event instead.
    """
    rows = staged_events.where(F.col("user_id").isNotNull()).select(
        "user_id", "first_name", "last_name", "gender", "level",
        epoch_millis_to_second(F.col("ts")).alias("start_time"),
    )
    when = F.col("start_time").asc_nulls_last() if keep == "earliest" else F.col("start_time").desc_nulls_last()
    order = [when] + [F.col(c).asc_nulls_last() for c in ["first_name", "last_name", "gender", "level"]]
    return keep_first(rows, ["user_id"], order).select("user_id", "first_name", "last_name", "gender", "level")


def build_bulk_songs(staged_songs: DataFrame) -> DataFrame:
    """Distinct five-column song rows of all staged song records."""
    return staged_songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def build_bulk_artists(staged_songs: DataFrame) -> DataFrame:
    """Distinct five-column artist rows of all staged song records."""
    return staged_songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def build_bulk_time(staged_events: DataFrame) -> DataFrame:
    """One row per distinct second among all staged events, Sunday as weekday 0."""
    starts = staged_events.select(epoch_millis_to_second(F.col("ts")).alias("start_time")).distinct()
    parts = calendar_parts(F.col("start_time"))
    return starts.select(
        "start_time", *[parts[k].alias(k) for k in ["hour", "day", "week", "month", "year"]],
        weekday_sunday_zero(F.col("start_time")).alias("weekday"),
    )


# -- archive-level entry points ------------------------------------------------------

def staged_songs(spark: SparkSession, root: str) -> DataFrame:
    return stage_songs(read_raw(spark, root, "song_files"))


def staged_events(spark: SparkSession, root: str) -> DataFrame:
    return stage_listen_events(read_raw(spark, root, "listen_logs"))


def stage_songs_table(spark: SparkSession, root: str) -> DataFrame:
    """Every song record of every catalogue file, staged."""
    return staged_songs(spark, root)


def stage_listen_events_table(spark: SparkSession, root: str) -> DataFrame:
    """Every event-log line, staged into 18 typed columns."""
    return staged_events(spark, root)


def bulk_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Set-based songplays: every play with every matching staged song record."""
    return build_bulk_songplays(staged_events(spark, root), staged_songs(spark, root))


def bulk_songplays_float32(spark: SparkSession, root: str) -> DataFrame:
    """Matches per play when play length is compared as a 4-byte float."""
    return play_match_counts(staged_events(spark, root), staged_songs(spark, root), float32_length=True)


def bulk_users(spark: SparkSession, root: str) -> DataFrame:
    """Set-based users from each user's earliest event on any page."""
    return build_bulk_users(staged_events(spark, root))


def bulk_songs(spark: SparkSession, root: str) -> DataFrame:
    """Set-based songs: distinct staged song rows."""
    return build_bulk_songs(staged_songs(spark, root))


def bulk_artists(spark: SparkSession, root: str) -> DataFrame:
    """Set-based artists: distinct staged artist rows."""
    return build_bulk_artists(staged_songs(spark, root))


def bulk_time(spark: SparkSession, root: str) -> DataFrame:
    """Set-based time: distinct event seconds, Sunday as weekday 0."""
    return build_bulk_time(staged_events(spark, root))
