"""Music star schema, incremental model: keyed dimensions with first-arrival rules.

Arrival order is (file path, line number): catalogue files in path order,
event lines in (path, line_no) order.  Values are kept as the JSON decodes
them (empty strings stay, nothing is cut).  Songs and artists must be loaded
before plays are looked up; a song that arrives later does not repair an
earlier play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.checks import require, strict_cast
from stellate.functions.time import calendar_parts, epoch_millis_to_timestamp, weekday_monday_zero
from stellate.operators.dedup import keep_first
from stellate.operators.ids import file_line_buckets, number_rows
from stellate.sources.archive import read_raw
from stellate.sources.music import first_song_records, parse_events, plays

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
SONGPLAY_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
]

def arrival():
    """Arrival order of event lines: (path, line_no) ascending."""
    return [F.col("path").asc(), F.col("line_no").asc()]


def latest_arrival():
    """Reverse arrival order: (path, line_no) descending."""
    return [F.col("path").desc(), F.col("line_no").desc()]


def _e(key: str):
    """A value of the parsed event struct, as JSON text."""
    return F.col(f"e.{key}")


# -- songs and artists -------------------------------------------------------------

def song_rows(first_records: DataFrame) -> DataFrame:
    """Song rows of first records, with path kept for arrival order; required values checked."""
    return first_records.select(
        "path",
        require(F.col("song_id"), "song_id").alias("song_id"),
        require(F.col("title"), "title").alias("title"),
        "artist_id",
        "year",
        require(F.col("duration"), "duration").alias("duration"),
    )


def artist_rows(first_records: DataFrame) -> DataFrame:
    """Artist rows of first records, with path kept for arrival order; required values checked."""
    return first_records.select(
        "path",
        require(F.col("artist_id"), "artist_id").alias("artist_id"),
        require(F.col("artist_name"), "artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def catalogue_rows(first_records: DataFrame) -> DataFrame:
    """Song and artist columns of first records in one pass, path kept; required values checked."""
    return first_records.select(
        "path",
        require(F.col("song_id"), "song_id").alias("song_id"),
        require(F.col("title"), "title").alias("title"),
        require(F.col("artist_id"), "artist_id").alias("artist_id"),
        "year",
        require(F.col("duration"), "duration").alias("duration"),
        require(F.col("artist_name"), "artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def build_songs(first_records: DataFrame) -> DataFrame:
    """One row per song_id: the record of the first file (path order) holding it."""
    return keep_first(song_rows(first_records), ["song_id"], [F.col("path").asc()]).select(*SONG_COLUMNS)


def build_artists(first_records: DataFrame) -> DataFrame:
    """One row per artist_id: the record of the first file (path order) holding it."""
    return keep_first(artist_rows(first_records), ["artist_id"], [F.col("path").asc()]).select(*ARTIST_COLUMNS)


# -- plays, time and users -----------------------------------------------------------

def play_rows(events: DataFrame) -> DataFrame:
    """Plays (page exactly NextSong) with the values the incremental tables use."""
    return plays(events).select(
        "path",
        "line_no",
        strict_cast(_e("ts"), "long", "ts").alias("ts"),
        _e("userId").alias("user_id_text"),
        _e("firstName").alias("first_name"),
        _e("lastName").alias("last_name"),
        _e("gender").alias("gender"),
        _e("level").alias("level"),
        _e("song").alias("song"),
        _e("artist").alias("artist"),
        strict_cast(_e("length"), "double", "length").alias("length"),
        strict_cast(_e("sessionId"), "int", "sessionId").alias("session_id"),
        _e("location").alias("location"),
        _e("userAgent").alias("user_agent"),
    )


def build_time(play_events: DataFrame) -> DataFrame:
    """One row per distinct play millisecond with calendar parts, Monday as weekday 0."""
    starts = play_events.select(
        require(epoch_millis_to_timestamp(F.col("ts")), "start_time").alias("start_time")
    ).distinct()
    parts = calendar_parts(F.col("start_time"))
    return starts.select(
        "start_time", *[parts[k].alias(k) for k in ["hour", "day", "week", "month", "year"]],
        weekday_monday_zero(F.col("start_time")).alias("weekday"),
    )


def user_rows(events_or_plays: DataFrame) -> DataFrame:
    """Rows with a non-empty userId, the id cast strictly to int."""
    return events_or_plays.where(F.col("user_id_text") != F.lit("")).withColumn(
        "user_id", strict_cast(F.col("user_id_text"), "int", "userId")
    )


def build_users(play_events: DataFrame) -> DataFrame:
    """One row per user: attributes of the user's first play in arrival order."""
    return keep_first(user_rows(play_events), ["user_id"], arrival()).select(*USER_COLUMNS)


def build_users_latest_level(play_events: DataFrame) -> DataFrame:
    """Names and gender of the user's first play, level of the user's last play."""
    rows = user_rows(play_events)
    first = keep_first(rows, ["user_id"], arrival()).select("user_id", "first_name", "last_name", "gender")
    last = keep_first(rows, ["user_id"], latest_arrival()).select("user_id", "level")
    return first.join(last, "user_id").select(*USER_COLUMNS)


def all_page_user_rows(events: DataFrame) -> DataFrame:
    """Every event line (any page) in the shape ``build_users`` takes."""
    return events.select(
        "path", "line_no", _e("userId").alias("user_id_text"), _e("firstName").alias("first_name"),
        _e("lastName").alias("last_name"), _e("gender").alias("gender"), _e("level").alias("level"),
    )


# -- lookup and songplays ------------------------------------------------------------

def song_candidates(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs with their artist's name: the rows a play's (title, artist, length) is matched to."""
    return songs.join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id").select(
        "song_id", "title", "artist_id", "artist_name", "duration"
    )


def first_match_per_triple(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One (song_id, artist_id) per (title, artist name, duration): the smallest song_id."""
    best = F.min(F.struct("song_id", "artist_id"))
    return (
        song_candidates(songs, artists)
        .groupBy("title", "artist_name", "duration")
        .agg(best.alias("m"))
        .select("title", "artist_name", "duration", F.col("m.song_id").alias("song_id"),
                F.col("m.artist_id").alias("artist_id"))
    )


def lookup_songs(play_events: DataFrame, songs: DataFrame | None, artists: DataFrame | None,
                 matches: DataFrame | None = None) -> DataFrame:
    """Attach song_id and artist_id to each play by exact (title, artist, length); keeps every play.

    The right side has one row per triple, so the left join never multiplies
    plays.  Popular songs make hot join keys on the play side; adaptive
    execution splits those partitions (or broadcasts the catalogue when small).
    ``matches`` may pass a precomputed ``first_match_per_triple`` table.
    """
    if matches is None:
        matches = first_match_per_triple(songs, artists)
    cond = [
        play_events["song"] == matches["title"],
        play_events["artist"] == matches["artist_name"],
        play_events["length"] == matches["duration"],
    ]
    return play_events.join(matches, cond, "left").drop("title", "artist_name", "duration")


def fact_rows(looked_up: DataFrame) -> DataFrame:
    """Songplay columns of looked-up plays; numbered only if the plays are, since reports need no number."""
    number = ["songplay_id"] if "songplay_id" in looked_up.columns else []
    return looked_up.select(
        *number,
        "path",
        "line_no",
        require(epoch_millis_to_timestamp(F.col("ts")), "start_time").alias("start_time"),
        require(strict_cast(F.col("user_id_text"), "int", "userId"), "user_id").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("session_id").cast("string").alias("session_id"),
        "location",
        "user_agent",
    )


def songplay_rows(play_events: DataFrame, songs: DataFrame | None, artists: DataFrame | None,
                  matches: DataFrame | None = None) -> DataFrame:
    """One row per play, ids looked up by first match."""
    return fact_rows(lookup_songs(play_events, songs, artists, matches))


def numbered_plays(play_events: DataFrame, start_id: int = 1) -> DataFrame:
    """Plays with a songplay_id from ``start_id`` in arrival order."""
    return number_rows(play_events, arrival(), file_line_buckets(), "songplay_id", start_id)


def build_songplays(play_events: DataFrame, songs: DataFrame | None, artists: DataFrame | None, start_id: int = 1,
                    matches: DataFrame | None = None) -> DataFrame:
    """The plays of ``songplay_rows``, numbered from ``start_id`` in arrival order."""
    return songplay_rows(numbered_plays(play_events, start_id), songs, artists, matches).select(*SONGPLAY_COLUMNS)


# -- archive-level entry points --------------------------------------------------------

def first_records(spark: SparkSession, root: str) -> DataFrame:
    return first_song_records(read_raw(spark, root, "song_files"))


def events(spark: SparkSession, root: str) -> DataFrame:
    return parse_events(read_raw(spark, root, "listen_logs"))


def play_events(spark: SparkSession, root: str) -> DataFrame:
    return play_rows(events(spark, root))


def first_record_per_song_file(spark: SparkSession, root: str) -> DataFrame:
    """The first JSON record of each catalogue file, values as written."""
    return first_records(spark, root)


def incremental_songs(spark: SparkSession, root: str) -> DataFrame:
    """Keyed songs dimension, first arrival winning per song_id."""
    return build_songs(first_records(spark, root))


def incremental_artists(spark: SparkSession, root: str) -> DataFrame:
    """Keyed artists dimension, first arrival winning per artist_id."""
    return build_artists(first_records(spark, root))


def incremental_time(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension: distinct play milliseconds, Monday as weekday 0."""
    return build_time(play_events(spark, root))


def incremental_users(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension: attributes of each user's first play."""
    return build_users(play_events(spark, root))


def incremental_users_all_pages(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension from each user's first event on any page."""
    return build_users(all_page_user_rows(events(spark, root)))


def incremental_users_latest_level(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension with the level of each user's latest play."""
    return build_users_latest_level(play_events(spark, root))


def incremental_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Songplays fact: one row per play, looked up by first match, numbered from 1."""
    recs = first_records(spark, root)
    return build_songplays(play_events(spark, root), build_songs(recs), build_artists(recs))
