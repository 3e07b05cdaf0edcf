"""Reports and extracts over the music tables and the raw event log.

Reports that join a fact to a dimension aggregate the fact first (per song,
per user, per start time) so the join and the final shuffle carry one row
per key instead of one row per play.  Top-k reports use ``orderBy().limit()``,
which Spark runs as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions.checks import strict_cast
from stellate.functions.text import BLANK_CHARACTERS, truncate_utf8
from stellate.functions.time import epoch_millis_to_timestamp
from stellate.operators.dedup import surplus_duplicates
from stellate.operators.ids import file_line_buckets, number_rows
from stellate.plans import music, music_bulk
from stellate.sources.archive import read_raw
from stellate.sources.music import plays, raw_artist_names
from stellate.sources.tables import stored_once

TOP_K = 10


def _ranked(df: DataFrame, order, k: int = TOP_K) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_songs_report(songplays: DataFrame, songs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most played matched songs with their titles."""
    counts = songplays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    titled = counts.join(songs.select("song_id", "title"), "song_id", "left")
    return _ranked(titled, [F.col("plays").desc(), F.col("song_id").asc()], k).select("rank", "song_id", "title", "plays")


def top_artists_report(songplays: DataFrame, artists: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` artists with most matched plays, with distinct listeners."""
    counts = songplays.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    named = counts.join(artists.select("artist_id", "name"), "artist_id", "left")
    return _ranked(named, [F.col("plays").desc(), F.col("artist_id").asc()], k).select(
        "rank", "artist_id", "name", "plays", "listeners"
    )


def most_active_users_report(songplays: DataFrame, users: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` users with most plays, with names and stored level."""
    counts = songplays.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    named = counts.join(users.select("user_id", "first_name", "last_name", "level"), "user_id", "left")
    return _ranked(named, [F.col("plays").desc(), F.col("user_id").asc()], k).select(
        "rank", "user_id", "first_name", "last_name", "level", "plays"
    )


def daily_active_users_report(songplays: DataFrame) -> DataFrame:
    """Plays, distinct users and distinct paying users per calendar day."""
    return (
        songplays.select(F.to_date("start_time").alias("day"), "user_id", "level")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct(F.when(F.col("level") == F.lit("paid"), F.col("user_id"))).alias("paid_users"),
        )
    )


def session_summary_report(songplays: DataFrame) -> DataFrame:
    """Per (user, session): plays, matched plays, first and last play time."""
    return songplays.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("song_id").alias("matched"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )


def match_rate(songplays: DataFrame, variant: str) -> DataFrame:
    """One row: rows, rows with a song_id, and their ratio (NULL for no rows)."""
    return songplays.agg(F.count(F.lit(1)).alias("rows"), F.count("song_id").alias("matched")).select(
        F.lit(variant).alias("variant"), "rows", "matched",
        F.when(F.col("rows") > 0, F.col("matched") / F.col("rows")).cast("double").alias("rate"),
    )


def plays_by_level_report(songplays: DataFrame) -> DataFrame:
    """Plays and distinct users per subscription level (NULL is its own level)."""
    return songplays.groupBy("level").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users")
    )


def plays_by_hour_report(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Plays and matched plays per hour of day, via the time dimension."""
    per_start = songplays.groupBy("start_time").agg(
        F.count(F.lit(1)).alias("plays"), F.count("song_id").alias("matched_plays")
    )
    return (
        per_start.join(time.select("start_time", "hour"), "start_time")
        .groupBy("hour")
        .agg(F.sum("plays").cast("long").alias("plays"), F.sum("matched_plays").cast("long").alias("matched_plays"))
    )


def plays_by_weekday_report(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Plays and distinct users per weekday (Monday 0), via the time dimension."""
    per_start = songplays.groupBy("start_time", "user_id").agg(F.count(F.lit(1)).alias("plays"))
    return (
        per_start.join(time.select("start_time", "weekday"), "start_time")
        .groupBy("weekday")
        .agg(F.sum("plays").cast("long").alias("plays"), F.count_distinct("user_id").alias("users"))
    )


def level_changes_report(play_events: DataFrame) -> DataFrame:
    """Users whose level at their last play differs from their first play."""
    rows = music.user_rows(play_events)
    arrival = F.struct("path", "line_no", "level")
    per_user = rows.groupBy("user_id").agg(
        F.min(arrival).alias("first"), F.max(arrival).alias("last"), F.count(F.lit(1)).alias("plays")
    )
    return per_user.where(~F.col("first.level").eqNullSafe(F.col("last.level"))).select(
        "user_id", F.col("first.level").alias("first_level"), F.col("last.level").alias("last_level"), "plays"
    )


def approx_daily_listeners_report(play_events: DataFrame, log_registers: int = 15) -> DataFrame:
    """Exact plays and estimated distinct listeners per UTC day of ts.

    The sketch has 2^``log_registers`` registers (about 32 KB a day at 15), an error of
    about 0.6%, and counts a handful of listeners exactly.
    """
    rows = play_events.where(F.col("user_id_text") != F.lit(""))
    return (
        rows.select(epoch_millis_to_timestamp(F.col("ts")).cast("date").alias("day"), "user_id_text")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id_text", log_registers)).cast("double").alias("approx_users"),
        )
    )


def lookup_song_report(play_events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every (song, artist, length) of the plays with each catalogue song that matches it exactly."""
    triples = play_events.select("song", "artist", "length").distinct()
    candidates = music.song_candidates(songs, artists)
    cond = [
        triples["song"] == candidates["title"],
        triples["artist"] == candidates["artist_name"],
        triples["length"] == candidates["duration"],
    ]
    return triples.join(candidates, cond).select("song", "artist", "length", "song_id", "artist_id")


def songs_with_artists_report(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each song with its artist's name and location (NULL when the artist is unknown)."""
    named = artists.select("artist_id", F.col("name").alias("artist_name"), F.col("location").alias("artist_location"))
    return songs.join(named, "artist_id", "left").select(
        "song_id", "title", "duration", "artist_id", "artist_name", "artist_location"
    )


def truncation_report(names: DataFrame, width: int = 256) -> DataFrame:
    """Distinct names longer than ``width`` UTF-8 bytes with their cut form and byte lengths."""
    long_names = names.where(F.octet_length("artist_name") > width).distinct()
    cut = truncate_utf8(F.col("artist_name"), width)
    return long_names.select(
        "artist_name", cut.alias("truncated"),
        F.octet_length("artist_name").alias("original_bytes"), F.octet_length(cut).alias("truncated_bytes"),
    )


def songs_played_together_report(songplays: DataFrame) -> DataFrame:
    """Pairs of songs played in the same sessions, with the Jaccard similarity of their session sets.

    Each song counts once per session, so repeated plays add no pairs.
    """
    session = F.struct("user_id", "session_id").alias("session")
    heard = songplays.where(F.col("song_id").isNotNull()).select(session, "song_id").distinct()
    a, b = (heard.select("session", F.col("song_id").alias(name)) for name in ("song_a", "song_b"))
    pairs = a.join(b, "session").where(F.col("song_a") < F.col("song_b")).groupBy("song_a", "song_b").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    totals = heard.groupBy("song_id").agg(F.count(F.lit(1)).alias("total"))
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("song_id").alias(f"song_{side}"),
                                         F.col("total").alias(f"sessions_{side}")), f"song_{side}")
    either = F.col("sessions_a") + F.col("sessions_b") - F.col("sessions")
    return pairs.select("song_a", "song_b", "sessions", "sessions_a", "sessions_b",
                        (F.col("sessions") / either).alias("similarity"))


def listener_retention_report(songplays: DataFrame) -> DataFrame:
    """Listeners of each weekly cohort who still play songs in later weeks; weeks begin on Monday."""
    week = F.date_trunc("week", F.col("start_time")).cast("date")
    weeks = songplays.select("user_id", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    active = weeks.withColumn("cohort_week", cohort).groupBy(
        "cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone in a cohort plays in its first week.
    everyone = F.max(F.when(F.col("weeks_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", everyone).withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )


# -- archive-level entry points ----------------------------------------------------------

def _incremental(spark: SparkSession, root: str):
    recs = music.first_records(spark, root)
    songs, artists = music.build_songs(recs), music.build_artists(recs)
    play_events = music.play_events(spark, root)
    return play_events, songs, artists


def _songplays(spark: SparkSession, root: str) -> DataFrame:
    play_events, songs, artists = _incremental(spark, root)
    return music.songplay_rows(play_events, songs, artists)


def top_songs(spark: SparkSession, root: str) -> DataFrame:
    """Ten most played matched songs."""
    play_events, songs, artists = _incremental(spark, root)
    return top_songs_report(music.songplay_rows(play_events, songs, artists), songs)


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Ten artists with most matched plays."""
    play_events, songs, artists = _incremental(spark, root)
    return top_artists_report(music.songplay_rows(play_events, songs, artists), artists)


def most_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Ten users with most plays."""
    play_events, songs, artists = _incremental(spark, root)
    songplays = music.songplay_rows(play_events, songs, artists)
    return most_active_users_report(songplays, music.build_users(play_events))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per day."""
    return daily_active_users_report(_songplays(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per listening session: plays, matched plays, first and last play."""
    return session_summary_report(_songplays(spark, root))


def lookup_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of plays matched to a song, incremental and set-based."""
    incremental = match_rate(_songplays(spark, root), "incremental")
    bulk = match_rate(music_bulk.bulk_songplays(spark, root), "bulk")
    return incremental.unionByName(bulk)


def plays_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Plays per subscription level."""
    return plays_by_level_report(_songplays(spark, root))


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays per hour of day."""
    play_events, songs, artists = _incremental(spark, root)
    return plays_by_hour_report(music.songplay_rows(play_events, songs, artists), music.build_time(play_events))


def plays_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per weekday."""
    play_events, songs, artists = _incremental(spark, root)
    return plays_by_weekday_report(music.songplay_rows(play_events, songs, artists), music.build_time(play_events))


def level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Users whose level changed between their first and last play."""
    return level_changes_report(music.play_events(spark, root))


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listeners per day from the raw log."""
    return approx_daily_listeners_report(music.play_events(spark, root))


def lookup_song(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue matches for every distinct play triple."""
    play_events, songs, artists = _incremental(spark, root)
    return lookup_song_report(play_events, songs, artists)


def songs_with_artists(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension with artist name and location."""
    recs = music.first_records(spark, root)
    return songs_with_artists_report(music.build_songs(recs), music.build_artists(recs))


def limit_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` songs in song_id order."""
    return music.incremental_songs(spark, root).orderBy("song_id").limit(n)


def song_plays(spark: SparkSession, root: str) -> DataFrame:
    """Event-log lines whose page is exactly NextSong."""
    return plays(music.events(spark, root)).select(
        "path", "line_no", strict_cast(F.col("e.ts"), "long", "ts").alias("ts"),
        F.col("e.userId").alias("user_id"), F.col("e.song").alias("song"), F.col("e.artist").alias("artist"),
        strict_cast(F.col("e.length"), "double", "length").alias("length"),
    )


def known_user_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of any page that carry a user id."""
    events = music.events(spark, root)
    user = F.col("e.userId")
    return events.where(F.btrim(user, F.lit(BLANK_CHARACTERS)) != F.lit("")).select(
        "path", "line_no", strict_cast(user, "int", "userId").alias("user_id"),
        F.col("e.page").alias("page"), strict_cast(F.col("e.ts"), "long", "ts").alias("ts"),
    )


def anonymous_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays with a missing or empty user id."""
    events = plays(music.events(spark, root))
    return events.where(F.coalesce(F.col("e.userId"), F.lit("")) == F.lit("")).select(
        "path", "line_no", strict_cast(F.col("e.ts"), "long", "ts").alias("ts"),
        strict_cast(F.col("e.sessionId"), "int", "sessionId").alias("session_id"), F.col("e.auth").alias("auth"),
    )


def dense_songplay_ids(spark: SparkSession, root: str) -> DataFrame:
    """Plays numbered 1..n in (path, line_no) order."""
    rows = plays(music.events(spark, root)).select("path", "line_no")
    numbered = number_rows(rows, [F.col("path"), F.col("line_no")], file_line_buckets(), "songplay_id", 1)
    return numbered.select("path", "line_no", "songplay_id")


def truncate_artist_names(spark: SparkSession, root: str) -> DataFrame:
    """Artist names longer than 256 bytes and how staging cuts them."""
    return truncation_report(raw_artist_names(read_raw(spark, root, "song_files")))


def surplus_artist_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids held by more than one set-based artists row."""
    return surplus_duplicates(music_bulk.bulk_artists(spark, root), ["artist_id"])


# -- data-quality reports on the raw sources -----------------------------------------------

def late_lines_report(events: DataFrame) -> DataFrame:
    """Per event day (UTC day of ts): lines delivered in a later day's log file, and the longest delay.

    The delivery day is the ``yyyy-mm-dd`` date in the log file name.  A
    stream that counts per event day must keep a day open at least this long.
    """
    delivered = F.to_date(F.regexp_extract(F.col("path"), r"(\d{4}-\d{2}-\d{2})[^/]*$", 1), "yyyy-MM-dd")
    rows = events.select(
        epoch_millis_to_timestamp(strict_cast(F.col("e.ts"), "long", "ts")).cast("date").alias("day"),
        delivered.alias("delivered"),
    )
    delay = F.datediff(F.col("delivered"), F.col("day"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > 0).alias("late_lines"),
        F.max(F.greatest(delay, F.lit(0))).alias("max_delay_days"),
    )


def ambiguous_matches_report(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, artist name, duration) triples that more than one song id matches.

    The incremental lookup resolves them to the smallest song id; re-issued
    songs are the usual cause.
    """
    return (
        music.song_candidates(songs, artists)
        .groupBy("title", "artist_name", "duration")
        .agg(F.count(F.lit(1)).alias("songs"), F.min("song_id").alias("chosen_song_id"))
        .where(F.col("songs") > 1)
    )


def late_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered after their event day, per event day."""
    return late_lines_report(music.events(spark, root))


def ambiguous_song_matches(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue triples that match more than one song id."""
    recs = music.first_records(spark, root)
    return ambiguous_matches_report(music.build_songs(recs), music.build_artists(recs))


def matched_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user_id, session_id, song_id) of plays with a song, computed once for reports that join them."""
    matched = _songplays(spark, root).where(F.col("song_id").isNotNull())
    return stored_once(matched.select("user_id", "session_id", "song_id").distinct(), "matched-songplays")


def songs_played_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of songs played in the same listening sessions."""
    return songs_played_together_report(matched_songplays(spark, root))


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each weekly cohort of listeners still active in later weeks."""
    return listener_retention_report(_songplays(spark, root))
