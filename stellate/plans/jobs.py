"""End-to-end load jobs: raw sources in, stored and checked star schemas out.

Each job takes raw source DataFrames (from ``stellate.sources.files`` for
file trees, or a raw archive) and a ``TableStore``, writes its tables, and
returns (table_name, row_count) read back from the store.

* Incremental music: songs and artists are inserted if absent, then plays
  feed time (insert if absent), users (upsert) and songplays (append, ids
  continuing after the last one given).  `relink_songplays` later links plays
  whose song came to the catalogue after them.
* Set-based music: two staging tables, then five full refreshes from staging.
* Log months: staging events month by month, each run replacing its month only.
* Election and city: staging tables, full refreshes, then a quality gate that
  records every result and raises if any check failed.  Election extracts can
  also be loaded release by release.

The tables of a job change together when all are stored, so a failed job leaves the
previous ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.functions.checks import require, strict_cast
from stellate.functions.time import epoch_millis_to_timestamp
from stellate.operators import loads
from stellate.operators.conform import conform_to_schema
from stellate.operators.quality import enforce, quality_gate
from stellate.plans import city, election, music, music_bulk
from stellate.plans.audits import REQUIRED_EVENT_COLUMNS
from stellate.plans.erasure import TITLES, without_erased
from stellate.sources.archive import read_raw
from stellate.sources.election import stage_candidacies, stage_city_census, stage_vote_tallies
from stellate.sources.music import EVENT_FIELDS, PLAY_PAGE, first_song_records, parse_events, stage_listen_events, stage_songs
from stellate.sources.staging import stage_table
from stellate.sources.tables import TableStore, scratch_root

INCREMENTAL_TABLES = ["songs", "artists", "users", "time", "songplays"]
INCREMENTAL_KEYS = {"songs": "song_id", "artists": "artist_id", "users": "user_id", "time": "start_time",
                    "songplays": "songplay_id"}


def table_counts(store: TableStore, names: list[str]) -> DataFrame:
    """(table_name, row_count) of stored tables, as one small DataFrame."""
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- incremental music -------------------------------------------------------------------

def checked_plays(listen_logs: DataFrame) -> DataFrame:
    """Plays of raw log lines, with everything checked that their tables require."""
    return music.play_rows(parse_events(listen_logs)).withColumns({
        "user_id": require(strict_cast(F.col("user_id_text"), "int", "userId"), "userId of a play"),
        "ts": require(F.col("ts"), "ts of a play"),
    })


def load_catalogue_rows(store: TableStore, catalogue: DataFrame) -> None:
    """Insert songs and artists of checked catalogue rows if absent, first file (path order) winning."""
    by_path = [F.col("path").asc()]
    with store.together():
        loads.insert_if_absent(store, "songs", catalogue, ["song_id"], by_path, music.SONG_COLUMNS)
        artists_in = catalogue.select("path", "artist_id", "name", "location", "latitude", "longitude")
        loads.insert_if_absent(store, "artists", artists_in, ["artist_id"], by_path, music.ARTIST_COLUMNS)


def load_catalogue(store: TableStore, song_files: DataFrame) -> None:
    """Load the first record of every catalogue file into songs and artists."""
    load_catalogue_rows(store, music.catalogue_rows(first_song_records(song_files)))


LAST_ID = "last songplay_id"


def store_songplays(store: TableStore, looked_up: DataFrame, gone: list[str]) -> None:
    """Store looked-up plays in two parts, those with a song and those without, in place of some parts."""
    linked = F.when(F.col("song_id").isNull(), "unlinked").otherwise("linked")
    store.replace_parts("songplays", gone, looked_up.select(*music.SONGPLAY_COLUMNS, linked.alias("link")), split_by="link")


def load_plays(store: TableStore, plays_in: DataFrame, update_level: bool = False, matches: DataFrame | None = None) -> None:
    """Add checked plays to time, users and songplays; all of it or, after a failure, nothing.

    ``plays_in`` is read several times and should be stored or cached.  ``matches`` may
    pass the song lookup computed once for several calls.
    """
    with store.together():
        plays_in = without_erased(store, plays_in)
        count, first, last = plays_in.agg(F.count(F.lit(1)), F.min("ts"), F.max("ts")).first()
        if not count and store.exists("songplays"):
            return
        near = F.col("start_time").between(*(epoch_millis_to_timestamp(F.lit(ms).cast("long")) for ms in (first, last)))
        if matches is None:
            matches = music.first_match_per_triple(store.read("songs"), store.read("artists"))
        start = store.note(LAST_ID) + 1

        def add_times() -> None:
            loads.insert_if_absent(store, "time", music.build_time(plays_in), ["start_time"], [F.col("start_time")],
                                   music.TIME_COLUMNS, among=near)

        def add_users() -> None:
            users_in = plays_in.where(F.col("user_id_text") != F.lit(""))
            if update_level:
                loads.upsert(store, "users", users_in, ["user_id"], music.arrival(), music.USER_COLUMNS, ["level"],
                             music.latest_arrival())
            else:
                loads.insert_if_absent(store, "users", users_in, ["user_id"], music.arrival(), music.USER_COLUMNS)

        def add_songplays() -> None:
            looked_up = music.lookup_songs(music.numbered_plays(plays_in, start), None, None, matches).persist()
            try:
                store_songplays(store, music.fact_rows(looked_up), [])
                titles = looked_up.where(F.col("song_id").isNull())
                store.append(TITLES, titles.select("songplay_id", "song", "artist", "length"))
            finally:
                looked_up.unpersist()

        loads.side_by_side(store, add_songplays, add_times, add_users)
        store.set_note(LAST_ID, start - 1 + count)


def run_music_incremental(
    spark: SparkSession,
    song_files: DataFrame,
    listen_logs: DataFrame,
    store: TableStore,
    update_level: bool = False,
) -> DataFrame:
    """Load songs, artists, then plays into five keyed tables; return their row counts.

    The tables change together when everything is stored; a failure in any step leaves
    them as they were.  ``update_level=True`` makes the users load a true upsert of
    ``level`` (the latest play wins); by default a stored user keeps its first level.
    """
    with store.working_folder() as work, store.together():
        music.catalogue_rows(first_song_records(song_files)).write.parquet(f"{work}/song_records")
        checked_plays(listen_logs).write.parquet(f"{work}/plays")
        load_catalogue_rows(store, spark.read.parquet(f"{work}/song_records"))
        load_plays(store, spark.read.parquet(f"{work}/plays"), update_level)
    return table_counts(store, INCREMENTAL_TABLES)


def relink_songplays(spark: SparkSession, song_files: DataFrame, store: TableStore) -> DataFrame:
    """Add catalogue files that came late and link stored plays that found no song before.

    Only plays without a song are read and stored again; linked plays keep their ids,
    and the logs are not needed.  Returns for each song_id of the stored plays:
    artist_id, linked_before (plays that named it already) and relinked (plays that do now).
    """
    with store.together():
        load_catalogue(store, song_files)
        matches = music.first_match_per_triple(store.read("songs"), store.read("artists"))
        unlinked = [part for part in store.parts("songplays") if not part.endswith("/linked")]
        linked = [part for part in store.parts("songplays") if part.endswith("/linked")]
        before = store.read("songplays", linked)
        titles = store.read(TITLES)
        found = music.lookup_songs(titles, None, None, matches).where(F.col("song_id").isNotNull())
        found = found.select("songplay_id", "song_id", "artist_id")
        if not found.isEmpty():
            plays = store.read("songplays", unlinked).drop("song_id", "artist_id")
            store_songplays(store, plays.join(found, "songplay_id", "left"), unlinked)
            store.replace(TITLES, titles.join(found, "songplay_id", "left_anti"))
        now = [part for part in store.parts("songplays") if part.endswith("/linked") and part not in linked]
        after = store.read("songplays", now)
    both = before.withColumn("late", F.lit(0)).unionByName(after.withColumn("late", F.lit(1)))
    return both.groupBy("song_id").agg(
        F.min("artist_id").alias("artist_id"),
        F.count_if(F.col("late") == 0).cast("long").alias("linked_before"),
        F.count_if(F.col("late") == 1).cast("long").alias("relinked"),
    )


def incremental_key_counts(store: TableStore) -> DataFrame:
    """(table_name, row_count, distinct_keys) of the five incremental tables."""
    parts = []
    for name in INCREMENTAL_TABLES:
        key = INCREMENTAL_KEYS[name]
        parts.append(store.read(name).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.col(key)).alias("distinct_keys")
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- set-based music -------------------------------------------------------------------

BULK_TABLES = ["staging_songs", "staging_events", "songplays", "users", "songs", "artists", "time"]


def run_music_bulk(spark: SparkSession, song_files: DataFrame, listen_logs: DataFrame, store: TableStore) -> DataFrame:
    """Stage both sources, then refresh five tables from staging; return row counts."""
    with store.together():
        loads.full_refresh(store, "staging_songs", stage_songs(song_files))
        loads.full_refresh(store, "staging_events", without_erased(store, stage_listen_events(listen_logs)))
        songs_stage, events_stage = store.read("staging_songs"), store.read("staging_events")
        loads.full_refresh(store, "songplays", music_bulk.build_bulk_songplays(events_stage, songs_stage))
        loads.full_refresh(store, "users", music_bulk.build_bulk_users(events_stage))
        loads.full_refresh(store, "songs", music_bulk.build_bulk_songs(songs_stage))
        loads.full_refresh(store, "artists", music_bulk.build_bulk_artists(songs_stage))
        loads.full_refresh(store, "time", music_bulk.build_bulk_time(events_stage))
    return table_counts(store, BULK_TABLES)


# -- log months ----------------------------------------------------------------------------

#: Staged event columns and their types; the required ones may not be NULL.
EVENT_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType())] + [
    T.StructField(name, {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType()}[kind])
    for _, name, kind, _ in EVENT_FIELDS
])
MONTH_PATH = "log_data/{year}/{month}/"


def stage_log_month(spark: SparkSession, listen_logs: DataFrame, store: TableStore, year: str, month: str,
                    template: str = MONTH_PATH) -> None:
    """Stage the log lines below one month's folder and replace that month in ``staging_events``.

    A line belongs to the month of its file.  Other months stay untouched, and a value
    that breaks the table's types or required columns leaves the whole table as it was.
    """
    stage_table(
        spark, store, "staging_events", template,
        reader=lambda _, folder: listen_logs.where(F.col("path").startswith(folder)),
        stager=lambda lines: conform_to_schema(without_erased(store, stage_listen_events(lines)), EVENT_SCHEMA, REQUIRED_EVENT_COLUMNS),
        part="{year}-{month}", year=year, month=month,
    )


def log_month_report(store: TableStore) -> DataFrame:
    """Per staged month: files, events, plays and distinct known users."""
    months = [
        store.read("staging_events", [part]).agg(
            F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("page") == PLAY_PAGE).alias("plays"), F.count_distinct("user_id").alias("users"),
        ).select(F.lit(part).alias("month"), "files", "events", "plays", "users")
        for part in sorted(store.parts("staging_events"))
    ]
    return reduce(DataFrame.unionByName, months).where("events > 0")


# -- election and city -----------------------------------------------------------------

ELECTION_DIMENSIONS = [("date", "date"), ("candidate", "cpf_number"), ("election", "id"), ("location", "id"),
                       ("party", "id")]
ELECTION_TABLES = ["date", "candidate", "election", "location", "party", "votes"]


def election_checks(tables: dict[str, DataFrame]):
    """unique_key and load_successful on each dimension, load_successful on the fact."""
    checks = []
    for name, key in ELECTION_DIMENSIONS:
        checks.append((name, tables[name], "unique_key", [key]))
        checks.append((name, tables[name], "load_successful", None))
    checks.append(("votes", tables["votes"], "load_successful", None))
    return checks


def city_checks(city_table: DataFrame):
    return [("city", city_table, "unique_key", ["id"]), ("city", city_table, "load_successful", None)]


def spread_fact(votes: DataFrame, candidacies: DataFrame) -> DataFrame:
    """The vote fact, dealt out for a write that is partitioned by date.

    Such a write sorts each task's rows by date.  Tasks that read large files would sort
    millions of rows at once.  Rebalanced parts are split where they exceed the advisory
    size, so a task's rows do not grow with the table, whatever the number of shuffle partitions.
    """
    return election.build_fact_votes(votes, candidacies).hint("rebalance")


def fill_election_tables(store: TableStore, known: DataFrame | None = None) -> None:
    """Refresh the five dimensions and the fact from the staged extracts.

    ``known`` may pass the candidacies that describe candidates and parties, if not all do.
    """
    cands, votes = store.read("staging_candidates"), store.read("staging_votes")
    known = cands if known is None else known
    with store.together():
        loads.full_refresh(store, "date", election.build_dim_date(votes))
        loads.full_refresh(store, "candidate", election.build_dim_candidate(known))
        loads.full_refresh(store, "election", election.build_dim_election(votes))
        loads.full_refresh(store, "location", election.build_dim_location(votes))
        loads.full_refresh(store, "party", election.build_dim_party(known))
        loads.full_refresh(store, "votes", spread_fact(votes, cands), partition_by=["date"])


def check_election_tables(spark: SparkSession, store: TableStore) -> None:
    """Store every check result in ``quality_results``, then raise on a failed check."""
    results = quality_gate(spark, election_checks({n: store.read(n) for n in ELECTION_TABLES}))
    loads.full_refresh(store, "quality_results", results)
    enforce(store.read("quality_results"), "election quality gate")


def run_election(spark: SparkSession, candidacies_raw: DataFrame, votes_raw: DataFrame, store: TableStore) -> DataFrame:
    """Stage both extracts, rebuild five dimensions and the fact, check them; return row counts.

    Every check result is stored in ``quality_results`` before the job raises
    on a failed check.
    """
    with store.together():
        loads.full_refresh(store, "staging_candidates", stage_candidacies(candidacies_raw))
        loads.full_refresh(store, "staging_votes", stage_vote_tallies(votes_raw))
        fill_election_tables(store)
    check_election_tables(spark, store)
    return table_counts(store, ["staging_candidates", "staging_votes", *ELECTION_TABLES])


def run_election_release(
    spark: SparkSession, candidacies_raw: DataFrame, votes_raw: DataFrame, store: TableStore, release: str
) -> DataFrame:
    """Load one release (all rows of one election code) into the stored tables; return row counts.

    The release's votes replace those of its earlier delivery.  Of each dimension the
    release keeps its own rows, for candidates and parties the latest of each, and the
    dimension is made of the rows of all releases; so releases may come in any order and
    come again.  A value or check that fails leaves every table as it was.
    """
    with store.working_folder() as work, store.together():
        stage_candidacies(candidacies_raw).write.parquet(f"{work}/candidates")
        stage_vote_tallies(votes_raw).write.parquet(f"{work}/votes")
        cands, votes = spark.read.parquet(f"{work}/candidates"), spark.read.parquet(f"{work}/votes")
        store.replace_parts("votes", [release], spread_fact(votes, cands), release, partition_by=["date"])
        own = {
            "date": election.build_dim_date(votes),
            "candidate": election.latest_candidates(cands),
            "election": election.build_dim_election(votes),
            "location": election.build_dim_location(votes),
            "party": election.latest_of_parties(election.party_rows(cands)),
        }
        for name, rows in own.items():
            store.replace_parts(f"release_{name}", [release], rows, release)
        for name in ("date", "election", "location"):
            store.replace(name, store.read(f"release_{name}").distinct())
        candidates = election.latest_of_candidates(store.read("release_candidate"))
        store.replace("candidate", election.candidate_dimension(candidates))
        store.replace("party", election.party_dimension(election.latest_of_parties(store.read("release_party"))))
        results = quality_gate(spark, election_checks({n: store.read(n) for n in ELECTION_TABLES}))
        store.replace("quality_results", enforce(results, f"quality gate of release {release}"))
    return table_counts(store, ELECTION_TABLES)


def run_city(spark: SparkSession, census_lines: DataFrame, store: TableStore) -> DataFrame:
    """Stage census lines, rebuild the city dimension, check it; return row counts."""
    with store.together():
        loads.full_refresh(store, "staging_population", stage_city_census(census_lines))
        loads.full_refresh(store, "city", city.build_dim_city(store.read("staging_population")))
    results = quality_gate(spark, city_checks(store.read("city")))
    loads.full_refresh(store, "city_quality_results", results)
    enforce(store.read("city_quality_results"), "city quality gate")
    return table_counts(store, ["staging_population", "city"])


# -- archive-level entry points --------------------------------------------------------

def new_store(spark: SparkSession, purpose: str) -> TableStore:
    """A table store in a fresh folder under the session's checkpoint directory."""
    return TableStore(spark, scratch_root(spark, purpose))


def music_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the incremental music job on the archive into a fresh warehouse."""
    store = new_store(spark, "music-incremental")
    return run_music_incremental(spark, read_raw(spark, root, "song_files"), read_raw(spark, root, "listen_logs"), store)


def music_incremental_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Run the incremental music job twice on the same inputs; report rows and distinct keys."""
    store = new_store(spark, "music-rerun")
    songs, logs = read_raw(spark, root, "song_files"), read_raw(spark, root, "listen_logs")
    run_music_incremental(spark, songs, logs, store)
    run_music_incremental(spark, songs, logs, store)
    return incremental_key_counts(store)


def music_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the set-based music job on the archive into a fresh warehouse."""
    store = new_store(spark, "music-bulk")
    return run_music_bulk(spark, read_raw(spark, root, "song_files"), read_raw(spark, root, "listen_logs"), store)


def election_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the election job on the archive into a fresh warehouse."""
    store = new_store(spark, "election")
    return run_election(spark, read_raw(spark, root, "candidacies"), read_raw(spark, root, "vote_tallies"), store)


def city_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the census job on the archive into a fresh warehouse."""
    store = new_store(spark, "city")
    return run_city(spark, read_raw(spark, root, "city_census"), store)


def election_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Check the election tables built from the archive; raise after reporting a failure."""
    tables = {
        "date": election.dim_date(spark, root),
        "candidate": election.dim_candidate(spark, root),
        "election": election.dim_election(spark, root),
        "location": election.dim_location(spark, root),
        "party": election.dim_party(spark, root),
        "votes": election.fact_votes(spark, root),
    }
    return enforce(quality_gate(spark, election_checks(tables)), "election quality gate")


def city_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Check the city dimension built from the archive; raise after reporting a failure."""
    return enforce(quality_gate(spark, city_checks(city.dim_city(spark, root))), "city quality gate")


def load_append_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Append the set-based songplays twice to an empty table and read it back."""
    store = new_store(spark, "append")
    rows = music_bulk.bulk_songplays(spark, root)
    loads.full_refresh(store, "songplays", rows.limit(0))
    loads.append(store, "songplays", rows)
    loads.append(store, "songplays", rows)
    return store.read("songplays").drop("songplay_id")
