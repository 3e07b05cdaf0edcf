"""Reports without a SQL statement: held-out accuracy, brute-force checks and job invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from stellate.functions.time import epoch_millis_to_timestamp
from stellate.plans import audits, election, jobs, music, music_bulk, music_reports


def test_approximate_listeners_within_five_percent(spark, sf001):
    approx = {r.day: (r.plays, r.approx_users) for r in music_reports.approx_daily_listeners(spark, sf001).collect()}
    plays = music.user_rows(music.play_events(spark, sf001)).select(
        epoch_millis_to_timestamp(F.col("ts")).cast("date").alias("day"), "user_id")
    exact = {r.day: (r.plays, r.users) for r in plays.groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users")).collect()}
    assert approx.keys() == exact.keys()
    for day, (n, users) in exact.items():
        assert approx[day][0] == n
        assert abs(approx[day][1] - users) <= 0.05 * users


def test_unique_key_check_matches_each_table(spark, sf001):
    checks = {r.table_name: r for r in audits.check_unique_key(spark, sf001).collect()}
    for name, build, key in [("bulk_users", music_bulk.bulk_users, "user_id"),
                             ("dim_location", election.dim_location, "id")]:
        df = build(spark, sf001)
        surplus = df.count() - df.select(key).distinct().count()
        assert checks[name].surplus == surplus and checks[name].passed == (surplus == 0)


def test_rerun_doubles_facts_only(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    once = {r.table_name: r.row_count for r in jobs.music_incremental_load(spark, root).collect()}
    twice = {r.table_name: (r.row_count, r.distinct_keys) for r in jobs.music_incremental_rerun(spark, root).collect()}
    for name, count in once.items():
        expected = 2 * count if name == "songplays" else count
        assert twice[name] == (expected, expected)
