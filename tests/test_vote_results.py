"""Hand-worked results of contests, turnout, party shares and listening reports.

All names, numbers and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime
import re

import pytest
from pyspark.sql import functions as F
from test_election_cases import candidacies, votes

from stellate.plans import city, election, music_reports, vote_results
from stellate.sources.election import CANDIDACY_COLUMNS, VOTE_COLUMNS, stage_candidacies, stage_vote_tallies

ELECTORATE = "dt_geracao string, hh_geracao string, cd_eleicao string, cd_municipio string, nr_zona string, nr_secao string, qt_eleitor string"


def test_a_later_delivery_replaces_a_tally_and_copies_only_add_deliveries(spark):
    first, recount = {"qt_votos": "5"}, {"qt_votos": "3", "hh_geracao": "07:00:00"}
    rows = vote_results.build_current_tallies(votes(spark, first, first, recount)).collect()
    assert [(r.votes, r.deliveries, r.extracted_at.hour) for r in rows] == [(3, 3, 7)]


def test_a_missing_extract_time_counts_as_latest_and_ties_take_the_largest_amount(spark):
    undated = {"hh_geracao": None}
    found = votes(spark, {"qt_votos": "9"}, {"qt_votos": "2", **undated}, {"qt_votos": "4", **undated}, {"qt_votos": None, **undated})
    row = vote_results.build_current_tallies(found).first()
    assert (row.votes, row.extracted_at, row.deliveries) == (4, None, 4)


def test_contest_positions_shares_and_ties(spark):
    found = votes(
        spark,
        {"nr_votavel": "13123", "nm_votavel": "ANA", "qt_votos": "4"},
        {"nr_votavel": "13123", "nm_votavel": "ANA", "qt_votos": "2", "nr_secao": "48"},
        {"nr_votavel": "15", "qt_votos": "6"}, {"nr_votavel": None, "qt_votos": "4"},
        {"nr_votavel": "95", "qt_votos": "100"}, {"nr_votavel": "96", "qt_votos": "100"},
        {"nr_votavel": "15", "qt_votos": "0", "sg_ue": None},
    )
    rows = vote_results.election_results_report(vote_results.build_current_tallies(found)).collect()
    assert {(r.sg_ue, r.nr_votavel): (r.ballot_name, r.votes, r.vote_share, r.position) for r in rows} == {
        ("24181", "13123"): ("ANA", 6, 0.375, 1), ("24181", "15"): (None, 6, 0.375, 1),
        ("24181", None): (None, 4, 0.25, 3), (None, "15"): (None, 0, None, 1),
    }


def test_turnout_takes_the_corrected_roll_and_keeps_sections_without_one(spark):
    found = votes(spark, {"qt_votos": "30"}, {"nr_votavel": "13", "qt_votos": "20"}, {"nr_secao": "48"}, {"nr_zona": None})
    place = ("619", "24181", "1")
    roll = spark.createDataFrame(
        [("01/09/2024", "10:00:00", *place, "47", "80"), ("02/09/2024", "9:00:00", *place, "47", "100"),
         ("02/09/2024", "9:00:00", *place, "48", "0"), ("02/09/2024", "9:00:00", *place, "99", "7")], ELECTORATE,
    )
    rows = vote_results.section_turnout_report(vote_results.build_current_tallies(found), roll).collect()
    assert {(r.nr_zona, r.nr_secao): (r.votes, r.registered_voters, r.turnout) for r in rows} == {
        ("1", "47"): (50, 100, 0.5), ("1", "48"): (5, 0, None), (None, "47"): (5, None, None),
    }


def test_one_party_for_a_number_written_in_two_ways(spark):
    both = candidacies(spark, {}, {"nr_partido": "013", "nm_partido": "Partido B", "dt_eleicao": "27/10/2024"})
    assert [(r.id, r.party_name) for r in election.build_dim_party(both).collect()] == [(13, "Partido B")]
    for missing in ("nr_partido", "nm_partido", "sg_partido"):
        with pytest.raises(Exception, match=missing):
            election.build_dim_party(candidacies(spark, {missing: None})).collect()


def test_party_correlation_counts_cities_without_votes_as_zero(spark):
    cities = spark.createDataFrame(
        [("a", 0, 10), ("b", 5, 10), ("c", 10, 10), ("d", 1, 0)], "id string, urban_household_amount int, household_amount int"
    )
    shares = spark.createDataFrame(
        [("a", 13, 1.0), ("b", 13, 0.5), ("b", 15, 0.5), ("c", 15, 1.0), ("d", 13, 1.0)],
        "city_id string, party_number int, vote_share double",
    ).selectExpr("*", "'1' AS cd_eleicao", "CAST(NULL AS STRING) AS cd_cargo")
    rows = vote_results.party_urban_correlation_report(shares, cities).collect()
    assert {r.party_number: (r.cities, round(r.correlation, 9)) for r in rows} == {13: (3, -1.0), 15: (3, 1.0)}
    alone = vote_results.party_urban_correlation_report(shares.where("city_id = 'a'"), cities).first()
    assert (alone.cities, alone.correlation) == (1, None)


def test_songs_of_one_session_pair_once(spark):
    plays = spark.createDataFrame(
        [(1, "7", "x"), (1, "7", "y"), (1, "7", "y"), (1, "8", "x"), (2, "7", "y"), (2, "7", None), (3, None, "x"), (3, None, "z")],
        "user_id int, session_id string, song_id string",
    )
    rows = music_reports.songs_played_together_report(plays).collect()
    assert {(r.song_a, r.song_b): (r.sessions, r.sessions_a, r.sessions_b, r.similarity) for r in rows} == {
        ("x", "y"): (1, 3, 2, 0.25), ("x", "z"): (1, 3, 1, 1 / 3),
    }


def test_retention_by_monday_weeks(spark):
    days = [(1, "2019-03-03"), (1, "2019-03-04"), (2, "2019-02-25"), (2, "2019-02-26"), (3, "2019-03-04")]
    plays = spark.createDataFrame(days, "user_id int, day string").selectExpr("user_id", "CAST(day AS TIMESTAMP_NTZ) AS start_time")
    rows = music_reports.listener_retention_report(plays).collect()
    february, march = datetime.date(2019, 2, 25), datetime.date(2019, 3, 4)
    assert {(r.cohort_week, r.weeks_after): (r.active_users, r.cohort_users, r.retention) for r in rows} == {
        (february, 0): (2, 2, 1.0), (february, 1): (1, 2, 0.5), (march, 0): (1, 1, 1.0),
    }


def _text_rows(spark, columns):
    """Text columns that Spark cannot work out before it runs."""
    return spark.range(1).select(*(F.col("id").cast("string").alias(c) for c in columns))


def test_code_for_staged_tallies_is_small_enough_to_be_compiled(spark, capsys):
    votes = stage_vote_tallies(_text_rows(spark, VOTE_COLUMNS))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        vote_results.build_current_tallies(votes).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM only interprets larger methods


def test_votes_are_not_hashed_to_look_for_missing_locations(spark, capsys):
    votes = stage_vote_tallies(_text_rows(spark, VOTE_COLUMNS))
    fact = election.build_fact_votes(votes, stage_candidacies(_text_rows(spark, CANDIDACY_COLUMNS)))
    link = _text_rows(spark, ["location_id", "city_id", "census_city", "state"]).withColumn("residential_population", F.lit(1))
    city.votes_per_resident_report(fact, link).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "md5(" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "md5(" in line]
