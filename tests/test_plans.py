"""Physical plans stay on the JVM and scale: no Python UDFs, no pair-producing joins,
pruned scans, and partial top-1 before the shuffle."""

from __future__ import annotations

import pytest

from stellate.plans import city, election, jobs, music, music_bulk, music_reports, vote_results

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

QUERIES = [
    election.fact_votes, election.votes_by_gender, election.dim_candidate, election.section_winners,
    city.location_city_link, music.incremental_songplays, music_bulk.bulk_songplays, music_bulk.bulk_users,
    music_reports.top_artists, music_reports.level_changes,
    music_reports.songs_played_together, vote_results.election_results, vote_results.section_turnout,
    vote_results.party_urban_correlation,
]


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_udf_or_pair_join(spark, sf001, capsys, query):
    text = plan_text(query(spark, sf001), capsys)
    for op in FORBIDDEN:
        assert op not in text


def test_first_per_key_limits_before_the_shuffle(spark, sf001, capsys):
    text = plan_text(election.dim_candidate(spark, sf001), capsys)
    assert text.count("WindowGroupLimit") >= 2


def test_report_scans_only_the_columns_it_needs(spark, sf001, capsys):
    text = plan_text(election.votes_by_gender(spark, sf001), capsys)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "qt_votos" in line]
    assert schemas and all("nm_votavel" not in s and "ds_eleicao" not in s for s in schemas)


def test_reports_on_plays_scan_the_log_once(spark, sf001, capsys):
    text = plan_text(music_reports.plays_by_level(spark, sf001), capsys)
    assert text.count("listen_logs.parquet") == 1


def test_city_reports_compute_party_shares_once(spark, sf001, capsys):
    text = plan_text(vote_results.party_urban_correlation(spark, sf001), capsys)
    shares = plan_text(vote_results.city_party_shares(spark, sf001), capsys)
    assert text.count("vote_tallies.parquet") == shares.count("vote_tallies.parquet")


def before_last_exchange(df, capsys) -> str:
    """What runs in the tasks that read the input: the plan below its lowest exchange."""
    df.explain()
    return capsys.readouterr().out.rsplit("Exchange ", 1)[1]


def test_tallies_are_dealt_out_before_they_are_sorted(spark, sf001, capsys):
    reading = before_last_exchange(vote_results.current_vote_tallies(spark, sf001), capsys)
    assert "Sort" not in reading and "Aggregate" not in reading


def test_unusual_sections_scan_the_votes_once(spark, sf001, capsys):
    text = plan_text(vote_results.unusual_sections(spark, sf001), capsys)
    assert text.count("vote_tallies.parquet") == 1


def test_municipality_totals_are_dealt_out_before_they_are_sorted(spark, sf001, capsys):
    reading = before_last_exchange(election.municipality_vote_totals(spark, sf001), capsys)
    assert "Sort" not in reading and "Aggregate" not in reading
