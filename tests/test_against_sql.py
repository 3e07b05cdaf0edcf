"""Each query with a DuckDB statement of its result returns exactly those rows."""

from __future__ import annotations

import pytest

from stellate.plans import audits, city, election, election_sql, music, music_bulk, music_reports, music_sql
from tests.duck import canonical, duck_rows

QUERIES = {
    "dim_date": election.dim_date,
    "dim_location": election.dim_location,
    "dim_election": election.dim_election,
    "dim_candidate": election.dim_candidate,
    "dim_party": election.dim_party,
    "dim_party_chronological": election.dim_party_chronological,
    "fact_votes": election.fact_votes,
    "distinct_candidacies": election.distinct_candidacies_table,
    "votes_by_gender": election.votes_by_gender,
    "votes_by_party": election.votes_by_party,
    "vote_type_totals": election.vote_type_totals,
    "orphan_fact_candidates": election.orphan_fact_candidates,
    "orphan_fact_elections": election.orphan_fact_elections,
    "section_winners": election.section_winners,
    "candidate_history": election.candidate_history,
    "municipality_vote_totals": election.municipality_vote_totals,
    "blank_to_null_candidacies": election.blank_to_null_candidacies,
    "votes_by_candidate_attribute": election.votes_by_candidate_attribute,
    "first_record_per_song_file": music.first_record_per_song_file,
    "incremental_songs": music.incremental_songs,
    "incremental_artists": music.incremental_artists,
    "incremental_time": music.incremental_time,
    "incremental_users": music.incremental_users,
    "incremental_users_all_pages": music.incremental_users_all_pages,
    "incremental_users_latest_level": music.incremental_users_latest_level,
    "incremental_songplays": music.incremental_songplays,
    "song_plays": music_reports.song_plays,
    "anonymous_plays": music_reports.anonymous_plays,
    "dense_songplay_ids": music_reports.dense_songplay_ids,
    "level_changes": music_reports.level_changes,
    "daily_active_users": music_reports.daily_active_users,
    "top_songs": music_reports.top_songs,
    "session_summary": music_reports.session_summary,
    "plays_by_level": music_reports.plays_by_level,
    "songs_with_artists": music_reports.songs_with_artists,
    "limit_preview": music_reports.limit_preview,
    "lookup_song": music_reports.lookup_song,
    "known_user_events": music_reports.known_user_events,
    "plays_by_hour": music_reports.plays_by_hour,
    "plays_by_weekday": music_reports.plays_by_weekday,
    "most_active_users": music_reports.most_active_users,
    "top_artists": music_reports.top_artists,
    "late_log_lines": music_reports.late_log_lines,
    "ambiguous_song_matches": music_reports.ambiguous_song_matches,
    "stage_songs": music_bulk.stage_songs_table,
    "stage_listen_events": music_bulk.stage_listen_events_table,
    "bulk_songs": music_bulk.bulk_songs,
    "bulk_artists": music_bulk.bulk_artists,
    "bulk_time": music_bulk.bulk_time,
    "bulk_users": music_bulk.bulk_users,
    "bulk_songplays": music_bulk.bulk_songplays,
    "bulk_songplays_float32": music_bulk.bulk_songplays_float32,
    "truncate_artist_names": music_reports.truncate_artist_names,
    "surplus_duplicates": music_reports.surplus_artist_duplicates,
    "lookup_match_rate": music_reports.lookup_match_rate,
    "stage_city_census": city.stage_city_census_table,
    "dim_city": city.dim_city,
    "location_city_link": city.location_city_link,
    "votes_per_resident": city.votes_per_resident,
}
SQL = {**election_sql.ORACLE_SQL, **music_sql.ORACLE_SQL}


# The odd tables hold votes with a NULL election day, coverage or zone, and candidacies
# without a party number or any name; tables with those required columns must fail
# instead of storing NULLs.
FAILS_ON_ODD = {"dim_date", "dim_election", "dim_location", "fact_votes", "orphan_fact_elections",
                "section_winners", "vote_type_totals", "location_city_link", "votes_per_resident",
                "dim_candidate", "dim_party", "dim_party_chronological", "votes_by_party"}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    df = QUERIES[name](spark, root)
    if folder == "odd" and name in FAILS_ON_ODD:
        with pytest.raises(Exception, match="required value is NULL"):
            df.collect()
        return
    columns, expected = duck_rows(root, SQL[name])
    assert df.columns == columns
    assert canonical(df.collect()) == canonical(expected)


def test_every_statement_has_a_query():
    assert set(SQL) == set(QUERIES)


def test_city_link_covers_every_location(spark, sf001):
    link = city.location_city_link(spark, sf001)
    assert link.count() == election.dim_location(spark, sf001).count()
    assert link.where("city_id IS NULL").count() == 0


def test_bulk_artists_repeat_keys_are_reported(spark, sf001):
    checks = {r.table_name: r for r in audits.check_unique_key(spark, sf001).collect()}
    surplus = music_reports.surplus_artist_duplicates(spark, sf001).agg({"surplus": "sum"}).first()[0]
    assert checks["bulk_artists"].surplus == surplus
