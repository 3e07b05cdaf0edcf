"""Malformed input fails; only what a rule names is normalised.  All values are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stellate.functions.checks import number_or_null
from stellate.functions.text import fold_case_and_accents
from stellate.functions.time import parse_day_first_date
from stellate.plans.music import play_rows
from stellate.plans.election import votes_by_party_report
from stellate.plans.music_reports import approx_daily_listeners_report
from stellate.sources.election import stage_city_census
from stellate.sources.music import first_song_records, parse_events, stage_songs

BAD_OBJECTS = ["{} trailing", "{}}", "{}{}", "{}, {}", "{'a': 1}", "[{}]", "1", "null",
               '{"page":"A"}],[{"page":"B"}']


@pytest.mark.parametrize("line", [*BAD_OBJECTS, "", "  "])
def test_bad_log_and_census_lines_fail(spark, line):
    logs = spark.createDataFrame([("p", 1, line)], "path string, line_no int, line string")
    with pytest.raises(Exception, match="not a JSON object|MALFORMED"):
        parse_events(logs).collect()
    with pytest.raises(Exception, match="not a JSON object|MALFORMED"):
        stage_city_census(spark.createDataFrame([("p", line)], "path string, line string")).collect()


@pytest.mark.parametrize("body", BAD_OBJECTS)
def test_bad_song_files_fail(spark, body):
    files = spark.createDataFrame([("p", body)], "path string, body string")
    for build in (first_song_records, stage_songs):
        with pytest.raises(Exception, match="not a JSON object|MALFORMED"):
            build(files).collect()


def test_json_white_space_around_an_object_is_no_fault(spark):
    logs = spark.createDataFrame([("p", 1, '\r\n {"page": "a],[b", "ts": 5}\t\r')], "path string, line_no int, line string")
    assert [(r.e.page, r.e.ts) for r in parse_events(logs).collect()] == [("a],[b", "5")]


def test_plays_parse_each_line_once(spark):
    logs = spark.createDataFrame([("p", 1, "{}")], "path string, line_no int, line string")
    plan = play_rows(parse_events(logs))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_keys_inside_other_census_values_do_not_count(spark):
    line = '{"city": "Vila", "state": "SP", "CAPITAL": true, "old": {"capital": "true"}}'
    assert stage_city_census(spark.createDataFrame([("p", line)], "path string, line string")).first().capital is True


def test_census_flag_must_not_be_text(spark):
    def capital(value):
        line = '{"city": "Vila", "state": "SP", "capital": ' + value + "}"
        return stage_city_census(spark.createDataFrame([("p", line)], "path string, line string")).first().capital

    assert [capital(v) for v in ("true", "false", "1", '"0"', "null")] == [True, False, True, False, None]
    for value in ('"true"', '"TRUE"', '"false"'):
        with pytest.raises(Exception, match="capital flag"):
            capital(value)


def test_numbers_dates_and_names(spark):
    one = spark.range(1)

    def value(column):
        return one.select(column.alias("v")).first().v

    assert [value(number_or_null(F.lit(t), "double")) for t in ("1d", "NaN", "Infinity", "2.5", "-1e3")] == [None, None, None, 2.5, -1000]
    assert str(value(parse_day_first_date(F.lit("1/9/2022")))) == "2022-09-01"
    with pytest.raises(Exception, match="day-first"):
        value(parse_day_first_date(F.lit("001/10/2022")))
    folded = [value(fold_case_and_accents(F.lit(t))) for t in ("São João", "SAO JOAO", "São João", "Æ", "ae", "nº", "no", "Ẽ", "e")]
    assert folded[0] == folded[1] == folded[2]
    assert len(set(folded[3:7])) == 4 and folded[7] == folded[8]


def test_one_row_for_each_party(spark):
    fact = spark.createDataFrame([("party", 13, 5), ("party", 13, 7), ("null", None, 1)], "vote_type string, party_id int, vote_amount int")
    parties = spark.createDataFrame([(13, "A", "a"), (13, "B", "b")], "id int, party_name string, abbreviation string")
    assert [tuple(r) for r in votes_by_party_report(fact, parties).collect()] == [(13, "A", "a", 2, 12)]


def test_listener_estimates_of_many_small_days(spark):
    day = 86_400_000
    rows = spark.range(3000 * 12).select(
        (F.floor(F.col("id") / 12) * day).alias("ts"), F.col("id").cast("string").alias("user_id_text")
    )
    assert approx_daily_listeners_report(rows).where("abs(approx_users - 12) > 0.6").count() == 0
