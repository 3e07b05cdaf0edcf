"""Column functions: blanks, UTF-8 cuts, keys, epoch conversions, calendar parts, recodes."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stellate.functions import (
    blank_to_null,
    calendar_parts,
    concat_strict,
    epoch_millis_to_second,
    epoch_millis_to_timestamp,
    hash_key,
    parse_day_first_date,
    parse_day_first_datetime,
    recode,
    strict_cast,
    truncate_utf8,
    weekday_monday_zero,
    weekday_sunday_zero,
)
from stellate.functions.recode import GENDER


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def utf8_prefix(text: str, width: int) -> str:
    data = text.encode("utf-8")
    if len(data) <= width:
        return text
    return data[:width].decode("utf-8", errors="ignore")


def test_blank_to_null(spark):
    got = _one(spark, [("",), ("  ",), (" a ",), ("\t\r\n",), (None,), ("x",)], "s string", blank_to_null(F.col("s")))
    assert got == [None, None, " a ", None, None, "x"]


def test_truncate_keeps_whole_characters(spark):
    text = "a" + "é" * 200
    got = _one(spark, [(text,)], "s string", truncate_utf8(F.col("s")))[0]
    assert got == utf8_prefix(text, 256)
    assert len(got.encode()) == 255


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(["a", "é", "€", "😀", " ", "ß"]), min_size=0, max_size=200))
def test_truncate_matches_byte_prefix(spark, text):
    got = _one(spark, [(text,)], "s string", truncate_utf8(F.col("s"), 64))[0]
    assert got == utf8_prefix(text, 64)


def test_hash_key_and_strict_concat(spark):
    rows = [("1", "10", "71072"), ("1", None, "71072")]
    got = _one(spark, rows, "a string, b string, c string", hash_key(F.col("a"), F.col("b"), F.col("c")))
    assert got == ["7fe11766aa8ae8f280226e99465d7fc7", None]
    assert _one(spark, rows, "a string, b string, c string", concat_strict("-", F.col("a"), F.col("b"))) == ["1-10", None]


def test_epoch_conversions_ignore_session_zone(spark):
    got = spark.createDataFrame([(1541106106796,)], "ts long").select(
        epoch_millis_to_timestamp(F.col("ts")).alias("ms"), epoch_millis_to_second(F.col("ts")).alias("s")
    ).first()
    assert got.ms == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert got.s == dt.datetime(2018, 11, 1, 21, 1, 46)


def test_calendar_parts_and_weekdays(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 5), dt.datetime(2018, 11, 25))], "a timestamp_ntz, b timestamp_ntz")
    parts = calendar_parts(F.col("a"))
    row = df.select(parts["week"].alias("w"), parts["year"].alias("y"),
                    weekday_monday_zero(F.col("b")).alias("m0"), weekday_sunday_zero(F.col("b")).alias("s0")).first()
    assert (row.w, row.y, row.m0, row.s0) == (1, 2018, 6, 0)


def test_day_first_parsing(spark):
    got = _one(spark, [("7/10/2018",), (None,)], "s string", parse_day_first_date(F.col("s")))
    assert got == [dt.date(2018, 10, 7), None]
    stamp = spark.createDataFrame([("7/10/2018", "18:01:02")], "d string, t string").select(
        parse_day_first_datetime(F.col("d"), F.col("t"))).first()[0]
    assert stamp.hour == 18
    with pytest.raises(Exception, match="invalid day-first"):
        _one(spark, [("31/02/2018",)], "s string", parse_day_first_date(F.col("s")))


def test_strict_cast_fails_on_junk(spark):
    assert _one(spark, [("8",), (None,)], "s string", strict_cast(F.col("s"), "int", "n")) == [8, None]
    with pytest.raises(Exception, match="cannot convert"):
        _one(spark, [("x",)], "s string", strict_cast(F.col("s"), "int", "n"))


def test_recode_unlisted_is_null(spark):
    got = _one(spark, [("FEMININO",), ("NÃO DIVULGÁVEL",), (None,)], "s string", recode(F.col("s"), GENDER))
    assert got == ["female", None, None]
