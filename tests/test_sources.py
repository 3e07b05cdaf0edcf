"""Readers and staging: file trees, JSON records, census key case, delimited extracts."""

from __future__ import annotations

import os

import pytest

from stellate.sources.election import stage_city_census
from stellate.sources.music import stage_listen_events


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


SONG = '{"num_songs": 1, "artist_id": "AR1", "artist_latitude": null, "artist_longitude": null, ' \
       '"artist_location": "", "artist_name": "A", "song_id": "%s", "title": "T", "duration": 1.5, "year": 0}'


def test_non_integer_user_id_fails(spark):
    # made-up malformed event for the test
    lines = spark.createDataFrame([("p", 1, '{"userId":"abc","ts":1}')], "path string, line_no int, line string")
    with pytest.raises(Exception, match="cannot convert"):
        stage_listen_events(lines).collect()


def test_census_rejects_bad_flag(spark):
    lines = spark.createDataFrame([("p", '{"city": "X", "state": "SP", "capital": "maybe"}')], "path string, line string")
    with pytest.raises(Exception, match="capital"):
        stage_city_census(lines).collect()
