"""Streams: restarts and replays add nothing twice; streamed results equal batch results.

Log lines and songs below are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from stellate.plans import election, jobs, music
from stellate.sources.archive import read_raw
from stellate.streaming import daily_plays

SONG = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
        "artist_location": "", "artist_name": "A", "song_id": "S1", "title": "T", "duration": 200.5, "year": 0}


def line(user, level, ts, song="T"):
    return json.dumps({"artist": "A", "auth": "Logged In", "firstName": "N" + user, "gender": "F",
                       "itemInSession": 0, "lastName": "L", "length": 200.5, "level": level, "location": "X",
                       "method": "PUT", "page": "NextSong", "registration": 1.5e12, "sessionId": 1, "song": song,
                       "status": 200, "ts": ts, "userAgent": "UA", "userId": user})


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def contents(store):
    """All rows of the five tables; songplay ids only need to be distinct, so they are left out."""
    plays = store.read("songplays")
    assert plays.count() == plays.select("songplay_id").distinct().count()
    tables = {name: store.read(name) for name in jobs.INCREMENTAL_TABLES} | {"songplays": plays.drop("songplay_id")}
    return {name: sorted(map(repr, df.collect())) for name, df in tables.items()}


def songs(spark):
    return spark.createDataFrame([("a.json", json.dumps(SONG))], "path string, body string")


def test_daily_plays_stream_equals_batch(spark, sf001):
    streamed = sorted(tuple(r) for r in daily_plays.plays_per_day_stream(spark, sf001).collect())
    lines = read_raw(spark, sf001, "listen_logs")
    batch = sorted(tuple(r) for r in daily_plays.daily_report(daily_plays.daily_partials(lines)).collect())
    assert streamed == batch
    plays = music.play_rows(music.events(spark, sf001))
    assert sum(r[1] for r in streamed) == plays.count()
