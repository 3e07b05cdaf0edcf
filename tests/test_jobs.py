"""Whole jobs from landing files: tables written, reruns safe, bad input fails before any write.

Songs, events, candidacies and votes below are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest

from stellate.__main__ import parser, run
from stellate.plans import jobs
from stellate.sources.tables import TableStore


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def song(song_id, artist_id="AR1", title="T", duration=200.5):
    return json.dumps({"num_songs": 1, "artist_id": artist_id, "artist_latitude": None, "artist_longitude": None,
                       "artist_location": "", "artist_name": "A", "song_id": song_id, "title": title,
                       "duration": duration, "year": 0})


def event(user, level, ts, page="NextSong"):
    return json.dumps({"artist": "A", "auth": "Logged In", "firstName": "F", "gender": "M", "itemInSession": 0,
                       "lastName": "L", "length": 200.5, "level": level, "location": "X", "method": "PUT",
                       "page": page, "registration": 1.5e12, "sessionId": 4, "song": "T", "status": 200, "ts": ts,
                       "userAgent": "UA", "userId": user})


@pytest.fixture()
def landing(workdir):
    write(f"{workdir}/songs/A/B/one.json", song("S1"))
    write(f"{workdir}/songs/A/two.json", song("S2", title="U") + "\n" + song("S3") + "\n")
    write(f"{workdir}/logs/2019/03/2019-03-01-events.json",
          "\n".join([event("1", "free", 1551398400000), event("1", "paid", 1551398460000),
                     event("", "free", 1551398470000, page="Home")]) + "\n")
    return workdir


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def stored(store, names):
    return {n: sorted(map(repr, store.read(n).collect())) for n in names}


def test_log_month_runs_replace_their_month_only(spark, workdir):
    store = TableStore(spark, workdir)

    def lines(path, *events):
        return [(path, n, e) for n, e in enumerate(events, 1)]

    march = lines("log_data/2019/03/a.json", event("1", "free", 1551398400000), event("", "free", 1551398400001, page="Home"))
    april = lines("log_data/2019/04/b.json", event("2", "free", 1551398400000))  # a late line stays with its file
    logs = spark.createDataFrame(march + april + lines("elsewhere/2019/03/c.json", "not staged"), "path string, line_no int, line string")
    for month in ("03", "04", "03"):
        jobs.stage_log_month(spark, logs, store, "2019", month)
    expected = [("2019-03", 1, 2, 1, 1), ("2019-04", 1, 1, 1, 1)]
    assert sorted(map(tuple, jobs.log_month_report(store).collect())) == expected
    broken = spark.createDataFrame(lines("log_data/2019/03/a.json", event("1", None, 1)), logs.schema)  # made-up missing level
    with pytest.raises(Exception, match="required value is NULL: level"):
        jobs.stage_log_month(spark, broken, store, "2019", "03")
    assert sorted(map(tuple, jobs.log_month_report(store).collect())) == expected


def test_command_line_runs_the_bulk_job(spark, landing):
    args = parser().parse_args(["music-bulk", "--songs", f"{landing}/songs", "--logs", f"{landing}/logs",
                                "--warehouse", f"{landing}/bulk"])
    got = counts(run(spark, args))
    assert got == {"staging_songs": 3, "staging_events": 3, "songplays": 4, "users": 1, "songs": 3,
                   "artists": 1, "time": 3}
