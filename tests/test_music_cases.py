"""Hand-built songs and plays covering lookups, arrival order and the 4-byte float compare.

Songs, artists and users below are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from stellate.plans import music, music_bulk
from stellate.sources.music import first_song_records, parse_events, stage_listen_events, stage_songs


def song_file(path, song_id, title="T", artist="A", duration=200.5, artist_id="AR1"):
    body = json.dumps({"num_songs": 1, "artist_id": artist_id, "artist_latitude": None, "artist_longitude": None,
                       "artist_location": "", "artist_name": artist, "song_id": song_id, "title": title,
                       "duration": duration, "year": 0})
    return (path, body)


def play(path, line_no, user="7", level="free", song="T", artist="A", length=200.5, ts=1541106106796):
    return (path, line_no, json.dumps({"artist": artist, "auth": "Logged In", "firstName": "Ana", "gender": "F",
                                       "itemInSession": line_no, "lastName": "B", "length": length,
                                       "level": level, "location": "X", "method": "PUT", "page": "NextSong",
                                       "registration": 1.5e12, "sessionId": 3, "song": song, "status": 200,
                                       "ts": ts, "userAgent": "UA", "userId": user}))


def frames(spark, songs, lines):
    return (spark.createDataFrame(songs, "path string, body string"),
            spark.createDataFrame(lines, "path string, line_no int, line string"))


def test_first_match_keeps_one_row_per_play_and_bulk_multiplies(spark):
    songs, logs = frames(spark, [song_file("a.json", "S2"), song_file("b.json", "S1")], [play("d1", 1)])
    recs = first_song_records(songs)
    plays = music.play_rows(parse_events(logs))
    inc = music.build_songplays(plays, music.build_songs(recs), music.build_artists(recs)).collect()
    assert [(r.songplay_id, r.song_id, r.user_id) for r in inc] == [(1, "S1", 7)]
    bulk = music_bulk.build_bulk_songplays(stage_listen_events(logs), stage_songs(songs)).collect()
    assert sorted((r.songplay_id, r.song_id) for r in bulk) in ([(0, "S1"), (1, "S2")], [(0, "S2"), (1, "S1")])


def test_float32_compare_loses_some_matches(spark):
    songs, logs = frames(spark, [song_file("a.json", "S1", duration=246.30812), song_file("b.json", "S2", title="U")],
                         [play("d1", 1, length=246.30812), play("d1", 2, song="U", length=200.5)])
    exact = music_bulk.play_match_counts(stage_listen_events(logs), stage_songs(songs)).orderBy("line_no")
    rounded = music_bulk.play_match_counts(stage_listen_events(logs), stage_songs(songs), float32_length=True)
    assert [r.matches for r in exact.collect()] == [1, 1]
    assert [r.matches for r in rounded.orderBy("line_no").collect()] == [0, 1]


def test_users_follow_arrival_order_not_time(spark):
    _, logs = frames(spark, [], [play("day2.json", 1, level="paid", ts=1), play("day1.json", 5, level="free", ts=9)])
    plays = music.play_rows(parse_events(logs))
    assert music.build_users(plays).first().level == "free"
    assert music.build_users_latest_level(plays).first().level == "paid"


def test_time_keeps_milliseconds_and_monday_zero(spark):
    _, logs = frames(spark, [], [play("d", 1, ts=1543104000123), play("d", 2, ts=1543104000123)])
    rows = music.build_time(music.play_rows(parse_events(logs))).collect()
    assert len(rows) == 1 and rows[0].start_time.microsecond == 123000 and rows[0].weekday == 6


def test_songplay_ids_continue_from_a_start(spark):
    _, logs = frames(spark, [song_file("a.json", "S1")], [play("d", i) for i in range(1, 4)])
    songs, _ = frames(spark, [song_file("a.json", "S1")], [])
    recs = first_song_records(songs)
    plays = music.play_rows(parse_events(logs))
    ids = music.build_songplays(plays, music.build_songs(recs), music.build_artists(recs), 11).select("songplay_id")
    assert sorted(r[0] for r in ids.collect()) == [11, 12, 13]
    assert plays.where(F.col("user_id_text") == "7").count() == 3
