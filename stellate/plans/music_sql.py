"""DuckDB SQL stating what the music queries return, used to test them.

The SQL runs over the raw tables registered as views (``song_files``,
``listen_logs``).  JSON values are read with DuckDB's JSON functions; epoch
milliseconds become naive timestamps with ``make_timestamp`` (microseconds).
"""

from __future__ import annotations

_FIRST_RECORDS = """
recs AS (SELECT path, list_filter(string_split(body, chr(10)), lambda x: trim(x, chr(32) || chr(9) || chr(13)) <> '')[1] AS j
         FROM song_files),
fr AS (SELECT path,
              CAST(json_extract_string(j, '$.num_songs') AS INTEGER) AS num_songs,
              json_extract_string(j, '$.artist_id') AS artist_id,
              CAST(json_extract_string(j, '$.artist_latitude') AS DOUBLE) AS artist_latitude,
              CAST(json_extract_string(j, '$.artist_longitude') AS DOUBLE) AS artist_longitude,
              json_extract_string(j, '$.artist_location') AS artist_location,
              json_extract_string(j, '$.artist_name') AS artist_name,
              json_extract_string(j, '$.song_id') AS song_id,
              json_extract_string(j, '$.title') AS title,
              CAST(json_extract_string(j, '$.duration') AS DOUBLE) AS duration,
              CAST(json_extract_string(j, '$.year') AS INTEGER) AS year
       FROM recs),
songs AS (SELECT song_id, title, artist_id, year, duration FROM (
            SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY path) AS rn FROM fr) WHERE rn = 1),
artists AS (SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
                   artist_longitude AS longitude FROM (
              SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY path) AS rn FROM fr) WHERE rn = 1)
"""

_EVENTS = """
ev AS (SELECT path, line_no,
              json_extract_string(line, '$.page') AS page,
              CAST(json_extract_string(line, '$.ts') AS BIGINT) AS ts,
              json_extract_string(line, '$.userId') AS uid,
              json_extract_string(line, '$.firstName') AS first_name,
              json_extract_string(line, '$.lastName') AS last_name,
              json_extract_string(line, '$.gender') AS gender,
              json_extract_string(line, '$.level') AS level,
              json_extract_string(line, '$.song') AS song,
              json_extract_string(line, '$.artist') AS artist,
              CAST(json_extract_string(line, '$.length') AS DOUBLE) AS length,
              CAST(json_extract_string(line, '$.sessionId') AS INTEGER) AS session_id,
              json_extract_string(line, '$.location') AS location,
              json_extract_string(line, '$.userAgent') AS user_agent,
              json_extract_string(line, '$.auth') AS auth
       FROM listen_logs),
pl AS (SELECT * FROM ev WHERE page = 'NextSong')
"""

_SONGPLAYS = """
m AS (SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id
      FROM songs s JOIN artists a ON s.artist_id = a.artist_id GROUP BY s.title, a.name, s.duration),
sp AS (SELECT row_number() OVER (ORDER BY p.path, p.line_no) AS songplay_id,
              make_timestamp(p.ts * 1000) AS start_time, CAST(p.uid AS INTEGER) AS user_id, p.level,
              m.song_id, s.artist_id, CAST(p.session_id AS VARCHAR) AS session_id, p.location, p.user_agent
       FROM pl p
       LEFT JOIN m ON p.song = m.title AND p.artist = m.name AND p.length = m.duration
       LEFT JOIN songs s ON m.song_id = s.song_id)
"""


def _users(source: str, latest_level: bool = False) -> str:
    level = "l.level" if latest_level else "f.level"
    return f"""
WITH {_EVENTS},
u AS (SELECT *, CAST(uid AS INTEGER) AS user_id FROM {source} WHERE uid <> ''),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY path, line_no) AS rn FROM u) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY path DESC, line_no DESC) AS rn FROM u)
      WHERE rn = 1)
SELECT f.user_id, f.first_name, f.last_name, f.gender, {level} AS level FROM f JOIN l ON f.user_id = l.user_id"""


FIRST_RECORD_PER_SONG_FILE_SQL = f"WITH {_FIRST_RECORDS} SELECT * FROM fr"
INCREMENTAL_SONGS_SQL = f"WITH {_FIRST_RECORDS} SELECT * FROM songs"
INCREMENTAL_ARTISTS_SQL = f"WITH {_FIRST_RECORDS} SELECT * FROM artists"

INCREMENTAL_TIME_SQL = f"""WITH {_EVENTS}
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM pl)"""

INCREMENTAL_USERS_SQL = _users("pl")
INCREMENTAL_USERS_ALL_PAGES_SQL = _users("ev")
INCREMENTAL_USERS_LATEST_LEVEL_SQL = _users("pl", latest_level=True)

INCREMENTAL_SONGPLAYS_SQL = f"WITH {_FIRST_RECORDS}, {_EVENTS}, {_SONGPLAYS} SELECT * FROM sp"

SONG_PLAYS_SQL = f"""WITH {_EVENTS}
SELECT path, line_no, ts, uid AS user_id, song, artist, length FROM pl"""

ANONYMOUS_PLAYS_SQL = f"""WITH {_EVENTS}
SELECT path, line_no, ts, session_id, auth FROM pl WHERE coalesce(uid, '') = ''"""

DENSE_SONGPLAY_IDS_SQL = f"""WITH {_EVENTS}
SELECT path, line_no, row_number() OVER (ORDER BY path, line_no) AS songplay_id FROM pl"""

LEVEL_CHANGES_SQL = f"""WITH {_EVENTS},
u AS (SELECT *, CAST(uid AS INTEGER) AS user_id FROM pl WHERE uid <> '')
SELECT user_id, arg_min(level, (path, line_no)) AS first_level, arg_max(level, (path, line_no)) AS last_level,
       CAST(count(*) AS BIGINT) AS plays
FROM u GROUP BY user_id
HAVING arg_min(level, (path, line_no)) IS DISTINCT FROM arg_max(level, (path, line_no))"""

DAILY_ACTIVE_USERS_SQL = f"""WITH {_FIRST_RECORDS}, {_EVENTS}, {_SONGPLAYS}
SELECT CAST(start_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS BIGINT) AS paid_users
FROM sp GROUP BY 1"""

TOP_SONGS_SQL = f"""WITH {_FIRST_RECORDS}, {_EVENTS}, {_SONGPLAYS}
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, title, plays FROM (
  SELECT sp.song_id, s.title, CAST(count(*) AS BIGINT) AS plays
  FROM sp JOIN songs s ON sp.song_id = s.song_id GROUP BY sp.song_id, s.title
  ORDER BY plays DESC, song_id LIMIT 10)"""

SESSION_SUMMARY_SQL = f"""WITH {_FIRST_RECORDS}, {_EVENTS}, {_SONGPLAYS}
SELECT user_id, session_id, CAST(count(*) AS BIGINT) AS plays, CAST(count(song_id) AS BIGINT) AS matched,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM sp GROUP BY user_id, session_id"""

PLAYS_BY_LEVEL_SQL = f"""WITH {_FIRST_RECORDS}, {_EVENTS}, {_SONGPLAYS}
SELECT level, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM sp GROUP BY level"""

SONGS_WITH_ARTISTS_SQL = f"""WITH {_FIRST_RECORDS}
SELECT s.song_id, s.title, s.duration, s.artist_id, a.name AS artist_name, a.location AS artist_location
FROM songs s LEFT JOIN artists a ON s.artist_id = a.artist_id"""

LIMIT_PREVIEW_SQL = f"WITH {_FIRST_RECORDS} SELECT * FROM songs ORDER BY song_id LIMIT 5"

LOOKUP_SONG_SQL = f"""WITH {_FIRST_RECORDS}, {_EVENTS}
SELECT t.song, t.artist, t.length, s.song_id, s.artist_id
FROM (SELECT DISTINCT song, artist, length FROM pl) t
JOIN songs s ON t.song = s.title AND t.length = s.duration
JOIN artists a ON s.artist_id = a.artist_id AND t.artist = a.name"""

ORACLE_SQL: dict[str, str] = {
    "first_record_per_song_file": FIRST_RECORD_PER_SONG_FILE_SQL,
    "incremental_songs": INCREMENTAL_SONGS_SQL,
    "incremental_artists": INCREMENTAL_ARTISTS_SQL,
    "incremental_time": INCREMENTAL_TIME_SQL,
    "incremental_users": INCREMENTAL_USERS_SQL,
    "incremental_users_all_pages": INCREMENTAL_USERS_ALL_PAGES_SQL,
    "incremental_users_latest_level": INCREMENTAL_USERS_LATEST_LEVEL_SQL,
    "incremental_songplays": INCREMENTAL_SONGPLAYS_SQL,
    "song_plays": SONG_PLAYS_SQL,
    "anonymous_plays": ANONYMOUS_PLAYS_SQL,
    "dense_songplay_ids": DENSE_SONGPLAY_IDS_SQL,
    "level_changes": LEVEL_CHANGES_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "top_songs": TOP_SONGS_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "plays_by_level": PLAYS_BY_LEVEL_SQL,
    "songs_with_artists": SONGS_WITH_ARTISTS_SQL,
    "limit_preview": LIMIT_PREVIEW_SQL,
    "lookup_song": LOOKUP_SONG_SQL,
}

KNOWN_USER_EVENTS_SQL = f"""WITH {_EVENTS}
SELECT path, line_no, CAST(uid AS INTEGER) AS user_id, page, ts FROM ev
WHERE uid IS NOT NULL AND trim(uid, chr(32) || chr(9) || chr(13) || chr(10)) <> ''"""

PLAYS_BY_HOUR_SQL = f"""WITH {_FIRST_RECORDS}, {_EVENTS}, {_SONGPLAYS}
SELECT CAST(hour(start_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(song_id) AS BIGINT) AS matched_plays
FROM sp GROUP BY 1"""

PLAYS_BY_WEEKDAY_SQL = f"""WITH {_FIRST_RECORDS}, {_EVENTS}, {_SONGPLAYS}
SELECT CAST(isodow(start_time) - 1 AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM sp GROUP BY 1"""

MOST_ACTIVE_USERS_SQL = f"""WITH {_FIRST_RECORDS}, {_EVENTS}, {_SONGPLAYS},
u AS (SELECT * FROM (SELECT *, CAST(uid AS INTEGER) AS user_id,
                            row_number() OVER (PARTITION BY CAST(uid AS INTEGER) ORDER BY path, line_no) AS rn
                     FROM pl WHERE uid <> '') WHERE rn = 1),
c AS (SELECT user_id, CAST(count(*) AS BIGINT) AS plays FROM sp GROUP BY user_id ORDER BY plays DESC, user_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY c.plays DESC, c.user_id) AS INTEGER) AS rank, c.user_id, u.first_name,
       u.last_name, u.level, c.plays
FROM c LEFT JOIN u ON c.user_id = u.user_id"""

TOP_ARTISTS_SQL = f"""WITH {_FIRST_RECORDS}, {_EVENTS}, {_SONGPLAYS},
c AS (SELECT artist_id, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners
      FROM sp WHERE artist_id IS NOT NULL GROUP BY artist_id ORDER BY plays DESC, artist_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY c.plays DESC, c.artist_id) AS INTEGER) AS rank, c.artist_id, a.name,
       c.plays, c.listeners
FROM c LEFT JOIN artists a ON c.artist_id = a.artist_id"""

ORACLE_SQL.update({
    "known_user_events": KNOWN_USER_EVENTS_SQL,
    "plays_by_hour": PLAYS_BY_HOUR_SQL,
    "plays_by_weekday": PLAYS_BY_WEEKDAY_SQL,
    "most_active_users": MOST_ACTIVE_USERS_SQL,
    "top_artists": TOP_ARTISTS_SQL,
})

LATE_LOG_LINES_SQL = f"""WITH {_EVENTS}
SELECT day, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE delay > 0) AS BIGINT) AS late_lines,
       CAST(max(greatest(delay, 0)) AS INTEGER) AS max_delay_days
FROM (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
             date_diff('day', CAST(make_timestamp(ts * 1000) AS DATE),
                       CAST(regexp_extract(path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})[^/]*$', 1) AS DATE)) AS delay
      FROM ev)
GROUP BY day"""

AMBIGUOUS_SONG_MATCHES_SQL = f"""WITH {_FIRST_RECORDS}
SELECT s.title, a.name AS artist_name, s.duration, CAST(count(*) AS BIGINT) AS songs, min(s.song_id) AS chosen_song_id
FROM songs s JOIN artists a ON s.artist_id = a.artist_id
GROUP BY s.title, a.name, s.duration HAVING count(*) > 1"""

ORACLE_SQL.update({
    "late_log_lines": LATE_LOG_LINES_SQL,
    "ambiguous_song_matches": AMBIGUOUS_SONG_MATCHES_SQL,
})

# -- set-based model: staging with blank text nulled and text cut to 256 UTF-8 bytes ----

_BLANK_SET = "chr(32) || chr(9) || chr(13) || chr(10)"


def _clean(expr: str, width: int = 256) -> str:
    """Blank text to NULL, then the longest whole-character prefix within ``width`` bytes."""
    blanked = f"(CASE WHEN trim({expr}, {_BLANK_SET}) = '' THEN NULL ELSE {expr} END)"
    cut = f"(SELECT left({blanked}, max(k)) FROM range(1, {width + 1}) AS t(k) WHERE strlen(left({blanked}, k)) <= {width})"
    return f"(CASE WHEN strlen({blanked}) > {width} THEN {cut} ELSE {blanked} END)"


def _num(expr: str, kind: str) -> str:
    return f"CAST(CASE WHEN trim({expr}, {_BLANK_SET}) = '' THEN NULL ELSE {expr} END AS {kind})"


_STAGED_SONGS = f"""
srec AS (SELECT path, unnest(l) AS j, unnest(range(1, len(l) + 1)) AS record_no FROM (
           SELECT path, list_filter(string_split(body, chr(10)), lambda x: trim(x, {_BLANK_SET}) <> '') AS l
           FROM song_files)),
ss AS (SELECT path, CAST(record_no AS INTEGER) AS record_no,
              {_num("json_extract_string(j, '$.num_songs')", "INTEGER")} AS num_songs,
              {_clean("json_extract_string(j, '$.artist_id')")} AS artist_id,
              {_num("json_extract_string(j, '$.artist_latitude')", "DOUBLE")} AS artist_latitude,
              {_num("json_extract_string(j, '$.artist_longitude')", "DOUBLE")} AS artist_longitude,
              {_clean("json_extract_string(j, '$.artist_location')")} AS artist_location,
              {_clean("json_extract_string(j, '$.artist_name')")} AS artist_name,
              {_clean("json_extract_string(j, '$.song_id')")} AS song_id,
              {_clean("json_extract_string(j, '$.title')")} AS title,
              {_num("json_extract_string(j, '$.duration')", "DOUBLE")} AS duration,
              {_num("json_extract_string(j, '$.year')", "INTEGER")} AS year
       FROM srec)
"""

_EVENT_KEYS = [
    ("artist", "artist", None), ("auth", "auth", None), ("firstName", "first_name", None),
    ("gender", "gender", "1"), ("itemInSession", "item_in_session", "INTEGER"), ("lastName", "last_name", None),
    ("length", "length", "DOUBLE"), ("level", "level", None), ("location", "location", None),
    ("method", "method", None), ("page", "page", None), ("registration", "registration", "DOUBLE"),
    ("sessionId", "session_id", "INTEGER"), ("song", "song", None), ("status", "status", "INTEGER"),
    ("ts", "ts", "BIGINT"), ("userAgent", "user_agent", None), ("userId", "user_id", "INTEGER"),
]


def _event_column(key: str, name: str, kind: str | None) -> str:
    raw = f"json_extract_string(line, '$.{key}')"
    if kind is None:
        return f"{_clean(raw)} AS {name}"
    if kind == "1":
        return f"{_clean(raw, 1)} AS {name}"
    return f"{_num(raw, kind)} AS {name}"


_STAGED_EVENTS = f"""
se AS (SELECT path, line_no, {", ".join(_event_column(k, n, t) for k, n, t in _EVENT_KEYS)} FROM listen_logs)
"""

STAGE_SONGS_SQL = f"WITH {_STAGED_SONGS} SELECT * FROM ss"
STAGE_LISTEN_EVENTS_SQL = f"WITH {_STAGED_EVENTS} SELECT * FROM se"

BULK_SONGS_SQL = f"WITH {_STAGED_SONGS} SELECT DISTINCT song_id, title, artist_id, year, duration FROM ss"

BULK_ARTISTS_SQL = f"""WITH {_STAGED_SONGS}
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM ss"""

BULK_TIME_SQL = f"""WITH {_STAGED_EVENTS}
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM se)"""

BULK_USERS_SQL = f"""WITH {_STAGED_EVENTS}
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY ts // 1000 ASC NULLS LAST, first_name ASC NULLS LAST,
                                        last_name ASC NULLS LAST, gender ASC NULLS LAST, level ASC NULLS LAST) AS rn
  FROM se WHERE user_id IS NOT NULL) WHERE rn = 1"""

_BULK_MATCHES = """
bm AS (SELECT p.path, p.line_no, p.ts, p.user_id, p.level, p.session_id, p.location, p.user_agent,
              s.path AS song_path, s.record_no AS song_record_no, s.song_id, s.artist_id
       FROM (SELECT * FROM se WHERE page = 'NextSong') p
       LEFT JOIN ss s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration)
"""

BULK_SONGPLAYS_SQL = f"""WITH {_STAGED_SONGS}, {_STAGED_EVENTS}, {_BULK_MATCHES}
SELECT row_number() OVER (ORDER BY path, line_no, song_path NULLS FIRST, song_record_no NULLS FIRST) - 1
         AS songplay_id,
       make_timestamp((ts // 1000) * 1000000) AS start_time, user_id, level, song_id, artist_id,
       CAST(session_id AS VARCHAR) AS session_id, location, user_agent
FROM bm"""

BULK_SONGPLAYS_FLOAT32_SQL = f"""WITH {_STAGED_SONGS}, {_STAGED_EVENTS}
SELECT p.path, p.line_no, CAST(count(s.path) AS BIGINT) AS matches
FROM (SELECT * FROM se WHERE page = 'NextSong') p
LEFT JOIN ss s ON p.song = s.title AND p.artist = s.artist_name
              AND CAST(CAST(p.length AS FLOAT) AS DOUBLE) = s.duration
GROUP BY p.path, p.line_no"""

TRUNCATE_ARTIST_NAMES_SQL = f"""WITH srec AS (
  SELECT unnest(list_filter(string_split(body, chr(10)), lambda x: trim(x, {_BLANK_SET}) <> '')) AS j FROM song_files),
names AS (SELECT DISTINCT json_extract_string(j, '$.artist_name') AS artist_name FROM srec)
SELECT artist_name,
       (SELECT left(artist_name, max(k)) FROM range(1, 257) AS t(k) WHERE strlen(left(artist_name, k)) <= 256)
         AS truncated,
       CAST(strlen(artist_name) AS INTEGER) AS original_bytes,
       CAST(strlen((SELECT left(artist_name, max(k)) FROM range(1, 257) AS t(k)
                    WHERE strlen(left(artist_name, k)) <= 256)) AS INTEGER) AS truncated_bytes
FROM names WHERE strlen(artist_name) > 256"""

SURPLUS_DUPLICATES_SQL = f"""WITH {_STAGED_SONGS},
ba AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM ss)
SELECT artist_id, CAST(count(*) - 1 AS BIGINT) AS surplus FROM ba GROUP BY artist_id HAVING count(*) > 1"""

LOOKUP_MATCH_RATE_SQL = f"""WITH {_FIRST_RECORDS}, {_EVENTS}, {_SONGPLAYS}, {_STAGED_SONGS}, {_STAGED_EVENTS}, {_BULK_MATCHES}
SELECT 'incremental' AS variant, CAST(count(*) AS BIGINT) AS rows, CAST(count(song_id) AS BIGINT) AS matched,
       CASE WHEN count(*) > 0 THEN count(song_id) / count(*) END AS rate FROM sp
UNION ALL
SELECT 'bulk', CAST(count(*) AS BIGINT), CAST(count(song_id) AS BIGINT),
       CASE WHEN count(*) > 0 THEN count(song_id) / count(*) END FROM bm"""

ORACLE_SQL.update({
    "stage_songs": STAGE_SONGS_SQL,
    "stage_listen_events": STAGE_LISTEN_EVENTS_SQL,
    "bulk_songs": BULK_SONGS_SQL,
    "bulk_artists": BULK_ARTISTS_SQL,
    "bulk_time": BULK_TIME_SQL,
    "bulk_users": BULK_USERS_SQL,
    "bulk_songplays": BULK_SONGPLAYS_SQL,
    "bulk_songplays_float32": BULK_SONGPLAYS_FLOAT32_SQL,
    "truncate_artist_names": TRUNCATE_ARTIST_NAMES_SQL,
    "surplus_duplicates": SURPLUS_DUPLICATES_SQL,
    "lookup_match_rate": LOOKUP_MATCH_RATE_SQL,
})
