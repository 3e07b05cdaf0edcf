"""Parsing and staging of the music sources.

Raw shapes: song catalogue files as (path, body), where each non-blank line of
``body`` is one JSON song record, and event-log lines as (path, line_no, line),
one JSON event per line.  JSON is parsed with every field as text
(``from_json`` keeps a number's JSON text for a string field) and cast
afterwards with strict casts, so a quoted number or a junk value is never
silently turned into NULL.  Malformed JSON fails the job (``FAILFAST``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.functions.checks import json_object, strict_cast
from stellate.functions.text import BLANK_CHARACTERS, DEFAULT_TEXT_WIDTH, blank_to_null, truncate_utf8

# Keys of a song record, in file order, with their column types.
SONG_FIELDS: list[tuple[str, str]] = [
    ("num_songs", "int"),
    ("artist_id", "string"),
    ("artist_latitude", "double"),
    ("artist_longitude", "double"),
    ("artist_location", "string"),
    ("artist_name", "string"),
    ("song_id", "string"),
    ("title", "string"),
    ("duration", "double"),
    ("year", "int"),
]

# Keys of an event line: (JSON key, staging column, type, text width in bytes).
EVENT_FIELDS: list[tuple[str, str, str, int | None]] = [
    ("artist", "artist", "string", DEFAULT_TEXT_WIDTH),
    ("auth", "auth", "string", DEFAULT_TEXT_WIDTH),
    ("firstName", "first_name", "string", DEFAULT_TEXT_WIDTH),
    ("gender", "gender", "string", 1),
    ("itemInSession", "item_in_session", "int", None),
    ("lastName", "last_name", "string", DEFAULT_TEXT_WIDTH),
    ("length", "length", "double", None),
    ("level", "level", "string", DEFAULT_TEXT_WIDTH),
    ("location", "location", "string", DEFAULT_TEXT_WIDTH),
    ("method", "method", "string", DEFAULT_TEXT_WIDTH),
    ("page", "page", "string", DEFAULT_TEXT_WIDTH),
    ("registration", "registration", "double", None),
    ("sessionId", "session_id", "int", None),
    ("song", "song", "string", DEFAULT_TEXT_WIDTH),
    ("status", "status", "int", None),
    ("ts", "ts", "long", None),
    ("userAgent", "user_agent", "string", DEFAULT_TEXT_WIDTH),
    ("userId", "user_id", "int", None),
]

PLAY_PAGE = "NextSong"

def _text_schema(keys: list[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType()) for k in keys])


def parse_json_text(col: Column, keys: list[str]) -> Column:
    """Parse a JSON object into a struct of text values, one per key (exact case); for ``select``.

    Missing keys and JSON null give NULL; numbers and booleans keep their JSON
    text; invalid JSON fails the job.
    """
    return json_object(col, _text_schema(keys))


# -- song catalogue ------------------------------------------------------------

def _song_lines(body: Column) -> Column:
    """The non-blank lines of a catalogue file: one JSON record each."""
    return F.filter(F.split(body, "\r?\n"), lambda line: F.btrim(line, F.lit(BLANK_CHARACTERS)) != F.lit(""))


def _typed_song(raw: str, clean: bool) -> list[Column]:
    cols = []
    for key, kind in SONG_FIELDS:
        value = F.col(f"{raw}.{key}")
        if clean and kind == "string":
            value = truncate_utf8(blank_to_null(value))
        elif clean:
            value = blank_to_null(value)
        if kind != "string":
            value = strict_cast(value, kind, key)
        cols.append(value.alias(key))
    return cols


def first_song_records(song_files: DataFrame) -> DataFrame:
    """The first JSON record of each catalogue file, values exactly as written.

    Empty strings stay empty and JSON null is NULL; later records in the file
    are ignored.  Columns: path plus the song keys.
    """
    first = F.element_at(_song_lines(F.col("body")), 1)
    parsed = song_files.select("path", parse_json_text(first, [k for k, _ in SONG_FIELDS]).alias("r"))
    return parsed.select("path", *_typed_song("r", clean=False))


def stage_songs(song_files: DataFrame) -> DataFrame:
    """Every record of every catalogue file as a typed staging row.

    Blank text becomes NULL and text is cut to the 256-byte column width.
    ``record_no`` is the record's 1-based position among its file's records.
    """
    records = song_files.select(
        "path", F.posexplode(_song_lines(F.col("body"))).alias("pos", "json")
    )
    parsed = records.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        parse_json_text(F.col("json"), [k for k, _ in SONG_FIELDS]).alias("r"),
    )
    return parsed.select("path", "record_no", *_typed_song("r", clean=True))


def raw_artist_names(song_files: DataFrame) -> DataFrame:
    """Decoded ``artist_name`` of every record of every catalogue file, before any cut."""
    records = song_files.select(F.explode(_song_lines(F.col("body"))).alias("json"))
    return records.select(parse_json_text(F.col("json"), ["artist_name"]).alias("r")).select("r.artist_name")


# -- event logs ------------------------------------------------------------------

def parse_events(listen_logs: DataFrame) -> DataFrame:
    """(path, line_no, e) where ``e`` is a struct of the event's values as JSON text."""
    keys = [k for k, _, _, _ in EVENT_FIELDS]
    return listen_logs.select("path", "line_no", parse_json_text(F.col("line"), keys).alias("e"))


def stage_listen_events(listen_logs: DataFrame) -> DataFrame:
    """Every event-log line as a typed 18-column staging row, plus path and line_no.

    Blank text becomes NULL, text is cut to its column width, numbers are cast
    strictly (a non-integer ``userId`` fails the job).
    """
    events = parse_events(listen_logs)
    cols = []
    for key, name, kind, width in EVENT_FIELDS:
        value = blank_to_null(F.col(f"e.{key}"))
        if kind == "string":
            value = truncate_utf8(value, width)
        else:
            value = strict_cast(value, kind, key)
        cols.append(value.alias(name))
    return events.select("path", "line_no", *cols)


def plays(events: DataFrame) -> DataFrame:
    """Keep events whose page is exactly ``NextSong`` (works on parsed or staged events)."""
    page = F.col("e.page") if "e" in events.columns else F.col("page")
    return events.where(page == F.lit(PLAY_PAGE))
