"""Epoch conversions, day-first date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unix epoch as zone-less text; conversions add to it as a timestamp
# without time zone, so they do not depend on the session time zone.
EPOCH_TEXT = "1970-01-01 00:00:00"


def epoch() -> Column:
    """1970-01-01 00:00:00 as a timestamp without time zone."""
    return F.lit(EPOCH_TEXT).cast("timestamp_ntz")

DAY_FIRST_DATE = "d/M/yyyy"
DAY_FIRST_DATETIME = "d/M/yyyy H:mm:ss"


def epoch_millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a zone-less timestamp, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", ms, epoch())


def epoch_millis_to_second(ms: Column) -> Column:
    """Epoch milliseconds to a zone-less timestamp of whole seconds (integer division)."""
    return F.timestamp_add("SECOND", (ms / F.lit(1000)).cast("long"), epoch())


def weekday_monday_zero(ts: Column) -> Column:
    """Weekday numbered Monday = 0 to Sunday = 6."""
    return F.weekday(ts)


def weekday_sunday_zero(ts: Column) -> Column:
    """Weekday numbered Sunday = 0 to Saturday = 6."""
    return F.dayofweek(ts) - F.lit(1)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and calendar year of ``ts``."""
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
    }


#: The date pattern alone would also take "001/10/2022".
DAY_FIRST_DIGITS = r"^\d{1,2}/\d{1,2}/\d{4}"


#: The usual form with its parts; it is turned into ISO text, which is cast instead of parsed with a pattern.
USUAL_DATETIME = r"^(\d{1,2})/(\d{1,2})/([1-9]\d{3}) (\d{1,2}:\d{2}:\d{2})$"


def day_first_or_null(text: Column) -> Column:
    """Local midnight of ``d/M/yyyy`` text, NULL where it is no such date."""
    return F.when(text.rlike(DAY_FIRST_DIGITS + "$"), F.try_to_timestamp(text, F.lit(DAY_FIRST_DATE)))


def day_first_time_or_null(date_text: Column, time_text: Column) -> Column:
    """Local time of a ``d/M/yyyy`` date and an ``H:mm:ss`` time, NULL where they form none."""
    text = F.concat(date_text, F.lit(" "), time_text)
    return F.when(text.rlike(DAY_FIRST_DIGITS), F.try_to_timestamp(text, F.lit(DAY_FIRST_DATETIME)))


def parse_day_first_date(text: Column, what: str = "date") -> Column:
    """Parse ``d/M/yyyy`` text; NULL stays NULL and an invalid date fails the job."""
    # One parse per value: the parsed local midnight is cast back to a date in
    # the same session zone, so the calendar date is the one written.
    parsed = day_first_or_null(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid day-first {what}: "), text)),
    ).otherwise(parsed.cast("date"))


def parse_day_first_datetime(date_text: Column, time_text: Column, what: str = "timestamp") -> Column:
    """Parse a ``d/M/yyyy`` date and an ``H:mm:ss`` time into a zone-less timestamp.

    NULL when either part is NULL; an invalid pair fails the job.
    """
    text = F.concat(date_text, F.lit(" "), time_text)
    parsed = day_first_time_or_null(date_text, time_text)
    other = F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid day-first {what}: "), text)),
    ).otherwise(F.to_timestamp_ntz(text, F.lit(DAY_FIRST_DATETIME)))
    return F.coalesce(F.regexp_replace(text, USUAL_DATETIME, "$3-$2-$1 $4").try_cast("timestamp_ntz"), other)


__all__ = [
    "EPOCH_TEXT",
    "epoch",
    "calendar_parts",
    "day_first_or_null",
    "day_first_time_or_null",
    "epoch_millis_to_second",
    "epoch_millis_to_timestamp",
    "parse_day_first_date",
    "parse_day_first_datetime",
    "weekday_monday_zero",
    "weekday_sunday_zero",
]
