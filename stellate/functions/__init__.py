"""Column expressions: text cleanup, time parts, keys, recodes and strict casts.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from built-in Spark SQL functions, so they stay inside whole-stage codegen.
"""

from stellate.functions.checks import require, strict_cast
from stellate.functions.keys import concat_strict, hash_key
from stellate.functions.text import blank_to_null, fold_case_and_accents, truncate_utf8
from stellate.functions.time import (
    EPOCH_TEXT,
    epoch,
    calendar_parts,
    epoch_millis_to_second,
    epoch_millis_to_timestamp,
    parse_day_first_date,
    parse_day_first_datetime,
    weekday_monday_zero,
    weekday_sunday_zero,
)
from stellate.functions.recode import recode, sentinel_fallback

__all__ = [
    "EPOCH_TEXT",
    "epoch",
    "blank_to_null",
    "calendar_parts",
    "concat_strict",
    "epoch_millis_to_second",
    "epoch_millis_to_timestamp",
    "fold_case_and_accents",
    "hash_key",
    "parse_day_first_date",
    "parse_day_first_datetime",
    "recode",
    "require",
    "sentinel_fallback",
    "strict_cast",
    "truncate_utf8",
    "weekday_monday_zero",
    "weekday_sunday_zero",
]
