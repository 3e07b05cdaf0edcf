"""Guards that turn bad values into job failures instead of silent NULLs.

Spark's ANSI mode already raises on bad casts, but a session may run with it
switched off.  These helpers raise explicitly so behaviour does not depend on
session settings.  A guard only fires for columns that are computed, so apply
them to columns that are written or returned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def require(col: Column, what: str) -> Column:
    """Return ``col`` unchanged, raising at run time when a value is NULL."""
    return F.when(col.isNull(), F.raise_error(F.lit(f"required value is NULL: {what}"))).otherwise(col)


#: What counts as a decimal number; Spark's own cast also takes "1d" and "NaN".
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def number_or_null(col: Column, to: str) -> Column:
    """Cast text to a number type, NULL where it is not written as a number."""
    if to in ("double", "float"):
        return F.when(col.cast("string").rlike(NUMBER), col.try_cast(to))
    return col.try_cast(to)


#: Marks the object that is put behind a JSON text to see where the text ends.
END_OF_TEXT = "stellate_end_of_text"


def json_object(text: Column, kind: T.StructType | T.MapType) -> Column:
    """A generator (for ``select``) of one value per row: ``text``, a JSON object and nothing else, read as ``kind``.

    NULL gives NULL; invalid JSON or anything beside the object fails the job.
    ``from_json`` would stop behind the first object, so the text is read as the first
    of two elements, and the second must be the mark put there.  As a generator the
    value is computed once, whatever later filters and columns take from it.
    """
    if isinstance(kind, T.StructType):
        kind = T.StructType([*kind.fields, T.StructField(END_OF_TEXT, T.StringType())])
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{END_OF_TEXT}":"1"}}]'))
    both = F.from_json(marked, T.ArrayType(kind), {"mode": "FAILFAST", "allowSingleQuotes": "false"})

    def only(read: Column) -> Column:
        whole = (F.size(read) == 2) & F.coalesce(F.get(read, F.lit(1))[END_OF_TEXT] == "1", F.lit(False))
        return F.when(text.isNull() | (text.rlike(r"^[ \t\r\n]*\{") & whole), F.get(read, F.lit(0))).otherwise(
            F.raise_error(F.concat(F.lit("not a JSON object: "), text)))

    return F.explode(F.transform(F.array(both), only))


def strict_cast(col: Column, to: str, what: str) -> Column:
    """Cast ``col`` to ``to``; a non-NULL value that does not convert fails the job."""
    converted = number_or_null(col, to)
    return F.when(
        col.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot convert {what} to {to}: "), col.cast("string"))),
    ).otherwise(converted)
