"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "-"


def concat_strict(separator: str, *cols: Column) -> Column:
    """Join values as text with ``separator``; any NULL part makes the result NULL.

    Unlike ``concat_ws``, which skips NULLs, this keeps SQL ``||`` semantics.
    """
    parts: list[Column] = []
    for i, col in enumerate(cols):
        if i:
            parts.append(F.lit(separator))
        parts.append(col.cast("string"))
    return F.concat(*parts)


def hash_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of the parts joined by ``-``."""
    return F.md5(concat_strict(KEY_SEPARATOR, *cols))
