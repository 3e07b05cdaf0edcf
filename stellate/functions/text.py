"""Text cleanup applied while staging raw extracts."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make a value "blank": space, tab, carriage return, line feed.
BLANK_CHARACTERS = " \t\r\n"

# Column width of staged text, in UTF-8 bytes.
DEFAULT_TEXT_WIDTH = 256


def blank_to_null(col: Column) -> Column:
    """NULL for empty or whitespace-only strings; every other value is kept as is.

    Only a value that sorts before ``"!"`` (empty, or starting with a space or
    a control character) can be blank, so the trim runs for those alone.
    """
    maybe_blank = col < F.lit("!")
    return F.when(maybe_blank & (F.btrim(col, F.lit(BLANK_CHARACTERS)) == F.lit("")), F.lit(None)).otherwise(col)


def truncate_utf8(col: Column, width: int = DEFAULT_TEXT_WIDTH) -> Column:
    """Cut text to the longest prefix of whole characters within ``width`` UTF-8 bytes.

    Values that already fit are returned untouched (a byte-length check).  In a longer
    one, the last character that starts within one byte more than ``width`` is the first
    that does not fit, so one character less is kept.  Staging applies this to every
    column: a longer expression makes Spark's generated code too large for the JVM to compile.
    """
    started = F.length(F.substring(col.cast("binary"), 1, width + 1).cast("string"))
    return F.when(F.octet_length(col) > width, col.substr(F.lit(1), started - 1)).otherwise(col)


def _accented_letters() -> tuple[str, str]:
    """Latin letters that Unicode writes as a base letter with marks, and those bases."""
    latin = [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]
    pairs = [(chr(c), unicodedata.normalize("NFD", chr(c))) for c in latin]
    marked = [(letter, parts[0]) for letter, parts in pairs if len(parts) > 1]
    return "".join(letter for letter, _ in marked), "".join(base for _, base in marked)


ACCENTED, BASES = _accented_letters()
#: Accents that follow their letter as characters of their own.
MARKS = "".join(map(chr, range(0x300, 0x370)))


def fold_case_and_accents(col: Column) -> Column:
    """A comparison form of ``col`` that ignores letter case and diacritics, and nothing else.

    ``São Paulo`` equals ``SAO PAULO``, but ``Æ`` stays apart from ``ae`` and ``º`` from ``o``.
    """
    return F.lower(F.translate(col, ACCENTED + MARKS, BASES))
