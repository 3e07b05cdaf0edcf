"""DataFrame operators: first/last per key, dense ids, load modes and quality checks."""

from stellate.operators.conform import conform_to_schema
from stellate.operators.dedup import keep_first, surplus_duplicates
from stellate.operators.ids import number_rows
from stellate.operators.quality import (
    CheckResult,
    QualityGateError,
    enforce,
    quality_gate,
    unique_key,
)

__all__ = [
    "CheckResult",
    "QualityGateError",
    "conform_to_schema",
    "enforce",
    "keep_first",
    "number_rows",
    "quality_gate",
    "surplus_duplicates",
    "unique_key",
]
