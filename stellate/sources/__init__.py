"""Readers for raw inputs, staging of the raw rows, and the versioned table store."""

from stellate.sources.archive import RAW_TABLES, read_raw
from stellate.sources.tables import TableStore, scratch_root

__all__ = ["RAW_TABLES", "TableStore", "read_raw", "scratch_root"]
