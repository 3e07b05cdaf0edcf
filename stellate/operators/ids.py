"""Dense surrogate ids that do not depend on partitioning.

A global ``row_number()`` without ``partitionBy`` funnels every row through one
task, and ``monotonically_increasing_id`` leaves gaps that depend on the
partitioning.  Instead rows are grouped into ordered buckets (a prefix of the
sort key, such as the source file plus a block of line numbers), the small
table of bucket sizes is turned into running offsets, and each row gets its
bucket's offset plus its ``row_number`` inside the bucket.  Only the bucket
table - one row per bucket - goes through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__stellate_bucket"
_SIZE = "__stellate_size"
_OFFSET = "__stellate_offset"


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Sequence[Column],
    id_col: str = "id",
    start: int = 1,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order``.

    ``bucket`` must be a monotone function of ``order``: every row of an earlier
    bucket sorts before every row of a later one.  Rows equal in ``order`` are
    numbered in an arbitrary but gap-free way.
    """
    keyed = df.withColumn(_BUCKET, F.struct(*bucket))
    sizes = keyed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias(_SIZE))
    running = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_BUCKET, F.coalesce(F.sum(_SIZE).over(running), F.lit(0)).alias(_OFFSET))
    within = Window.partitionBy(_BUCKET).orderBy(*order)
    return (
        keyed.join(offsets, _BUCKET)
        .withColumn(id_col, (F.col(_OFFSET) + F.row_number().over(within) + F.lit(start - 1)).cast("long"))
        .drop(_BUCKET, _OFFSET)
    )


def file_line_buckets(path: str = "path", line_no: str = "line_no", lines_per_bucket: int = 1 << 16) -> list[Column]:
    """Buckets for rows ordered by (file, line): the file plus a block of line numbers."""
    return [F.col(path), F.floor(F.col(line_no) / F.lit(lines_per_bucket))]
