"""First row per key, and surplus duplicates per key.

``keep_first`` is ``row_number() = 1`` over a window.  Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at
most one row per key and a hot key does not pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__stellate_rank"


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first in ``order``.

    State NULL ordering explicitly in ``order`` (``asc_nulls_last`` ...) and end
    it with enough columns to make ties deterministic.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def surplus_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with ``surplus`` = rows - 1; a NULL key is one key."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(*key, (F.col("rows") - 1).alias("surplus"))
    )
