"""Conform a DataFrame to a target table: column order, types and NOT NULL columns.

Parquet accepts whatever it is given, so the target's rules are applied on
the way in: each column is cast strictly to its target type (a value that
does not convert fails the job instead of becoming NULL) and a NULL in a
required column fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.functions.checks import require, strict_cast


def conform_to_schema(df: DataFrame, schema: T.StructType, required: Sequence[str] = ()) -> DataFrame:
    """``df`` projected to ``schema``'s columns, cast strictly, with ``required`` columns checked.

    Columns missing from ``df`` are added as NULL (and so fail if required).
    """
    unknown = set(required) - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"required columns not in the schema: {sorted(unknown)}")
    cols = []
    for field in schema.fields:
        value = F.col(field.name) if field.name in df.columns else F.lit(None)
        if field.name not in df.columns or df.schema[field.name].dataType != field.dataType:
            value = strict_cast(value, field.dataType.simpleString(), field.name)
        if field.name in required:
            value = require(value, field.name)
        cols.append(value.alias(field.name))
    return df.select(*cols)
