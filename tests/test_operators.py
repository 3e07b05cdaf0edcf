"""Operators: first per key, dense ids, load modes on the table store, and quality checks."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from stellate.operators.conform import conform_to_schema
from stellate.operators.dedup import keep_first, surplus_duplicates
from stellate.operators.ids import file_line_buckets, number_rows
from stellate.operators.quality import QualityGateError, enforce, quality_gate, unique_key


def test_keep_first_orders_nulls_explicitly(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (2, 3, "c"), (2, 3, "d")], "k int, t int, v string")
    got = keep_first(df, ["k"], [F.col("t").desc_nulls_first(), F.col("v").asc()]).orderBy("k").collect()
    assert [(r.k, r.v) for r in got] == [(1, "a"), (2, "c")]


def test_number_rows_is_dense_and_independent_of_partitioning(spark):
    rows = [(f"f{i % 7}", j) for i in range(7) for j in range(1, 40)]
    expected = {(p, n): i + 1 for i, (p, n) in enumerate(sorted(rows))}
    for parts in (1, 5):
        df = spark.createDataFrame(rows, "path string, line_no int").repartition(parts)
        got = number_rows(df, [F.col("path"), F.col("line_no")], file_line_buckets(lines_per_bucket=8), "id", 1)
        assert {(r.path, r.line_no): r.id for r in got.collect()} == expected


@pytest.mark.parametrize("keys,surplus", [([1, 1, 1], 2), ([None], 0), ([None, None], 1), ([], 0)])
def test_unique_key_counts_null_as_one_value(spark, keys, surplus):
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    assert unique_key(df, ["k"]).first().observed == surplus


def test_surplus_duplicates(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    assert sorted([tuple(r) for r in surplus_duplicates(df, ["k"]).collect()], key=str) == [(1, 1), (None, 1)]


def test_gate_reports_then_raises(spark):
    empty = spark.createDataFrame([], "id int")
    results = quality_gate(spark, [("t", empty, "unique_key", ["id"]), ("t", empty, "load_successful", None)])
    assert [tuple(r) for r in results.collect()] == [("t", "unique_key", 0, True), ("t", "load_successful", 0, False)]
    with pytest.raises(QualityGateError):
        enforce(results)
    with pytest.raises(ValueError, match="unknown check"):
        quality_gate(spark, [("t", empty, "no_such_check", None)])


def test_conform_casts_strictly_and_checks_required(spark):
    target = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("extra", T.DoubleType())])
    df = spark.createDataFrame([("8", "a"), ("9", None)], "id string, name string")
    assert [tuple(r) for r in conform_to_schema(df, target, ["id"]).collect()] == [(8, "a", None), (9, None, None)]
    with pytest.raises(Exception, match="required value is NULL"):
        conform_to_schema(df, target, ["id", "name"]).collect()
    with pytest.raises(Exception, match="cannot convert"):
        conform_to_schema(spark.createDataFrame([("x", "a")], "id string, name string"), target).collect()
