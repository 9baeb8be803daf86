"""Joins of sales lines with dimensions too large to broadcast.  All rows are made up for the test."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from strata.operators import relational
from strata.operators.relational import left_join
from strata.plans import assortment


def test_frequent_keys_change_no_row(spark):
    left = spark.createDataFrame([(k, i) for i, k in enumerate([1, 1, 2, 3, None, 9])], "k bigint, v int")
    right = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (5, "c"), (None, "d")], "r bigint, w string")
    want = left.join(right, left["k"] == right["r"], "left").collect()
    for options in ({}, {"frequent": [1, 9]}, {"frequent": [1, 9], "partitions": 3}):
        assert sorted(left_join(left, right, ["k"], ["r"], **options).collect(), key=repr) == sorted(want, key=repr)


def test_baskets_are_not_dealt_by_product(spark, monkeypatch):
    monkeypatch.setattr(assortment, "LINES_PER_TASK", 2)
    sales = spark.createDataFrame([("A", "x"), ("A", "y"), ("A", "y"), ("B", "x"), ("B", "y"), ("C", "x"), ("C", "z")], "sls_ord_num string, sls_prd_key string")
    products = spark.createDataFrame([("x",), ("y",), ("y",)], "product_number string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        pairs = assortment.bought_together(sales, products)
        assert [tuple(r) for r in pairs.collect()] == [("x", "y", 2, 3, 2, 1.0)]
        assert "hashpartitioning(sls_prd_key" not in pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_values_are_counted_once_and_nulls_not_at_all(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 2)
    rows = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (1, None, 3), (1, None, 4), (None, "a", 5), (None, "b", None)], "k int, v string, n int")
    found = relational.per_value(rows, ["k"], "v", 6, F.sum("n").alias("n")).groupBy("k").agg(F.count("v"), F.sum("n"))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 10), (None, 2, 5)}
