"""Distributed ordering equals plain windows, under any bucketing, with ties and NULLs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from strata.operators import ordering as O


def _rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice([None, 1, 1, 1, 1, 2, 3])  # group 1 is hot
        v = rnd.choice([None, 5, 5, 7, 9, 11, 11, 11])
        rows.append((i, g, v))
    return rows


@pytest.fixture(params=[1, 2])
def frame(spark, request):
    return spark.createDataFrame(_rows(request.param), "id int, g int, v int")


@pytest.mark.parametrize("partitions", [43, 6, 1])
def test_grouped_row_numbers_match_window(frame, partitions):
    order = [O.desc("v"), O.asc("id")]
    got = O.row_numbers(frame, order, "rn", partition_by=["g"], partitions=partitions)
    w = W.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("id").asc())
    want = frame.withColumn("rn", F.row_number().over(w))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


@pytest.mark.parametrize("partitions", [60, 8, 1])
def test_global_running_and_remaining(frame, partitions):
    order = [O.asc("v"), O.asc("id")]
    got = O.running_totals(
        frame, order, "v", "cum", "rem", partition_by=["g"], partitions=partitions
    )
    w = W.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), "id")
    want = frame.withColumn(
        "cum", F.sum("v").over(w.rowsBetween(W.unboundedPreceding, 0))
    ).withColumn("rem", F.sum("v").over(w.rowsBetween(0, W.unboundedFollowing)))
    key = ["id", "cum", "rem"]
    assert sorted(got.select(*key).collect()) == sorted(want.select(*key).collect())


@pytest.mark.parametrize("partitions", [50, 1])
def test_neighbours_match_lead_lag(frame, partitions):
    order = [O.asc("v"), O.asc("id")]
    got = O.neighbours(
        frame, order, {"nxt": "id"}, {"prv": "id"}, partition_by=["g"], partitions=partitions
    )
    w = W.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), "id")
    want = frame.withColumn("nxt", F.lead("id").over(w)).withColumn("prv", F.lag("id").over(w))
    key = ["id", "nxt", "prv"]
    assert sorted(got.select(*key).collect()) == sorted(want.select(*key).collect())


@pytest.mark.parametrize("partitions", [3, 1])
def test_value_ranks_match_window(frame, partitions):
    key = O.desc("v")
    got = O.value_ranks(
        frame, key, "rk", "drk", "cd", "pr", partitions=partitions
    )
    w = W.orderBy(F.col("v").desc_nulls_last())
    want = (
        frame.withColumn("rk", F.rank().over(w))
        .withColumn("drk", F.dense_rank().over(w))
        .withColumn("cd", F.cume_dist().over(w))
        .withColumn("pr", F.percent_rank().over(w))
    )
    cols = ["id", "rk", "drk", "cd", "pr"]
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in want.select(*cols).collect())
    assert [x[:3] for x in a] == [x[:3] for x in b]
    for x, y in zip(a, b):
        assert abs(x[3] - y[3]) < 1e-12 and abs(x[4] - y[4]) < 1e-12


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5])
def test_ntile_matches_window(spark, n):
    df = spark.range(0, 23).withColumn("v", (F.col("id") % 4).cast("int"))
    got, total = O.numbered(df, [O.asc("v"), O.asc("id")], "p", partitions=6)
    got = got.withColumn("t", O.ntile("p", total, n))
    want = df.withColumn("t", F.ntile(n).over(W.orderBy("v", "id")))
    assert sorted(got.select("id", "t").collect()) == sorted(want.select("id", "t").collect())


def test_hot_group_is_split_across_buckets(spark):
    # A third of the rows share one group key; the order column still splits them.
    n = 3000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(-7)).otherwise(F.col("id")).alias("g"), F.col("id").alias("t")
    )
    b = O.deal(df, [O.asc("g"), O.asc("t")], partitions=30)
    assert b.frame.where(F.col("g") == -7).select(O.PART).distinct().count() >= 5
    assert max(b.sizes.values()) <= 4 * 100 and b.rows == n
    got = O.row_numbers(df, [O.asc("t")], "rn", partition_by=["g"], partitions=30)
    hot_positions = sorted(r.rn for r in got.where(F.col("g") == -7).collect())
    assert hot_positions == list(range(1, n // 3 + 1))


def test_partitions_follow_the_order(spark):
    # Made-up keys with quotes, backslashes, line breaks and NULLs.
    words = ["a'b", "c\\d", "e\nf", None, "plain", "x'y\\'z", "", " lead"]
    rows = [(i, words[i % len(words)], i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, w string, k int")
    keys = [O.asc("w"), O.desc("k"), O.asc("id")]
    dealt = O.deal(df, keys, partitions=20)
    places = [r[0] for r in dealt.frame.orderBy(*[k.sort_col() for k in keys]).select(O.PLACE).collect()]
    assert places == sorted(places) and len(dealt.sizes) > 10


def test_groups_of_several_columns_over_many_partitions(spark):
    df = spark.range(400).select("id", (F.col("id") % 3).alias("g"), F.when(F.col("id") % 2 == 0, "x").alias("h"))
    got = O.neighbours(df, [O.desc("id")], {"nxt": "id"}, {"prv": "h"}, partition_by=["g", "h"], partitions=25)
    w = W.partitionBy("g", "h").orderBy(F.desc("id"))
    want = df.withColumn("nxt", F.lead("id").over(w)).withColumn("prv", F.lag("h").over(w))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_no_rows(spark):
    df = spark.range(0).withColumn("v", F.lit(1))
    got, total = O.numbered(df, ["id"], "p")
    assert (got.count(), total) == (0, 0)
    assert O.running_totals(df, ["id"], "v", "c", "r", partition_by=["v"]).count() == 0
