"""Hand-worked cleansing and calendar cases, on rows the tests build (odd rows included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import dates as D
from strata.functions import numbers as N
from strata.functions import text as T
from strata.operators.dedupe import keep_first, keep_latest, tag_occurrences
from strata.operators.hierarchy import levels
from strata.operators.relational import left_join, not_in
from strata.operators import ordering as O


def test_amount_repairs(spark):
    cases = [
        (20, 2, 10, 20, 10), (None, 2, 10, 20, 10), (-5, 2, 10, 20, 10), (25, 2, 10, 20, 10),
        (25, 2, None, 25, 12), (20, 2, -10, 20, 10), (50, 2, -10, 20, 25), (20, 2, 0, 0, 10),
        (None, 2, -10, 20, None), (-7, 2, None, None, -3), (20, 0, None, 20, None),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "s int, q int, p int")
    got = df.select(
        N.repaired_sales("s", "q", "p").alias("s2"), N.repaired_price("s", "q", "p").alias("p2")
    ).collect()
    assert [(r.s2, r.p2) for r in got] == [(c[3], c[4]) for c in cases]


def test_int_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (5489,), (None,), (20231399,), (-1234567,)], "d int")
    got = [r[0] for r in df.select(D.parse_int_date("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_codes_and_countries(spark):
    df = spark.createDataFrame(
        [(" f ", "female\r", "de"), ("Female", "M", "USA\r"), ("", "?", " "), (None, None, " France ")],
        "crm string, erp string, c string",
    )
    got = df.select(
        T.standardize_code("crm", T.CRM_GENDER), T.standardize_code("erp", T.ERP_GENDER),
        T.standardize_country("c"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Female", "Female", "Germany"), ("N/A", "Male", "United States"),
        ("N/A", "N/A", "N/A"), ("N/A", "N/A", "France"),
    ]


def test_keys(spark):
    df = spark.createDataFrame([("NASAW01", "AW-01", "AB-CD-XY-100")], "a string, b string, k string")
    r = df.select(
        T.strip_prefix("a", "NAS"), F.replace("b", F.lit("-"), F.lit("")), T.category_of("k"), T.number_of("k")
    ).first()
    assert tuple(r) == ("AW01", "AW01", "AB_CD", "XY-100")


def test_calendar_spans_and_weeks(spark):
    df = spark.createDataFrame([(dt.date(2023, 12, 31), dt.date(2024, 1, 1))], "a date, b date")
    r = df.select(
        D.year_boundaries("a", "b"), D.month_boundaries("a", "b"),
        D.completed("YEAR", F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")),
    ).first()
    assert tuple(r) == (1, 1, 0)
    w = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 5),), (dt.date(2024, 12, 31),)], "d date")
    assert [x[0] for x in w.select(D.week_from_sunday("d")).collect()] == [0, 1, 52]


def test_keep_latest_and_first(spark):
    rows = [(1, dt.date(2024, 1, 1), "a"), (1, dt.date(2024, 3, 1), "b"), (1, None, "c"), (None, None, "d")]
    df = spark.createDataFrame(rows, "k int, d date, v string")
    assert [tuple(r) for r in keep_latest(df, ["k"], "d").collect()] == [(1, dt.date(2024, 3, 1), "b")]
    first = sorted(keep_first(df, ["k"], "d").collect(), key=lambda r: (r.k is None, r.k))
    assert [r.v for r in first] == ["c", "d"]


def test_keep_latest_moves_each_column_once(spark):
    day = dt.date(2024, 3, 1)
    # Unknown dates lose, ties go to the greatest other columns (unknown lowest), repeated rows give one.
    rows = [("a", None, 1, day), ("a", 5, 1, day), ("z", 9, 1, None), (None, 7, 2, None), (None, 7, 2, None), ("b", 1, None, day)]
    df = spark.createDataFrame(rows, "v string, n int, k int, d date")
    latest = keep_latest(df, ["k"], "d")
    assert latest.columns == df.columns
    assert sorted(tuple(r) for r in latest.select("k", "v", "n", "d").collect()) == [(1, "a", 5, day), (2, None, 7, None)]
    assert keep_latest(df, ["k"], "d", drop_null_keys=False).count() == 3
    aggregate = next(x for x in latest._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in x)
    assert aggregate.count("n#") == 1


def test_not_in_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    r1 = spark.createDataFrame([(1,)], "k int")
    r2 = spark.createDataFrame([(1,), (None,)], "k int")
    r3 = spark.createDataFrame([], "k int")
    assert [r.k for r in not_in(left, "k", r1, "k").collect()] == [2]
    assert not_in(left, "k", r2, "k").count() == 0
    assert not_in(left, "k", r3, "k").count() == 3


def test_left_join_keeps_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (3, "y")], "rk int, w string")
    got = sorted((r.v, r.w) for r in left_join(left, right, ["k"], ["rk"]).collect())
    assert got == [("a", "x"), ("b", None), ("c", "y")]


def test_occurrence_tags(spark):
    rows = [(1, i) for i in range(6)] + [(None, 0), (2, 5)]
    df = spark.createDataFrame(rows, "k int, t int")
    got = tag_occurrences(df, ["k"], [O.asc("t")], "n", "tag", partitions=3)
    tags = {(r.k, r.t): r.tag for r in got.collect()}
    assert [tags[(1, i)] for i in range(6)] == ["UNIQUE", "DUPLICATE1", "DUPLICATE2", "DUPLICATE3", "N/A", "N/A"]
    assert tags[(None, 0)] == "UNIQUE" and tags[(2, 5)] == "UNIQUE"


def test_hierarchy_levels(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 1)]  # 5 orphaned, 6-7 a cycle
    df = spark.createDataFrame(rows, "id bigint, parent bigint")
    got = {r.id: r.level for r in levels(df, "id", "parent").collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 8: 2}


def test_percent_label(spark):
    df = spark.createDataFrame([(1, 4), (3, 40), (1, 3), (0, 0), (None, 5)], "p bigint, w bigint")
    got = [r[0] for r in df.select(N.percent_label("p", "w")).collect()]
    assert got == ["25%", "7.5%", "33.33%", None, None]


def test_elapsed_units_against_python(spark):
    from strata.functions.dates import completed

    def months(a: dt.datetime, b: dt.datetime) -> int:
        short = (b.day, b.time()) < (a.day, a.time())
        return 12 * (b.year - a.year) + b.month - a.month - short

    pairs = [
        (dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29)),
        (dt.datetime(2024, 1, 31, 10), dt.datetime(2024, 3, 31, 9, 59, 59)),
        (dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2025, 1, 1)),
        (dt.datetime(2024, 5, 20), dt.datetime(2024, 3, 21)),  # end before start
        (dt.datetime(2020, 2, 29), dt.datetime(2021, 2, 28)),
    ]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(
        completed("MONTH", "a", "b").alias("m"), completed("DAY", "a", "b").alias("d"),
        completed("SECOND", "a", "b").alias("s"),
    ).collect()
    for (a, b), r in zip(pairs, got):
        assert r.m == months(a, b)
        secs = (b - a).total_seconds()
        assert r.s == int(secs)
        assert r.d == int(secs / 86400)


def test_hierarchy_deep_chain_and_duplicates(spark):
    # A 40-level chain, a branch under it, and a manager id held by two rows.
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 41)] + [(100, 20), (200, 300), (300, 1), (300, 2), (400, 300)]
    df = spark.createDataFrame(rows, "id bigint, parent bigint")
    got = sorted((r.id, r.level) for r in levels(df, "id", "parent").collect())
    want = sorted([(i, i) for i in range(1, 41)] + [(100, 21), (300, 2), (300, 3), (200, 3), (200, 4), (400, 3), (400, 4)])
    assert got == want
