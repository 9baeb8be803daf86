"""Payroll below employees, margins and baskets over small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from strata.plans.assortment import bought_together, margin_by_year
from strata.plans.staff import reports_below

D = dt.date


def below(manager_of: dict[int, int | None], who: int) -> set[int]:
    found, new = set(), {who}
    while new:
        new = {e for e, m in manager_of.items() if m in new} - found
        found |= new
    return found - {who}


@pytest.mark.parametrize("seed", range(3))
def test_everybody_below_counts_once(spark, seed):
    rng = random.Random(seed)
    # Random managers give chains, cycles, unknown managers (over 40) and self-management.
    managers = {i: rng.choice([None, i - 1, i - 1, rng.randint(1, 44)]) or None for i in range(1, 41)}
    salary = {i: rng.choice([None, i * 10]) for i in managers}
    df = spark.createDataFrame(
        [(i, "é", "b", salary[i], m) for i, m in managers.items()],
        "employeeid bigint, firstname string, lastname string, salary int, managerid bigint",
    )
    expected = {}
    for i in managers:
        under = below(managers, i)
        direct = sum(m == i and e != i for e, m in managers.items())
        expected[i] = ("É B", direct, len(under), sum(salary[e] or 0 for e in under))
    assert {r[0]: tuple(r)[1:] for r in reports_below(df).collect()} == expected


def test_each_sale_is_costed_at_the_version_of_its_day(spark):
    versions = spark.createDataFrame(
        [("A", D(2020, 1, 1), 5), ("A", D(2020, 1, 1), 6), ("A", D(2020, 6, 1), 9)],
        "prd_key string, prd_start_dt date, prd_cost int",
    )
    sales = spark.createDataFrame(
        [
            ("A", D(2019, 12, 31), 10, 1), ("A", D(2020, 5, 31), 10, 1), ("A", D(2020, 6, 1), 20, 2),
            ("A", D(2020, 6, 1), None, 2), ("A", None, 10, 1), ("B", D(2020, 6, 1), 10, 1),
        ],
        "sls_prd_key string, sls_order_dt date, sls_sales bigint, sls_quantity int",
    )
    assert sorted(tuple(r) for r in margin_by_year(sales, versions).collect()) == [
        (2019, "A", 0, 0, 0, 1),
        (2020, "A", 30, 24, 6, 1),
        (2020, "B", 0, 0, 0, 1),
    ]


def test_baskets_count_a_product_once_per_order(spark):
    lines = [("1", "A"), ("1", "B"), ("1", "A"), ("2", "A"), ("3", "B"), ("3", "?"), (None, "A"), ("4", "?")]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")
    products = spark.createDataFrame([("A",), ("A",), ("B",)], "product_number string")
    assert [tuple(r) for r in bought_together(sales, products).collect()] == [("A", "B", 1, 2, 2, 0.75)]
