"""Quality checks, loads and wide views over small feeds made up for the test, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.functions import dates
from strata.plans import maintenance, warehouse
from strata.sources.feeds import SCHEMAS

D = dt.date
MIDNIGHT = dt.datetime(2020, 1, 1)

FEEDS = {
    "crm_cust_info": [
        (1, "CM1", " Ann ", "Lee", "m ", "F", D(2020, 1, 1)),
        (1, "CM1", "Anna", "Lee", "S", "F", D(2021, 1, 1)),
        (2, "CM2", "Bo", "Ray", None, "x", D(2020, 1, 1)),
        (None, "CM9", "No", "Id", "S", "M", D(2020, 1, 1)),
    ],
    "crm_prd_info": [(10, "CA-TE-T1", "Tent", 50, "M ", MIDNIGHT, None), (11, "CL-RO-R1", "Rope", None, "r", MIDNIGHT, None)],
    "crm_sales_details": [
        ("A", "T1", 1, 20200105, 20200104, 20200201, 100, 2, 50),  # shipped before it was ordered
        ("A", "R1", 1, 20200105, 20200106, 20200104, 0, 3, 7),  # due before it was ordered; amount repaired to 21
        ("B", "T1", 2, 0, 20201399, 20200301, 10, None, None),
        ("B", "T1", 7, -5, None, 20200301, 10, None, None),
    ],
    "erp_cust_az12": [
        ("NASCM1", D(1990, 1, 1), "F"), ("nasCM2", D(1900, 1, 1), "male\r"), ("ZZ7", D(2030, 1, 1), "?"), ("ZZ7", D(2030, 1, 1), "?"), ("CM9", None, None),
    ],
    "erp_loc_101": [("CM-1", "DE"), ("CM-2", "usa ")],
    "erp_px_cat_g1v2": [("CA_TE", "Camp", "Tents", "Yes\r"), ("CL_RO", "Climb", "Ropes", "No")],
    "shop_products": [(1, "Tent", "Camp", 50)],
    "shop_customers": [(1, "Ann", None, "USA", 5), (2, "Bo", "Ray", "Germany", 6), (3, "Cy", "Orr", None, 7)],
    "employees": [(1, "Eve", "Fox", "Sales", None, "F", 10, None)],
    "shop_orders": [
        (i, p, c, e, D(2020, 1, i), None, None, None, None, 1, 10 * i, MIDNIGHT)
        for i, p, c, e in ((1, 1, 1, 1), (2, None, 2, 1), (3, 1, None, None), (4, 9, 3, 9))
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feeds"))
    for name, rows in FEEDS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, expected):
    assert rows(df) == sorted(expected, key=repr)


def test_completed_months_back_in_time(spark):
    cases = [("2024-05-20", "2024-03-21", -2), ("2024-05-20", "2024-03-19", -3), ("2024-01-31", "2024-02-29", 0), ("2020-01-05", "2022-01-05", 24)]
    df = spark.createDataFrame([(D.fromisoformat(a), D.fromisoformat(b)) for a, b, _ in cases], "a date, b date")
    got = df.select(dates.completed("MONTH", "a", "b"), dates.completed("YEAR", "a", "b")).collect()
    assert [tuple(r) for r in got] == [(-2, 0), (-3, 0), (0, 0), (24, 2)]
