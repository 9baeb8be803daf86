"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "crm_cust_info crm_prd_info crm_sales_details erp_cust_az12 erp_loc_101 erp_px_cat_g1v2 "
    "employees shop_customers shop_products shop_orders shop_orders_archive"
).split()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, columns=None):
    got = rows_of_spark(df.select(*columns) if columns else df)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want_raw = cur.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        want_raw = [tuple(r[i] for i in idx) for r in want_raw]
    want = sorted((tuple(_norm(v) for v in r) for r in want_raw), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diff_a = [r for r in got if r not in want][:5]
        diff_b = [r for r in want if r not in got][:5]
        raise AssertionError(f"rows differ; spark-only {diff_a}; sql-only {diff_b}")
