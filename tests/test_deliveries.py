"""Delivered CSV records, and the warehouse after them.  The small records are made up for the test."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.plans import deliveries
from strata.sources.feeds import FEEDS, read_table
from strata.sources.records import parse_records

LONG = "x" * 51
RECORDS = {
    "SO1,P1,7,20240102,20240103,20240104,10,1,10\r": None,
    '"a,""b""",P1, 7 ,,,"",-5,+1,0': None,
    'S"O,"",7,20241399,0,0,1,1,1': None,
    "": "fields",
    "SO1,P1,7": "fields",
    "SO1,P1,7,1,1,1,1,1,1,": "fields",
    '"SO1,P1,7,1,1,1,1,1,1': "fields",
    '"SO1" ,P1,7,1,1,1,1,1,1': "fields",
    "SO1,P1,7,1,1,1,1.5,1,1": "type",
    "SO1,P1,7,1,1,1,2147483648,1,1": "type",
    "SO1,P1,9223372036854775808,1,1,1,1,1,1": "type",
    "SO1,P1,7,1,1,1,1,1,1\r\r": "type",
    f"{LONG},P1,x,1,1,1,1,1,1": "type",
    f"{LONG},P1,7,1,1,1,1,1,1": "length",
}


def test_records_are_typed_or_rejected_with_a_reason(spark):
    df = spark.createDataFrame([(r,) for r in RECORDS], "record string")
    got = {r["record"]: r for r in parse_records(df, "crm_sales_details").collect()}
    assert {text: row["reason"] for text, row in got.items()} == RECORDS
    second = got['"a,""b""",P1, 7 ,,,"",-5,+1,0']
    assert tuple(second)[2:] == ('a,"b"', "P1", 7, None, None, None, -5, 1, 0)
    assert tuple(got['S"O,"",7,20241399,0,0,1,1,1'])[2:5] == ('S"O', None, 7)


def test_each_number_of_a_record_is_parsed_once(spark):
    parsed = parse_records(spark.createDataFrame([(r,) for r in RECORDS], "record string"), "crm_sales_details")
    marked = parsed.withColumn("fits", F.col("reason").isNull())
    before = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = marked._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", before)
    assert plan.count("[+-]?[0-9]+") == 7


def test_stream_and_rejects_share_out_all_records(spark, sf0001):
    read = read_table(spark, sf0001, "crm_sales_deliveries").select("record_id")
    for _ in range(2):  # the second run finds nothing new
        lines = deliveries.sales_delivery_stream(spark, sf0001)
    split = lines.select("record_id").unionAll(deliveries.sales_delivery_rejects(spark, sf0001).select("record_id"))
    assert sorted(split.collect()) == sorted(read.collect())


def written_files(folder: str) -> set[str]:
    return {str(p.relative_to(folder)) for p in Path(folder).rglob("*.parquet")}


def test_a_new_delivery_adds_only_its_own_lines(spark, sf0001, scratch):
    for name in FEEDS:
        shutil.copy(f"{sf0001}/{name}.parquet", scratch)
    every = read_table(spark, sf0001, "crm_sales_deliveries")
    days = [r[0] for r in every.select("delivery_date").distinct().orderBy("delivery_date").collect()]
    table = f"{scratch}/crm_sales_deliveries.parquet"
    part = F.col("record_id") % 2 == 0
    every.where(F.col("delivery_date") == days[0]).unionByName(every.where((F.col("delivery_date") == days[1]) & part)).write.parquet(table)
    work = deliveries.refreshed_warehouse(spark, scratch)
    before, stream = written_files(work), deliveries.sales_delivery_stream(spark, scratch).count()
    assert deliveries.refreshed_warehouse(spark, scratch) == work and written_files(work) == before

    # The second day goes on, and a third one comes.
    later = every.where((F.col("delivery_date") == days[1]) & ~part).unionByName(every.where(F.col("delivery_date") == days[2]))
    later.write.mode("append").parquet(table)
    assert deliveries.refreshed_warehouse(spark, scratch) == work
    added = written_files(work) - before
    assert {name.split("/")[0] for name in added} == {"deliveries"} and len({name.split("/")[1] for name in added}) == 1
    ledger = deliveries.delivery_ledger(spark, work)
    assert ledger.where("rows_read != rows_loaded + rows_rejected").isEmpty()
    sizes = {(r.delivery_date, r.rows_read) for r in ledger.collect()}
    halves = every.where(F.col("delivery_date") == days[1]).groupBy(part).count().collect()
    whole = {(d, every.where(F.col("delivery_date") == d).count()) for d in (days[0], days[2])}
    assert sizes == whole | {(days[1], r["count"]) for r in halves}
    assert sum(df.count() for df in deliveries.read_batches(spark, work, "records")) == read_table(spark, scratch, "crm_sales_deliveries").count()

    fitting = parse_records(later, "crm_sales_details").where("reason is null").count()
    folder = Path(deliveries.warehouse.dataset_folder(spark, scratch)) / "delivery-stream"
    landed = written_files(str(folder / "landing"))
    assert deliveries.sales_delivery_stream(spark, scratch).count() == stream + fitting
    assert landed < written_files(str(folder / "landing"))


def test_lost_records_stop_the_load(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1), r) for r in RECORDS], "record_id long, delivery_date date, record string")
    _, counts = deliveries.write_records(rows, f"{scratch}/whole")
    assert counts == {"read": 14, "loaded": 3, "rejected": 11}
    monkeypatch.setattr(deliveries, "parse_records", lambda df, feed: parse_records(df, feed).where("reason is null"))
    with pytest.raises(RuntimeError, match="do not add up"):
        deliveries.write_records(rows, f"{scratch}/lost")


def test_daily_totals_follow_all_deliveries(spark, sf0001, scratch):
    every = read_table(spark, sf0001, "crm_sales_deliveries")
    table = f"{scratch}/crm_sales_deliveries.parquet"
    every.where("delivery_date < '2024-12-27'").write.parquet(table)
    for _ in range(2):
        given = read_table(spark, scratch, "crm_sales_deliveries")
        lines = deliveries.cleansed_lines(given)
        want = lines.groupBy("sls_order_dt").agg(F.countDistinct("sls_ord_num"), F.count("*"), F.sum("sls_quantity"), F.sum("sls_sales"))
        for _ in range(2):  # the second run finds nothing new
            got = deliveries.daily_sales_stream(spark, scratch)
            assert sorted(got.collect(), key=repr) == sorted((tuple(r) for r in want.collect()), key=repr)
        every.where("delivery_date >= '2024-12-27'").write.mode("append").parquet(table)
        spark.catalog.clearCache()


def test_a_batch_that_comes_again_replaces_itself(spark, scratch):
    lines = [(dt.date(2024, 1, 1), "A", 2, 10), (dt.date(2024, 1, 1), "A", None, None), (None, "B", None, None)]
    batch = spark.createDataFrame(lines, "sls_order_dt date, sls_ord_num string, sls_quantity int, sls_sales long")
    for number in (0, 0, 1):
        deliveries.add_to_daily_totals(scratch, batch, number)
    got = deliveries.tables.read_current(spark, f"{scratch}/totals").collect()
    assert {tuple(r) for r in got} == {(None, 1, 2, None, None), (dt.date(2024, 1, 1), 1, 4, 4, 20)}


def test_many_landed_files_share_a_few_batches(spark, scratch):
    days = [(i, dt.date(2024, 1, 1 + i % 8), f"SO{i},P1,7,20240102,20240103,20240104,10,1,10") for i in range(64)]
    given = spark.createDataFrame(days, "record_id long, delivery_date date, record string").repartition(8)
    given.write.parquet(f"{scratch}/crm_sales_deliveries.parquet")
    assert [tuple(r) for r in deliveries.daily_sales_stream(spark, scratch).collect()] == [(dt.date(2024, 1, 2), 64, 64, 64, 640)]
    work = Path(deliveries.warehouse.dataset_folder(spark, scratch).removeprefix("file:")) / "delivery-stream" / "daily"
    assert 1 < len(list((work / "by-order").iterdir())) <= deliveries.BATCHES
