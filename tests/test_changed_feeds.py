"""Jobs follow their source tables: folders of part files, grown tables, missing neighbours."""

from __future__ import annotations

import shutil

from strata.plans import maintenance, warehouse
from strata.sources.feeds import read_table
from strata.streaming import jobs


def test_stream_reads_a_feed_stored_as_a_folder(spark, sf0001, scratch):
    employees = read_table(spark, sf0001, "employees")
    employees.repartition(3).write.parquet(f"{scratch}/employees.parquet")
    employees.write.parquet(f"{scratch}/employees_old.parquet")  # another table with a similar name
    got = jobs.employee_insert_log_stream(spark, scratch)
    assert got.count() == employees.count()
    assert jobs.employee_insert_log_stream(spark, scratch).count() == employees.count()


def test_stream_reads_a_feed_stored_as_one_file(spark, sf0001, scratch):
    shutil.copy(f"{sf0001}/employees.parquet", f"{scratch}/employees.parquet")
    got = jobs.employee_insert_log_stream(spark, scratch)
    assert got.count() == read_table(spark, sf0001, "employees").count()


def test_jobs_see_orders_that_arrive_between_two_runs(spark, sf0001, scratch):
    orders, archive = (read_table(spark, sf0001, name) for name in ("shop_orders", "shop_orders_archive"))
    orders.limit(100).write.parquet(f"{scratch}/shop_orders.parquet")
    archive.limit(10).write.parquet(f"{scratch}/shop_orders_archive.parquet")

    def merged() -> int:
        old = [r["orderid"] for r in read_table(spark, scratch, "shop_orders_archive").collect()]
        return len(old) + sum(r["orderid"] not in old for r in read_table(spark, scratch, "shop_orders").collect())

    counted = lambda: sum(r["numberofrows"] for r in maintenance.partition_row_counts(spark, scratch).collect())
    assert counted() == 100 == counted()
    assert maintenance.migrate_order_columns(spark, scratch).count() == 100
    assert maintenance.append_missing_orders(spark, scratch).count() == merged()
    orders.limit(50).write.mode("append").parquet(f"{scratch}/shop_orders.parquet")
    archive.limit(10).write.mode("append").parquet(f"{scratch}/shop_orders_archive.parquet")
    assert counted() == 150
    assert maintenance.migrate_order_columns(spark, scratch).count() == 150
    assert maintenance.append_missing_orders(spark, scratch).count() == merged()


def test_error_between_two_tables_is_in_the_audit(spark, scratch, monkeypatch):
    def broken(*_):
        raise OSError("silver tables cannot be listed")

    monkeypatch.setattr(warehouse, "load_bronze", lambda *_: [])
    monkeypatch.setattr(warehouse, "load_silver", broken)
    got = warehouse.full_refresh(spark, scratch, scratch).collect()
    assert [(r["layer"], r["status"]) for r in got] == [("silver", "failed")]
