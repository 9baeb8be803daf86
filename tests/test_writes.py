"""Write-side guarantees: reruns, unfinished writes, insert-if-absent, stream restarts, pruning."""

from __future__ import annotations

import datetime as dt
import os
import posixpath
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.plans import maintenance, warehouse
from strata.sources import feeds, tables
from strata.streaming import jobs


def _root(spark) -> str:
    return tempfile.mkdtemp(prefix="strata-writes-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", ""))


def test_versions_and_unfinished_writes(spark):
    table = posixpath.join(_root(spark), "t")
    assert tables.current_version(spark, table) is None
    tables.publish(spark.range(3), table)
    second, n = tables.publish(spark.range(5), table)
    assert n == 5 and tables.current_version(spark, table) == second
    # A version folder without a success marker (a crashed writer) is ignored.
    os.makedirs(os.path.join(table, "version=99999999999999999999-deadbeef"))
    assert tables.read_current(spark, table).count() == 5


def test_versions_are_compressed_for_size(spark):
    path, _ = tables.publish(spark.range(5).coalesce(1), posixpath.join(_root(spark), "t"))
    [part] = [name for name in os.listdir(path.replace("file:", "")) if name.endswith(".parquet")]
    found = pq.ParquetFile(os.path.join(path.replace("file:", ""), part)).metadata.row_group(0).column(0)
    assert found.compression == "ZSTD"


def test_partitioned_versions_are_written_as_rows_come(spark):
    """Rows are not all held back to be sorted by partition before the first one is written."""
    table = posixpath.join(_root(spark), "t")
    local = table.replace("file:", "")

    def files() -> int:
        return sum(name.endswith(".parquet") for _, _, names in os.walk(local) for name in names)

    def rows(_):
        for _ in range(20):
            yield pa.RecordBatch.from_pydict({"found": [-1] * 10_000, "part": [0, 1] * 5_000})
        deadline = time.monotonic() + 20
        while not files() and time.monotonic() < deadline:
            time.sleep(0.1)
        yield pa.RecordBatch.from_pydict({"found": [files()], "part": [2]})

    source = spark.range(1).coalesce(1).mapInArrow(rows, "found bigint, part bigint")
    path, n = tables.publish(source, table, ["part"])
    written = spark.read.parquet(path)
    assert n == 200_001 and written.where("part = 2").first()["found"] > 0
    assert {r["part"]: r["count"] for r in written.groupBy("part").count().collect()} == {0: 100_000, 1: 100_000, 2: 1}


def test_more_partitions_than_a_task_keeps_open(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    many = 3 * tables.OPEN_PARTITIONS
    source = spark.range(1000).coalesce(1).withColumn("part", F.col("id") % many)
    path, n = tables.publish(source, posixpath.join(_root(spark), "t"), ["part"])
    written = spark.read.parquet(path)
    assert n == written.count() == 1000 and written.where(F.col("part") != F.col("id") % many).count() == 0
    assert written.select("id").distinct().count() == 1000 and spark.conf.get(name) == before


def test_bronze_counts_and_rerun(spark, sf0001):
    work = _root(spark)
    first = warehouse.load_bronze(spark, sf0001, work, warehouse.Audit(spark, work))
    again = warehouse.load_bronze(spark, sf0001, work, warehouse.Audit(spark, work))
    assert first == again
    for feed, read, loaded, rejected in first:
        assert read == loaded + rejected
        assert read == feeds.read_table(spark, sf0001, feed).count()
        bronze = warehouse.read_bronze_table(spark, work, feed)
        assert bronze.count() == loaded
        assert bronze.where(feeds.too_long(bronze)).count() == 0
        held = warehouse.read_bronze_table(spark, work, feed, quarantined=True)
        assert held.count() == rejected
        assert held.exceptAll(feeds.read_table(spark, sf0001, feed).where(feeds.too_long(held))).count() == 0


def test_full_refresh_twice_gives_same_counts(spark, sf0001):
    work = _root(spark)
    a = warehouse.full_refresh(spark, sf0001, work).collect()
    b = warehouse.full_refresh(spark, sf0001, work).collect()
    assert len(a) == 16 and all(r.status == "ok" for r in a)
    assert [(r.layer, r.table_name, r.rows_written) for r in a] == [
        (r.layer, r.table_name, r.rows_written) for r in b
    ]
    audit = spark.read.parquet(posixpath.join(work, "audit"))
    assert audit.count() == 32


def test_append_missing_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    source = spark.createDataFrame([(2, "x"), (3, "y"), (3, "y"), (None, "z")], "id bigint, v string")
    once = maintenance.append_missing(target, source, "id")
    rows = sorted(once.collect(), key=lambda r: (r.id is None, r.id or 0, r.v))
    assert [(r.id, r.v) for r in rows] == [(1, "a"), (2, "b"), (3, "y"), (3, "y"), (None, "z")]
    twice = maintenance.append_missing(once, source.where(F.col("id").isNotNull()), "id")
    assert twice.count() == once.count()


def test_clustered_copy_refuses_bad_keys(spark):
    table = posixpath.join(_root(spark), "c")
    bad = spark.createDataFrame([(1,), (1,), (2,)], "k bigint")
    with pytest.raises(ValueError):
        maintenance.clustered_copy(bad, "k", table)
    good = spark.createDataFrame([(3,), (1,), (2,)], "k bigint")
    path = maintenance.clustered_copy(good, "k", table)
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_partition_lookup_prunes(spark, sf001, capsys):
    df = maintenance.partition_lookup(spark, sf001)
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters" in plan and "partition_number" in plan.split("PartitionFilters")[1][:200]
    want = feeds.read_table(spark, sf001, "shop_orders").where(
        F.col("orderdate").isin([dt.date(2023, 2, 2), dt.date(2026, 3, 3)])
    )
    assert df.count() == want.count()


def test_partition_numbers(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 12, 31),), (dt.date(2024, 1, 1),), (dt.date(2026, 8, 9),), (None,)], "d date"
    )
    got = [r[0] for r in df.select(maintenance.partition_of(F.col("d"))).collect()]
    assert got == [1, 2, 4, 1]


def test_migration_keeps_wall_clock(spark):
    df = spark.createDataFrame(
        [(7, dt.datetime(2024, 2, 29, 23, 59, 58, 123456))], "salespersonid bigint, creationtime timestamp_ntz"
    )
    out = maintenance.migrate_columns(df)
    assert out.columns == ["employeeid", "creationtime"]
    assert out.schema["creationtime"].dataType.typeName() == "timestamp"
    r = out.select(F.date_format(F.to_utc_timestamp("creationtime", spark.conf.get("spark.sql.session.timeZone")),
                                 "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    assert r == "2024-02-29 23:59:58.123456"
    assert maintenance.migrate_columns(out).schema == out.schema


def _write_feed(spark, folder: str, name: str, rows) -> None:
    schema = feeds.schema_of("crm_sales_details")
    arrays = {f.name: [r[i] for r in rows] for i, f in enumerate(schema.fields)}
    types = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
    table = pa.table({k: pa.array(v, type=types[schema[k].dataType.simpleString()]) for k, v in arrays.items()})
    pq.write_table(table, os.path.join(folder, name))


def test_sales_stream_restart_neither_loses_nor_repeats(spark):
    folder = tempfile.mkdtemp(prefix="strata-feed-")
    feed = os.path.join(folder, "crm_sales_details.parquet")
    os.mkdir(feed)
    work = _root(spark)
    # Made-up sales lines for the test; the second is a re-sent copy, the third too long.
    batch1 = [
        ("SO1", "P1", 10, 20240105, 20240110, 20240120, 20, 2, 10),
        ("SO1", "P1", 10, 20240105, 20240110, 20240120, 20, 2, 10),
        ("SO" + "9" * 60, "P2", 11, 0, None, 20240101, None, 1, 5),
    ]
    _write_feed(spark, feed, "part-1.parquet", batch1)
    sink = jobs.cleanse_sales_stream(spark, folder, work)
    assert spark.read.parquet(sink).count() == 2
    batch2 = [("SO2", "P3", 12, 20240230, 20240301, 20240302, -5, 3, 7)]
    _write_feed(spark, feed, "part-2.parquet", batch2)
    jobs.cleanse_sales_stream(spark, folder, work)
    jobs.cleanse_sales_stream(spark, folder, work)
    out = spark.read.parquet(sink)
    assert out.count() == 3
    so2 = out.where(F.col("sls_ord_num") == "SO2").first()
    assert so2.sls_order_dt is None and so2.sls_sales == 21
    rejects = spark.read.parquet(posixpath.join(work, "stream", "sales_rejects"))
    assert rejects.count() == 1


def test_bronze_from_csv(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    work = _root(spark)
    # Made-up category rows: CRLF line ends, a quoted comma, one subcategory over 50 characters.
    text = (
        "ID,CAT,SUBCAT,MAINTENANCE\r\n"
        "AC_BR,Accessories,Bike Racks,Yes\r\n"
        'AC_BS,"Accessories, misc",Bike Stands,No \r\n'
        "CL_CA,Clothing," + "C" * 51 + ",No\r\n"
    )
    with open(os.path.join(folder, "erp_px_cat_g1v2.csv"), "w", newline="") as fh:
        fh.write(text)
    out = warehouse.load_bronze(
        spark, folder, work, warehouse.Audit(spark, work), fmt="csv", names=("erp_px_cat_g1v2",)
    )
    assert out == [("erp_px_cat_g1v2", 3, 2, 1)]
    bronze = warehouse.read_bronze_table(spark, work, "erp_px_cat_g1v2")
    assert sorted(r.cat for r in bronze.collect()) == ["Accessories", "Accessories, misc"]
    assert sorted(r.maintenance for r in bronze.collect()) == ["No ", "Yes"]


def test_malformed_csv_lines_are_quarantined_with_their_text(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    work = _root(spark)
    # Made-up demographics: a good line, a date that is none, a missing field and one too many.
    bad = ["CM2,yesterday,F", "CM3,1980-01-01", "CM4,1980-01-01,F,more"]
    with open(os.path.join(folder, "erp_cust_az12.csv"), "w") as fh:
        fh.write("\n".join(["CID,BDATE,GEN", "CM1,1980-01-01,F", *bad, ""]))
    out = warehouse.load_bronze(
        spark, folder, work, warehouse.Audit(spark, work), fmt="csv", names=("erp_cust_az12",)
    )
    assert out == [("erp_cust_az12", 4, 1, 3)]
    assert [r.cid for r in warehouse.read_bronze_table(spark, work, "erp_cust_az12").collect()] == ["CM1"]
    assert sorted(r[0] for r in warehouse.malformed_lines(spark, work, "erp_cust_az12").collect()) == bad
