"""Table maintenance jobs on the shop tables: range partitioning, pruned lookups, column
migration, clustered snapshots, insert-if-absent and published views.

All writes go through ``strata.sources.tables`` (new versions, never in-place overwrites), so a
job may read a table and publish its next version in one run.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedupe import key_violations
from strata.plans import shop
from strata.plans.warehouse import dataset_folder
from strata.sources import tables
from strata.sources.feeds import read_table

#: Year-end bounds of the range-partitioned orders table: n bounds give n + 1 partitions.
PARTITION_BOUNDS = (dt.date(2023, 12, 31), dt.date(2024, 12, 31), dt.date(2025, 12, 31))
PARTITIONED_SCHEMA = "orderid BIGINT, orderdate DATE, sales INT, partition_number INT"


def partition_of(col: Column, bounds: Sequence[dt.date] = PARTITION_BOUNDS) -> Column:
    """1-based range partition: a value equal to a bound goes to the lower one, NULL to the first."""
    expr = F.when(col.isNull() | (col <= F.lit(bounds[0])), 1)
    for i, b in enumerate(bounds[1:], start=2):
        expr = expr.when(col <= F.lit(b), i)
    return expr.otherwise(len(bounds) + 1).cast("int")


def partition_for(value: dt.date, bounds: Sequence[dt.date] = PARTITION_BOUNDS) -> int:
    for i, b in enumerate(bounds, start=1):
        if value <= b:
            return i
    return len(bounds) + 1


def _table(spark: SparkSession, folder: str, name: str) -> str:
    return posixpath.join(dataset_folder(spark, folder), "shop", name)


def _partitioned_table(spark: SparkSession, folder: str) -> str:
    """The partitioned orders table of the orders as they are now; changed orders get a new one."""
    stamp = tables.content_stamp(read_table(spark, folder, "shop_orders"))
    return _table(spark, folder, posixpath.join("orders_partitioned", stamp))


def write_range_partitioned(spark: SparkSession, folder: str) -> str:
    """Writes (orderid, orderdate, sales, partition_number) physically partitioned by range."""
    rows = read_table(spark, folder, "shop_orders").select(
        "orderid", "orderdate", "sales", partition_of(F.col("orderdate")).alias("partition_number")
    )
    path, _ = tables.publish(rows, _partitioned_table(spark, folder), ["partition_number"])
    return path


def _partitioned(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    path = None if refresh else tables.current_version(spark, _partitioned_table(spark, folder))
    path = path or write_range_partitioned(spark, folder)
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(path)


def orders_range_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    return _partitioned(spark, folder, refresh=True)


def partition_lookup(
    spark: SparkSession, folder: str, dates: Sequence[str] = ("2023-02-02", "2026-03-03")
) -> DataFrame:
    """Orders on the given dates, reading only the partitions those dates fall in."""
    days = [dt.date.fromisoformat(d) for d in dates]
    parts = sorted({partition_for(d) for d in days})
    t = _partitioned(spark, folder)
    return t.where(F.col("partition_number").isin(parts) & F.col("orderdate").isin(days))


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per partition, empty partitions included (0)."""
    counts = _partitioned(spark, folder).groupBy("partition_number").agg(
        F.count(F.lit(1)).alias("_n")
    )
    every = spark.range(1, len(PARTITION_BOUNDS) + 2).select(F.col("id").cast("int").alias("partition_number"))
    return every.join(counts, "partition_number", "left").select(
        "partition_number", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("numberofrows")
    )


def migrate_columns(df: DataFrame) -> DataFrame:
    """creationtime becomes a zoned timestamp of the same wall clock in UTC; salespersonid is
    renamed employeeid.  Already-migrated input passes through unchanged."""
    if "salespersonid" in df.columns:
        df = df.withColumnRenamed("salespersonid", "employeeid")
    if df.schema["creationtime"].dataType.typeName() == "timestamp_ntz":
        t = F.col("creationtime")
        seconds = F.date_format(t, "ss.SSSSSS").cast("decimal(8,6)")
        zoned = F.make_timestamp(
            F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), seconds, F.lit("UTC")
        )
        df = df.withColumn("creationtime", zoned)
    return df


def migrate_order_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Migrates all orders and publishes them as the next version of the orders table."""
    path, _ = tables.publish(migrate_columns(read_table(spark, folder, "shop_orders")), _table(spark, folder, "orders"))
    return spark.read.parquet(path)


def clustered_copy(df: DataFrame, key: str, table: str) -> str:
    """Fails when ``key`` is NULL or repeats; otherwise writes a copy clustered by ``key``."""
    if key_violations(df, [key]).limit(1).count():
        raise ValueError(f"{key} is NULL or repeated; refusing to write the clustered copy")
    path, _ = tables.write_clustered(df, [key], table)
    return path


def customers_clustered_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key check, then a copy range-clustered and sorted by customer id."""
    customers = read_table(spark, folder, "shop_customers")
    path = clustered_copy(customers, "customerid", _table(spark, folder, "customers_clustered"))
    return spark.read.parquet(path)


def append_missing(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target rows plus source rows whose key is in no target row (NULL keys always go in)."""
    keys = target.select(F.col(key).alias("_am_key")).where(F.col("_am_key").isNotNull()).distinct()
    new = source.join(keys, source[key] == keys["_am_key"], "left_anti")
    return target.unionByName(new.select(*target.columns))


def append_missing_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The archive with the live orders it lacks, published as the next version of its table."""
    archive, live = (read_table(spark, folder, name) for name in ("shop_orders_archive", "shop_orders"))
    path, _ = tables.publish(append_missing(archive, live, "orderid"), _table(spark, folder, "orders_archive"))
    return spark.read.parquet(path)


def order_details_view(spark: SparkSession, folder: str) -> DataFrame:
    """The wide order view, saved as a table."""
    path, _ = tables.publish(shop.order_details(spark, folder), _table(spark, folder, "order_details"))
    return spark.read.parquet(path)


def order_details_view_written(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the wide order view twice and returns what a reader finds in the table afterwards.

    The second version replaces the first once it is complete; until then readers see the first.
    """
    for _ in range(2):
        order_details_view(spark, folder)
    return tables.read_current(spark, _table(spark, folder, "order_details"))


def drop_view(spark: SparkSession, name: str) -> bool:
    """Removes a published view; True when it existed."""
    return spark.catalog.dropTempView(name)


def order_details_excluding_country(spark: SparkSession, folder: str, excluded: str = "USA") -> DataFrame:
    """The wide view without one country, published as a named temporary view."""
    details = shop.order_details(spark, folder)
    shop.order_details_excluding(details, excluded).createOrReplaceTempView("order_details_excluding_country")
    return spark.table("order_details_excluding_country")
