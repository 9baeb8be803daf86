"""Later sales deliveries: CSV records that arrive day by day after the first warehouse load.

Records that do not fit the sales schema are quarantined with their text and the reason; all others
become sales lines.  A delivery adds its own lines to silver and gold and leaves those already
there alone, so its cost grows with the delivery, not with the warehouse.

What is applied is known from a ledger of the warehouse itself: the number of records of each
delivery date.  A date that has more records than that is due, and only records whose ids are new
are taken from it.  So a delivery counts once, however its files are named, moved or written anew.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold, reports, silver, warehouse
from strata.sources import feeds, tables
from strata.sources.records import parse_records
from strata.streaming.jobs import SALES_COLUMNS, run_to_end

SALES, DELIVERIES = "crm_sales_details", "crm_sales_deliveries"
REJECTED = ["record_id", "delivery_date", "record", "reason"]
LEDGER = "delivery_date DATE, rows_read BIGINT, rows_loaded BIGINT, rows_rejected BIGINT"
#: Part files that the stream takes in one batch, at least.
FILES_PER_BATCH = 4
#: Batches in which the stream takes all files that have landed, at most.
BATCHES = 4


def rejected_records(deliveries: DataFrame) -> DataFrame:
    return parse_records(deliveries, SALES).where(F.col("reason").isNotNull()).select(*REJECTED)


def cleansed_lines(deliveries: DataFrame) -> DataFrame:
    """The records that fit, as silver sales lines with their record number and delivery date."""
    return as_silver(parse_records(deliveries, SALES).where(F.col("reason").isNull()))


def as_silver(lines: DataFrame) -> DataFrame:
    return lines.withColumns(silver.cleansed(SALES)).select("record_id", "delivery_date", *SALES_COLUMNS)


def write_records(deliveries: DataFrame, table: str) -> tuple[str, dict[str, int]]:
    """Writes all records, typed, as the next version of ``table``, with the rejects set apart.

    Returns the version and its counts.  Records are counted as they are read, and again, loaded and
    rejected, as they are written; the job fails when the two do not agree.
    """
    source = Observation()
    parsed = parse_records(deliveries.observe(source, F.count(F.lit(1)).alias("read")), SALES)
    rejected = F.col("reason").isNotNull()
    path, seen = tables.publish_observed(
        parsed.withColumn(warehouse.QUARANTINE, rejected), table,
        {"loaded": F.count_if(~rejected), "rejected": F.count_if(rejected)}, [warehouse.QUARANTINE],
    )
    counts = {"read": int(source.get["read"]), **seen}
    if counts["read"] != counts["loaded"] + counts["rejected"]:
        raise RuntimeError(f"records read, loaded and rejected do not add up: {counts}")
    return path, counts


def written_records(spark: SparkSession, path: str, rejected: bool) -> DataFrame:
    """The loaded or the rejected records of a version that :func:`write_records` made."""
    schema = feeds.schema_of(DELIVERIES).add("reason", "string")
    for field in feeds.schema_of(SALES):
        schema = schema.add(field)
    return tables.read_partition(spark, path, warehouse.QUARANTINE, rejected, schema)


def sales_delivery_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Splits all delivered records into a typed sales table and rejects; returns the rejects."""
    table = posixpath.join(warehouse.dataset_folder(spark, folder), "deliveries", "records")
    path, _ = write_records(feeds.read_table(spark, folder, DELIVERIES), table)
    return written_records(spark, path, True).select(*REJECTED)


def not_yet_in(deliveries: DataFrame, present: DataFrame) -> DataFrame | None:
    """The records of ``deliveries`` that ``present`` lacks, or None when there are none.

    ``present`` has ``record_id`` and ``delivery_date``.  Dates are compared by their number of
    records first, so a date that is complete is neither read nor joined.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("delivery_date").alias("day")).agg(F.count(F.lit(1)).alias(name))

    both = counted(deliveries, "given").join(counted(present, "held"), "day", "left")
    # One row for each day of deliveries, so the list stays short.
    due = both.where("given > coalesce(held, 0)").orderBy("day").collect()
    if not due:
        return None
    new = deliveries.where(F.col("delivery_date").isin([row["day"] for row in due]))
    begun = [row["day"] for row in due if row["held"]]
    if begun:
        known = present.where(F.col("delivery_date").isin(begun)).select("record_id")
        new = new.join(known, "record_id", "left_anti").select(*deliveries.columns)
    return new


def land_new(spark: SparkSession, deliveries: DataFrame, landing: str) -> None:
    """Appends the records that ``landing`` lacks, as new files in a folder for each delivery date."""
    present = tables.read_or_empty(spark, landing, deliveries.schema)
    new = not_yet_in(deliveries, present)
    if new is not None:
        new.write.mode("append").partitionBy("delivery_date").parquet(landing)


def arriving_deliveries(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """All deliveries as a stream over a landing table that grows by delivery, and its work folder."""
    work = posixpath.join(warehouse.dataset_folder(spark, folder), "delivery-stream")
    landing = posixpath.join(work, "landing")
    land_new(spark, feeds.read_table(spark, folder, DELIVERIES), landing)
    files = len(tables.read_or_empty(spark, landing, feeds.schema_of(DELIVERIES)).inputFiles())
    in_a_batch = max(FILES_PER_BATCH, -(-files // BATCHES))
    stream = spark.readStream.schema(feeds.schema_of(DELIVERIES)).option("maxFilesPerTrigger", in_a_batch)
    return stream.parquet(landing), work


def sales_delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanses delivered records as a stream.

    Lines and rejects have a sink and a lasting checkpoint each.  A restart goes on where it stopped,
    and a later run reads only the files of deliveries that came since.
    """
    arriving, work = arriving_deliveries(spark, folder)
    for name, rows in (("sales", cleansed_lines(arriving)), ("rejects", rejected_records(arriving))):
        run_to_end(rows, posixpath.join(work, name), posixpath.join(work, "_checkpoints", name))
    return spark.read.parquet(posixpath.join(work, "sales"))


def daily_totals(lines: DataFrame) -> DataFrame:
    """Orders, lines, units and sales per order date, from sums by order date and order number."""
    return lines.groupBy("order_date").agg(
        F.count("order_number").alias("total_orders"), F.sum("_lines").alias("total_lines"),
        F.sum("_quantity").alias("total_quantity"), F.sum("_sales").alias("total_sales"),
    )


def by_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_date", "order_number").agg(
        F.sum("_lines").alias("_lines"), F.sum("_quantity").alias("_quantity"), F.sum("_sales").alias("_sales")
    )


def add_to_daily_totals(work: str, batch: DataFrame, number: int) -> None:
    """Brings the table of daily totals up to date with one batch of cleansed lines.

    The batch is kept as sums by order, under its number, so a batch that is delivered again after a
    stop replaces itself.  Only dates that occur in the batch are added up anew, over all batches.
    """
    spark, sums = batch.sparkSession, posixpath.join(work, "by-order")
    own = by_order(batch.select(
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ord_num").alias("order_number"), F.lit(1).alias("_lines"),
        F.col("sls_quantity").cast("long").alias("_quantity"), F.col("sls_sales").cast("long").alias("_sales"),
    ))
    path, _ = tables.publish(own.sortWithinPartitions("order_date"), posixpath.join(sums, f"{number:09}"))
    touched = spark.read.parquet(path).select(F.col("order_date").alias("_day")).distinct()
    kept = reduce(DataFrame.unionByName, [tables.read_current(spark, folder) for folder in tables.folders(spark, sums)])
    totals = daily_totals(by_order(kept.join(touched, kept["order_date"].eqNullSafe(touched["_day"]), "left_semi")))
    table = posixpath.join(work, "totals")
    if tables.current_version(spark, table):
        before = tables.read_current(spark, table)
        totals = totals.unionByName(before.join(touched, before["order_date"].eqNullSafe(touched["_day"]), "left_anti"))
    tables.publish(totals, table)


def daily_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders, units and sales, kept up to date while deliveries arrive, late orders included."""
    arriving, work = arriving_deliveries(spark, folder)
    work = posixpath.join(work, "daily")
    query = (
        cleansed_lines(arriving).writeStream.foreachBatch(lambda batch, number: add_to_daily_totals(work, batch, number))
        .option("checkpointLocation", posixpath.join(work, "_checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return tables.read_current(spark, posixpath.join(work, "totals"))


def applied_batches(spark: SparkSession, work: str) -> list[str]:
    """Folders of the batches of deliveries that are in the warehouse, oldest first.

    The ledger of a batch is written last, so a batch without one was stopped and does not count.
    """
    batches = posixpath.join(work, "deliveries")
    return [b for b in tables.folders(spark, batches) if tables.current_version(spark, posixpath.join(b, "ledger"))]


def read_batches(spark: SparkSession, work: str, name: str) -> list[DataFrame]:
    return [tables.read_current(spark, posixpath.join(b, name)) for b in applied_batches(spark, work)]


def delivery_ledger(spark: SparkSession, work: str) -> DataFrame:
    """Records read, loaded and rejected by delivery date and batch."""
    ledger = spark.createDataFrame([], LEDGER)
    for batch in read_batches(spark, work, "ledger"):
        ledger = ledger.unionByName(batch)
    return ledger


def apply_deliveries(spark: SparkSession, deliveries: DataFrame, work: str) -> str | None:
    """Adds all deliveries that the warehouse in ``work`` lacks, as one batch; returns its folder.

    Only their own records are read and written: typed records and rejects, silver lines, and fact
    lines with the keys of the written dimensions.
    """
    present = spark.createDataFrame([], "record_id BIGINT, delivery_date DATE")
    for records in read_batches(spark, work, "records"):
        present = present.unionByName(records.select("record_id", "delivery_date"))
    new = not_yet_in(deliveries, present)
    if new is None:
        return None
    batch = tables.new_version_path(posixpath.join(work, "deliveries"))
    path, _ = write_records(new, posixpath.join(batch, "records"))
    lines, _ = tables.publish(as_silver(written_records(spark, path, False)), posixpath.join(batch, "silver_sales"))
    dims = warehouse.written_star(spark, work)
    fact = gold.sales_fact_from(spark.read.parquet(lines), dims.dim_customers, dims.dim_products)
    tables.publish(fact, posixpath.join(batch, "sales_fact"))
    rejected = F.col(warehouse.QUARANTINE)
    counts = spark.read.parquet(path).groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(~rejected).alias("rows_loaded"), F.count_if(rejected).alias("rows_rejected")
    )
    tables.publish(counts, posixpath.join(batch, "ledger"))
    return batch


def refreshed_warehouse(spark: SparkSession, folder: str) -> str:
    """Loads the six feeds, unless they were loaded as they are now, and adds all new deliveries."""
    stamps = [tables.content_stamp(feeds.read_table(spark, folder, name))[:8] for name in feeds.FEEDS]
    work = posixpath.join(warehouse.dataset_folder(spark, folder), "refresh", "-".join(stamps))
    if tables.current_version(spark, posixpath.join(work, "gold", "sales_fact")) is None:
        audit = warehouse.Audit(spark, work)
        warehouse.load_bronze(spark, folder, work, audit)
        warehouse.load_silver(spark, work, audit)
        warehouse.build_gold(spark, work, audit)
    apply_deliveries(spark, feeds.read_table(spark, folder, DELIVERIES), work)
    return work


def warehouse_delivery_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Brings the warehouse up to date with all deliveries and returns the refreshed customer report."""
    work = refreshed_warehouse(spark, folder)
    star = warehouse.written_star(spark, work)
    fact = star.sales_fact
    for added in read_batches(spark, work, "sales_fact"):
        fact = fact.unionByName(added)
    return reports.customer_report(gold.Star(star.dim_customers, star.dim_products, fact))
