"""Structured Streaming jobs over append-only feed folders.

Both jobs are stateless row-by-row transforms, so they need no watermark.  Each sink is a file
sink with its own checkpoint: Spark's file sink commits a batch's files and its offsets together,
so a stop and restart neither loses nor repeats rows.  ``availableNow`` processes everything that
has arrived, in as many batches as needed, then stops; run continuously with a processing-time
trigger instead.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import silver
from strata.plans.warehouse import dataset_folder
from strata.sources import feeds

#: Bytes of new files that a stream takes in one batch, so that many small files cost few batches.
BYTES_PER_BATCH = 8 * 2**30

SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
    "sls_sales", "sls_quantity", "sls_price",
]


def feed_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed in ``folder`` as an append-only stream, oldest first.

    The feed is one file or a folder of part files.  A stream takes a single file only from a
    pattern, so the last letter is written as one that matches nothing but itself.
    """
    return (
        spark.readStream.schema(feeds.schema_of(name))
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
        .option("latestFirst", False)
        .parquet(posixpath.join(folder, f"{name}.parque[t]"))
    )


def run_to_end(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Writes everything that has arrived to a file sink, then stops."""
    q = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    q.awaitTermination()


def cleanse_sales_stream(spark: SparkSession, folder: str, work: str) -> str:
    """Silver rules on the sales feed as a stream: fitting rows to the silver table, over-long
    rows to rejects.  Returns the silver sink folder."""
    stream = feed_stream(spark, folder, "crm_sales_details")
    good = silver.sales(feeds.accepted(stream)).select(*SALES_COLUMNS, "dwh_create_date")
    bad = feeds.rejected(stream, "crm_sales_details")
    sink = posixpath.join(work, "stream", "silver_sales")
    run_to_end(good, sink, posixpath.join(work, "stream", "_checkpoints", "silver_sales"))
    run_to_end(bad, posixpath.join(work, "stream", "sales_rejects"),
         posixpath.join(work, "stream", "_checkpoints", "sales_rejects"))
    return sink


def employee_log_stream(spark: SparkSession, folder: str, work: str) -> str:
    """One log row per arriving employee row: id, 'New EMP added <id>', processing time."""
    stream = feed_stream(spark, folder, "employees")
    log = stream.select(
        "employeeid",
        F.concat(F.lit("New EMP added "), F.col("employeeid").cast("string")).alias("log_msg"),
        F.current_timestamp().cast("timestamp_ntz").alias("logdate"),
    )
    sink = posixpath.join(work, "stream", "employee_log")
    run_to_end(log, sink, posixpath.join(work, "stream", "_checkpoints", "employee_log"))
    return sink


def silver_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    sink = cleanse_sales_stream(spark, folder, dataset_folder(spark, folder))
    return spark.read.parquet(sink).select(*SALES_COLUMNS)


def employee_insert_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    sink = employee_log_stream(spark, folder, dataset_folder(spark, folder))
    return spark.read.parquet(sink)
