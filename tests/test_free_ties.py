"""Queries whose definitions leave ties free, checked by the properties that are fixed."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from strata.sources import feeds
from strata.streaming import jobs

from .oracle import duck


def test_rejects_complete_the_feeds(spark, sf001):
    for feed in feeds.FEEDS:
        raw = feeds.read_table(spark, sf001, feed)
        rej = feeds.rejected(raw, feed)
        assert rej.count() + feeds.accepted(raw).count() == raw.count()
        assert rej.where(F.col("bad_length") <= feeds.MAX_TEXT).count() == 0


def test_employee_log_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="strata-log-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", ""))
    sink = jobs.employee_log_stream(spark, sf0001, work)
    jobs.employee_log_stream(spark, sf0001, work)
    log = spark.read.parquet(sink)
    emp = feeds.read_table(spark, sf0001, "employees")
    assert log.count() == emp.count()
    assert log.where(F.col("logdate").isNull()).count() == 0
    bad = log.where(F.col("employeeid").isNotNull() & (F.col("log_msg") != F.concat(F.lit("New EMP added "), F.col("employeeid").cast("string"))))
    assert bad.count() == 0


def test_elapsed_months_complete_only(spark):
    df = spark.createDataFrame([("2024-01-31 00:00:00", "2024-02-29 00:00:00")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    from strata.functions.dates import completed

    assert df.select(completed("MONTH", "a", "b")).first()[0] == 0
