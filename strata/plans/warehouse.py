"""The warehouse load: bronze, silver, gold and the customer report, with a load audit.

Every layer writes versioned tables (``strata.sources.tables``), so a rerun, or a rerun after a
crash, leaves readers with the same rows.  Row counts are observed during the writes.  Each
written table appends one audit row (counts, seconds, status and error text) to an append-only
audit table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import posixpath
import time
import traceback
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.plans import gold, reports, silver
from strata.session import work_folder
from strata.sources import feeds, tables

AUDIT_SCHEMA = (
    "run_id STRING, layer STRING, table_name STRING, rows_read BIGINT, rows_written BIGINT, "
    "rows_rejected BIGINT, status STRING, seconds DOUBLE, error STRING, logged_at TIMESTAMP_NTZ"
)


def dataset_folder(spark: SparkSession, source: str) -> str:
    """Shared work folder for the warehouse built from one source folder."""
    path = os.path.abspath(source) if "://" not in source else source
    tag = hashlib.sha1(path.encode()).hexdigest()[:12]
    name = posixpath.basename(path.rstrip("/")) or "feeds"
    return work_folder(spark, "warehouse", f"{name}-{tag}")


class Audit:
    """Collects audit rows of one run and appends them to ``<work>/audit``."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.table = posixpath.join(work, "audit")
        self.run_id = uuid.uuid4().hex
        self.rows: list[tuple] = []

    def record(self, layer, table, rows_read, rows_written, rows_rejected, status, seconds, error=None):
        row = (
            self.run_id, layer, table, rows_read, rows_written, rows_rejected, status,
            float(seconds), error, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        )
        self.rows.append(row)
        tables.append(self.spark.createDataFrame([row], AUDIT_SCHEMA), self.table)

    def frame(self) -> DataFrame:
        return self.spark.createDataFrame(self.rows, AUDIT_SCHEMA)


def _timed(audit: Audit, layer: str, table: str, fn):
    start = time.monotonic()
    try:
        result = fn()
    except Exception as exc:
        audit.record(layer, table, None, None, None, "failed", time.monotonic() - start,
                     f"{type(exc).__name__}: {exc}\n{traceback.format_exc(limit=3)}")
        raise
    return result, time.monotonic() - start


# --- Layers ---------------------------------------------------------------------------------------


#: Partition column that splits a bronze version into loaded and quarantined rows.
QUARANTINE = "_quarantined"


def load_bronze(
    spark: SparkSession,
    source: str,
    work: str,
    audit: Audit,
    fmt: str = "parquet",
    names: tuple[str, ...] = feeds.FEEDS,
) -> list[tuple]:
    """Typed feeds (Parquet, or CSV with a header line) into bronze; rows with over-long
    text and malformed CSV lines are quarantined.

    One pass per feed: every row is flagged, the version is written partitioned by the flag, and
    the read and rejected counts are observed during that write.  The accepted partition is the
    bronze table; the quarantined partition is the reject location.  A CSV parse is checkpointed
    first, so column pruning cannot hide a malformed row from the split.
    Returns (feed, read, loaded, rejected) per feed.
    """
    out = []
    for feed in names:
        def run(feed=feed):
            raw = feeds.read_feed(spark, source, feed, fmt)
            if fmt == "csv":
                raw = raw.checkpoint(eager=True)
            unfit = feeds.too_long(raw)
            if feeds.MALFORMED in raw.columns:
                unfit = unfit | F.col(feeds.MALFORMED).isNotNull()
            flagged = raw.withColumn(QUARANTINE, unfit)
            _, seen = tables.publish_observed(
                flagged,
                posixpath.join(work, "bronze", feed),
                {"rows": F.count(F.lit(1)), "rejected": F.sum(F.col(QUARANTINE).cast("long"))},
                [QUARANTINE],
            )
            return seen["rows"] - seen["rejected"], seen["rejected"]

        (loaded, rejected), secs = _timed(audit, "bronze", feed, run)
        audit.record("bronze", feed, loaded + rejected, loaded, rejected, "ok", secs)
        out.append((feed, loaded + rejected, loaded, rejected))
    return out


def read_bronze_table(
    spark: SparkSession, work: str, feed: str, quarantined: bool = False, schema: StructType | None = None
) -> DataFrame:
    """The loaded (or quarantined) rows of the current bronze version of ``feed``."""
    version = tables.current_version(spark, posixpath.join(work, "bronze", feed))
    if version is None:
        raise FileNotFoundError(f"no bronze version of {feed}")
    return tables.read_partition(spark, version, QUARANTINE, quarantined, schema or feeds.schema_of(feed))


def malformed_lines(spark: SparkSession, work: str, feed: str) -> DataFrame:
    """The text of the quarantined CSV lines of ``feed`` that do not fit its schema."""
    text = StructType().add(feeds.MALFORMED, "string")
    return read_bronze_table(spark, work, feed, True, text).where(F.col(feeds.MALFORMED).isNotNull())


def load_silver(spark: SparkSession, work: str, audit: Audit, as_of=silver.AS_OF) -> list[tuple]:
    """Six silver tables from the current bronze versions.  A failed table leaves the others
    published; the first error is raised after all six were tried."""
    out, first_error = [], None
    for feed, builder in silver.BUILDERS.items():
        def run(feed=feed, builder=builder):
            bronze = read_bronze_table(spark, work, feed)
            return tables.publish(builder(bronze, as_of), posixpath.join(work, "silver", feed))[1]

        try:
            rows, secs = _timed(audit, "silver", feed, run)
        except Exception as exc:
            first_error = first_error or exc
            continue
        audit.record("silver", feed, None, rows, None, "ok", secs)
        out.append((feed, rows))
    if first_error is not None:
        raise first_error
    return out


def build_gold(spark: SparkSession, work: str, audit: Audit) -> list[tuple]:
    """Dimensions first, then the fact from the *written* dimensions, so its keys match them."""
    s = {f: tables.read_current(spark, posixpath.join(work, "silver", f)) for f in silver.BUILDERS}
    def target(name: str) -> str:
        return posixpath.join(work, "gold", name)

    out = []

    def dims():
        c = tables.publish(
            gold.dim_customers_from(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_101"]),
            target("dim_customers"),
        )
        return c

    (path_c, n_c), secs = _timed(audit, "gold", "dim_customers", dims)
    audit.record("gold", "dim_customers", None, n_c, None, "ok", secs)
    out.append(("dim_customers", n_c))

    def dimp():
        return tables.publish(
            gold.dim_products_from(s["crm_prd_info"], s["erp_px_cat_g1v2"]), target("dim_products")
        )

    (path_p, n_p), secs = _timed(audit, "gold", "dim_products", dimp)
    audit.record("gold", "dim_products", None, n_p, None, "ok", secs)
    out.append(("dim_products", n_p))

    def fact():
        dim_c, dim_p = spark.read.parquet(path_c), spark.read.parquet(path_p)
        return tables.publish(
            gold.sales_fact_from(s["crm_sales_details"], dim_c, dim_p), target("sales_fact")
        )

    (_, n_f), secs = _timed(audit, "gold", "sales_fact", fact)
    audit.record("gold", "sales_fact", None, n_f, None, "ok", secs)
    out.append(("sales_fact", n_f))
    return out


def written_star(spark: SparkSession, work: str) -> gold.Star:
    def g(name: str) -> DataFrame:
        return tables.read_current(spark, posixpath.join(work, "gold", name))

    return gold.Star(g("dim_customers"), g("dim_products"), g("sales_fact"))


def write_report(spark: SparkSession, work: str, audit: Audit) -> tuple[str, int]:
    def run():
        return tables.publish(
            reports.customer_report(written_star(spark, work)),
            posixpath.join(work, "report", "customer_report"),
        )

    (path, rows), secs = _timed(audit, "report", "customer_report", run)
    audit.record("report", "customer_report", None, rows, None, "ok", secs)
    return path, rows


def full_refresh(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Bronze, silver, gold, report in order; stops at the first failed layer.  Returns the audit."""
    audit = Audit(spark, work)
    steps = {
        "bronze": lambda: load_bronze(spark, source, work, audit),
        "silver": lambda: load_silver(spark, work, audit),
        "gold": lambda: build_gold(spark, work, audit),
        "report": lambda: write_report(spark, work, audit),
    }
    for layer, load in steps.items():
        try:
            load()
        except Exception as error:
            # A failed table has its own row; an error between two tables gets one for the layer.
            if not audit.frame().where((F.col("layer") == layer) & (F.col("status") == "failed")).count():
                audit.record(layer, "all", None, None, None, "failed", 0.0, repr(error))
            break
    return audit.frame().select(
        "layer", "table_name", "rows_written", "status", "seconds"
    )


# --- Query entry points ---------------------------------------------------------------------------


def load_bronze_query(spark: SparkSession, folder: str) -> DataFrame:
    work = dataset_folder(spark, folder)
    rows = load_bronze(spark, folder, work, Audit(spark, work))
    return spark.createDataFrame(
        rows, "feed STRING, rows_read BIGINT, rows_loaded BIGINT, rows_rejected BIGINT"
    )


def load_silver_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze from the feeds, then silver; returns the silver row counts."""
    work = dataset_folder(spark, folder)
    audit = Audit(spark, work)
    load_bronze(spark, folder, work, audit)
    rows = load_silver(spark, work, audit)
    return spark.createDataFrame(rows, "table_name STRING, rows_written BIGINT")


def build_gold_star_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver and the gold star from the feeds; returns the gold row counts."""
    work = dataset_folder(spark, folder)
    audit = Audit(spark, work)
    load_bronze(spark, folder, work, audit)
    load_silver(spark, work, audit)
    rows = build_gold(spark, work, audit)
    return spark.createDataFrame(rows, "table_name STRING, rows_written BIGINT")


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the six silver tables and the three gold tables, for reconciliation: silver
    sales and the fact must agree unless a key matches several dimension rows.

    Every table is built once, and its rows are counted while they are written.
    """
    work = dataset_folder(spark, folder)
    audit = Audit(spark, work)
    load_bronze(spark, folder, work, audit)
    layers = {"silver": load_silver(spark, work, audit), "gold": build_gold(spark, work, audit)}
    rows = [(layer, *counted) for layer, tables_written in layers.items() for counted in tables_written]
    return spark.createDataFrame(rows, "layer STRING, table_name STRING, row_count BIGINT")


def customer_report_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report, built from the feeds and written as a table for readers."""
    work = dataset_folder(spark, folder)
    audit = Audit(spark, work)
    star = gold.star_from_feeds(spark, folder)

    def run():
        # The report reads its lines twice, so they are joined with the dimensions once and written.
        lines = star.sales_fact.select(*reports.CUSTOMER_REPORT_LINES)
        path, _ = tables.publish(lines, posixpath.join(work, "report", "customer_report_lines"))
        written = gold.Star(star.dim_customers, star.dim_products, spark.read.parquet(path))
        return tables.publish(reports.customer_report(written), posixpath.join(work, "report", "customer_report"))

    (path, rows), secs = _timed(audit, "report", "customer_report", run)
    audit.record("report", "customer_report", None, rows, None, "ok", secs)
    return spark.read.parquet(path)


def warehouse_full_refresh_query(spark: SparkSession, folder: str) -> DataFrame:
    return full_refresh(spark, folder, dataset_folder(spark, folder))


def bronze_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows of all six feeds with the first over-long column, its length and the record."""
    parts = [feeds.rejected(feeds.read_table(spark, folder, f), f) for f in feeds.FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    work = dataset_folder(spark, folder)
    path, _ = tables.publish(out, posixpath.join(work, "rejects", "_all_feeds"), ["feed"])
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


def customer_report_from_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the warehouse up to gold, then computes the customer report from the saved tables."""
    build_gold_star_query(spark, folder)
    return reports.customer_report(written_star(spark, dataset_folder(spark, folder)))


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every audit row written for the warehouse of ``folder``."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(posixpath.join(dataset_folder(spark, folder), "audit")).where(
        F.col("run_id").isNotNull()
    )
