"""The raw feeds: declared schemas, typed reads and the 50-character quarantine rule.

Feeds are read with their declared schema, never an inferred one.  A row whose text does not fit
the bronze schema (any string longer than ``MAX_TEXT`` characters) is diverted to rejects; every
other row is loaded unchanged.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: Longest text the bronze tables accept, in characters.
MAX_TEXT = 50

#: Column with the text of CSV lines that do not fit the declared schema.
MALFORMED = "_malformed"

#: Declared schemas of the six warehouse feeds and of the shop tables, in column order.
SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING",
    "erp_loc_101": "cid STRING, cntry STRING",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING",
    "employees": (
        "employeeid BIGINT, firstname STRING, lastname STRING, department STRING, "
        "birthdate DATE, gender STRING, salary INT, managerid BIGINT"
    ),
    "shop_customers": (
        "customerid BIGINT, firstname STRING, lastname STRING, country STRING, score INT"
    ),
    "shop_products": "productid BIGINT, product STRING, category STRING, price INT",
    "shop_orders": (
        "orderid BIGINT, productid BIGINT, customerid BIGINT, salespersonid BIGINT, "
        "orderdate DATE, shipdate DATE, orderstatus STRING, shipaddress STRING, "
        "billaddress STRING, quantity INT, sales INT, creationtime TIMESTAMP_NTZ"
    ),
}
SCHEMAS["crm_sales_deliveries"] = "record_id BIGINT, delivery_date DATE, record STRING"
SCHEMAS["shop_orders_archive"] = SCHEMAS["shop_orders"]

#: The six feeds of the warehouse load, CRM first, in load order.
FEEDS = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_101",
    "erp_px_cat_g1v2",
)


def columns_of(name: str) -> list[tuple[str, str]]:
    """(column, Spark SQL type name in lower case) of a declared schema, without a session."""
    pairs = [part.strip().split(" ", 1) for part in SCHEMAS[name].split(",")]
    return [(col, typ.strip().lower()) for col, typ in pairs]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Typed read of one Parquet table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Typed, positional read of a comma-separated feed with one header line.

    Fields bind by position to the declared schema; CRLF line ends are consumed by the reader.
    A line with a value that does not parse, or with too few or too many fields, has its text in
    ``MALFORMED``, which is NULL for all others.
    """
    return (
        spark.read.schema(schema_of(name).add(MALFORMED, "string"))
        .option("columnNameOfCorruptRecord", MALFORMED)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_feed(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A feed from ``folder`` as ``<name>.parquet`` or, with ``fmt="csv"``, ``<name>.csv``."""
    if fmt == "csv":
        return read_csv_feed(spark, posixpath.join(folder, f"{name}.csv"), name)
    return read_table(spark, folder, name)


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def too_long(df: DataFrame, limit: int = MAX_TEXT) -> Column:
    """True when any string field is longer than ``limit`` characters."""
    checks = [F.coalesce(F.length(c) > limit, F.lit(False)) for c in _string_columns(df)]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def accepted(df: DataFrame, limit: int = MAX_TEXT) -> DataFrame:
    """The rows that fit the bronze schema (no string over ``limit`` characters)."""
    return df.where(~too_long(df, limit))


def rejected(df: DataFrame, feed: str, limit: int = MAX_TEXT) -> DataFrame:
    """Rows that do not fit, as (feed, bad_column, bad_length, record).

    ``bad_column`` is the first over-long column in schema order; ``record`` is the row's fields
    joined by commas with NULL written as an empty field.
    """
    strings = _string_columns(df)
    first_bad = F.coalesce(
        *[F.when(F.length(c) > limit, F.lit(c)) for c in strings], F.lit(None).cast("string")
    )
    first_len = F.coalesce(
        *[F.when(F.length(c) > limit, F.length(c)) for c in strings], F.lit(None).cast("int")
    )
    record = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    return df.where(too_long(df, limit)).select(
        F.lit(feed).alias("feed"),
        first_bad.alias("bad_column"),
        first_len.cast("int").alias("bad_length"),
        record.alias("record"),
    )


def read_bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A feed as the bronze table holds it: typed, with over-long rows left out."""
    return accepted(read_table(spark, folder, name))
