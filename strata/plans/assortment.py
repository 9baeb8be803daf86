"""Products over time and together: yearly margins and market baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from strata.operators.relational import scalars, semi_join, sized_for_broadcast
from strata.plans import silver

#: Sales lines whose baskets one task compares.
LINES_PER_TASK = 250_000


def margin_by_year(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Sales, cost and margin by year and product, at the cost in force on each order date.

    Sales lines are summed by product and day first; each sum then meets the one product version
    whose time spans that day.  Lines before the first version, of unknown products or without an
    amount or quantity are only counted.
    """
    known = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = sales.where(F.col("sls_order_dt").isNotNull()).groupBy("sls_prd_key", "sls_order_dt").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(known, 1)).alias("_known"),
        F.sum(F.when(known, F.col("sls_sales"))).alias("_sales"),
        F.sum(F.when(known, F.col("sls_quantity"))).alias("_units"),
    )
    starts = versions.groupBy("prd_key", "prd_start_dt").agg(F.max("prd_cost").alias("_cost"))
    spans = starts.withColumn("_until", F.lead("prd_start_dt").over(W.partitionBy("prd_key").orderBy("prd_start_dt")))
    day = F.col("sls_order_dt")
    in_force = (
        (F.col("sls_prd_key") == F.col("prd_key"))
        & (day >= F.col("prd_start_dt"))
        & (F.col("_until").isNull() | (day < F.col("_until")))
    )
    found = F.col("_cost").isNotNull()
    yearly = daily.join(spans, in_force, "left").groupBy(
        F.year("sls_order_dt").alias("order_year"), F.col("sls_prd_key").alias("product_number")
    ).agg(
        F.coalesce(F.sum(F.when(found, F.col("_sales"))), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.sum(F.col("_units") * F.col("_cost")), F.lit(0)).cast("bigint").alias("total_cost"),
        F.sum(F.col("_lines") - F.when(found, F.col("_known")).otherwise(0)).alias("uncosted_lines"),
    )
    return yearly.select(
        "order_year", "product_number", "total_sales", "total_cost",
        (F.col("total_sales") - F.col("total_cost")).alias("margin"), "uncosted_lines",
    )


def bought_together(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its lift over chance.

    ``products`` holds the current ``product_number`` values; other lines are left out.  Lines are
    dealt by order once, which serves both sides of the join, in more tasks the more lines there are.
    """
    current = sized_for_broadcast(products.distinct())
    lines = semi_join(sales.where(F.col("sls_ord_num").isNotNull()), "sls_prd_key", current, "product_number")
    sold = lines.select(F.col("sls_ord_num").alias("_order"), F.col("sls_prd_key").alias("product_a"))
    baskets = sold.repartition(1 + sales.count() // LINES_PER_TASK, "_order").distinct()
    others = baskets.withColumnRenamed("product_a", "product_b")
    pairs = (
        baskets.join(others, "_order")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    orders = baskets.groupBy("product_a").agg(F.count(F.lit(1)).alias("orders_a"))
    orders_b = orders.select(F.col("product_a").alias("product_b"), F.col("orders_a").alias("orders_b"))
    [total] = scalars(baskets.agg(F.count_distinct("_order").alias("_orders")))
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(orders, "product_a").join(orders_b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * total / by_chance).alias("lift"),
    )


def sales_margin_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return margin_by_year(silver.silver_sales(spark, folder), silver.silver_products(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    current = silver.silver_products(spark, folder).where(F.col("prd_end_dt").isNull())
    return bought_together(
        silver.silver_sales(spark, folder), current.select(F.col("prd_key").alias("product_number"))
    )
