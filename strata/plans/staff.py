"""Headcount and payroll below every employee.

Every employee points at a manager.  In each round an employee hands the sum gathered so far to the
one pointed at, and then points twice as far up, so chains of any depth take a logarithmic number
of joins and no list of all superiors is ever built.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import concat_null_propagating
from strata.session import shared_root
from strata.sources.feeds import read_table


def _climb(people: DataFrame, rounds: int) -> DataFrame:
    """Adds ``_heads`` and ``_pay`` (each employee with all below) to (_id, _up, _own).

    ``_up`` is NULL in the result but for employees on or below a cycle, for whom it names one on
    the cycle, and ``_low`` then holds the smallest id passed on the way.
    """
    state = people.select(
        "_id", "_up", "_own", F.col("_id").alias("_low"), F.lit(1).cast("decimal(38,0)").alias("_heads"),
        F.col("_own").cast("decimal(38,0)").alias("_pay"),
    ).checkpoint()
    for _ in range(rounds):
        rising = state.where(F.col("_up").isNotNull())
        if rising.isEmpty():
            break
        gains = rising.groupBy(F.col("_up").alias("_to")).agg(
            F.sum("_heads").alias("_more_heads"), F.sum("_pay").alias("_more_pay")
        )
        above = state.select(F.col("_id").alias("_at"), F.col("_up").alias("_next"), F.col("_low").alias("_low_above"))
        state = (
            state.join(gains, F.col("_id") == F.col("_to"), "left")
            .join(above, F.col("_up") == F.col("_at"), "left")
            .select(
                "_id", F.col("_next").alias("_up"), "_own", F.least("_low", "_low_above").alias("_low"),
                (F.col("_heads") + F.coalesce("_more_heads", F.lit(0))).cast("decimal(38,0)").alias("_heads"),
                (F.col("_pay") + F.coalesce("_more_pay", F.lit(0))).cast("decimal(38,0)").alias("_pay"),
            )
            .checkpoint()
        )
    return state


def reports_below(employees: DataFrame) -> DataFrame:
    """Direct reports, all reports and their payroll for every employee.

    Employees in a cycle of managers are all below one another; nobody counts for themselves.  An
    id that occurs in several rows counts as one employee, with the largest manager id and salary.
    """
    people = employees.where(F.col("employeeid").isNotNull()).groupBy(F.col("employeeid").alias("_id")).agg(
        F.max("managerid").alias("_up"), F.coalesce(F.max("salary"), F.lit(0)).cast("bigint").alias("_own")
    ).withColumn("_up", F.when(F.col("_up") != F.col("_id"), F.col("_up"))).checkpoint()
    rounds = math.ceil(math.log2(max(people.count(), 2))) + 1
    sums = _climb(people, rounds)
    circling = sums.where(F.col("_up").isNotNull())
    if not circling.isEmpty():
        # Whoever is still pointed at is on a cycle.  Cut there, everybody heads a tree of their
        # own, and a cycle's members share the sum of its trees.
        ring = circling.select(F.col("_up").alias("_id")).distinct().join(circling.select("_id", "_low"), "_id")
        ring = ring.withColumnRenamed("_low", "_ring")
        cut = people.join(ring, "_id", "left").withColumn("_up", F.when(F.col("_ring").isNull(), F.col("_up")))
        trees = _climb(cut, rounds).join(ring, "_id", "left")
        shared = trees.where(F.col("_ring").isNotNull()).groupBy("_ring").agg(
            F.sum("_heads").alias("_ring_heads"), F.sum("_pay").alias("_ring_pay")
        )
        sums = trees.join(shared, "_ring", "left").select(
            "_id", "_own", F.coalesce("_ring_heads", "_heads").alias("_heads"), F.coalesce("_ring_pay", "_pay").alias("_pay")
        )
    direct = people.groupBy(F.col("_up").alias("_id")).agg(F.count(F.lit(1)).alias("_direct"))
    below = sums.join(direct, "_id", "left").withColumnRenamed("_id", "_person")
    return employees.join(below, F.col("employeeid") == F.col("_person"), "left").select(
        "employeeid",
        F.upper(concat_null_propagating(["firstname", "lastname"])).alias("fullname"),
        F.coalesce("_direct", F.lit(0)).cast("bigint").alias("direct_reports"),
        F.coalesce(F.col("_heads") - 1, F.lit(0)).cast("bigint").alias("all_reports"),
        F.coalesce(F.col("_pay") - F.col("_own"), F.lit(0)).cast("bigint").alias("payroll"),
    )


def management_rollup(spark: SparkSession, folder: str) -> DataFrame:
    shared_root(spark)
    return reports_below(read_table(spark, folder, "employees"))
