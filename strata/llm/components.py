"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest id of its component for every linked id: rows (``id``, ``root``).

    ``links`` has two columns of ids; rows with a NULL, repeats and links to itself are ignored.
    Each round hangs the larger neighbours of every id, then the smaller ones, under the smallest
    of them, until every id hangs directly under its root.  Only minima are gathered for an id,
    so one with very many neighbours is no burden.  Every round is checkpointed.
    """
    a, b = (F.col(c) for c in links.columns)
    now = links.where(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).distinct()
    now, before = now.checkpoint(), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "root"))).first()
        if state == before or not state[0]:
            return now
        before = state
        both = now.unionByName(now.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.least("id", F.min("root")).alias("_least"))
        larger = both.where(F.col("root") > F.col("id")).join(least, "id")
        hung = larger.select(F.col("root").alias("id"), F.col("_least").alias("root")).distinct()
        least = hung.groupBy("id").agg(F.min("root").alias("_least"))
        smaller = hung.join(least, "id").select(F.col("root").alias("id"), F.col("_least").alias("root"))
        now = smaller.unionByName(least.withColumnRenamed("_least", "root")).where("id != root").distinct().checkpoint()
