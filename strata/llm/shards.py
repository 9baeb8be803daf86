"""Deals records over shards by rendezvous hashing.

Every shard draws a number for every record key, scaled by the shard's weight, and the highest
draw wins.  A record's shard thus depends on its key and the shards alone, and a new shard takes
records only into itself: no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import free_of

SHARDS = 40
#: Added to the length of a text for its record's header.
HEADER_BYTES = 16
#: Rows that one task numbers, on average.
BUCKET_ROWS = 100_000


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard of ``key`` among shards with these weights; a NULL key has a shard too."""
    # The upper 53 bits of the hash make a fraction between 0 and 1, never either of them.
    draw = lambda s: (F.shiftrightunsigned(F.xxhash64(key, s), 11) + F.lit(0.5)) / F.lit(float(2**53))
    drawn = F.transform(
        F.array(*[F.lit(float(w)) for w in weights]),
        lambda w, s: F.struct((-w / F.ln(draw(s))).alias("draw"), s.alias("shard")),
    )
    return F.array_max(drawn)["shard"].cast("int")


def place(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Adds ``shard`` and ``slot``, the record's place in its shard, counted from 0 without gaps.

    Records are numbered bucket by bucket of the key's hash: each bucket starts where the shard's
    earlier buckets end, so no task holds a whole shard.  Records with equal keys share a shard
    and follow each other.  Input columns named ``shard`` or ``slot`` are replaced.
    """
    df = df.select(*free_of(df, ("shard", "slot")))
    buckets = df.count() // BUCKET_ROWS + 1
    dealt = df.withColumns(
        {"shard": rendezvous(F.col(key), weights), "_bucket": F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(buckets))}
    )
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "_bucket").count()
        .select("shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    order = Window.partitionBy("shard", "_bucket").orderBy(key)
    numbered = dealt.withColumn("_row", F.row_number().over(order)).join(starts, ["shard", "_bucket"])
    return numbered.withColumn("slot", F.col("_start") + F.col("_row") - 1).drop("_bucket", "_start", "_row")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 40 equal shards, and the shard each would have with one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + HEADER_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = place(docs, "doc_id", [1.0] * SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        rendezvous(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
