"""Deduplication and duplicate inspection.

``keep_latest`` and ``keep_first`` are aggregations, not windows: the winner of each key is found
with ``max_by``/``min_by`` and partial aggregation, so a key held by a third of all rows is reduced
on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators import ordering as O


def _ranking(df: DataFrame, keys: Sequence[str], order: str) -> Column:
    """(order is known, order, every other column): NULL orders rank below every value, and the
    remaining columns break ties, so the same input always keeps the same row."""
    c = F.col(order)
    rest = [F.col(x) for x in df.columns if x not in keys and x != order]
    return F.struct(c.isNotNull().alias("_known"), c.alias("_value"), *rest)


def keep_latest(df: DataFrame, keys: Sequence[str], order: str, drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the one with the greatest ``order``; a NULL ``order`` loses to any value.

    Among rows tied for the greatest value, the one with the greatest remaining columns (NULL
    lowest) wins, so reruns keep the same row.
    """
    src = df.where(F.col(keys[0]).isNotNull()) if drop_null_keys and len(keys) == 1 else df
    if drop_null_keys and len(keys) > 1:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    # The ranking holds every column but the keys, so the greatest one is the whole row.
    latest = src.groupBy(*keys).agg(F.max(_ranking(df, keys, order)).alias("_w"))
    return latest.select(*[c if c in keys else F.col("_w")["_value" if c == order else c].alias(c) for c in df.columns])


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key (NULL keys form one group): the one with the smallest ``order``.

    A NULL ``order`` sorts first, so it wins; among tied rows the one with the smallest remaining
    columns (NULL lowest) wins, so reruns keep the same row.
    """
    winner = F.min_by(F.struct(*[F.col(x) for x in df.columns]), _ranking(df, keys, order))
    return df.groupBy(*keys).agg(winner.alias("_w")).select("_w.*")


#: Labels for the first four occurrences of a key; later occurrences get ``TAG_BEYOND``.
OCCURRENCE_TAGS = ("UNIQUE", "DUPLICATE1", "DUPLICATE2", "DUPLICATE3")
TAG_BEYOND = "N/A"


def tag_occurrences(
    df: DataFrame, keys: Sequence[str], order: Sequence[O.Key], position: str, tag: str, **tuning
) -> DataFrame:
    """Numbers each key's rows 1..n in ``order`` and labels them UNIQUE, DUPLICATE1..3, N/A."""
    out = O.row_numbers(df, order, position, partition_by=keys, **tuning)
    p = F.col(position)
    label = F.lit(TAG_BEYOND)
    for i, name in reversed(list(enumerate(OCCURRENCE_TAGS, start=1))):
        label = F.when(p == i, name).otherwise(label)
    return out.withColumn(tag, label)


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "n_rows") -> DataFrame:
    """Rows per key value, NULL being one value (a partial aggregation)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def repeated_key_rows(df: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Every row whose key occurs more than once, with the number of occurrences.

    The counts are aggregated first and joined back only for repeated keys.
    """
    counts = (
        key_counts(df, keys, count)
        .where(F.col(count) > 1)
        .withColumnsRenamed({k: f"_k_{k}" for k in keys})
    )
    cond = [df[k].eqNullSafe(counts[f"_k_{k}"]) for k in keys]
    joined = df.join(counts, cond[0] if len(cond) == 1 else [c for c in cond], "inner")
    return joined.drop(*[f"_k_{k}" for k in keys])


def key_violations(df: DataFrame, keys: Sequence[str], count: str = "n_rows") -> DataFrame:
    """Primary-key check: key values that are NULL or repeat, with their row counts."""
    nulls = [F.col(k).isNull() for k in keys]
    any_null = nulls[0]
    for c in nulls[1:]:
        any_null = any_null | c
    return key_counts(df, keys, count).where(any_null | (F.col(count) > 1))
