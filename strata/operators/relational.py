"""Relational helpers: skew-aware outer joins, NOT IN, scalar attachments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    spread: int = 1024,
    broadcast_right: bool = False,
    frequent: Sequence | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Left equi-join that keeps NULL-key rows from piling up in one reducer.

    With ``broadcast_right`` (for a right side whose size the caller has checked) the left side is
    not shuffled at all and NULL keys need no spreading.

    NULL keys never match, yet hashing would send them all to one task.  A left row with a NULL key
    takes a stand-in key spread over ``spread`` values by a hash of the row, flagged as missing, so
    it matches nothing and lands anywhere.
    One pass over ``left``; the right side's columns must not clash with the left's.

    Rows with one of the ``frequent`` values of a single key are spread in the same way, and find
    their matches in a broadcast of the few right rows with those values.  ``partitions`` sets the
    number of tasks; the right side's share of each must fit in memory.
    """
    if broadcast_right:
        cond = reduce(
            lambda a, b: a & b, [left[lk] == right[rk] for lk, rk in zip(left_keys, right_keys)]
        )
        return left.join(F.broadcast(right), cond, "left")
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in left_keys])
    if frequent:
        missing = missing | F.col(left_keys[0]).isin(list(frequent))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(spread))
    spread_keys = [F.when(missing, salt.cast(left.schema[k].dataType)).otherwise(F.col(k)) for k in left_keys]
    lk = left.select("*", *[k.alias(f"_lj_k{i}") for i, k in enumerate(spread_keys)], missing.alias("_lj_miss"))
    rk = right
    if partitions:
        lk = lk.repartition(partitions, *[f"_lj_k{i}" for i in range(len(left_keys))])
        rk = rk.repartition(partitions, *right_keys).hint("shuffle_hash")
    cond = [lk[f"_lj_k{i}"] == rk[r] for i, r in enumerate(right_keys)] + [~lk["_lj_miss"]]
    joined = lk.join(rk, reduce(lambda a, b: a & b, cond), "left")
    joined = joined.drop(*[f"_lj_k{i}" for i in range(len(left_keys))], "_lj_miss")
    if not frequent:
        return joined
    few = right.where(F.col(right_keys[0]).isin(list(frequent))).withColumnsRenamed({c: f"_few_{c}" for c in right.columns})
    found = joined.join(F.broadcast(few), joined[left_keys[0]] == few[f"_few_{right_keys[0]}"], "left")
    return found.select(*left.columns, *[F.coalesce(c, f"_few_{c}").alias(c) for c in right.columns])


def frequent_values(df: DataFrame, column: str, share: float = 0.005) -> list:
    """Values that about ``share`` of all rows or more have, at most ``1 / share`` of them.

    They are found in one row of a hundred.  Use them to balance work, never to decide a result.
    """
    seen = df.where(F.col(column).isNotNull()).select(column).sample(0.01, seed=1)
    return seen.freqItems([column], share).first()[0] or []


#: Rows that one task of :func:`per_value` groups, about.
ROWS_PER_TASK = 1_000_000


def per_value(df: DataFrame, by: Sequence[str], value: str, rows: int, *aggregates: Column) -> DataFrame:
    """The ``aggregates`` of each distinct ``value`` within ``by``, a step towards distinct counts.

    Grouping many distinct values takes memory for each of them, so the number of tasks follows the
    number of ``rows`` (about that of ``df``).  A NULL value, which no distinct count includes, may
    have several result rows, as its rows are spread over the tasks.

    Rows are dealt by range of ``by``, so that most of its groups lie in one task and leave it as one
    row when they are added up; a very large one is split by its values.
    """
    spread = F.when(F.col(value).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(1024)))
    keys = [*by, value, "_spread"]
    marked, tasks = df.withColumn("_spread", spread), 1 + rows // ROWS_PER_TASK
    dealt = marked.repartitionByRange(tasks, *keys) if by else marked.repartition(tasks, *keys)
    return dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *aggregates).drop("_spread", "_rows")


#: Largest lookup table (rows) that ``sized_for_broadcast`` marks for broadcast.
BROADCAST_ROWS = 1_000_000


def sized_for_broadcast(lookup: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Marks ``lookup`` for broadcast when its counted size is at most ``max_rows``.

    Meant for lookups read straight from files, whose count Parquet answers from metadata; a
    larger lookup is returned unchanged and joined by shuffle.
    """
    limit = BROADCAST_ROWS if max_rows is None else max_rows
    return F.broadcast(lookup) if lookup.count() <= limit else lookup


def scalars(aggregate: DataFrame) -> list[Column]:
    """The columns of a one-row global aggregate as scalar subqueries.

    Spark runs the aggregate once (subqueries over the same plan are merged) and substitutes the
    values, so attaching them to every row needs no join.
    """
    return [aggregate.select(c).scalar().alias(c) for c in aggregate.columns]


def attach_scalar(df: DataFrame, aggregate: DataFrame) -> DataFrame:
    """Adds the columns of a one-row aggregate to every row (uncorrelated scalar subquery)."""
    return df.select("*", *scalars(aggregate))


def not_in(left: DataFrame, key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` is NOT IN ``right[right_key]``, with SQL semantics.

    A NULL on the right empties the result; an empty right keeps every row (NULL keys too);
    otherwise a row survives when its key is not NULL and matches nothing.  The right side is
    reduced to distinct keys and a one-row summary; the anti-join itself is an ordinary join.
    """
    keys = right.select(F.col(right_key).alias("_ni_key"))
    summary = keys.agg(
        F.count(F.lit(1)).alias("_ni_n"),
        F.max(F.col("_ni_key").isNull().cast("int")).alias("_ni_null"),
    )
    distinct = keys.where(F.col("_ni_key").isNotNull()).distinct()
    survivors = left.join(distinct, left[key] == distinct["_ni_key"], "left_anti")
    n, has_null = scalars(summary)
    keep = (n == 0) | ((has_null == 0) & F.col(key).isNotNull())
    return survivors.where(keep)


def semi_join(left: DataFrame, key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key matches some ``right`` key (IN / EXISTS); NULL never matches."""
    keys = right.select(F.col(right_key).alias("_sj_key")).where(F.col("_sj_key").isNotNull())
    return left.join(keys, left[key] == keys["_sj_key"], "left_semi")
