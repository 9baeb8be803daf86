"""Order-dependent operators that stay parallel at any size and under skew.

A window with no partition key runs in a single task, and a window partitioned by a hot key runs
that key in a single task.  The operators here avoid both:

1. Spark deals the rows by range of the full sort key (group columns first, then the order columns)
   and sorts each partition.  The rows are stored with their partition and place, so every later
   pass sees the same ones.  A hot group is split by its order columns over many partitions.
2. Without groups, a row's position is its place plus the rows of the partitions before.  Otherwise
   a window runs per partition and group, in parallel.
3. Only the first and the last group of a partition can go on in another one.  Their totals, at most
   two rows for each partition, are added up over the partitions and broadcast.

Row numbers, running and remaining sums, previous/next values, ranks, NTILE and cumulative
distribution all follow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from strata.session import stored

#: Place of a row: its partition in the upper bits, its number within in the lower 33.
PLACE = "_place"
PART = "_part"

#: Partitions to deal rows over; None leaves the number to Spark, which fits it to the data.
PARTITIONS: int | None = None
#: Largest per-value rank table (distinct values) that ``value_ranks`` broadcasts.
BROADCAST_VALUES = 1_000_000


@dataclass(frozen=True)
class Key:
    """One sort key: column name, direction and NULL placement (Spark's defaults when omitted)."""

    name: str
    ascending: bool = True
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        return self.ascending if self.nulls_first is None else self.nulls_first

    def sort_col(self) -> Column:
        c = F.col(self.name)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_go_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_go_first else c.desc_nulls_last()


def asc(name: str, nulls_first: bool = True) -> Key:
    return Key(name, True, nulls_first)


def desc(name: str, nulls_first: bool = False) -> Key:
    return Key(name, False, nulls_first)


def _as_keys(keys: Sequence[Key | str]) -> list[Key]:
    return [k if isinstance(k, Key) else Key(k) for k in keys]


@dataclass
class Dealt:
    """Rows dealt by range and sorted, and the number of rows in each partition that has any."""

    frame: DataFrame
    sizes: dict[int, int]

    @property
    def rows(self) -> int:
        return sum(self.sizes.values())


def deal(df: DataFrame, keys: Sequence[Key], partitions: int | None = None) -> Dealt:
    """Stores the rows in the order of ``keys`` with ``PLACE`` and ``PART``; equal keys share a partition."""
    order = [k.sort_col() for k in keys]
    count = partitions or PARTITIONS
    ranged = df.repartitionByRange(count, *order) if count else df.repartitionByRange(*order)
    placed = ranged.sortWithinPartitions(*order).withColumn(PLACE, F.monotonically_increasing_id())
    frame = stored(placed.withColumn(PART, F.shiftright(PLACE, 33).cast("int")))
    # One row for each partition.
    return Dealt(frame, {r[PART]: r["count"] for r in frame.groupBy(PART).count().collect()})


def _same(left: DataFrame, right: DataFrame, group: Sequence[str]) -> Column:
    """Rows of one partition and group; the columns of ``right`` start with ``_o``."""
    tests = [left[PART] == right["_o_part"]] + [left[g].eqNullSafe(right[f"_o_{g}"]) for g in group]
    return reduce(lambda a, b: a & b, tests)


def _joined(df: DataFrame, table: DataFrame, group: Sequence[str]) -> DataFrame:
    """Adds the columns of a small table with a row for some partitions and groups."""
    named = table.withColumnsRenamed({PART: "_o_part"} | {g: f"_o_{g}" for g in group})
    return df.join(F.broadcast(named), _same(df, named, group), "left").drop("_o_part", *[f"_o_{g}" for g in group])


def _going_on(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """The rows of groups that may go on in another partition: the first and last of each."""
    if not group:
        return df
    whole = F.struct(*group)
    ends = df.groupBy(PART).agg(F.array_distinct(F.array(F.min(whole), F.max(whole))).alias("_ends"))
    ends = ends.select(F.col(PART).alias("_o_part"), F.explode("_ends").alias("_end"))
    ends = ends.select("_o_part", *[F.col("_end")[g].alias(f"_o_{g}") for g in group])
    return df.join(F.broadcast(ends), _same(df, ends, group), "left_semi")


def _positions(dealt: Dealt) -> DataFrame:
    """Adds ``_pos``, the position among all rows."""
    before, starts = 0, []
    for part, size in sorted(dealt.sizes.items()):
        starts.append((part, before))
        before += size
    within = F.col(PLACE).bitwiseAND(2**33 - 1) + 1
    if len(starts) < 2:
        return dealt.frame.withColumn("_pos", within)
    table = dealt.frame.sparkSession.createDataFrame(starts, f"{PART} int, _before bigint")
    return _joined(dealt.frame, table, []).withColumn("_pos", within + F.col("_before")).drop("_before")


def _scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Key | str],
    sums: Mapping[str, Column] | None = None,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """One ordered pass over ``group`` partitions: positions and running / remaining sums.

    Adds ``_pos`` (1-based position in the group) and, for every name in ``sums``,
    ``_cum_<name>`` (sum from the first row through this row) and ``_rem_<name>`` (sum from this
    row through the last).  NULL values add nothing; a sum over only NULLs is NULL.  Also returns
    the number of rows.
    """
    group, sums = list(group), dict(sums or {})
    base = df.withColumns({f"_v_{name}": value for name, value in sums.items()})
    dealt = deal(base, [Key(g) for g in group] + _as_keys(order), partitions)
    if not group and not sums:
        return _positions(dealt).drop(PLACE, PART), dealt.rows
    whole = W.partitionBy(PART, *group)
    running = whole.orderBy(PLACE).rowsBetween(W.unboundedPreceding, W.currentRow)
    values = {name: F.col(f"_v_{name}") for name in sums}
    local = {"_lpos": F.row_number().over(whole.orderBy(PLACE))}
    for name, v in values.items():
        local |= {
            f"_lcs_{name}": F.sum(v).over(running), f"_lcc_{name}": F.count(v).over(running),
            f"_lts_{name}": F.sum(v).over(whole), f"_ltc_{name}": F.count(v).over(whole),
        }
    out = dealt.frame.withColumns(local)

    several = len(dealt.sizes) > 1
    if several:
        totals = [F.count(F.lit(1)).alias("_n")]
        for name, v in values.items():
            totals += [F.sum(v).alias(f"_s_{name}"), F.count(v).alias(f"_c_{name}")]
        parts = _going_on(dealt.frame, group).groupBy(PART, *group).agg(*totals)
        by_part = W.partitionBy(*group).orderBy(PART)
        before, after = by_part.rowsBetween(W.unboundedPreceding, -1), by_part.rowsBetween(1, W.unboundedFollowing)
        others = [F.sum("_n").over(before).alias("_pre_n")]
        for name in sums:
            for side, frame in (("pre", before), ("suf", after)):
                others += [F.sum(f"_{x}_{name}").over(frame).alias(f"_{side}_{x}_{name}") for x in "sc"]
        out = _joined(out, parts.select(PART, *group, *others), group)

    def other(column: str) -> Column:
        return F.coalesce(column, F.lit(0)) if several else F.lit(0)

    zero, results = F.lit(0), {"_pos": (F.col("_lpos") + other("_pre_n")).cast("bigint")}
    for name, v in values.items():
        through, total = F.coalesce(f"_lcs_{name}", zero), F.coalesce(f"_lts_{name}", zero)
        seen = F.col(f"_lcc_{name}") + other(f"_pre_c_{name}")
        left = F.col(f"_ltc_{name}") - F.col(f"_lcc_{name}") + v.isNotNull().cast("int") + other(f"_suf_c_{name}")
        results[f"_cum_{name}"] = F.when(seen > 0, through + other(f"_pre_s_{name}"))
        results[f"_rem_{name}"] = F.when(left > 0, total - through + F.coalesce(v, zero) + other(f"_suf_s_{name}"))
    return out.select(*df.columns, *[c.alias(name) for name, c in results.items()]), dealt.rows


def row_numbers(
    df: DataFrame,
    order: Sequence[Key | str],
    name: str,
    partition_by: Sequence[str] = (),
    **tuning,
) -> DataFrame:
    """Adds ``name``: 1-based position within ``partition_by`` (or globally) in ``order``.

    Rows tied on every order key take consecutive positions in an unspecified order.
    """
    out, _ = _scan(df, partition_by, order, None, **tuning)
    return out.withColumnRenamed("_pos", name)


def running_totals(
    df: DataFrame,
    order: Sequence[Key | str],
    value: str | Column,
    cumulative: str | None,
    remaining: str | None = None,
    partition_by: Sequence[str] = (),
    **tuning,
) -> DataFrame:
    """Adds the running sum of ``value`` through each row and the sum from each row to the end.

    ROWS semantics: rows tied on the order keys still accumulate one at a time.
    """
    v = F.col(value) if isinstance(value, str) else value
    out, _ = _scan(df, partition_by, order, {"x": v}, **tuning)
    out = out.drop("_pos")
    out = out.withColumnRenamed("_cum_x", cumulative) if cumulative else out.drop("_cum_x")
    out = out.withColumnRenamed("_rem_x", remaining) if remaining else out.drop("_rem_x")
    return out


def cumulative(
    df: DataFrame,
    order: Sequence[Key | str],
    values: Mapping[str, str | Column],
    partition_by: Sequence[str] = (),
    **tuning,
) -> DataFrame:
    """Running sums of several values in one ordered pass: ``{output column: value}``."""
    cols = {f"c{i}": (F.col(v) if isinstance(v, str) else v) for i, v in enumerate(values.values())}
    out, _ = _scan(df, partition_by, order, cols, **tuning)
    for i, name in enumerate(values):
        out = out.withColumnRenamed(f"_cum_c{i}", name).drop(f"_rem_c{i}")
    return out.drop("_pos")


def ntile(position: str | Column, total: int, n: int) -> Column:
    """NTILE(n) from a 1-based position among ``total`` rows; earlier buckets take the remainder."""
    p = F.col(position) if isinstance(position, str) else position
    q, r = divmod(total, n)
    big = r * (q + 1)
    if q == 0:
        return p.cast("int")
    return (
        F.when(p <= big, ((p - 1) / (q + 1)).cast("bigint") + 1)
        .otherwise(((p - big - 1) / q).cast("bigint") + r + 1)
        .cast("int")
    )


def numbered(df: DataFrame, order: Sequence[Key | str], name: str, **tuning) -> tuple[DataFrame, int]:
    """Global positions and the row count, for NTILE-style bucketing."""
    out, rows = _scan(df, (), order, None, **tuning)
    return out.withColumnRenamed("_pos", name), rows


def neighbours(
    df: DataFrame,
    order: Sequence[Key | str],
    following: Mapping[str, str] | None = None,
    preceding: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    **tuning,
) -> DataFrame:
    """Values of the next (``following``) and previous (``preceding``) row in the group.

    Each mapping is ``{output column: source column}``.  NULL on the group's last (first) row.
    """
    following, preceding = dict(following or {}), dict(preceding or {})
    group = list(partition_by)
    dealt = deal(df, [Key(g) for g in group] + _as_keys(order), **tuning)
    by_place, out = W.partitionBy(PART, *group).orderBy(PLACE), dealt.frame
    sides = [(following, F.lead, F.min_by, "_next"), (preceding, F.lag, F.max_by, "_last")]
    inside = {name: step(source).over(by_place) for names, step, _, _ in sides for name, source in names.items()}
    inside |= {f"{edge}_in": step(F.lit(1)).over(by_place) for names, step, _, edge in sides if names}
    several = len(dealt.sizes) > 1
    if several:
        # The next row of a group's last one in a partition is its first one in a later partition.
        by_part = W.partitionBy(*group).orderBy(PART)
        ends = [pick(source, PLACE).alias(f"{edge}_{name}") for names, _, pick, edge in sides for name, source in names.items()]
        parts = _going_on(dealt.frame, group).groupBy(PART, *group).agg(*ends)
        others = [step(f"{edge}_{name}").over(by_part).alias(f"{edge}_{name}") for names, step, _, edge in sides for name in names]
        table = parts.select(PART, *group, *others)
    out = out.withColumns(inside)
    if several:
        out = _joined(out, table, group)
        out = out.withColumns(
            {name: F.when(F.col(f"{edge}_in").isNull(), F.col(f"{edge}_{name}")).otherwise(F.col(name)) for names, _, _, edge in sides for name in names}
        )
    return out.select(*df.columns, *following, *preceding)


def value_ranks(
    df: DataFrame,
    key: Key,
    rank: str | None = None,
    dense_rank: str | None = None,
    cume_dist: str | None = None,
    percent_rank: str | None = None,
    **tuning,
) -> DataFrame:
    """RANK, DENSE_RANK, CUME_DIST and PERCENT_RANK over one key, with peers sharing values.

    Works on the per-value counts, so a value held by a third of all rows is one small record:
    rank(v) = 1 + rows before v; dense_rank(v) = 1 + distinct values before v;
    cume_dist(v) = (rows before v + rows equal to v) / N; percent_rank = (rank - 1) / (N - 1).
    """
    counts = df.groupBy(key.name).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked, distinct = _scan(counts, (), [key], {"n": F.col("_cnt")}, **tuning)
    # Every value row knows the rows before it, through it and after it, hence N.
    ranked = ranked.withColumn("_before", F.col("_cum_n") - F.col("_cnt")).withColumn(
        "_total", F.col("_cum_n") + F.col("_rem_n") - F.col("_cnt")
    )
    cols = [F.col(key.name).alias("_rk_key")]
    if rank:
        cols.append((F.col("_before") + 1).cast("bigint").alias(rank))
    if dense_rank:
        cols.append(F.col("_pos").cast("bigint").alias(dense_rank))
    if cume_dist:
        cols.append((F.col("_cum_n") / F.col("_total")).cast("double").alias(cume_dist))
    if percent_rank:
        pr = F.when(F.col("_total") <= 1, F.lit(0.0)).otherwise(
            F.col("_before") / (F.col("_total") - 1)
        )
        cols.append(pr.cast("double").alias(percent_rank))
    table = ranked.select(*cols)
    # A small table is broadcast, so the input is not shuffled and a hot value does not skew the join.
    if distinct <= BROADCAST_VALUES:
        table = F.broadcast(table)
    out = df.join(table, df[key.name].eqNullSafe(table["_rk_key"]), "left")
    return out.drop("_rk_key")
