"""Finds exactly which sets within given groups are alike, with work that follows the size of a group.

Groups of up to 1,000 sets are decided pair by pair within a task.  In a larger group, such as a
million copies of one text with small changes, that would take a million times a million steps.
There, each set stands as its difference from the group's centre: the elements that over half of the
sets hold.  With d(x) for the size of that difference and t for the share of both sizes by which two
linked sets may differ, let w(x) = d(x) - t * size(x).  Then

* two sets with w(x) + w(y) <= 0 are always linked, so that the set with the least w, the hub, is
  linked with every set that w alone decides;
* any other link needs at least (w(x) + w(y)) / 2 common elements of the two differences.

So links are looked for only among sets that share a difference from the centre, and a set is filed
under as many of its differences as make sure of a meeting.  At most half of a group can share one,
hence the new groups shrink until all are small.  From then on a set is passed on as its difference:
two sets differ by as many elements as their differences from one centre do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.window import Window

from strata.llm.batches import with_text_columns

#: Sets, and elements of them, that one task compares pair by pair.
SMALL_GROUP = 1_000
SMALL_ELEMENTS = 1_000_000
#: Largest tables, in rows of a few numbers and in elements of centres, that are broadcast.
BROADCAST_ROWS = 1_000_000


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` members the smallest member that the pairs connect it to."""
    root = np.arange(size)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def whole_groups(
    members: DataFrame, by: Sequence[str], decide: Callable[[pa.Table], pa.RecordBatch], outputs: str
) -> DataFrame:
    """Rows that ``decide`` makes of groups of rows, which are equal in the columns ``by``.

    It is given one or more whole groups at a time; ``_at`` tells them apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            at = batch.column("_at").to_numpy()
            # The last group may go on in the next batch, so it waits for it.
            cut = int(np.searchsorted(at, at[-1])) if at[0] != at[-1] else 0
            if cut or (kept and kept[-1].column("_at")[-1].as_py() != at[0]):
                yield decide(pa.Table.from_batches([*kept, batch.slice(0, cut)]))
                kept = []
            kept.append(batch.slice(cut))
        if kept:
            yield decide(pa.Table.from_batches(kept))

    dealt = members.withColumn("_at", F.xxhash64(*by))
    return dealt.repartition("_at").sortWithinPartitions("_at").mapInArrow(run, outputs)


def groups_of(table: pa.Table) -> Iterator[tuple[int, int]]:
    """Start and end of each group of two rows or more in a table sorted by group."""
    at = table.column("_at").to_numpy()
    cuts = np.flatnonzero(np.diff(at)) + 1
    starts, ends = np.append(0, cuts), np.append(cuts, len(at))
    several = ends - starts > 1
    return zip(starts[several].tolist(), ends[several].tolist())


def linked_pairs(
    held: np.ndarray, elements: np.ndarray, sizes: np.ndarray, least: int, of: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose intersection is at least ``least / of`` of their union.

    ``held`` tells how many of the ``elements`` belong to each set, or to its difference from a
    centre that all share; ``sizes`` are those of the whole sets.
    """
    _, number, count = np.unique(elements, return_inverse=True, return_counts=True)
    # Elements of all sets count for every pair, those of one set for none.
    some = (count > 1) & (count < len(sizes))
    column = np.cumsum(some) - 1
    shared = some[number]
    owner, place = np.repeat(np.arange(len(sizes)), held)[shared], column[number[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.full((len(sizes),) * 2, (count == len(sizes)).sum(), np.float32)
    width = max(1, 4_000_000 // len(sizes))
    for at in range(0, int(some.sum()), width):
        low, high = np.searchsorted(place, (at, at + width))
        part = np.zeros((len(sizes), min(width, int(some.sum()) - at)), np.float32)
        part[owner[low:high], place[low:high] - at] = 1
        common += part @ part.T
    apart = held[:, None] + held - 2 * common.astype(np.int64)
    return np.nonzero(np.triu((of + least) * apart <= (of - least) * (sizes[:, None] + sizes), 1))


def small_group_links(sets: DataFrame, least: int, of: int) -> DataFrame:
    """Links from every set to the smallest one that it is connected to in its group."""

    def decide(table: pa.Table) -> pa.RecordBatch:
        found = [(np.empty(0, int),) * 2]
        lists, whole = table.column("_set"), table.column("_size").to_numpy()
        for start, end in groups_of(table):
            own = lists.slice(start, end - start).combine_chunks()
            own = own if isinstance(own, pa.Array) else own.chunk(0)
            held = own.value_lengths().to_numpy().astype(np.int64)
            a, b = linked_pairs(held, own.flatten().to_numpy(), whole[start:end], least, of)
            found.append((a + start, b + start))
        a, b = (np.concatenate(side) for side in zip(*found))
        ids, place = np.unique(table.column("_id").to_numpy(), return_inverse=True)
        root = roots(len(ids), place[a], place[b])
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    return whole_groups(sets, ["_group"], decide, "a long, b long").distinct()


def bounded(df: DataFrame) -> DataFrame:
    """``df``, stored, and marked for a broadcast if it has few rows."""
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def split_large(sets: DataFrame, large: DataFrame, least: int, of: int) -> tuple[DataFrame, DataFrame]:
    """Links with the hubs of the ``large`` groups, and the smaller groups that hold all other links."""
    members = sets.join(large, "_group")
    counts = members.select("_group", "_docs", F.explode("_set").alias("_e")).groupBy("_group", "_docs", "_e").count()
    # The centre holds at most twice as many elements as a set has on average.
    centres = counts.where(F.col("count") * 2 > F.col("_docs")).groupBy("_group").agg(F.collect_list("_e").alias("_centre")).checkpoint()
    elements = centres.agg(F.sum(F.size("_centre"))).first()[0] or 0
    centres = F.broadcast(centres) if elements <= BROADCAST_ROWS else centres
    centre = F.coalesce("_centre", F.array().cast("array<bigint>"))
    apart = F.concat(F.array_except("_set", centre), F.array_except(centre, "_set"))
    both, differ = of + least, of - least
    placed = members.join(centres, "_group", "left").select("_group", "_id", "_size", apart.alias("_set"))
    placed = placed.withColumn("_w", F.size("_set") * both - F.col("_size") * differ).checkpoint()
    hubs = bounded(placed.groupBy("_group").agg(F.min(F.struct("_w", "_id")).alias("_hub")))
    known = placed.join(hubs, "_group").withColumn("_far", F.col("_w") + F.col("_hub._w") > 0)
    links = known.where("not _far").select(F.col("_id").alias("a"), F.col("_hub._id").alias("b")).where("a != b")

    # No linked set has a smaller w than the hub, nor than its greatest size allows.
    least_w = F.greatest(F.col("_hub._w"), -differ * F.floor(F.col("_size") * of / least))
    shared = F.greatest(F.lit(1), F.ceil((F.col("_w") + least_w) / (2 * both)))
    # Two sets with so many elements in common have one among those that are left without the
    # ``shared - 1`` most frequent ones of each; the rest are in few sets, mostly in one.
    listed = known.select("_group", "_id", "_far", shared.alias("_shared"), F.explode("_set").alias("_e"))
    often = bounded(listed.groupBy("_group", "_e").agg(F.count(F.lit(1)).alias("_often")).where("_often > 1"))
    down = Window.partitionBy("_group", "_id").orderBy(F.desc("_often"), F.desc("_e"))
    filed = listed.join(often, ["_group", "_e"]).withColumn("_place", F.row_number().over(down)).where("_place >= _shared").checkpoint()
    met = filed.groupBy("_group", "_e").agg(
        F.count(F.lit(1)).alias("_docs"), F.max("_far").alias("_open"), F.bit_xor(F.xxhash64("_id")).alias("_who")
    )
    # Groups of the same sets are needed once.
    kept = bounded(met.where("_docs > 1 and _open").groupBy("_group", "_docs", "_who").agg(F.min("_e").alias("_e")))
    deeper = filed.join(kept.select("_group", "_e"), ["_group", "_e"]).join(placed, ["_group", "_id"])
    return links, deeper.select(F.xxhash64("_group", "_e").alias("_group"), "_id", "_size", "_set")


def links_in_groups(sets: DataFrame, least: int, of: int) -> DataFrame:
    """Links that connect all sets of a group which share ``least / of`` of their union or more.

    ``sets`` has the columns ``_group``, ``_id`` (long) and ``_set`` (distinct longs, not empty).
    Returns rows (``a``, ``b``): not every link, but every two linked sets are connected by them.
    """
    sets, found = sets.withColumn("_size", F.size("_set").cast("long")), []
    while True:
        sizes = sets.groupBy("_group").agg(F.count(F.lit(1)).alias("_docs"), F.sum(F.size("_set")).alias("_elements"))
        sizes = sizes.where("_docs > 1").checkpoint()
        is_large = (F.col("_docs") > SMALL_GROUP) | (F.col("_elements") > SMALL_ELEMENTS)
        large = sizes.where(is_large).select("_group", "_docs")
        some_large = large.count()
        # The sets are long, so they are not shuffled just to tell small groups from large ones.
        large = F.broadcast(large) if some_large <= BROADCAST_ROWS else large
        small = sets.join(large.select("_group"), "_group", "left_anti") if some_large else sets
        found.append(small_group_links(small, least, of).checkpoint())
        if not some_large:
            return reduce(DataFrame.unionByName, found)
        links, sets = split_large(sets, large, least, of)
        found.append(links.checkpoint())
        sets = sets.checkpoint()


def links_in_families(
    texts: DataFrame, families: DataFrame, set_of: Callable[[str | None], np.ndarray], least: int, of: int
) -> DataFrame:
    """As :func:`links_in_groups`, for the sets that ``set_of`` makes of texts.

    ``texts`` has the columns ``id`` and ``_t``; ``families`` tells the group, ``root``, of each
    ``id`` that may have links.
    """
    families = F.broadcast(families) if families.count() <= BROADCAST_ROWS else families
    found = texts.join(families, "id").select(F.col("id").alias("_id"), F.col("root").alias("_group"), "_t")
    sets = with_text_columns(
        found, "_t", StructType([StructField("_set", ArrayType(LongType()))]),
        lambda column: [[set_of(t.as_py()).view(np.int64) for t in column]],
    ).where(F.size("_set") > 0).checkpoint()
    return links_in_groups(sets, least, of)
