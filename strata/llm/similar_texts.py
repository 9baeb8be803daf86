"""Links documents whose sets of five-word shingles are alike (Jaccard similarity of 0.8 or more).

The shingles of a document are hashed into groups, and the counts of its groups are a point.  Two
documents cannot share more shingles than the sum, over all groups, of the smaller of their two
counts; a tree of boxes over the points bounds whole sets of documents the same way, so that a
search leaves out every pair, and every pair of boxes, that cannot be alike.  What survives is
compared shingle by shingle.

The points of unrelated texts lie close together, so one tree over a whole corpus would leave out
little, and could not be spread over machines.  Documents are therefore dealt into blocks first: two
documents meet in a block when a pair of their minimum hashes agrees.  With 27 such pairs, two
documents at the similarity of 0.8 miss each other in all blocks with a chance below 1e-11.

1. Documents with equal sets form a class, and its smallest id stands for it from then on.
2. In every block, a tree search finds the pairs that may be alike; they join documents to families.
3. The sets of each family come together once, and all links within it are decided exactly.
4. Links are followed to the smallest id that they reach.

A large block is searched in parts, and then only boxes around what was linked in each part meet.
Links within a large family are decided by differences from its centre.  So the work for a very large
group of near copies follows its size, and spreads over many tasks.
"""

from __future__ import annotations

from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from strata.llm.batches import with_text_columns
from strata.llm.components import components
from strata.llm.set_links import groups_of, links_in_families, roots, whole_groups

SHINGLE_WORDS = 5
GROUPS = 64
BANDS, BAND_HASHES = 27, 2
#: Documents are linked when they share so many hundredths of all their shingles.
ALIKE = 80
#: Documents, or boxes, of one block that are searched together.
PART_DOCS = 1_000
FAN_OUT = 16

_RNG = np.random.default_rng(20240517)
_BYTES = _RNG.integers(1, 2**63, 256).astype(np.uint64)
_ODD = _RNG.integers(1, 2**63, BANDS * BAND_HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _RNG.integers(1, 2**63, BANDS * BAND_HASHES).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_ALL = 2**64


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = np.cumprod(np.append(np.uint64(1), np.full(size - 1, _BASE, np.uint64)))
    down = np.cumprod(np.append(np.uint64(1), np.full(size - 1, pow(_BASE, -1, _ALL), np.uint64)))
    return up, down


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of ``text`` as sorted 64-bit hashes.

    Words are lower-cased (A to Z only).  With fewer than five words, the whole sequence is the
    one shingle; without words there is none.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    line = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    up, down = _powers(1 << max(12, len(line).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[line] * up[: len(line)]))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])
    many = max(1, len(words) - SHINGLE_WORDS + 1)
    first, last = starts[:many], ends[-many:]
    return np.unique(_mixed((sums[last] - sums[first]) * down[first]))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key for each band: its number and the minimum hashes in it."""
    least = np.full(len(_ODD), _ALL - 1, np.uint64)
    for at in range(0, len(hashes), 20_000):
        part = (hashes[at : at + 20_000, None] ^ _FLIP) * _ODD
        least = np.minimum(least, part.min(axis=0))
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_HASHES).T:
        keys = _mixed(keys * np.uint64(_BASE) + column)
    return keys.view(np.int64)


SKETCH = StructType(
    [
        StructField("n_shingles", LongType()),
        StructField("_set", BinaryType()),
        StructField("_counts", BinaryType()),
        StructField("_keys", ArrayType(LongType())),
    ]
)


def sketch(texts: pa.Array) -> list[list]:
    """For each text: size and digest of its set, counts of its groups, keys of its blocks."""
    rows = []
    for text in texts:
        own = shingles(text.as_py())
        if not len(own):
            rows.append((0, None, None, None))
            continue
        # Two sums of differently mixed hashes and the size tell sets apart.
        digest = np.array([_mixed(own * _ODD[0]).sum(), _mixed(own ^ _FLIP[1]).sum(), len(own)], np.uint64)
        counts = np.bincount((own >> np.uint64(58)).astype(np.int64), minlength=GROUPS).astype(np.uint32)
        rows.append((len(own), digest.tobytes(), counts.tobytes(), band_keys(own)))
    return list(zip(*rows))


def may_be_alike(points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points whose smaller counts add up to what a link needs, by a search of two trees.

    Sets of sizes m and n are linked when they share at least 4/9 of m + n.
    """
    order = np.lexsort((*points.T[:4], sizes))
    levels = [(points[order], sizes[order])]
    while len(levels[-1][0]) > FAN_OUT:
        # A box keeps the largest count of each group and the smallest size among its members.
        top, least = levels[-1]
        cuts = np.arange(0, len(top), FAN_OUT)
        levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(least, cuts)))
    a, b = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        top, least = levels[depth]
        fits = [
            9 * np.minimum(top[a[i : i + 20_000]], top[b[i : i + 20_000]]).sum(axis=1, dtype=np.int64)
            >= 4 * (least[a[i : i + 20_000]] + least[b[i : i + 20_000]])
            for i in range(0, len(a), 20_000)
        ]
        keep = np.concatenate(fits) if fits else np.empty(0, bool)
        a, b = a[keep], b[keep]
        if depth:
            below = len(levels[depth - 1][0])
            step = np.arange(FAN_OUT)
            a, b = (
                np.broadcast_to(a[:, None, None] * FAN_OUT + step[:, None], (len(a), FAN_OUT, FAN_OUT)).ravel(),
                np.broadcast_to(b[:, None, None] * FAN_OUT + step, (len(b), FAN_OUT, FAN_OUT)).ravel(),
            )
            keep = (a <= b) & (b < below)
            a, b = a[keep], b[keep]
    apart = a != b
    return order[a[apart]], order[b[apart]]


def in_parts(filed: DataFrame) -> DataFrame:
    """Members of blocks of two or more, dealt over the ``_parts`` of their block."""
    sizes = filed.groupBy("_block").agg(F.count(F.lit(1)).alias("_docs")).where("_docs > 1")
    parts = sizes.select("_block", F.ceil(F.col("_docs") / PART_DOCS).alias("_parts"))
    return filed.join(parts, "_block").withColumn("_part", F.pmod(F.xxhash64(*filed.columns), "_parts"))


def search_parts(table: pa.Table, most_boxes: int) -> pa.RecordBatch:
    """Links (``a``, ``b``) between points that may be alike, and boxes for the rest of their block.

    A part of a larger block passes on at most ``most_boxes`` boxes, each around linked points.
    """
    points = np.frombuffer(b"".join(table.column("_counts").to_pylist()), np.uint32).reshape(-1, GROUPS)
    sizes, parts, block = (table.column(c).to_numpy() for c in ("n_shingles", "_parts", "_block"))
    found = [(np.empty(0, int),) * 2]
    for start, end in groups_of(table):
        a, b = may_be_alike(points[start:end], sizes[start:end])
        found.append((a + start, b + start))
        if parts[start] > 1:
            # Where many stay apart, those of similar size share a box.
            apart = np.flatnonzero(roots(end - start, a, b) == np.arange(end - start))
            apart = apart[np.argsort(sizes[start + apart], kind="stable")] + start
            step = -(-len(apart) // most_boxes)
            found.append((apart, apart[np.arange(len(apart)) // step * step]))
    a, b = (np.concatenate(side) for side in zip(*found))
    ids, place = np.unique(table.column("_id").to_numpy(), return_inverse=True)
    root = roots(len(ids), place[a], place[b])
    moved = np.flatnonzero(root != np.arange(len(root)))

    own = root[place]
    order = np.lexsort((own, block))
    order = order[parts[order] > 1]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(own[order]) != 0) | (np.diff(block[order]) != 0)
    cuts = np.flatnonzero(new)
    boxes = np.maximum.reduceat(points[order], cuts) if len(cuts) else points[:0]
    least = np.minimum.reduceat(sizes[order], cuts) if len(cuts) else sizes[:0]
    links = pa.table({"a": ids[moved], "b": ids[root[moved]]})
    rest = pa.table(
        {
            "b": ids[own[order[cuts]]], "_block": block[order[cuts]], "n_shingles": least,
            "_counts": pa.array([box.tobytes() for box in boxes], pa.binary()),
        }
    )
    both = pa.concat_tables([links, rest], promote_options="default").combine_chunks()
    return pa.RecordBatch.from_arrays([c.combine_chunks() for c in both.columns], both.column_names)


def possible_links(classes: DataFrame) -> DataFrame:
    """Rows (``a``, ``b``) that connect all documents which meet in a block and may be alike.

    Parts of a large block are searched by themselves.  Then the boxes around what was linked there
    meet, again in parts if they are many, so that the work follows the size of the block.
    """
    filed = in_parts(classes.select("_id", "n_shingles", F.explode("_keys").alias("_block")))
    filed = filed.join(classes.select("_id", "_counts"), "_id")
    search = partial(search_parts, most_boxes=max(1, PART_DOCS // FAN_OUT))
    found = []
    while True:
        done = whole_groups(
            filed, ["_block", "_part"], search, "a long, b long, _block long, n_shingles long, _counts binary"
        ).checkpoint()
        found.append(done.where("a is not null").select("a", "b").distinct())
        boxes = done.where("a is null").select(F.col("b").alias("_id"), "n_shingles", "_block", "_counts")
        if boxes.isEmpty():
            return reduce(DataFrame.unionByName, found)
        filed = in_parts(boxes)


def link_similar(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its key, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key that links reach from the row, its own included.  ``key``
    holds whole numbers; rows that share one count as one document.  A NULL or blank text has no
    shingles and is linked with nothing, nor is a row without a key, whose component is NULL.
    """
    sketched = with_text_columns(df.select(df[key].cast("long").alias("_id"), df[text].alias("_t")), "_t", SKETCH, sketch, ("_id",))
    sketched = sketched.checkpoint()
    known = sketched.where("_id is not null and _set is not null")
    classes = known.groupBy("_set").agg(
        F.min("_id").alias("_first"), F.min("n_shingles").alias("n_shingles"),
        F.any_value("_counts").alias("_counts"), F.any_value("_keys").alias("_keys"),
    ).withColumnRenamed("_first", "_id").checkpoint()

    families = components(possible_links(classes))
    members = families.unionByName(families.select(F.col("root").alias("id"), "root").distinct())
    texts = df.select(df[key].cast("long").alias("id"), df[text].alias("_t"))
    linked = components(links_in_families(texts, members, shingles, ALIKE, 100))

    own = classes.select("_set", F.col("_id").alias("_first")).join(
        linked.select(F.col("id").alias("_first"), "root"), "_first", "left"
    )
    return (
        sketched.join(own.select("_set", F.coalesce("root", "_first").alias("_root")), "_set", "left")
        .select(F.col("_id").alias(key), "n_shingles", F.when(F.col("_id").isNotNull(), F.coalesce("_root", "_id")).alias("component_id"))
    )


def document_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents."""
    return link_similar(spark.read.parquet(f"{folder}/documents.parquet"))
