"""Removes passages that occur more than once in a collection of texts, byte for byte.

Every byte goes that lies in a string of 200 bytes which also starts somewhere else, in the same
text or another.  No copy is spared.

Repeated strings are found by sorting suffixes.  One order over a whole collection could not be
spread over machines, so suffixes meet only where they can be equal:

1. Each string of 200 bytes has one anchor, the short gram in it with the smallest hash.  Equal
   strings have equal anchors.  Neighbouring strings with the same anchor form a region.
2. Regions whose anchor occurs once hold nothing repeated.  Regions that are equal as a whole are
   repeated as a whole, and one of them stands for all.
3. The different regions around one anchor come together once.  Their strings are taken in blocks
   that share a core; blocks whose core occurs once drop out, and equal blocks stand for each other.
   The suffixes of what is left are sorted, so that equal strings become neighbours.
4. An anchor with very many different regions would be too much for one task.  Its regions are
   dealt into shares, which are sorted one by one.  A share passes on a digest of each of its
   different strings, once, so that strings which stand in several shares are found as well.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from strata.llm.batches import free_of, pieces, text_rows
from strata.llm.columns import let
from strata.llm.suffix_order import suffix_order
from strata.session import work_folder

#: Bytes in a string that counts as repeated.
LENGTH = 200
#: Bytes in an anchor.
GRAM = 40
#: Different regions around one anchor that make up a share, on average.
SORTED_REGIONS = 1_000
#: Neighbouring strings in one block.
STEP = 20
#: Bytes whose suffixes are sorted at a time, unless the regions of one anchor hold more.
SORTED_BYTES = 50_000
#: Blocks held at a time, likewise.
SORTED_BLOCKS = 20_000
#: Bytes of a long text in which anchors are looked for at a time.
BLOCK = 100_000

#: Setting that removes shuffle files at the end of each query.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RNG = np.random.default_rng(20240611)
_ODD = _RNG.integers(1, 2**63, GRAM // 8).astype(np.uint64) * np.uint64(2) + np.uint64(1)

REGION = StructType(
    [
        StructField("gram", LongType()),
        StructField("region", LongType()),
        StructField("start", IntegerType()),
        StructField("end", IntegerType()),
        StructField("anchor", IntegerType()),
    ]
)


def regions_of(data: bytes) -> tuple[np.ndarray, ...]:
    """Anchor hash, start, end and place of the anchor of each region of ``data``, in order."""
    found = []
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        block = data[at : at + BLOCK + LENGTH - 1]
        words = np.ndarray((len(block) - 7,), "<u8", block, strides=(1,))
        many = len(block) - GRAM + 1
        grams = words[:many] * _ODD[0]
        for i, odd in enumerate(_ODD[1:], 1):
            grams ^= grams >> np.uint64(32)
            grams += words[8 * i : 8 * i + many] * odd
        grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        # Hash above, place below: the minimum of a window is its smallest hash, the first of equals.
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(many, dtype=np.uint64)
        width, window = 1, LENGTH - GRAM + 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < window:
            least = np.minimum(least[: width - window], least[window - width :])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(anchor)) + 1
        starts, last = np.append(0, cuts), np.append(cuts, len(anchor))
        anchor = anchor[starts]
        found.append((grams[anchor].view(np.int64), starts + at, last + at + LENGTH - 1, anchor + at))
    if not found:
        return (np.empty(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*found))


def digests(parts: Iterator[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashlib.blake2b(p, digest_size=8).digest() for p in parts), np.int64)


def all_regions(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The regions of several texts, and the number of the text that each comes from."""
    rows, columns = [], []
    for row, text in enumerate(texts):
        data = (text.as_py() or "").encode("utf-8")
        gram, start, end, anchor = regions_of(data)
        region = digests(data[a:b] for a, b in zip(start.tolist(), end.tolist()))
        rows.append(np.full(len(gram), row))
        columns.append((gram, region, *(x.astype(np.int32) for x in (start, end, anchor))))
    return np.concatenate(rows), [np.concatenate(x) for x in zip(*columns)]


def repeated_starts(parts: list[bytes]) -> list[np.ndarray]:
    """For each part, where in it a string of 200 bytes starts that starts elsewhere in them too."""
    # A value below all bytes ends each part, so that no string reaches into the next.
    values = np.concatenate([np.append(np.frombuffer(p, np.uint8).astype(np.int16) + 1, 0) for p in parts])
    sizes = np.array([len(p) + 1 for p in parts])
    ends = np.cumsum(sizes)
    order = np.array(suffix_order(values.tolist()))
    left = np.repeat(ends, sizes) - np.arange(len(values)) - 1
    order = order[left[order] >= LENGTH]
    strings = np.lib.stride_tricks.sliding_window_view(values, LENGTH)
    repeated = np.zeros(len(values), bool)
    for at in range(0, len(order) - 1, 10_000):
        one, next_one = order[at : at + 10_000], order[at + 1 : at + 10_001]
        same = (strings[one[: len(next_one)]] == strings[next_one]).all(axis=1)
        repeated[one[: len(next_one)][same]] = True
        repeated[next_one[same]] = True
    return [np.flatnonzero(own) for own in np.split(repeated, ends[:-1])]


def blocks_of(regions: list[dict]) -> list[tuple[int, int, bytes, bool]]:
    """Blocks of strings that may be repeated among the ``regions`` of one anchor.

    For each its region, where it starts there, its bytes, and whether different blocks share its
    core, so that only an order of their suffixes tells what is repeated.  All strings of a block hold its core.
    Equal strings lie equally far from the anchor, so their blocks have equal cores.
    """
    cores: dict[tuple[int, bytes], list[tuple[int, int, bytes]]] = {}
    for number, region in enumerate(regions):
        data, anchor = region["bytes"], region["anchor"]
        for before in range(0, LENGTH - GRAM + 1, STEP):
            core = anchor - before
            first, last = max(core - STEP + 1, 0), min(core, len(data) - LENGTH)
            if first <= last:
                block = number, first, data[first : last + LENGTH]
                cores.setdefault((before, data[core : core + LENGTH - STEP]), []).append(block)
    found = []
    for blocks in cores.values():
        if len(blocks) > 1:
            differ = any(data != blocks[0][2] for _, _, data in blocks)
            found += [(*block, differ) for block in blocks]
    return found


def runs(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches covered by the strings that begin at the sorted ``starts``."""
    if len(starts):
        cuts = np.flatnonzero(np.diff(starts) > LENGTH)
        yield from zip(starts[np.append(0, cuts + 1)].tolist(), (starts[np.append(cuts, -1)] + LENGTH).tolist())


def strings_to_match(regions: list[dict], repeated: dict[int, np.ndarray]) -> Iterator[tuple]:
    """Each different string of a share once, with its digest, to be matched with other shares.

    ``repeated`` tells for each region which of its strings are known to be repeated.  Only a string
    that is not, in a region that occurs once, keeps its place: the others need no answer.
    """
    passed = set()
    for region in regions:
        data, known = region["bytes"], repeated[region["region"]].tolist()
        for start, settled in enumerate(known):
            digest = hashlib.blake2b(data[start : start + LENGTH], digest_size=16).digest()
            if not settled:
                yield region["gram"], region["region"] if region["alone"] else None, start, start + LENGTH, digest
            elif digest not in passed:
                passed.add(digest)
                yield region["gram"], None, start, start + LENGTH, digest


SORTED = pa.schema(
    {"gram": pa.int64(), "region": pa.int64(), "from": pa.int32(), "to": pa.int32(), "string": pa.binary()}
)


def sort_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches within regions that come sorted by anchor and share.

    Rows with a ``string`` are no results yet, but digests to be matched with those of other shares.
    """

    def solve(found: list[tuple[dict, int, bytes, bool]], share: list[dict]) -> pa.RecordBatch:
        copies = collections.Counter(data for _, _, data, _ in found)
        unsettled = list(dict.fromkeys(data for _, _, data, differ in found if differ))
        starts = dict(zip(unsettled, repeated_starts(unsettled))) if unsettled else {}
        starts |= {data: np.arange(len(data) - LENGTH + 1) for data, count in copies.items() if count > 1}
        rows = [
            (row["gram"], row["region"], first + start, first + end, None)
            for row, first, data, _ in found
            if row["alone"]
            for start, end in runs(starts[data])
        ]
        if share:
            repeated = {row["region"]: np.zeros(len(row["bytes"]) - LENGTH + 1, bool) for row in share}
            for row, first, data, _ in found:
                repeated[row["region"]][first + starts[data]] = True
            rows += strings_to_match(share, repeated)
        columns = zip(*rows) if rows else [[]] * len(SORTED)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SORTED.types)], schema=SORTED)

    waiting, size = [], 0
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, own in itertools.groupby(rows, key=lambda row: (row["gram"], row["share"])):
        regions = list(own)
        found = [(regions[number], *block) for number, *block in blocks_of(regions)]
        if regions[0]["shares"] > 1:
            yield solve(found, regions)
            continue
        waiting += found
        size += sum(len(data) for _, _, data, differ in found if differ)
        if size >= SORTED_BYTES or len(waiting) >= SORTED_BLOCKS:
            yield solve(waiting, [])
            waiting, size = [], 0
    if waiting:
        yield solve(waiting, [])


def row_key(key: Column, text: Column) -> Column:
    """A digest of a row's key and text.  Rows that share it get the same result."""
    label = F.concat(F.coalesce(key.cast("string"), F.lit("")), F.lit(":"), F.coalesce(text, F.lit("")))
    return F.substring(F.unhex(F.sha2(label, 256)), 1, 16)


def repeated_runs(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Repeated stretches, which may overlap, of the ``_text`` of each ``_row``: (``_row``, ``_runs``)."""
    folder = work_folder(spark, "repeated-passages", uuid.uuid4().hex)

    def stored(df: DataFrame, name: str) -> DataFrame:
        # Once a step is stored, nothing reads its shuffle files again, so they need not fill disks.
        before = spark.conf.get(CLEAN_UP, None)
        spark.conf.set(CLEAN_UP, "true")
        try:
            df.write.parquet(posixpath.join(folder, name))
        finally:
            spark.conf.unset(CLEAN_UP) if before is None else spark.conf.set(CLEAN_UP, before)
        return spark.read.parquet(posixpath.join(folder, name))

    every = stored(text_rows(rows, "_text", REGION, all_regions, ("_row",)), "regions")
    common = every.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    met = stored(every.join(common, "gram", "left_semi"), "met")

    place = F.min(F.struct("_row", "start", "end", "anchor")).alias("place")
    distinct = stored(met.groupBy("gram", "region").agg((F.count(F.lit(1)) == 1).alias("alone"), place), "distinct")
    mixed = distinct.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.max("alone").alias("open")).where("n > 1 and open")
    wanted = distinct.join(mixed.select("gram", F.ceil(F.col("n") / SORTED_REGIONS).alias("shares")), "gram")
    cuts = wanted.groupBy("place._row").agg(
        F.collect_list(F.struct("gram", "region", "alone", "shares", "place.start", "place.end", "place.anchor")).alias("_cuts")
    )

    def cut(data: Column) -> Column:
        return F.transform("_cuts", lambda c: F.struct(
            c["gram"].alias("gram"), c["region"].alias("region"), c["alone"].alias("alone"), c["shares"].alias("shares"),
            (c["anchor"] - c["start"]).alias("anchor"),
            F.substring(data, c["start"] + 1, c["end"] - c["start"]).alias("bytes"),
        ))

    parts = rows.dropna(subset="_text").join(cuts, "_row").select(F.explode(let(F.col("_text").cast("binary"), cut)).alias("c"))
    parts = stored(parts.select("c.*"), "parts")

    # A row that is there several times has its regions cut several times.
    dealt = parts.withColumn("share", F.pmod("region", "shares")).repartition("gram", "share")
    dealt = dealt.dropDuplicates(["gram", "share", "region"]).sortWithinPartitions("gram", "share")
    found = stored(dealt.mapInArrow(sort_regions, "gram long, region long, `from` int, `to` int, string binary"), "sorted")
    # A share passes on a string once, so no string gathers more rows than its anchor has shares.
    holders = F.count(F.lit(1)).over(Window.partitionBy("string"))
    matched = found.where("string is not null").withColumn("n", holders).where("n > 1 and region is not null")

    inner = found.where("string is null").unionByName(matched.drop("n")).join(distinct.where("alone").select("gram", "region", "place"), ["gram", "region"])
    inner = inner.select("place._row", (F.col("place.start") + F.col("from")).alias("start"), (F.col("place.start") + F.col("to")).alias("end"))
    whole = met.join(distinct.where("not alone").select("gram", "region"), ["gram", "region"], "left_semi").select("_row", "start", "end")
    return whole.unionByName(inner).groupBy("_row").agg(F.collect_set(F.struct("start", "end")).alias("_runs"))


def without_runs(data: bytes, found: list[dict]) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of ``data``, and the longest stretches that went."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((run["start"], run["end"]) for run in found):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def drop_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``df`` with ``kept`` (the bytes left of its UTF-8 text) and ``removed``.

    ``removed`` lists the stretches that went as (``start``, ``end``), in bytes, the end not
    included; stretches that touch are one.  A cut may fall within a character, so ``kept`` is
    binary.  A NULL text counts as empty, and a text under 200 bytes stays whole.  Rows with equal
    texts are copies of each other whatever their keys, also when key and text are both repeated.
    The columns of the text, and those named like an output, are left out; all others stay.
    """
    spark = df.sparkSession
    outputs = "kept binary, removed array<struct<start: int, `end`: int>>"
    names = [c for c in free_of(df, ("kept", "removed", "_row", "_text", "_runs")) if c != text]
    rows = df.select(*[df[c] for c in names], df[text].alias("_text"), row_key(df[key], df[text]).alias("_row"))
    found = repeated_runs(spark, rows.select("_row", "_text"))
    joined = rows.join(found, "_row", "left").select(*names, "_text", "_runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for piece in pieces(batch, "_text"):
                results = [
                    without_runs((t.as_py() or "").encode("utf-8"), r.as_py() or [])
                    for t, r in zip(piece.column("_text"), piece.column("_runs"))
                ]
                kept = pa.array([k for k, _ in results], pa.binary())
                removed = pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in results], span)
                columns = [piece.column(i) for i in range(len(names))]
                yield pa.RecordBatch.from_arrays([*columns, kept, removed], names=[*names, "kept", "removed"])

    return joined.mapInArrow(run, StructType([df.schema[c] for c in names] + StructType.fromDDL(outputs).fields))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats, and a digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cut = drop_repeated_passages(docs)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        (F.length("kept") + gone).cast("long").alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
