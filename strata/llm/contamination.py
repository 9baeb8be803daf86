"""Finds test items of a benchmark inside training documents.

The test items form an inverted index with BM25 weights, broadcast to all workers.  Its terms are
pairs of neighbouring words: single common words would give every passage a high possible score
against every item, so that nothing could be skipped.  Every document
is cut into overlapping passages, each long enough that any item lies wholly in one of them, and
every passage is a query: block-max WAND walks the posting lists and retrieves every item that
scores at least a share of what the item scores against itself, skipping items and blocks whose
best possible score is too low.  A retrieved item counts as leaked when the passage also holds
enough of the five-word sequences of both its question and its answer.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from strata.llm.batches import text_rows, with_text_columns

K1, B = 1.2, 0.75
#: Share of an item's score against itself from which it is retrieved.
RETRIEVE_FROM = 0.5
#: Share of the five-word sequences of question and of answer that a passage must hold.
OVERLAP_FROM = 0.5
GRAM = 5
BLOCK_ITEMS = 64
#: Items in one broadcast index.  A larger benchmark is searched index by index, with weights that
#: are counted over all of it.
INDEX_ITEMS = 100_000


def grams(words: list[str]) -> set[tuple[str, ...]]:
    """Distinct five-word sequences; of a shorter text, the whole of it."""
    if not words:
        return set()
    return {tuple(words[i : i + GRAM]) for i in range(max(1, len(words) - GRAM + 1))}


def halves(text: str) -> tuple[str, str]:
    """Question and answer of an item that comes as one text: its first and second half."""
    words = text.split()
    cut = (len(words) + 1) // 2
    return " ".join(words[:cut]), " ".join(words[cut:])


class Totals(NamedTuple):
    """Counts over a whole benchmark: items, pairs of words in an item, items that hold each pair."""

    items: int
    mean_size: float
    largest_size: int
    spread: dict[tuple[str, str], int]


class ItemIndex:
    """Posting lists of test items, with weights relative to each item's score against itself.

    Items of fewer than two words are left out: they tell nothing about a passage.  An index of a
    part of a benchmark takes the ``totals`` of the whole.
    """

    def __init__(self, items: Iterable[tuple[object, str, str]], totals: Totals | None = None):
        self.keys, self.parts, bags = [], [], []
        for key, question, answer in sorted(items, key=repr):
            q, a = (question or "").lower().split(), (answer or "").lower().split()
            words = q + a
            if len(words) > 1:
                self.keys.append(key)
                self.parts.append((grams(q), grams(a)))
                bags.append(Counter(zip(words, words[1:])))
        sizes = [sum(bag.values()) for bag in bags]
        if totals is None:
            spread = Counter(w for bag in bags for w in bag)
            totals = Totals(len(bags), sum(sizes) / max(1, len(sizes)), max(sizes, default=0), spread)
        n, mean, largest, spread = totals
        # Terms in more than half of the items tell nothing; a small floor keeps them above zero.
        rarity = {w: max(1e-3, math.log((n - df + 0.5) / (df + 0.5))) for w, df in spread.items()}
        postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for i, bag in enumerate(bags):
            own = {
                w: rarity[w] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[i] / mean)) for w, tf in bag.items()
            }
            total = sum(own.values())
            for w, weight in own.items():
                postings[w].append((i, weight / total))
        self.words = {w: i for i, w in enumerate(sorted({w for pair in postings for w in pair}))}
        codes = np.array([self.words[a] * len(self.words) + self.words[b] for a, b in postings], np.int64)
        self.term_of_code = np.argsort(codes)
        self.codes = codes[self.term_of_code]
        self.items = [[i for i, _ in p] for p in postings.values()]
        self.weights = [[x for _, x in p] for p in postings.values()]
        self.block_best = [[max(w[b : b + BLOCK_ITEMS]) for b in range(0, len(w), BLOCK_ITEMS)] for w in self.weights]
        self.best = np.array([max(b) for b in self.block_best] or [0.0])
        #: Half a passage; two neighbouring halves hold any item.
        self.half = max(32, largest + 1)

    def search(self, terms: Iterable[int], least: float = RETRIEVE_FROM) -> Iterator[tuple[int, float]]:
        """Items that the query ``terms`` (distinct) score at ``least`` or more, by block-max WAND."""
        lists = [[self.items[t][0], 0, t] for t in terms]
        end = len(self.keys)
        slack = least - 1e-9

        def forward(entry: list, item: int) -> None:
            own, at = self.items[entry[2]], entry[1]
            while at < len(own) and own[at] < item:
                # Whole blocks that end before the item are passed over.
                block_end = (at // BLOCK_ITEMS + 1) * BLOCK_ITEMS
                at = block_end if block_end <= len(own) and own[block_end - 1] < item else at + 1
            entry[0], entry[1] = (own[at] if at < len(own) else end), at

        while True:
            lists.sort(key=lambda e: e[0])
            bound, pivot = 0.0, -1
            for k, (item, _, t) in enumerate(lists):
                if item == end:
                    break
                bound += self.best[t]
                if bound >= slack:
                    pivot = k
                    break
            if pivot < 0:
                return
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            reach, next_item = 0.0, end if pivot + 1 == len(lists) else lists[pivot + 1][0]
            for entry in lists[: pivot + 1]:
                t = entry[2]
                own, at = self.items[t], entry[1]
                while (at // BLOCK_ITEMS + 1) * BLOCK_ITEMS <= len(own) and own[
                    (at // BLOCK_ITEMS + 1) * BLOCK_ITEMS - 1
                ] < item:
                    at = (at // BLOCK_ITEMS + 1) * BLOCK_ITEMS
                if at < len(own):
                    reach += self.block_best[t][at // BLOCK_ITEMS]
                    last = own[min(len(own), (at // BLOCK_ITEMS + 1) * BLOCK_ITEMS) - 1]
                    next_item = min(next_item, last + 1)
            if reach < slack:
                # No item up to the end of these blocks can reach the threshold.
                for entry in lists[: pivot + 1]:
                    forward(entry, max(next_item, item + 1))
                continue
            score = 0.0
            for entry in lists[: pivot + 1]:
                forward(entry, item)
                if entry[0] == item:
                    score += self.weights[entry[2]][entry[1]]
                    forward(entry, item + 1)
            if score >= slack:
                yield item, score

    def leaks(self, text: str) -> dict[int, tuple[float, float, float]]:
        """Leaked items in ``text``: the best (score, question overlap, answer overlap) of each."""
        words = text.lower().split()
        known = self.words
        ids = np.array([known.get(w, -1) for w in words], np.int64)
        at = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        if not len(at):
            return {}
        codes = ids[at] * len(known) + ids[at + 1]
        place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        hit = self.codes[place] == codes
        at, terms = at[hit], self.term_of_code[place[hit]]
        half = at // self.half
        # A passage is two neighbouring halves, so each term belongs to two passages.
        size = len(self.codes)
        pairs = np.unique(np.concatenate([half * size + terms, (half + 1) * size + terms]))
        passage, term = np.divmod(pairs, size)
        bound = np.bincount(passage, self.best[term])
        found: dict[int, tuple[float, float, float]] = {}
        for p in np.flatnonzero(bound >= RETRIEVE_FROM - 1e-9).tolist():
            own = term[np.searchsorted(passage, p) : np.searchsorted(passage, p, "right")].tolist()
            held = None
            for item, score in self.search(own):
                if held is None:
                    held = grams(words[max(0, (p - 1) * self.half) : (p + 1) * self.half + 1])
                shares = [len(part & held) / len(part) if part else 1.0 for part in self.parts[item]]
                if min(shares) >= OVERLAP_FROM:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *shares))
        return found


def totals_of_parts(bench: DataFrame, texts: list[str], parts: int) -> Iterator[Totals]:
    """For each ``_part`` of a benchmark the totals of the whole, with the pairs of words in that part."""

    def compute(column: pa.Array):
        rows = [t.as_py().lower().split() for t in column]
        return [len(w) - 1 for w in rows], [sorted({f"{a} {b}" for a, b in zip(w, w[1:])}) for w in rows]

    outputs = StructType([StructField("_size", LongType()), StructField("_pairs", ArrayType(StringType()))])
    joined = bench.select("_part", F.concat_ws(" ", *texts).alias("_words"))
    counted = with_text_columns(joined, "_words", outputs, compute, ("_part",)).where("_size > 0").checkpoint()
    items, mean, largest = counted.agg(F.count(F.lit(1)), F.avg("_size"), F.max("_size")).first()
    spread = counted.select("_part", F.explode("_pairs").alias("_pair")).groupBy("_pair")
    spread = spread.agg(F.count(F.lit(1)).alias("_items"), F.collect_set("_part").alias("_in")).checkpoint()
    for part in range(parts):
        own = spread.where(F.array_contains("_in", part)).select("_pair", "_items").collect()
        yield Totals(items, mean or 0.0, largest or 0, {tuple(pair.split(" ")): n for pair, n in own})


def leaked_items(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    question: str | None = None,
    answer: str | None = None,
    item_text: str = "text",
) -> DataFrame:
    """One row for each document and test item found in it: ``key``, item key, score, overlaps.

    Items have a question and an answer column, or one text whose halves stand for them.  NULL or
    blank documents and items match nothing; items with equal texts are each reported; an empty
    benchmark gives an empty result.
    """
    spark = docs.sparkSession
    texts = [items[question], items[answer]] if question and answer else [items[item_text]]
    bench = items.select(items[item_key].alias("_item"), *[c.alias(f"_t{i}") for i, c in enumerate(texts)])
    parts = max(1, math.ceil(bench.count() / INDEX_ITEMS))
    bench = bench.withColumn("_part", F.pmod(F.xxhash64("_item", "_t0"), F.lit(parts)).cast("int"))
    outputs = StructType(
        [
            StructField(item_key, items.schema[item_key].dataType),
            StructField("score", DoubleType()),
            StructField("question_overlap", DoubleType()),
            StructField("answer_overlap", DoubleType()),
        ]
    )
    found = None
    every_totals = totals_of_parts(bench, [f"_t{i}" for i in range(len(texts))], parts) if parts > 1 else [None]
    for part, totals in enumerate(every_totals):
        rows = bench.where(F.col("_part") == part).drop("_part").collect()
        index = ItemIndex(((r[0], *(r[1:] if len(texts) == 2 else halves(r[1] or ""))) for r in rows), totals)
        shared = spark.sparkContext.broadcast(index)

        def compute(column: pa.Array, shared=shared):
            own, at, made = shared.value, [], []
            for i, t in enumerate(column):
                for item, values in own.leaks(t.as_py() or "").items():
                    at.append(i)
                    made.append((own.keys[item], *values))
            return at, list(zip(*made)) or [[], [], [], []]

        one = text_rows(docs, text, outputs, compute, keep=(key,))
        found = one if found is None else found.unionByName(one)
    return found


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark items found in documents."""
    return leaked_items(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
