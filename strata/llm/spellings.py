"""Groups spelling variants: words that one inserted, deleted or replaced letter tells apart.

Comparing every word with every other one would grow with the square of the vocabulary.  But two
words one edit apart are equal outside a window of three letters around the edit.  So a word is
filed once for each window, under its length and all that stands outside; words one letter shorter
are filed with it, with a window of two letters.  A block holds only words that differ within one
such window, hence never more of them than there are strings of three letters, at any corpus size.

Within a block, the windows lie in two padded matrices of code points, one aligned left and one
right, cut into tiles of 32 words.  For each pair of tiles, the lengths of the common prefixes and
suffixes of all pairs of words are counted column by column.  Where both together reach the longer
length minus one, a single edit tells the two words apart.  A window ends with one more letter, which
shows whether an edit within a row of equal letters belongs to the next window; so each pair of
words is counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
TILE = 32
#: Rows of whole blocks that are compared in one go.
ROWS = 8_192
LETTERS = r"[A-Za-zÀ-ÿ]"


def letter_runs(text: Column, at_least: int = 1) -> Column:
    """All runs of letters of ``text`` that have ``at_least`` so many, as an array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"{LETTERS}{{{at_least},}}"), F.lit(0))


def filed(words: DataFrame) -> DataFrame:
    """A row for each window of each word: ``_block``, ``_long`` (else one letter shorter), ``_cell``."""
    size = F.char_length("_word")
    both = words.withColumn("_size", F.explode(F.array(size, size + 1))).withColumn("_long", F.col("_size") == size)
    cut = both.withColumn("_at", F.explode(F.sequence(F.lit(0), F.col("_size") - 1, F.lit(WINDOW))))
    inside = F.least(F.lit(WINDOW), F.col("_size") - F.col("_at")) - F.when(F.col("_long"), 0).otherwise(1)
    after = F.substring("_word", F.col("_at") + inside + 1, F.length("_word"))
    cell = F.rpad(F.substring("_word", F.col("_at") + 1, inside + 1), WINDOW + 1, "\0")
    return cut.select(
        F.xxhash64("_size", "_at", F.substring("_word", F.lit(1), F.col("_at")), after).alias("_block"),
        "_long", F.encode(cell, "UTF-32").alias("_cell"), "_id", "_n",
    )


def one_edit(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words of tile ``a[i]`` and of tile ``b[i]`` are one edit apart, for all pairs of them.

    ``left`` and ``right`` hold the letters of each tile, aligned left and right; 0 pads them.
    """
    shape = (len(a), left.shape[1], left.shape[1])
    prefix, suffix = np.zeros(shape, np.int8), np.zeros(shape, np.int8)
    for matrix, common, columns in ((left, prefix, range(WINDOW + 1)), (right, suffix, range(WINDOW, -1, -1))):
        equal = np.ones(shape, bool)
        for column in columns:
            own, other = matrix[a, :, column], matrix[b, :, column]
            equal &= (own[:, :, None] == other[:, None, :]) & (own[:, :, None] != 0)
            common += equal
    longer = np.maximum(sizes[a][:, :, None], sizes[b][:, None, :])
    # A prefix that fills the window puts the edit into the next one.
    return (prefix + suffix >= longer - 1) & (prefix < WINDOW)


def near_pairs(block: np.ndarray, long: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows one edit apart, each once; rows of a block follow each other."""
    rows = len(block)
    tiles = -(-rows // TILE)

    def tiled(values: np.ndarray, fill) -> np.ndarray:
        padded = np.full((tiles * TILE, *values.shape[1:]), fill, values.dtype)
        padded[:rows] = values
        return padded.reshape(tiles, TILE, *values.shape[1:])

    sizes = (cells != 0).sum(axis=1).astype(np.int8)
    shift = (np.arange(WINDOW + 1) - (WINDOW + 1 - sizes[:, None])) % (WINDOW + 1)
    left, right = tiled(cells, 0), tiled(np.take_along_axis(cells, shift, axis=1), 0)
    number = tiled(np.cumsum(np.append(True, block[1:] != block[:-1])), -1)
    size, whole = tiled(sizes, 0), tiled(long, False)
    last = np.array([row[row >= 0][-1] for row in number])
    found, apart = [], 0
    a = np.arange(tiles)
    while len(a):
        b = a + apart
        for at in range(0, len(a), 256):
            x, y = a[at : at + 256], b[at : at + 256]
            near = one_edit(left, right, size, x, y)
            near &= (number[x][:, :, None] == number[y][:, None, :]) & (whole[x][:, :, None] | whole[y][:, None, :])
            if not apart:
                near &= np.triu(np.ones((TILE, TILE), bool), 1)
            tile, i, j = np.nonzero(near)
            found.append((x[tile] * TILE + i, y[tile] * TILE + j))
        apart += 1
        # A block that ends in a later tile goes on.
        a = a[a + apart < tiles]
        a = a[last[a] == number[a + apart, 0]]
    first, second = (np.concatenate(side) for side in zip(*found))
    real = (first < rows) & (second < rows)
    return first[real], second[real]


def neighbours(words: DataFrame, ratio: int) -> DataFrame:
    """For each word with a near one: (``_id``, ``_near``, ``_form``).

    ``_near`` counts near words.  ``_form`` is one of those with the largest count, if that is at
    least ``ratio`` times the word's own; there may be several rows for a word.
    """

    def decide(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        block = table.column("_block").to_numpy()
        same = block[1:] == block[:-1]
        several = np.append(False, same) | np.append(same, False)
        table = table.filter(pa.array(several))
        ids, n = table.column("_id").to_numpy(), table.column("_n").to_numpy()
        cells = np.frombuffer(b"".join(table.column("_cell").to_pylist()), ">u4").astype(np.uint32).reshape(-1, WINDOW + 1)
        a, b = near_pairs(block[several], table.column("_long").to_numpy(), cells) if len(ids) else (np.empty(0, int),) * 2
        a, b = np.append(a, b), np.append(b, a)
        near = np.bincount(a, minlength=len(ids))
        counted = np.flatnonzero(near)
        best = np.zeros(len(ids), np.int64)
        np.maximum.at(best, a, n[b])
        leads = (n[b] == best[a]) & (n[b] >= ratio * n[a])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.append(ids[counted], ids[a[leads]])),
                pa.array(np.append(near[counted], np.zeros(leads.sum(), np.int64))),
                pa.concat_arrays([pa.nulls(len(counted), pa.int64()), pa.array(ids[b[leads]], pa.int64())]),
            ],
            names=["_id", "_near", "_form"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch.column("_block").to_numpy()
            # The last block may go on in the next batch, so it waits for it.
            cut = int(np.argmax(block == block[-1]))
            held.append(batch.slice(0, cut))
            if cut and sum(b.num_rows for b in held) >= ROWS:
                yield decide(held)
                held = []
            elif not cut and len(held) > 1 and held[-2].num_rows and held[-2].column("_block")[-1].as_py() != block[0]:
                yield decide(held)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield decide(held)

    blocks = filed(words).repartition("_block").sortWithinPartitions("_block")
    return blocks.mapInArrow(run, "_id long, _near long, _form long")


def roots(forms: DataFrame) -> DataFrame:
    """Follows (``_word``, ``_to``) to the last word: the same rows with that in ``_to``.

    Each round doubles the distance.  A form occurs many times as often as its word, so that there
    are no circles and only few rounds.
    """
    while True:
        further = forms.select(F.col("_word").alias("_to"), F.col("_to").alias("_next"))
        joined = forms.join(further, "_to", "left").select("_word", F.coalesce("_next", "_to").alias("_to"), F.col("_next").isNotNull().alias("_moved"))
        joined = joined.checkpoint()
        forms = joined.drop("_moved")
        if joined.where("_moved").isEmpty():
            return forms


def spelling_variants(df: DataFrame, word: str = "word", at_least: int = 2, ratio: int = 10) -> DataFrame:
    """Near words, usual form and root of every word that occurs ``at_least`` so many times.

    ``df`` has a row for each occurrence; NULL and empty words are ignored.  Returns ``word``, ``n``
    (occurrences), ``n_near`` (words one edit apart), ``form`` and ``form_n`` (the most frequent of
    those, the first in code-point order among equals, if it occurs at least ``ratio`` times as often
    as the word; else NULL), and ``root`` (the last word that forms lead to).
    """
    counted = df.where(df[word] != "").groupBy(df[word].alias("_word")).agg(F.count(F.lit(1)).alias("_n"))
    words = counted.where(F.col("_n") >= at_least).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    near = neighbours(words, ratio).checkpoint()
    counts = near.where("_form is null").groupBy("_id").agg(F.sum("_near").alias("n_near"))
    leading = near.where("_form is not null").select("_id", "_form").join(
        words.select(F.col("_id").alias("_form"), F.col("_word").alias("form"), F.col("_n").alias("form_n")), "_form"
    )
    first = leading.groupBy("_id").agg(F.min(F.struct(-F.col("form_n"), "form")).alias("_first"))
    known = words.join(counts, "_id", "left").join(first, "_id", "left").select(
        "_word", "_n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("_first.form").alias("form"), (-F.col("_first")["col1"]).alias("form_n"),
    ).checkpoint()
    last = roots(known.where("form is not null").select("_word", F.col("form").alias("_to")))
    return known.join(last, "_word", "left").select(
        F.col("_word").alias("word"), "form", F.coalesce("_to", "_word").alias("root"), F.col("_n").alias("n"), "n_near", "form_n"
    )
