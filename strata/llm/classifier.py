"""Quality classifier: supervised subword embeddings.

Words, pairs of neighbouring words' sameness and character n-grams are hashed into buckets, each
with a learned vector.  A document is the average of the vectors of all its features; a softmax
layer turns it into the chance that the document is good.  Vectors and layer are trained together
by stochastic gradient descent in numpy, on a bounded sample of labelled documents.

Because the average comes before the (linear) output layer, a trained model reduces to one weight
per bucket, and scoring is one lookup per feature over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.llm.batches import with_text_columns

#: Most labelled documents used for training; they are drawn by a hash of their id.
TRAINING_ROWS = 4_000
BUCKETS = 1 << 18
DIMENSIONS = 8
EPOCHS = 6
LEARNING_RATE = 0.5
#: Lengths of the hashed character sequences.
GRAMS = (2, 3, 4)
#: A document counts as good from this score on.
GOOD_FROM = 0.3

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def _bucket(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _SHIFT)) * _MIX
    return ((h >> np.uint64(32)) % np.uint64(BUCKETS)).astype(np.int64)


def features(text: str) -> np.ndarray:
    """Bucket numbers of all features of ``text``, with repeats; empty for blank texts.

    Features are each word, a mark when a word equals the one before it, and each run of 2 to 4
    characters that does not reach over white space (a single blank at either end marks a word's
    edge).
    """
    words = text.split()
    if not words:
        return np.empty(0, np.int64)
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    blank = codes == 32
    with np.errstate(over="ignore"):
        edges = np.flatnonzero(blank)
        place = np.arange(len(codes)) - np.repeat(edges, np.diff(np.append(edges, len(codes))))
        power = np.cumprod(np.full(int(place.max()) + 1, _MIX))
        hashes = np.add.reduceat(codes * power[place], edges[:-1])
        same = np.count_nonzero(hashes[1:] == hashes[:-1])
        found = [_bucket(hashes), np.zeros(same, np.int64)]
        for n in GRAMS:
            if len(codes) < n:
                break
            size = len(codes) - n + 1
            h = np.full(size, n, np.uint64)
            inside = np.ones(size, bool)
            for k in range(n):
                h = h * _MIX + codes[k : k + size]
                if 0 < k < n - 1:
                    inside &= ~blank[k : k + size]
            found.append(_bucket(h[inside]))
    return np.concatenate(found)


@dataclass(frozen=True)
class Model:
    """One weight per bucket, and the output layer's bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The chance that ``text`` is good; texts without words score as the bias alone."""
        own = features(text or "")
        total = self.weights[own].mean(dtype=np.float64) if len(own) else 0.0
        return float(1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30))))


def train(texts: list[str], good: list[int], seed: int = 7) -> Model:
    """Fits vectors and output layer to labelled texts; without both labels the score is constant."""
    labels = np.asarray(good, int)
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(good)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    bags = []
    for text in texts:
        found, counts = np.unique(features(text or ""), return_counts=True)
        bags.append((found, (counts / max(1, counts.sum())).astype(np.float32)))
    steps, done = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            rate = LEARNING_RATE * (1 - done / steps)
            done += 1
            found, part = bags[i]
            mean = part @ vectors[found]
            z = mean @ layer + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= rate * error
            # Each vector's own gradient is scaled by its share; the mean share keeps steps even.
            vectors[found] -= (rate * part / part.max(initial=1e-9))[:, None] * back
    edge = layer[:, 1] - layer[:, 0]
    return Model(vectors @ edge, float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int) -> list:
    """At most ``rows`` labelled documents, drawn by a hash of their id: (text, label) rows."""
    drawn = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(F.col(key).alias("_id"), F.col(label).cast("int").alias("_good"))
        .orderBy(F.xxhash64("_id"), "_id", "_good")
        .limit(rows)
    )
    found = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    # The sample is bounded by ``rows``, so it may be broadcast.
    return found.join(F.broadcast(drawn), "_id").select("_id", "_text", "_good").collect()


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    rows: int = TRAINING_ROWS,
) -> Model:
    """A model fitted to at most ``rows`` labelled documents."""
    sample = sorted(labelled_sample(docs, labels, key, text, label, rows), key=lambda r: (r["_id"], r["_text"] or ""))
    return train([r["_text"] for r in sample], [r["_good"] for r in sample])


def score(df: DataFrame, model: Model, text: str = "text", keep=None) -> DataFrame:
    """Adds ``score`` to every row, from its whole text alone; NULL and blank texts score too."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array):
        own = shared.value
        return [[own.score(t.as_py()) for t in texts]]

    return with_text_columns(df, text, StructType([StructField("score", DoubleType())]), compute, keep)


def held_out(key: Column) -> Column:
    """A fixed fifth of all ids, kept out of training."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; labels of the held-out fifth are never learnt from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score(docs, fit(docs, labels), keep=("doc_id",))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
