"""Removes near copies of documents by fast similarity sketches.

A document is its set of five-word shingles.  Its sketch has 81 places.  In the first round, every
shingle is thrown into one place and leaves a random value there, the smallest of which counts.
Places that stay empty are filled in further rounds, each with new throws; after 81 rounds, round
81 + i throws all shingles into place i, so that none stays empty.  As in plain minimum hashing, two
sketches agree in a place with a chance equal to the similarity of the two sets; but a long text is
hashed about once, not 81 times, and the number of places that agree strays less from its mean.

Places are taken three at a time.  Documents that agree in one of the 27 bands may be alike; at a
similarity of 0.85 two documents miss each other in all of them with a chance below 1e-11.  Such
documents are gathered in families, within which all links are decided on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from strata.llm.batches import with_text_columns
from strata.llm.components import components
from strata.llm.set_links import links_in_families
from strata.llm.similar_texts import shingles

#: Documents are linked when they share so many hundredths of all their shingles.
ALIKE = 85
BANDS, BAND_PLACES = 27, 3
PLACES = BANDS * BAND_PLACES
#: Throws made in one go; a short text goes through several rounds at once.
THROWS = 512

_RNG = np.random.default_rng(20250611)
_TIMES = _RNG.integers(1, 2**63, 2 * PLACES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _RNG.integers(1, 2**63, 2 * PLACES).astype(np.uint64)
_VALUE_BITS = np.uint64(40)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def similarity_sketch(hashes: np.ndarray) -> np.ndarray:
    """The smallest value in each place, with its round in the upper bits; ``hashes`` is not empty."""
    empty = np.uint64(2**64 - 1)
    places = np.full(PLACES, empty, np.uint64)
    at_once = -(-THROWS // len(hashes))
    for first in range(0, 2 * PLACES, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * PLACES), dtype=np.uint64)[:, None]
        thrown = _mix(hashes * _TIMES[rounds] + _PLUS[rounds])
        place = ((thrown >> _VALUE_BITS) * np.uint64(PLACES)) >> np.uint64(24)
        place = np.where(rounds < PLACES, place, rounds - np.uint64(PLACES))
        value = (rounds << _VALUE_BITS) | (thrown & np.uint64(2**40 - 1))
        # Values of later rounds are larger, so those beyond the last one needed change nothing.
        np.minimum.at(places, place.ravel().astype(np.int64), value.ravel())
        if (places != empty).all():
            break
    return places


def band_keys(places: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in places.reshape(BANDS, BAND_PLACES).T:
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


SKETCH = StructType(
    [StructField("n_shingles", LongType()), StructField("_same", BinaryType()), StructField("_keys", ArrayType(LongType()))]
)


def sketch_texts(texts: pa.Array) -> list[list]:
    """Size and digest of the set of each text, and the keys of its bands."""
    rows = []
    for text in texts:
        own = shingles(text.as_py())
        if not len(own):
            rows.append((0, None, None))
            continue
        digest = np.array([_mix(own * _TIMES[0]).sum(), _mix(own * _TIMES[1]).sum(), len(own)], np.uint64)
        rows.append((len(own), digest.tobytes(), band_keys(similarity_sketch(own))))
    return list(zip(*rows))


def families(classes: DataFrame) -> DataFrame:
    """Documents that bands connect: rows (``id``, ``root``), the root's own row included."""
    filed = classes.select("_id", F.explode("_keys").alias("_key"))
    met = filed.groupBy("_key").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_docs")).where("_docs > 1")
    links = filed.join(met, "_key").where("_id != _first").select("_id", "_first").distinct()
    found = components(links)
    return found.unionByName(found.select(F.col("root").alias("id"), "root").distinct())


def link_near_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its key, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key that links reach from the row, its own included; the row
    with that key is ``kept``.  Rows that share a key count as one document.  A NULL or blank text
    has no shingles and is linked with nothing, nor is a row without a key, whose component is NULL
    and which is kept.
    """
    sketched = with_text_columns(
        df.select(df[key].cast("long").alias("_id"), df[text].alias("_t")), "_t", SKETCH, sketch_texts, ("_id",)
    ).checkpoint()
    known = sketched.where("_id is not null and _same is not null")
    # Equal sets are one class from here on, under its smallest id.
    classes = known.groupBy("_same").agg(F.min("_id").alias("_first"), F.any_value("_keys").alias("_keys")).checkpoint()
    members = families(classes.select(F.col("_first").alias("_id"), "_keys")).checkpoint()

    texts = df.select(df[key].cast("long").alias("id"), df[text].alias("_t"))
    linked = components(links_in_families(texts, members, shingles, ALIKE, 100))

    own = classes.join(linked, classes["_first"] == linked["id"], "left").select("_same", F.coalesce("root", "_first").alias("_root"))
    component = F.when(F.col("_id").isNotNull(), F.coalesce("_root", "_id"))
    return sketched.join(own, "_same", "left").select(
        F.col("_id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("_id"), F.lit(True)).alias("kept")
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among the documents."""
    return link_near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
