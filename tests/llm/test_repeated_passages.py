"""Removal of repeated passages against brute force, on rows made up for the tests."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from strata.llm import repeated_passages
from strata.llm.suffix_order import suffix_order

SCHEMA = "doc_id bigint, text string, kept string, _row int"


def test_suffixes_are_in_order():
    random.seed(2)
    for _ in range(3_000):
        values = [random.randrange(random.randrange(1, 5)) for _ in range(random.randrange(30))]
        assert suffix_order(values) == sorted(range(len(values)), key=lambda i: values[i:])


def brute_force(texts: list[str | None]) -> list[tuple[bytes, int]]:
    """Bytes left of each text, and the number of stretches that went."""
    data, size = [(t or "").encode() for t in texts], repeated_passages.LENGTH
    counts = collections.Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    result = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if counts[d[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        stretches = len([part for part in bytes(gone).split(b"\0") if part])
        result.append((bytes(b for b, g in zip(d, gone) if not g), stretches))
    return result


def made_up_texts() -> list[str | None]:
    """Passages shared in different surroundings, edited copies, runs of one character, and odd texts."""
    random.seed(3)
    words = ["".join(random.choice("abcdeé漢") for _ in range(random.randrange(1, 8))) for _ in range(300)]
    some = lambda n: " ".join(random.choice(words) for _ in range(n))
    shared = [some(n) for n in (30, 45, 60, 120, 400)]
    texts = [some(random.randrange(60)) + random.choice(shared) + some(random.randrange(60)) for _ in range(60)]
    texts += [t[:n] + "#" + t[n:] for t in texts[:20] for n in (150, 333)]
    exactly = "".join(random.choice("xyz") for _ in range(200))
    texts += [exactly + "a", "b" + exactly, exactly[:199], "=" * 201, "=" * 200, "-" * 200, "ab" * 300]
    return [*texts, texts[0], None, None, "", "short", "short", some(9_000) + shared[4] + some(10) + shared[4]]


@pytest.mark.parametrize("sorted_regions", [repeated_passages.SORTED_REGIONS, 4])
def test_what_is_left_equals_brute_force(spark, monkeypatch, sorted_regions):
    monkeypatch.setattr(repeated_passages, "SORTED_REGIONS", sorted_regions)
    texts = made_up_texts()
    rows = [(i if i % 9 else None, t, str(i), i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.col("_row"))
    got = {r["place"]: (bytes(r["kept"]), len(r["removed"])) for r in repeated_passages.drop_repeated_passages(df).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_repeated_rows_are_copies_of_each_other(spark):
    text = " ".join(map(str, range(100)))
    df = spark.createDataFrame([(1, text), (1, text), (2, text[::-1])], "doc_id long, text string")
    got = sorted((r["doc_id"], len(r["kept"])) for r in repeated_passages.drop_repeated_passages(df).collect())
    assert got == [(1, 0), (1, 0), (2, len(text))]


def test_an_empty_table_stays_empty(spark):
    assert repeated_passages.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
