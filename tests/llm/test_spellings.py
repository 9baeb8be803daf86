"""Spelling variants against a comparison of all pairs.  All words here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm.spellings import letter_runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_pairs(occurrences: list[str]) -> dict:
    counts = {w: n for w, n in Counter(occurrences).items() if n >= 2}
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(((-counts[w], w) for w in near), default=(0, None))
        usual = best[1] if -best[0] >= 10 * n else None
        out[word] = [usual, word, n, len(near), counts.get(usual)]
    for row in out.values():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {word: tuple(row) for word, row in out.items()}


def variants(spark, occurrences):
    frame = spark.createDataFrame([(w, 0) for w in occurrences], "word string, n int")
    return {r.word: tuple(r)[1:] for r in spelling_variants(frame).collect()}


@pytest.mark.parametrize("letters, longest", [("ab", 9), ("abcé", 5), ("aß\U0001f600", 6)])
def test_equals_all_pairs(spark, letters, longest):
    rng = random.Random(11)
    words = ["".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(500)]
    occurrences = [w for w in words for _ in range(rng.choice((1, 2, 3, 30)))]
    assert variants(spark, occurrences) == by_pairs(occurrences)


def test_one_large_block(spark):
    # All pairs of these words differ within one window.
    letters = "abcdefghijklmnop"
    words = [f"same{x}{y}word" for x in letters for y in letters]
    assert variants(spark, words * 2) == by_pairs(words * 2)


def test_chains_and_odd_words(spark):
    long = "x" * 3_000
    occurrences = ["colour"] * 200 + ["color"] * 20 + ["colr"] * 2 + [long + "a"] * 2 + [long] * 20 + [None, None, "", "", "once"]
    got = variants(spark, occurrences)
    assert got["colr"] == ("color", "colour", 2, 1, 20)
    assert got["color"] == ("colour", "colour", 20, 2, 200)
    assert got[long + "a"][:2] == (long, long)
    assert len(got) == 5
    assert variants(spark, []) == {}


def test_letter_runs(spark):
    rows = spark.createDataFrame([("Née 12 l'été, ÷x",), (None,)], "text string")
    assert [r[0] for r in rows.select(letter_runs(F.col("text"), 2)).collect()] == [["Née", "été", "÷x"], []]
