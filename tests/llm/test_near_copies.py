"""Near copies and links within groups against comparisons of all pairs, over rows made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from strata.llm import set_links
from strata.llm.near_copies import PLACES, link_near_copies, similarity_sketch
from strata.llm.similar_texts import shingles


def smallest(ids, pairs) -> dict:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in root}


def alike(a: set, b: set, least: int) -> bool:
    return 100 * len(a & b) >= least * len(a | b)


def groups(rng: random.Random) -> dict[tuple[int, int], set[int]]:
    """Copies of a text with own, shared and nested changes, and sets of very different sizes."""
    sets, number = {}, 0
    for group in range(6):
        base = rng.sample(range(10**6), 60)
        versions = [base, [*base[8:], *rng.sample(range(10**6), 8)]]
        versions.append([*versions[1][5:], *rng.sample(range(10**6), 4)])
        for _ in range(40):
            own = set(rng.choice(versions))
            own -= set(rng.sample(sorted(own), rng.choice((0, 1, 2, 3, 6, 30))))
            own |= set(rng.sample(range(10**6), rng.choice((0, 1, 3, 5, 200))))
            sets[group, number] = own
            number += 1
    return sets


@pytest.mark.parametrize("least", [60, 80, 85, 100])
def test_links_in_large_groups_equal_all_pairs(spark, monkeypatch, least):
    monkeypatch.setattr(set_links, "SMALL_GROUP", 5)
    sets = groups(random.Random(least))
    frame = spark.createDataFrame([(g, i, sorted(s)) for (g, i), s in sets.items()], "_group long, _id long, _set array<long>")
    found = [tuple(r) for r in set_links.links_in_groups(frame, least, 100).collect()]
    ids = [i for _, i in sets]
    own = {i: s for (_, i), s in sets.items()}
    pairs = [(a, b) for (g, a), (h, b) in combinations(sets, 2) if g == h and alike(own[a], own[b], least)]
    assert smallest(ids, found) == smallest(ids, pairs)


def test_sketches_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(3)
    for size in (1, 7, 90, 4_000):
        shares = []
        for _ in range(60):
            every = rng.integers(0, 2**63, size * 5 // 4 + 1).astype(np.uint64)
            a, b = every[:size], every[-size:]
            shares.append((similarity_sketch(a) == similarity_sketch(b)).mean() - len(np.intersect1d(a, b)) / len(np.union1d(a, b)))
        assert abs(np.mean(shares)) < 0.03 and (similarity_sketch(every[:1]) < 2**64 - 1).sum() == PLACES


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(8):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice((3, 30, 150, 400)))]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.choice((0, 0, 1, 2, 5))):
                words[rng.randrange(len(words))] = f"W{rng.randrange(500)}"
            rows.append((len(rows) * 3, " ".join(words)))
    rng.shuffle(rows)
    sets = {i: set(shingles(t).tolist()) for i, t in rows}
    want = smallest(sets, [(a, b) for a, b in combinations(sets, 2) if alike(sets[a], sets[b], 85)])
    got = link_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}


def test_odd_rows(spark):
    rows = [(5, "a b c"), (2, "A  B\nc"), (9, None), (8, " \t"), (None, "a b c"), (5, "a b c"), (7, "a b"), (1, "x " * 300_000)]
    frame = spark.createDataFrame([(*r, 1, "y") for r in rows], "doc_id int, text string, n_shingles int, Kept string")
    got = sorted((tuple(r) for r in link_near_copies(frame).collect()), key=repr)
    want = [(1, 1, 1, True), (2, 1, 2, True), (5, 1, 2, False), (5, 1, 2, False), (7, 1, 7, True), (8, 0, 8, True), (9, 0, 9, True), (None, 1, None, True)]
    assert got == sorted(want, key=repr)
    assert link_near_copies(frame.where("false")).count() == 0


def test_sets_are_not_shuffled_to_find_the_small_groups(spark, monkeypatch):
    monkeypatch.setattr(set_links, "SMALL_GROUP", 5)
    given, links = [], set_links.small_group_links

    def seen(sets, least, of):
        given.append(sets._jdf.queryExecution().executedPlan().toString())
        return links(sets, least, of)

    monkeypatch.setattr(set_links, "small_group_links", seen)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(group, 10 * group + i, [1, 2, 3 + i]) for group, size in ((0, 3), (1, 8)) for i in range(size)]
        set_links.links_in_groups(spark.createDataFrame(rows, "_group long, _id long, _set array<long>"), 80, 100).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "LeftAnti" in given[0] and "hashpartitioning" not in given[0]
