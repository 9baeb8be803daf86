"""Conversation repair against an exhaustive search.  All turns here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from strata.llm.conversations import BLANK, FINE, TRUNCATED, Report, apply_edits, find_edits

SCHEMA = "conv_id long, turn long, role string, text string"
ORDER = re.compile(r"(s?(ua)+)?")


def cheapest(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Tries all edits with up to two inserted turns between neighbours."""
    found: list[tuple[int, str]] = []

    def go(at: int, roles: str, cost: int, audit: str, inserted: int) -> None:
        if not re.fullmatch(r"s?(ua)*u?", roles):
            return
        if at == len(turns) and ORDER.fullmatch(roles):
            found.append((cost, audit))
        if inserted < 2:
            for role in "ua":
                go(at, roles + role, cost + 5, audit + "I", inserted + 1)
        if at == len(turns):
            return
        initial, fault = turns[at]
        go(at + 1, roles, cost + 2, audit + "D", 0)
        if fault != BLANK:
            left = 5 if fault == TRUNCATED else 0
            go(at + 1, roles + initial, cost + left, audit + "K", 0)
            for role in "ua":
                go(at + 1, roles + role, cost + left + 1, audit + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    report = Report()
    report.add(list(range(len(turns))), [t[0] for t in turns], [t[1] for t in turns])
    return report.row()[-2:]


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(400):
        turns = [(rng.choice("suauat"), rng.choice((FINE, FINE, FINE, TRUNCATED, BLANK))) for _ in range(rng.randint(0, 5))]
        assert edits(turns) == cheapest(turns), turns


def test_long_runs_equal_single_steps():
    rng = random.Random(6)
    for _ in range(30):
        turns = [t for _ in range(4) for t in [(rng.choice("sua"), rng.choice((FINE, TRUNCATED)))] * rng.randint(1, 40)]
        one_by_one = Report()
        for turn, (initial, fault) in enumerate(turns):
            one_by_one.add([turn], [initial], [fault])
        assert edits(turns) == one_by_one.row()[-2:]
    cost, audit = edits([("u", FINE)] * 10_001)
    assert (cost, len(audit)) == (5_002, 10_001)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "user", "Hello."), (1, 2, "user", "Hello."),
        (1, 5, "assistant", " \n"), (2, None, "assistant", "Yes."), (2, 1, None, None), (3, 0, "user", "How are"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("turn", "Turn")
    found = find_edits(turns)
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert got == {1: (2, 1, 1, 0, 2, 5, "KKRDD"), 2: (0, 1, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 1, 0, 2, "D")}
    kept = apply_edits(turns, found).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in kept] == [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello.")]


def test_inserted_turns_and_empty_table(spark):
    # Broken-off turns are cheaper to delete; whole ones of one role take the other in turn.
    turns = spark.createDataFrame([(7, 0, "user", "One."), (7, 1, "assistant", "Two."), (7, 2, "user", "Three.")], SCHEMA)
    only = turns.where("turn = 1").unionByName(turns.where("turn = 0"))
    assert find_edits(only).first().audit == "KK"
    edits_given = find_edits(turns).selectExpr("conv_id", "'KKKI' as audit")
    last = apply_edits(turns, edits_given).orderBy("place").collect()[-1]
    assert (last.place, last.role, last.text) == (3, "assistant", "")
    nothing = turns.where("false")
    assert find_edits(nothing).count() == apply_edits(nothing, find_edits(nothing)).count() == 0


@pytest.mark.parametrize("size", [3, 1_000])
def test_conversations_over_many_batches(spark, size):
    rng = random.Random(8)
    rows = [(c, t, rng.choice(("user", "assistant")), f"Made up {rng.random()}{rng.choice(('.', '.', ''))}") for c in range(4) for t in range(50)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    try:
        turns = spark.createDataFrame(rows, SCHEMA)
        found = find_edits(turns).checkpoint()
        for row in found.collect():
            own = [(r[2][0], FINE if r[3][-1] == "." else TRUNCATED) for r in rows if r[0] == row.conv_id]
            assert (row.cost, row.audit) == edits(own)
            roles = [r.role[0] for r in apply_edits(turns, found).where(f"conv_id = {row.conv_id}").orderBy("place").collect()]
            assert ORDER.fullmatch("".join(roles))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
