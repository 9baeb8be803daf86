"""Repairs conversations, so that they read: an optional system turn, then user and assistant in turn.

A turn has a fault when it is blank, repeats an earlier turn, or breaks off.  The cheapest edits are
found by dynamic programming over four states of the repaired conversation.  Equal consecutive turns
(same role, same fault) form a run; the best edits of a run of any length come from stored powers of
two of the step that one such turn takes, so a run costs as many products as its length has binary
digits.  Each power holds the edits besides their cost, and the audit joins those that were chosen.

Finding the edits reads no texts, only a digest of each turn, and remembers one letter for each turn
of the conversation at hand.  Applying them streams the turns in order.  So a conversation with very
many turns never has to fit into memory.

Edges: a NULL role or text counts as one space; a NULL turn number stands before all others, and
turns of equal number are put in the order of their digests.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from strata.llm.columns import BLANKS

FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
DELETE, REROLE, INSERT, LEFT_TRUNCATED = 2, 1, 5, 5
#: What the repaired conversation holds so far: nothing, a system turn, an open question, an answer.
NOTHING, SYSTEM, ASKED, ANSWERED = range(4)
#: Longest run, as a power of two, whose edits are stored; longer ones repeat it.
TOP_POWER = 12

REPORT = [StructField(c, LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
REPORT.append(StructField("audit", StringType()))


def following(state: int) -> int:
    """The state after one more turn of the user or the assistant, whichever is due."""
    return ANSWERED if state == ASKED else ASKED


def kept(initial: str, state: int) -> int | None:
    """The state after a turn that keeps its role, or None where it cannot stand."""
    if initial == "s":
        return SYSTEM if state == NOTHING else None
    due = "a" if state == ASKED else "u"
    return following(state) if initial == due else None


Steps = tuple[tuple[tuple[int, str] | None, ...], ...]


@lru_cache(maxsize=None)
def step(initial: str, fault: int) -> Steps:
    """Cost and letters of the best edits of one turn, from each state to each other.

    Turns are inserted before the turn at hand, never after it.  Then no choice of letters for the
    same turns is the beginning of another, and the smaller of two stays so whatever follows.
    """
    best: list[list[tuple[int, str] | None]] = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserted in range(3):
            ways = [(DELETE, "D", state)]
            if fault in (FINE, TRUNCATED):
                left = LEFT_TRUNCATED if fault == TRUNCATED else 0
                ways.append((REROLE + left, "R", following(state)))
                if kept(initial, state) is not None:
                    ways.append((left, "K", kept(initial, state)))
            for cost, letter, end in ways:
                way = (INSERT * inserted + cost, "I" * inserted + letter)
                best[start][end] = min(best[start][end] or way, way)
            state = following(state)
    return tuple(map(tuple, best))


@lru_cache(maxsize=None)
def power(initial: str, fault: int, exponent: int) -> Steps:
    """As :func:`step`, for ``2 ** exponent`` equal turns."""
    if not exponent:
        return step(initial, fault)
    half = power(initial, fault, exponent - 1)

    def best(start: int, end: int) -> tuple[int, str] | None:
        ways = [(a[0] + b[0], a[1] + b[1]) for a, b in zip(half[start], (row[end] for row in half)) if a and b]
        return min(ways, default=None)

    return tuple(tuple(best(start, end) for end in range(4)) for start in range(4))


class Edits:
    """The best edits of the turns seen so far, for each state that they may lead to.

    A path is its cost, its place in the order of all paths by their letters, and its trail: the
    letters as a chain of (earlier trail, letters, closed).
    """

    def __init__(self):
        self.paths: dict[int, tuple[int, int, tuple | None]] = {NOTHING: (0, 0, None)}

    def take(self, steps: Steps) -> None:
        found = []
        for end in range(4):
            ways = [
                (cost + steps[start][end][0], order, steps[start][end][1], start)
                for start, (cost, order, _) in self.paths.items()
                if steps[start][end]
            ]
            if ways:
                cost, order, letters, start = min(ways)
                found.append((order, letters, end, cost, (self.paths[start][2], letters, False)))
        self.paths = {end: (cost, place, trail) for place, (_, _, end, cost, trail) in enumerate(sorted(found, key=lambda f: f[:3]))}

    def take_run(self, initial: str, fault: int, length: int) -> None:
        for _ in range(length >> TOP_POWER):
            self.take(power(initial, fault, TOP_POWER))
        for exponent in range(TOP_POWER):
            if length >> exponent & 1:
                self.take(power(initial, fault, exponent))

    def close(self) -> None:
        """Joins the letters since the last call, so that a trail takes one byte for each turn."""
        self.paths = {s: (cost, order, joined(trail)) for s, (cost, order, trail) in self.paths.items()}

    def result(self) -> tuple[int, str]:
        """Cost and letters of the best edits that end with an answer, or leave nothing."""
        missing = {NOTHING: 0, ANSWERED: 0, ASKED: 1, SYSTEM: 2}
        cost, _, state = min((c + INSERT * missing[s], order, s) for s, (c, order, _) in self.paths.items())
        trail, parts = self.paths[state][2], ["I" * missing[state]]
        while trail:
            parts.append(trail[1])
            trail = trail[0]
        return cost, "".join(reversed(parts))


def joined(trail: tuple | None) -> tuple | None:
    parts = []
    while trail and not trail[2]:
        parts.append(trail[1])
        trail = trail[0]
    return (trail, "".join(reversed(parts)), True) if parts else trail


class Report:
    """Counts the faults of one conversation and finds its edits, turn by turn."""

    def __init__(self):
        self.edits, self.last = Edits(), None
        self.faults, self.illegal = [0] * 4, 0
        self.turns, self.first_turn, self.last_turn = 0, None, None

    def add(self, turns: list, initials: list[str], faults: list[int]) -> None:
        for turn in turns:
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.turns, self.last_turn = self.turns + 1, turn
        for initial, fault in zip(initials, faults):
            self.faults[fault] += 1
            self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
            self.last = initial
        # The role of a turn that must go makes no difference.
        symbols = ((i, f) if f in (FINE, TRUNCATED) else ("", BLANK) for i, f in zip(initials, faults))
        for (initial, fault), run in groupby(symbols):
            self.edits.take_run(initial, fault, sum(1 for _ in run))
        self.edits.close()

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        _, truncated, blank, duplicate = self.faults
        return (gaps, blank, duplicate, truncated, self.illegal, *self.edits.result())


def slices(keys: pa.Array) -> Iterator[tuple[object, int, int]]:
    """Key, start and end of each stretch of equal keys."""
    start = 0
    for key, rows in groupby(keys.to_pylist()):
        end = start + sum(1 for _ in rows)
        yield key, start, end
        start = end


def turns_of(df: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns as (``_key``, ``_turn``, ``_role``, ``_text``, ``_digest``)."""
    turns = df.select(
        df[key].alias("_key"), df[turn].cast("long").alias("_turn"),
        F.coalesce(df[role], F.lit(" ")).alias("_role"), F.coalesce(df[text], F.lit(" ")).alias("_text"),
    )
    digest = F.md5(F.concat(F.length("_role").cast("string"), F.lit(":"), "_role", "_text"))
    return turns.withColumn("_digest", F.unhex(digest))


def fault_of(text: Column, earlier: Column) -> Column:
    """The first fault that applies; ``earlier`` is true for a turn seen before."""
    bare = F.rtrim(text, F.lit(BLANKS))
    ends = F.right(bare, F.lit(1)).isin(".", "!", "?")
    return F.when(bare == "", BLANK).when(earlier, DUPLICATE).when(~ends, TRUNCATED).otherwise(FINE)


def find_edits(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that repair it.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault; ``illegal`` counts neighbours whose roles do not follow each other.
    ``audit`` has a letter for each edit in order (K keep, R give the role that is due, D delete, I
    insert an empty turn); of equally cheap edits it is the least in ASCII order.
    """
    own = turns_of(df, key, turn, role, text)
    narrow = own.select(
        "_key", "_turn", "_digest", F.left("_role", F.lit(1)).alias("_initial"),
        fault_of(F.col("_text"), F.lit(False)).alias("_own"),
    ).repartition("_key")
    # Rows are dealt by conversation already, so this window only sorts them.
    earlier = F.row_number().over(Window.partitionBy("_key", "_digest").orderBy(F.col("_turn").asc_nulls_first())) > 1
    fault = F.when(F.col("_own") == BLANK, BLANK).when(earlier, DUPLICATE).otherwise(F.col("_own"))
    ordered = narrow.withColumn("_fault", fault).sortWithinPartitions("_key", F.col("_turn").asc_nulls_first(), "_digest")
    schema = StructType([StructField(key, df.schema[key].dataType), *REPORT])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(schema).types

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        at, report = None, None
        for batch in batches:
            done = []
            turns, initials, faults = (batch.column(c).to_pylist() for c in ("_turn", "_initial", "_fault"))
            for name, start, end in slices(batch.column("_key")):
                if report is None or name != at:
                    if report:
                        done.append((at, *report.row()))
                    at, report = name, Report()
                report.add(turns[start:end], initials[start:end], faults[start:end])
            if done:
                yield table(done)
        if report:
            yield table([(at, *report.row())])

    return ordered.select("_key", "_turn", "_initial", "_fault").mapInArrow(run, schema)


def apply_edits(
    df: DataFrame, edits: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired turns: the key, ``place`` (from 0), role and text.

    ``edits`` is the result of :func:`find_edits` over the same rows.  The turns of a conversation
    follow each other in order within one partition.
    """
    turns = turns_of(df, key, turn, role, text).withColumn("_audit", F.lit(None).cast("string"))
    # The audit of a conversation comes as a row of its own, before the turns.
    audits = edits.select(F.col(key).alias("_key"), F.col("audit").alias("_audit"))
    both = turns.unionByName(audits, allowMissingColumns=True)
    ordered = both.repartition("_key").sortWithinPartitions(
        "_key", F.col("_audit").isNull(), F.col("_turn").asc_nulls_first(), "_digest"
    )
    fields = [StructField(key, df.schema[key].dataType), StructField("place", LongType())]
    schema = StructType([*fields, StructField(role, StringType()), StructField(text, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place = "", 0, NOTHING, 0
        for batch in batches:
            rows, places, roles, inserted = [], [], [], []
            audits, given = batch.column("_audit").to_pylist(), batch.column("_role").to_pylist()
            for row, start in enumerate(audits):
                if start is not None:
                    audit, at, state, place = start, 0, NOTHING, 0
                else:
                    letter, at = audit[at], at + 1
                    if letter != "D":
                        state = kept(given[row][:1], state) if letter == "K" else following(state)
                        due = "user" if state == ASKED else "assistant"
                        rows.append(row)
                        places.append(place)
                        roles.append(given[row] if letter == "K" else due)
                        inserted.append(False)
                        place += 1
                while audit[at : at + 1] == "I":
                    at, state = at + 1, following(state)
                    rows.append(row)
                    places.append(place)
                    roles.append("user" if state == ASKED else "assistant")
                    inserted.append(True)
                    place += 1
            source = pa.array(rows, pa.int64())
            texts = pa.compute.if_else(pa.array(inserted, pa.bool_()), "", batch.column("_text").take(source))
            columns = [batch.column("_key").take(source), pa.array(places, pa.int64()), pa.array(roles, pa.string()), texts]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return ordered.select("_key", "_role", "_text", "_audit").mapInArrow(run, schema)
