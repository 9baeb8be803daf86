"""Depth of every node in a parent-pointer forest, by pointer jumping.

Roots (NULL parent) are level 1; the children of level-n rows are level n + 1.  Each row starts
pointing at its parent at distance 1.  Every round, a row still pointing at an unresolved
ancestor jumps to that ancestor's pointer and adds its distance, so open paths halve: a chain of
any depth resolves in about log2(depth) rounds, each one join of the open rows against all rows.
A row whose pointer reaches a finished row is finished (level = distance to the root + 1); one
whose pointer names no row (an unknown parent) or a dead row is dead.  Rows on or behind a cycle
never finish; after ceil(log2(rows)) + 1 rounds no acyclic path can still be open, so the loop
stops and those rows are omitted, as are the dead ones.  A parent id held by several rows counts
once per such row, as in a level-by-level walk.

Every round's state is checkpointed to the shared folder, so plans stay small and a lost executor
costs at most one round; the number of open rows is observed while the state is written.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

OPEN, DONE, DEAD = 0, 1, 2


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set")
        spark.sparkContext.setCheckpointDir(root)


def _store(state: DataFrame) -> tuple[DataFrame, int, int]:
    seen = Observation()
    counted = state.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("_st") == OPEN).cast("long")).alias("open"),
    )
    stored = counted.checkpoint(eager=True)
    return stored, int(seen.get["rows"] or 0), int(seen.get["open"] or 0)


def levels(df: DataFrame, node: str, parent: str, level: str = "level") -> DataFrame:
    """All rows reachable from a root, with ``level``; one output row per reached input row."""
    _ensure_checkpoint_dir(df)
    p = F.col(parent)
    state = df.select(
        "*",
        F.col(node).alias("_id"),
        p.alias("_anc"),
        F.when(p.isNull(), 0).otherwise(1).alias("_dist"),
        F.when(p.isNull(), DONE).otherwise(OPEN).alias("_st"),
    )
    state, rows, open_rows = _store(state)
    for _ in range(math.ceil(math.log2(max(rows, 2))) + 1):
        if open_rows == 0:
            break
        look = state.select(
            F.col("_id").alias("_lk_id"),
            F.col("_anc").alias("_lk_anc"),
            F.col("_dist").alias("_lk_dist"),
            F.col("_st").alias("_lk_st"),
        )
        active = state.where(F.col("_st") == OPEN)
        settled = state.where(F.col("_st") != OPEN)
        step = active.join(look, active["_anc"] == look["_lk_id"], "left")
        found = F.col("_lk_id").isNotNull()
        status = F.col("_lk_st")
        jumped = step.select(
            *df.columns,
            "_id",
            F.when(found & (status == OPEN), F.col("_lk_anc")).alias("_anc"),
            F.when(found, F.col("_dist") + F.col("_lk_dist")).otherwise(F.col("_dist")).alias("_dist"),
            F.when(~found | (status == DEAD), DEAD).when(status == DONE, DONE).otherwise(OPEN).alias("_st"),
        )
        state, _, open_rows = _store(settled.unionByName(jumped))
    done = state.where(F.col("_st") == DONE)
    return done.select(*df.columns, (F.col("_dist") + 1).cast("int").alias(level))
