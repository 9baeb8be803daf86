"""Session settings and the shared work folder.

Jobs that write (bronze, silver and gold tables, stream checkpoints, lineage cuts) need a folder
that every executor can reach.  The cluster names it in ``spark.checkpoint.dir``; this module reads
it from the session and never falls back to a machine-local folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC session time (timestamps are zone-less wall clocks),
#: adaptive execution with skew-join splitting, and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library expects to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder from ``spark.checkpoint.dir``; fails when it is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared root for one job's tables."""
    return posixpath.join(shared_root(spark), "strata", *parts)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor loses none of it."""
    shared_root(df.sparkSession)
    return df.checkpoint()
