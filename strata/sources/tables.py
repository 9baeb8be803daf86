"""Tables on shared storage, written so that a rerun or a crash never corrupts what readers see.

A table is a folder of *versions*.  Every write goes to a new version folder, and Spark marks a
finished write with ``_SUCCESS``; readers take the newest finished version.  So

* a full refresh is a new version with the same rows (a rerun gives the same table),
* a job stopped midway leaves an unfinished folder that readers ignore,
* a job may read a table and publish its next version in the same run (no read/overwrite clash),
* nothing is ever deleted: older versions stay until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "version="
#: Codec of table versions: every layer keeps all its rows, so their size on disk matters.
COMPRESSION = "zstd"
#: Partitions that one task writes side by side.  Rows of any further ones are sorted by partition first.
OPEN_PARTITIONS = 4


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def content_stamp(df: DataFrame) -> str:
    """A short name for the files that ``df`` reads: it changes when one is added, removed or
    written anew."""
    seen = []
    for name in sorted(df.inputFiles()):
        fs, path, _ = _fs(df.sparkSession, name)
        status = fs.getFileStatus(path)
        seen.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()[:16]


def new_version_path(table: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return posixpath.join(table, f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}")


def current_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest finished version of ``table``, or None."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return None
    finished = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                finished.append(name)
    return posixpath.join(table, max(finished)) if finished else None


def folders(spark: SparkSession, parent: str) -> list[str]:
    """Paths of the folders in ``parent`` in the order of their names; none if it does not exist."""
    fs, root, _ = _fs(spark, parent)
    found = fs.listStatus(root) if fs.exists(root) else []
    return [posixpath.join(parent, name) for name in sorted(s.getPath().getName() for s in found if s.isDirectory())]


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet files below ``path``; no rows if there are none yet."""
    if not folders(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    path = current_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no finished version of table {table}")
    return spark.read.parquet(path)


@contextmanager
def _open_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Lets each task write up to ``count`` partitions side by side, then restores the setting."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, count)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def publish_observed(
    df: DataFrame, table: str, metrics: dict[str, Column], partition_by: list[str] | None = None
) -> tuple[str, dict[str, int]]:
    """Writes ``df`` as the next version of ``table`` and returns (version path, metrics).

    The metrics (aggregate columns, e.g. row counts) are observed during the write itself, so
    they cost no extra pass over the data.  Nor are the rows sorted for a few partitions: that would
    hold a whole file split in memory, or spill it.
    """
    path = new_version_path(table)
    obs = Observation()
    observed = df.observe(obs, *[c.alias(name) for name, c in metrics.items()])
    writer = observed.write.mode("errorifexists").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _open_partitions(df.sparkSession, OPEN_PARTITIONS):
        writer.parquet(path)
    return path, {name: int(obs.get[name] or 0) for name in metrics}


def publish(df: DataFrame, table: str, partition_by: list[str] | None = None) -> tuple[str, int]:
    """Writes ``df`` as the next version of ``table``; returns (version path, rows written)."""
    path, seen = publish_observed(df, table, {"rows": F.count(F.lit(1))}, partition_by)
    return path, seen["rows"]


def read_partition(spark: SparkSession, version: str, column: str, value, schema) -> DataFrame:
    """One partition folder of a written version; empty (with ``schema``) when it holds no rows."""
    path = posixpath.join(version, f"{column}={str(value).lower() if isinstance(value, bool) else value}")
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append(df: DataFrame, table: str) -> None:
    """Appends rows as new files of an append-only log table (an audit trail)."""
    df.write.mode("append").parquet(table)


def write_clustered(df: DataFrame, keys: list[str], table: str) -> tuple[str, int]:
    """A version laid out by key: range-partitioned and sorted, so Parquet min/max statistics
    let key lookups skip most files."""
    return publish(df.repartitionByRange(*keys).sortWithinPartitions(*keys), table)
