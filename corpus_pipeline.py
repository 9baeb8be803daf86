"""Turns raw documents into token sequences for training.

Each stage takes the documents that the one before it kept, and decides by itself.  All stages but
the last return the columns of the input.  Stages are written as Parquet and read again, so a lost
executor costs one stage at most; so does a restart, if the run has a name.

Document ids may be missing or repeated: documents are dropped by the number of their row.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.boilerplate import drop_boilerplate
from strata.llm.bpe import encode, read_vocabulary
from strata.llm.contamination import leaked_items
from strata.llm.quality_rules import judge
from strata.llm.similar_texts import link_similar
from strata.session import work_folder
from strata.sources.tables import content_stamp, current_version, new_version_path, read_current

#: Largest list of removed documents, in rows of one number, that is broadcast.
BROADCAST_ROWS = 2_000_000


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each document as ``doc``, with a unique number ``row``; stored, so that the numbers stay."""
    path = work_folder(spark, "numbered", uuid.uuid4().hex)
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    return spark.read.parquet(path)


def without(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents of the numbered ``rows`` that are not among the ``removed``."""
    gone = removed.select("row").distinct().checkpoint()
    gone = F.broadcast(gone) if gone.count() <= BROADCAST_ROWS else gone
    return rows.join(gone, "row", "left_anti").select("doc.*")


def keep_running_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    # A filter on the verdict alone would be moved below the measures, and each of them computed
    # again for every mention in it.  Row numbers hold it in place.
    judged = judge(docs).withColumn("_row", F.monotonically_increasing_id())
    return judged.where("kept and _row >= 0").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that many documents of one source share, and documents that hold nothing else."""
    cut = drop_boilerplate(docs, "source").where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    chars = F.when(F.col("n_dropped") == 0, F.col("n_chars")).otherwise(F.char_length("text"))
    return cut.withColumn("n_chars", chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of similar ones: that with the smallest id."""
    rows = numbered(spark, docs)
    linked = link_similar(rows.select("row", "doc.text"), "row").where("component_id != row")
    linked = linked.select("row", "component_id").checkpoint()
    members = linked.unionByName(linked.select(F.col("component_id").alias("row"), "component_id").distinct())
    # Documents without an id come last, and rows with the same id in the order of their numbers.
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    first = members.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return without(rows, members.join(first.select("first.row"), "row", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    rows = numbered(spark, docs)
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return without(rows, leaked_items(rows.select("row", "doc.text"), benchmark, "row"))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the vocabulary strings they stand for."""
    return encode(docs, read_vocabulary()).select("doc_id", "lang", "source", "n_tokens", "token_ids", "decoded")


STAGES = [
    ("quality rules", keep_running_text),
    ("line dedup", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", to_tokens),
]


def run(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """All stages over the documents in ``folder``; returns the result of the last.

    A run with a ``name`` goes on after the last stage that a run of this name has finished over the
    same files.  Without one, all stages run.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    if name:
        benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
        own = posixpath.join(name, f"{content_stamp(docs)}-{content_stamp(benchmark)}")
    else:
        own = uuid.uuid4().hex
    for number, (_, stage) in enumerate(STAGES, 1):
        table = work_folder(spark, "corpus", own, f"stage-{number}")
        if current_version(spark, table) is None:
            stage(spark, docs, folder).write.parquet(new_version_path(table))
        docs = read_current(spark, table)
    return docs
