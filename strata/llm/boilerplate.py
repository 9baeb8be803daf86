"""Drops lines that a site repeats on many of its pages: menus, footers, notices.

A line is boilerplate on a host when the share of the host's pages that contain it exceeds a
ratio.  Pages of one host with equal text count once, in the line's pages as in the host's total:
otherwise the copies of a single page would make all of its lines look like boilerplate.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import free_of
from strata.session import work_folder

#: Share of a host's pages beyond which a line is boilerplate.  It is low because sections of a large
#: site have menus and notices of their own, each on a few percent of all pages.
MAX_RATIO = 0.01
#: Pages that must hold a line before its ratio means anything.
MIN_PAGES = 5
#: Largest table of boilerplate lines, in rows of 16 bytes and a host name, that is broadcast.
BROADCAST_LINES = 500_000
#: Parts into which each host's pages are dealt when the table is too large to broadcast.
SALTS = 64


def line_key(line: Column) -> Column:
    """Lines are compared without outer blanks, by 64-bit hash."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate_lines(
    pages: DataFrame, host: str, text: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """For each host with boilerplate, its name ``_host`` and the keys of these lines ``_lines``."""
    own = pages.where(pages[host].isNotNull() & pages[text].isNotNull()).select(
        pages[host].alias("_host"), pages[text].alias("_text"), F.xxhash64(pages[text]).alias("_page")
    )
    totals = own.select("_host", "_page").distinct().groupBy("_host").agg(F.count(F.lit(1)).alias("_total"))
    keys = F.array_distinct(F.transform(F.filter(F.split("_text", "\n"), lambda x: F.btrim(x) != ""), line_key))
    counted = (
        own.select("_host", "_page", F.explode(keys).alias("_line"))
        .groupBy("_host", "_line").agg(F.count_distinct("_page").alias("_pages"))
        .where(F.col("_pages") >= min_pages)
    )
    # A host has at most (lines of an average page / ratio) such lines, however many pages it has.
    return (
        counted.join(totals, "_host")
        .where(F.col("_pages") > max_ratio * F.col("_total"))
        .groupBy("_host").agg(F.collect_list("_line").alias("_lines"))
    )


def drop_boilerplate(
    pages: DataFrame, host: str, text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``, and their number in ``n_dropped``.

    Repeats of a boilerplate line go too.  Rows without a host or text pass unchanged with 0
    dropped lines, as do all pages of hosts too small to judge.  An input column named
    ``n_dropped`` is replaced.
    """
    found = boilerplate_lines(pages, host, text, max_ratio, min_pages).checkpoint()
    columns = free_of(pages, ("n_dropped",))
    own = pages.select(*columns)
    size = found.agg(F.sum(F.size("_lines"))).first()[0] or 0
    if size <= BROADCAST_LINES:
        joined = own.join(F.broadcast(found), own[host] == found["_host"], "left")
    else:
        # A host with a third of all pages would fill one task, so its pages are dealt over several.
        salted = found.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        dealt = own.withColumn("_salt", F.pmod(F.xxhash64(own[text]), F.lit(SALTS)).cast("int"))
        joined = dealt.join(salted, (dealt[host] == salted["_host"]) & (dealt["_salt"] == salted["_part"]), "left")
    bad = F.col("_lines")
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains(bad, line_key(x)))
    changed = joined.withColumn("_kept", F.when(bad.isNotNull(), kept))
    return changed.select(
        *[F.coalesce(F.array_join("_kept", "\n"), F.col(text)).alias(c) if c == text else F.col(c) for c in columns],
        F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def host_of(url: Column) -> Column:
    """Host name of a web address in lower case, without user and port; NULL if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.when(host != "", host)


def visible_lines(html: Column) -> Column:
    """The text of a page, one line for each block element."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    blocks = F.regexp_replace(
        F.regexp_replace(bare, r"\s+", " "),
        r"(?i)</?(p|div|br|li|ul|ol|h[1-6]|table|tr|td|th|nav|header|footer|article|section|title|head|body|html|form|"
        r"blockquote|pre|hr)\b[^>]*>",
        "\n",
    )
    text = F.regexp_replace(F.regexp_replace(blocks, r"<[^>]*>", ""), r"\s*\n\s*", "\n")
    for entity, sign in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(sign))
    return F.btrim(text)


def page_texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every web page without the lines that its host repeats."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", host_of(F.col("url")).alias("host"), visible_lines(F.col("html")).alias("text")
    )
    # Counting lines and dropping them each read the texts; stored, they are taken from the HTML once.
    path = work_folder(spark, "page-texts", uuid.uuid4().hex)
    pages.write.parquet(path)
    return drop_boilerplate(spark.read.parquet(path), "host")
