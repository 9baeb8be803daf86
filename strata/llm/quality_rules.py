"""Keeps documents that read like running text of a known language.

Besides fixed rules on length and repetition, a document's histograms of character classes and of
common words are compared with references of each language by Jensen-Shannon distance.  A
document far from all references is rejected.  All other words are a class of their own in the
histogram of common words, so a list of keywords, which has none of them, is far from every
language.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import free_of
from strata.llm.columns import BLANKS, let, words

MIN_WORDS = 50
#: Highest share, in percent, of words in three-word sequences that a text repeats.
MAX_REPEATED = 50
MAX_CLASS_DISTANCE = 0.25
MAX_COMMON_DISTANCE = 0.25
#: The same for texts of fewer than ``LONG_TEXT`` words, whose shares vary more by chance.
MAX_COMMON_DISTANCE_SHORT = 0.3
LONG_TEXT = 200

#: Usual shares of character classes in running text: capitals, digits, symbols, other punctuation,
#: white space, and the rest, which is small letters.
CLASS_SHARES = (0.03, 0.005, 0.001, 0.025, 0.16, 0.779)

#: Usual share of the words below, taken together, among all words of running text.
COMMON_SHARE = 0.2
#: Frequent words of each language; each is taken to make up an equal part of its common words.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "a", "in", "is", "that"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los"),
}


def distance(counts: Column, reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) between counts and reference shares.

    ``counts`` and ``reference`` are arrays of one length.  Counts of all 0 are as far from any
    reference as can be told without evidence: half the divergence.
    """
    total = F.greatest(F.aggregate(counts, F.lit(0), lambda a, b: a + b), F.lit(1))
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    parts = let(
        total, lambda n: F.zip_with(counts, F.lit(list(reference)), lambda c, q: part(c / n, q) + part(q, c / n))
    )
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def repeated_words(found: Column) -> Column:
    """Words that lie in a three-word sequence which the text holds twice or more.

    Sequences are compared by 64-bit hash.
    """

    def of_hashes(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            places,
            lambda p: F.sort_array(
                F.transform(
                    F.filter(
                        p,
                        lambda x, k: F.get(p, k - 1)["h"].eqNullSafe(x["h"])
                        | F.get(p, k + 1)["h"].eqNullSafe(x["h"]),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        # Each sequence covers three words, or fewer where the next one begins within them.
        covered = let(
            twice,
            lambda t: F.aggregate(
                F.transform(t, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(t, k + 1) - i, F.lit(3)))),
                F.lit(0),
                lambda a, b: a + b,
            ),
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)

    windows = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    )
    return let(found, lambda w: F.when(F.size(w) < 4, 0).otherwise(let(windows(w), of_hashes)))


MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "base_failed", "class_distance", "common_distance", "kept",
)


def judge(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measures of each text and the verdict ``kept``; a NULL text counts as empty.

    A text without words has distances of 1 and is not kept.  Each row is judged by itself; input
    columns named like a measure are replaced.
    """
    own = F.coalesce(df[text], F.lit(""))
    lines = F.filter(F.split(own, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    every = sorted({w for common in COMMON_WORDS.values() for w in common})
    first = df.select(
        *[df[c] for c in free_of(df, MEASURES)],
        F.char_length(own).alias("_chars"),
        # What is not a small letter or a blank is rare, and all other classes are counted in it.
        F.regexp_replace(own, r"[\p{Ll}\p{Lo}\p{M}\x20]+", "").alias("_marks"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("_dup"),
        let(
            words(own),
            lambda w: F.struct(
                F.size(w).alias("n"),
                F.char_length(F.array_join(w, "")).alias("chars"),
                repeated_words(w).alias("repeated"),
                # Each common word becomes one character, so that counting it is a plain replace.
                F.array_join(
                    F.transform(F.filter(w, lambda x: x.isin(every)), lambda x: F.char(F.array_position(F.lit(every), x) + 64)), ""
                ).alias("common"),
            ),
        ).alias("_words"),
    )
    n = F.col("_words.n")
    blank = F.col("_chars") - F.col("_words.chars")
    # Counted within transform(), so that the optimizer computes each once and not at every use.
    patterns = [r"\p{Lu}", r"\p{Nd}", r"[#*$%&|<>]", r"[^\p{L}\p{M}\p{Nd}\x09-\x0D#*$%&|<>]"]
    marked = F.transform(F.lit(patterns), lambda p: F.regexp_count("_marks", p))
    found = F.col("_words.common")
    signs = F.lit([chr(65 + i) for i in range(len(every))])
    common = F.transform(signs, lambda c: F.char_length(found) - F.char_length(F.replace(found, c)))
    second = first.select(
        *free_of(df, MEASURES),
        n.cast("long").alias("n_words"),
        F.col("_words.chars").cast("long").alias("word_chars"),
        F.col("_dup").cast("long").alias("n_dup_lines"),
        F.col("_words.repeated").cast("long").alias("n_repeat_words"),
        marked.alias("_classes"),
        blank.alias("_blank"),
        F.greatest("_chars", F.lit(1)).alias("_chars"),
        common.alias("_common"),
    )
    n = F.col("n_words")
    marks = F.aggregate("_classes", F.lit(0), lambda a, b: a + b)
    classes = F.concat("_classes", F.array("_blank", F.col("_chars") - F.col("_blank") - marks))
    by_language = []
    for listed in COMMON_WORDS.values():
        shares = [COMMON_SHARE / len(listed) if w in listed else 0.0 for w in every]
        own_counts = F.zip_with("_common", F.lit(shares), lambda c, q: F.when(q > 0, c).otherwise(0))
        others = lambda c: n.cast("int") - F.aggregate(c, F.lit(0), lambda a, b: a + b)
        by_language.append(
            let(own_counts, lambda c: distance(F.concat(c, F.array(others(c))), [*shares, 1 - COMMON_SHARE]))
        )
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * n)
    measured = second.select(
        "*",
        F.col("_classes")[2].cast("long").alias("n_symbols"),
        failed.alias("base_failed"),
        F.when(n == 0, 1.0).otherwise(distance(classes, CLASS_SHARES)).alias("class_distance"),
        F.when(n == 0, 1.0).otherwise(F.least(*by_language)).alias("common_distance"),
    )
    limit = F.when(F.col("n_words") < LONG_TEXT, MAX_COMMON_DISTANCE_SHORT).otherwise(MAX_COMMON_DISTANCE)
    near = (F.col("class_distance") <= MAX_CLASS_DISTANCE) & (F.col("common_distance") <= limit)
    return measured.withColumn("kept", ~F.col("base_failed") & near).select(*free_of(df, MEASURES), *MEASURES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
