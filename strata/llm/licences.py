"""Finds known licence texts in documents by canonical digest.

Two copies of a licence rarely match letter for letter: case, punctuation, line breaks, copyright
lines and spellings differ.  Texts are brought to one canonical form first, and the digest of the
whole text is looked up among the digests of known licences.  A document is looked up as a whole,
by paragraph and by line, so a licence notice within a longer text is found too.  Licences of several
paragraphs are searched for in the documents that hold one of these paragraphs.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence: what is replaced, and by what.
SAME_SPELLING = (
    ("licence", "license"),
    ("licensor s", "licensors"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("per cent", "percent"),
    ("copyright holder", "copyright owner"),
    ("favour", "favor"),
    ("authorisation", "authorization"),
    ("organisation", "organization"),
    ("https", "http"),
)

#: Full licence texts, each in a file named by the licence; a variant has a second name after a blank.
TEXTS = Path(__file__).parent / "licence_texts"

#: Ways to name a licence in one line, and names that licences go by.
SHORT_NOTICES = (
    "License: {}", "SPDX-License-Identifier: {}", "Licensed under {}", "Licensed under the {}",
    "Released under the {}", "Distributed under the {}", "This work is licensed under the {}",
    "This project is licensed under the {}", "This software is licensed under the {}",
)
NAMES = (
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("MIT", "MIT License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("ISC", "ISC License"),
    ("GPL-2.0", "GNU General Public License, version 2"), ("GPL-3.0", "GNU General Public License, version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"), ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
)
#: Licences that files name by an SPDX identifier.
IDENTIFIERS = (
    "Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0",
    "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0",
)
#: First paragraph of the notice that the GNU licences ask for: what is licensed, licence, version.
GNU_NOTICE = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
GNU_NOTICES = (
    ("GPL-2.0", "program", "General Public License", "2"), ("GPL-3.0", "program", "General Public License", "3"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "Affero General Public License", "3"),
)

#: A line without letters and digits parts paragraphs, also between the comment marks of source code.
BREAK = r"\n[^\p{L}\p{N}]*\n"
#: Characters from which a paragraph of a licence leads to a search for the whole licence.
MIN_PART = 40
#: Largest list of documents to search, in rows of a key and a digest, that is broadcast.
BROADCAST_KEYS = 1_000_000

#: Other notices: licence, text.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0",
     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("MPL-2.0",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
     "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("ISC",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
     "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
     "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
)


def canonical(text: Column) -> Column:
    """``text`` without copyright lines, in lower-case words of letters and digits, one blank apart."""
    no_notice = F.regexp_replace(text, r"(?im)^[ \t]*(copyright|\(c\)|©)[^\n]*[0-9]{4}[^\n]*$", " ")
    plain = F.trim(F.lower(F.regexp_replace(no_notice, r"[^\p{L}\p{N}]+", " ")))
    for spelling, usual in SAME_SPELLING:
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return plain


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def licence_texts() -> list[tuple[str, str]]:
    """Full licence texts, and their terms alone where an introduction or appendix may be left out."""
    found = []
    for path in sorted(TEXTS.glob("*.txt")):
        licence, text = path.stem.split(" ")[0], path.read_text(encoding="utf-8")
        found.append((licence, text))
        start, end = text.find("TERMS AND CONDITIONS"), text.find("END OF TERMS AND CONDITIONS")
        if 0 <= start < end:
            found.append((licence, text[start:end]))
        if licence.startswith("BSD"):
            # Their conditions are as often marked by signs as by numbers.
            found.append((licence, re.sub(r"(?m)^ *[0-9]\. +", "* ", text)))
    return found


def known_licences(spark: SparkSession) -> DataFrame:
    """Known licence texts and notices."""
    rows = [*NOTICES, *licence_texts()]
    rows += [(licence, notice.format(name)) for licence, name in NAMES for notice in SHORT_NOTICES]
    rows += [(licence, f"SPDX-License-Identifier: {licence}{end}") for licence in IDENTIFIERS for end in ("", "-only", "-or-later")]
    rows += [(licence, GNU_NOTICE.format(*of)) for licence, *of in GNU_NOTICES]
    return spark.createDataFrame(rows, "licence string, text string")


def licence_matches(df: DataFrame, licences: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each place of a text that is a known licence: ``key``, licence, scope, place.

    ``scope`` is document, paragraph or line, whichever is the widest that matches at that place,
    and ``place`` its number within the document.  A licence of several paragraphs within a longer
    document has the scope passage, and ``place`` counts its copies there; notices that stand in a
    licence text are reported as well.  NULL and blank texts match nothing; a licence
    listed twice is reported once for each place.
    """
    whole = df[text]
    # Widest first, so that of equal texts at one place the widest scope remains.
    units = lambda scope, found: F.transform(
        found, lambda t, i: F.struct(F.lit(scope).alias("scope"), i.alias("place"), t.alias("text"))
    )
    lines = F.split(whole, "\n")
    # A paragraph of one line, or a document of one, is looked up as that wider unit alone.
    paragraphs = F.when(whole.rlike(BREAK), F.filter(F.split(whole, BREAK), lambda p: p.contains("\n")))
    listed = F.concat(
        units("document", F.when(whole.contains("\n"), F.array(whole)).otherwise(F.array(F.lit("")))),
        units("paragraph", F.coalesce(paragraphs, F.array().cast("array<string>"))),
        units("line", lines),
    )
    found = df.where(whole.isNotNull()).select(df[key].alias(key), F.explode(listed).alias("_unit"))
    known = (
        licences.select("licence", digest(F.col("text")).alias("_digest"))
        .where(F.col("_digest") != F.sha2(F.lit(""), 256))
        .distinct()
    )
    parts = (
        licences.where(F.col("text").rlike(BREAK))
        .select("licence", digest(F.col("text")).alias("_whole"), F.explode(F.split("text", BREAK)).alias("_part"))
        .where(F.char_length("_part") >= MIN_PART)
        .select("licence", digest(F.col("_part")).alias("_digest"), "_whole")
        .distinct()
    )
    # The list of known licences is short by nature: a few thousand digests at most.
    listed_digests = F.broadcast(known.withColumn("_whole", F.lit(None).cast("string")).unionByName(parts))
    digested = found.select(key, "_unit.scope", "_unit.place", digest(F.col("_unit.text")).alias("_digest"))
    hits = digested.join(listed_digests, "_digest").checkpoint()
    exact = hits.where("_whole is null").select(key, "licence", "scope", "place")
    begun = hits.where("_whole is not null").select(F.col(key).alias("_key"), "licence", "_whole").distinct().checkpoint()
    begun = F.broadcast(begun) if begun.count() <= BROADCAST_KEYS else begun
    texts = licences.select(digest(F.col("text")).alias("_whole"), canonical(F.col("text")).alias("_known")).distinct()
    searched = (
        df.where(whole.isNotNull()).select(df[key].alias(key), whole.alias("_text"))
        .join(begun, F.col(key).eqNullSafe(F.col("_key")))
        .select(key, "licence", "_whole", canonical(F.col("_text")).alias("_own"))
        # Documents that are a licence as a whole are among the exact matches.
        .withColumn("_digest", F.sha2("_own", 256))
        .join(F.broadcast(known), ["_digest", "licence"], "left_anti")
        .join(F.broadcast(texts), "_whole")
    )
    copies = F.size(F.split(F.concat(F.lit(" "), "_own", F.lit(" ")), F.concat(F.lit(" "), "_known", F.lit("(?= )")))) - 1
    passages = (
        searched.select(key, "licence", copies.alias("_copies")).groupBy(key, "licence").agg(F.max("_copies").alias("_copies"))
        .where("_copies > 0")
        .select(key, "licence", F.lit("passage").alias("scope"), F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("place"))
    )
    return exact.unionByName(passages)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    return licence_matches(spark.read.parquet(f"{folder}/documents.parquet"), known_licences(spark))
