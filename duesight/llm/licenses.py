"""Find each file's licence: its own text or notice, or that of the nearest directory above.

Whole licence files, the comments that head a file, and sentences that speak of a
licence are compared with full licence texts, standard headers and short notices by
the cosine of sparse TF-IDF vectors. SPDX identifiers are taken as they stand. What a
licence file (LICENSE, COPYING, NOTICE) says also covers the files below its directory
that say nothing themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files as package_files
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.llm.tables import keep

# Short notices and standard headers with their SPDX identifiers, as projects write them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD 3-Clause style license"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0 Creative Commons Attribution International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0 Creative Commons Attribution ShareAlike"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)
# The header that the GNU licences ask for, with each licence's name and version.
GNU_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
CUE = r"(?i)licen[sc]e|public domain|permission is hereby granted|redistribution and use"
SPDX = r"SPDX-License-Identifier:\s*([A-Za-z0-9][A-Za-z0-9.+-]*)"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-][^/]*)?$"
COMMENT = r"^\s*($|#|//|/?\*|;|--|<!--|%|\"\"\")"
LEAST = 0.6
# What a file says counts in this order; a lower kind only decides if no higher one is known.
SENTENCE, HEADER, WHOLE, IDENTIFIER = range(4)


def known_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of every licence text, header and notice to compare with."""
    texts = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in package_files(__package__).joinpath("license_texts").iterdir())
    return [*texts, *NOTICES, *((name, GNU_HEADER.format(*which)) for name, which in GNU.items())]


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=\s|$)"), lambda w: w.rlike(r"[\p{L}\p{N}]"))


def parent(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def passages(files: DataFrame) -> DataFrame:
    """path, kind and passage: what files with a licence's cue words say, to be compared with known texts."""
    named = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)
    lines = F.split("text", "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(COMMENT)), True)
    header = F.array_join(F.when(code > 0, F.slice(lines, F.lit(1), (code - 1).cast("int"))).otherwise(lines), "\n")
    # Sentences may wrap over lines, with comment marks in between, but end at an empty line.
    joined = F.regexp_replace("text", r"\n[ \t]*(?:#+|//+|\*+|;+|--+|%+)?[ \t]*(?=[^\s])", " ")
    sentences = F.filter(F.split(joined, r"\n|(?<=[.!?])\s+(?!\d)"), lambda x: x.rlike(CUE))
    found = F.concat(
        F.transform(sentences, lambda x: F.struct(F.lit(SENTENCE).alias("kind"), x.alias("passage"))),
        F.array(F.struct(F.lit(HEADER).alias("kind"), header.alias("passage"))),
        F.when(named, F.array(F.struct(F.lit(WHOLE).alias("kind"), F.col("text").alias("passage")))).otherwise(F.array()),
    )
    rows = files.filter(F.col("text").rlike(CUE)).select("path", F.explode(found).alias("found")).select("path", "found.*")
    return rows.filter(F.col("passage").rlike(CUE))


def matched_licenses(files: DataFrame, known: Sequence[tuple[str, str]], least: float = LEAST) -> DataFrame:
    """path, license and score of each file that states a known licence or an SPDX identifier."""
    texts = files.sparkSession.createDataFrame([(i, *k) for i, k in enumerate(known)], "known int, license string, words string")
    texts = texts.withColumn("term", F.explode(terms(F.col("words")))).groupBy("known", "license", "term").agg(F.count(F.lit(1)).alias("tf"))
    # Words that most licences use tell little.
    idf = texts.groupBy("term").agg(F.log(F.lit(1.0 + len(known)) / F.count(F.lit(1))).alias("idf"))
    texts = texts.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = texts.groupBy("known").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    texts = texts.join(norms, "known").groupBy("term", "idf").agg(F.collect_list(F.struct("known", "license", (F.col("weight") / F.col("norm")).alias("unit"))).alias("in"))

    said = passages(files).withColumn("key", F.sha2("passage", 256))
    said = keep(said, "licence_passages")
    # Equal passages are compared once. As many rows are broadcast as the known texts have different words.
    words = said.groupBy("key", "kind").agg(F.first("passage").alias("passage")).select("key", "kind", F.explode(terms(F.col("passage"))).alias("term"))
    words = words.groupBy("key", "kind", "term").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(texts), "term", "left")
    # A sentence may stand in a long line of other words, so only words of licences count there.
    other = F.when(F.col("kind") == SENTENCE, 0.0).otherwise(log(1 + len(known)))
    words = keep(words.withColumn("w", F.col("n") * F.coalesce("idf", other)), "licence_words")
    length = words.groupBy("key", "kind").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    dots = words.select("key", "kind", "w", F.explode("in").alias("in")).groupBy("key", "kind", "in.known", "in.license").agg(F.sum(F.col("w") * F.col("in.unit")).alias("dot"))
    scored = dots.join(length, ["key", "kind"]).withColumn("score", F.col("dot") / F.col("length")).filter(F.col("score") >= least)
    scored = scored.groupBy("key", "kind").agg(F.max(F.struct("score", "license")).alias("best"))
    found = said.select("path", "key", "kind").join(scored, ["key", "kind"]).select("path", "kind", "best.score", "best.license")

    named = files.select("path", F.regexp_extract("text", SPDX, 1).alias("license")).filter("license <> ''")
    named = named.select("path", F.lit(IDENTIFIER).alias("kind"), F.lit(1.0).alias("score"), F.regexp_replace("license", r"(-only|-or-later|\+)$", "").alias("license"))
    best = found.unionByName(named).groupBy("path").agg(F.max(F.struct("kind", "score", "license")).alias("best"))
    return best.select("path", "best.license", "best.score")


def scan_licenses(files: DataFrame, known: Sequence[tuple[str, str]] | None = None, least: float = LEAST) -> DataFrame:
    """path, license, score, license_from (the path it comes from) and how, for every file.

    ``files`` has path (with ``/``) and text. ``how`` is ``notice``, ``inherited`` or
    ``none``. Null and empty texts can inherit; a null path has no directory and
    inherits nothing. Repeated rows stay.
    """
    own = keep(matched_licenses(files.filter("path is not null"), known or known_texts(), least), "notices")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    covers = own.filter(name.rlike(LICENSE_FILE)).groupBy(parent(F.col("path")).alias("folder")).agg(
        F.min_by(F.struct("license", "score", "path"), "path").alias("above")
    )
    # Each directory once, with all directories above it, meets those that hold a licence file.
    folders = files.filter("path is not null").select(parent(F.col("path")).alias("home")).distinct()
    steps = F.split("home", "/")
    above = folders.select("home", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
    above = above.withColumn("folder", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/")).join(covers, "folder")
    nearest = above.groupBy("home").agg(F.max_by("above", "depth").alias("above"))
    rows = files.select("path").join(own, "path", "left").withColumn("home", parent(F.col("path"))).join(nearest, "home", "left")
    has = F.col("license").isNotNull()
    return rows.select(
        "path",
        F.coalesce("license", "above.license").alias("license"),
        F.coalesce("score", "above.score").alias("score"),
        F.when(has, F.col("path")).otherwise(F.col("above.path")).alias("license_from"),
        F.when(has, "notice").when(F.col("above").isNotNull(), "inherited").otherwise("none").alias("how"),
    )
