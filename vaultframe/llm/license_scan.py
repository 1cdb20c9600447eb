"""Licences of files: similarity of their parts to known licences, and inheritance from folders above.

Everything that depends on the files is a join or an aggregate, so Spark runs it without Python.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultframe.llm.storage import stored

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_PROGRAM, _LIBRARY = "This program is free software: ", "This library is free software; "
#: Names and standard headers of each licence. The SPDX identifier, which is the key, counts as a name too.
NOTICES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", _PROGRAM + _GNU.format("Affero", 3)],
    "Apache-2.0": ["Apache License, Version 2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'],
    "BSD-2-Clause": ["Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["New BSD License", "Modified BSD License", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["Creative Commons Zero v1.0 Universal", "CC0 1.0 Universal"],
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU GPL v2", _PROGRAM + _GNU.format("", 2)],
    "GPL-3.0": ["GNU General Public License version 3", "GNU GPL v3", _PROGRAM + _GNU.format("", 3)],
    "ISC": ["ISC License"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU LGPL v2.1", _LIBRARY + _GNU.format("Lesser", 2.1)],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU LGPL v3", _LIBRARY + _GNU.format("Lesser", 3)],
    "MIT": ["MIT License", "Expat License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}
#: Words of notices that tell nothing about which licence is meant.
PLAIN_WORDS = "a all an and any are as at available by code covered details distributed file files for found full identifier in information is it later licence licences licensed license licenses made may more of only or our package program project provided published released repository root see software source spdx terms text that the this to txt under use version was which with work you"
#: What a text, or a part of it, holds if it names or grants a licence.
MARKER = r"(?i)licen[cs]|gpl|(released|distributed|available|provided|published) under|permission (is|to) |redistribution and use"
#: Lines that name an owner, which differ from file to file.
OWNER = r"(?im)^[^\n]*(copyright\s*(\(c\)|©|[0-9<])|all rights reserved)[^\n]*$"
COMMENT_BLOCK = r"(?s)^\s*(/\*.*?\*/|<!--.*?-->)"
COMMENT_LINE = r"^\s*($|#|//|\*|--|;|%)"
BLANK_LINES = r"\n[^A-Za-z0-9\n]*(?=\n)"
SENTENCE_END = r"(?<=[A-Za-z0-9)]{2})[.;]\s+"
#: File names, with or without an ending, that hold the licence of their folder.
LICENSE_FILES = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
#: "v3" and "GPLv3" hold the word "3".
SEPARATORS = r"[^a-z0-9]+|v(?=[0-9])"


def license_texts() -> dict[str, str]:
    """Full texts of common licences."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}


def template_vectors(templates: dict[str, list[str]], plain: str = "") -> tuple[list[tuple[str, dict[str, float]]], dict[str, float]]:
    """Licence and unit-length tf-idf vector of each template, and the rarity (idf) of each word.

    A word's rarity follows from the number of licences whose templates hold it; plain words count as held by all.
    """
    words = [(name, Counter(w for w in re.split(SEPARATORS, re.sub(OWNER, "", text).lower()) if w)) for name, texts in templates.items() for text in texts]
    holders = Counter(w for _, w in {(name, w) for name, counts in words for w in counts}) | Counter(dict.fromkeys(plain.split(), len(templates)))
    rarity = {w: math.log((len(templates) + 1) / n) for w, n in holders.items()}
    vectors = []
    for name, counts in words:
        length = math.sqrt(sum((n * rarity[w]) ** 2 for w, n in counts.items()))
        vectors.append((name, {w: n * rarity[w] / length for w, n in counts.items()}))
    return vectors, rarity


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "[^/]*$", "")


def _parts(files: DataFrame) -> DataFrame:
    """Parts of the files that may state a licence: path, rank (0 for the widest), full and part.

    Whole texts and leading comments are to be compared with full texts of licences, the others with notices.
    """
    text = F.regexp_replace("text", "\r\n?", "\n")
    files = files.where(F.col("text").rlike(MARKER)).select("path", text.alias("text"), F.regexp_replace(text, OWNER, "").alias("body"))
    lines = F.split("body", "\n")
    code = F.array_position(F.transform(lines, lambda x: ~x.rlike(COMMENT_LINE)), True)
    block = F.regexp_extract("body", COMMENT_BLOCK, 0)
    comment = F.when(block != "", block).when(code > 1, F.array_join(F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0)).cast("int")), "\n")).otherwise("")
    every_line = F.split("text", "\n")
    sentences = F.flatten(F.transform(F.filter(every_line, lambda x: x.rlike(MARKER)), lambda x: F.split(x, SENTENCE_END)))
    kinds = [(True, F.array("body")), (True, F.array(comment)), (False, F.split("body", BLANK_LINES)), (False, F.array_union(every_line, sentences))]

    def ranked(rank: int, full: bool, parts: Column) -> Column:
        telling = F.array_distinct(F.filter(parts, lambda x: x.rlike(MARKER)))
        return F.transform(telling, lambda x: F.struct(F.lit(rank).alias("rank"), F.lit(full).alias("full"), x.alias("part")))

    return files.select("path", F.inline(F.concat(*(ranked(rank, *kind) for rank, kind in enumerate(kinds)))))


def own_licenses(files: DataFrame, notices: dict[str, list[str]], texts: dict[str, str], threshold: float) -> DataFrame:
    """path, license and similarity of the files (path, text) with a part like a template."""
    rarities, weights = [], []
    for full, (vectors, rarity) in ((True, template_vectors({k: [v] for k, v in texts.items()})), (False, template_vectors({k: [k, *v] for k, v in notices.items()}, PLAIN_WORDS))):
        rarities += [{"full": full, "word": w, "idf": x} for w, x in rarity.items()]
        weights += [{"full": full, "template": i, "license": name, "word": w, "template_weight": x} for i, (name, vector) in enumerate(vectors) for w, x in vector.items()]
    # the constants are as many as the words of the templates
    idf, template_words = (F.broadcast(files.sparkSession.createDataFrame(pa.Table.from_pylist(x))) for x in (rarities, weights))
    unknown = F.when(F.col("full"), math.log(len(texts) + 1)).otherwise(math.log(len(notices) + 1))

    part = ["path", "rank", "full", "part"]
    words = _parts(files).select("path", "rank", "full", F.xxhash64("part").alias("part"), F.explode(F.split(F.lower("part"), SEPARATORS)).alias("word")).where("word <> ''")
    terms = words.groupBy(*part, "word").agg(F.count("*").alias("n"))
    weighted = terms.join(idf, ["full", "word"], "left").withColumn("weight", F.col("n") * F.coalesce("idf", unknown))
    lengths = weighted.groupBy(*part).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = weighted.join(template_words, ["full", "word"]).groupBy(*part, "template", "license").agg(F.sum(F.col("weight") * F.col("template_weight")).alias("product"))
    similar = products.join(lengths, part).select("path", "rank", "license", F.round(F.try_divide("product", "length"), 9).alias("similarity")).where(F.col("similarity") >= threshold)
    best = similar.groupBy("path").agg(F.min(F.struct("rank", (-F.col("similarity")).alias("order"), "license", "similarity")).alias("best"))
    return best.select("path", "best.license", "best.similarity")


def scan_licenses(files: DataFrame, notices: dict[str, list[str]] = NOTICES, texts: dict[str, str] | None = None, threshold: float = 0.8, path_column: str = "path", text_column: str = "text") -> DataFrame:
    """Licence of every file, from its own text or from the nearest folder above that has one.

    Whole texts and leading comments are compared with full texts of licences (`texts`, by default those
    of `license_texts`); paragraphs, lines and sentences with names and standard headers (`notices`). The
    measure is the cosine of tf-idf vectors over words of a-z and 0-9 in any case; words outside all
    templates count as the rarest, and lines that name a copyright owner don't count in the wider parts.
    The widest part with a template of at least `threshold` decides, by its most similar one (ties: first
    name). A sentence that names two licences has neither. A licence file
    (LICENSE, COPYING, NOTICE) gives its licence to the files of its folder and of all folders below,
    unless a nearer folder has another one.

    Returns all columns but the text, with license, similarity, found_in (path of the file that the
    licence comes from) and inherited; these are null where there is none. Rows that share a path are
    parts of one file. A null path has no licence; a null or empty text has none of its own.
    """
    kept = [c for c in files.columns if c not in (text_column, "license", "similarity", "found_in", "inherited")]
    rows = files.select(F.col(path_column).alias("path"), F.col(text_column).alias("text")).where("path is not null")
    own = stored(own_licenses(rows, notices, license_texts() if texts is None else texts, threshold), "own-licenses")

    givers = own.where(F.col("path").rlike(LICENSE_FILES)).groupBy(_folder(F.col("path")).alias("above")).agg(F.min(F.struct("path", "license", "similarity")).alias("given"))
    folders = rows.select(_folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    ways_up = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.concat(F.slice(parts, 1, n), F.array(F.lit(""))), "/"))
    nearest = folders.select("folder", F.explode(ways_up).alias("above")).join(givers, "above").groupBy("folder").agg(F.max_by("given", F.length("above")).alias("_given"))

    # longer than any column's name, so that no name made here clashes with one of `files`
    made = "_" * (1 + max(map(len, files.columns)))
    own = own.select(F.col("path").alias(f"{made}path"), F.struct("path", "license", "similarity").alias(f"{made}own"))
    nearest = nearest.select(F.col("folder").alias(f"{made}folder"), F.col("_given").alias(f"{made}given"))
    path = F.col(path_column)
    found = files.select(*kept).join(own, path == F.col(f"{made}path"), "left").join(nearest, _folder(path) == F.col(f"{made}folder"), "left")
    source = F.coalesce(f"{made}own", f"{made}given")
    return found.select(*kept, source["license"].alias("license"), source["similarity"].alias("similarity"), source["path"].alias("found_in"), F.when(source.isNotNull(), F.col(f"{made}own").isNull()).alias("inherited"))
