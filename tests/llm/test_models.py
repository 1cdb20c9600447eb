"""Scoring, tagging, vector search and licence inheritance against plain versions."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultframe.llm import fluency, jobs
from vaultframe.llm import nearest_vectors as neighbours
from vaultframe.llm.license_scan import license_texts, scan_licenses
from vaultframe.llm.nearest_vectors import nearest_vectors
from vaultframe.llm.span_tagger import chain_marginals
from vaultframe.llm.toxicity import learn_toxicity, toxic_spans

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize(("order", "block"), [(2, 1 << 24), (3, 40_000)])
def test_scores_follow_corpus_counts(docs, texts, no_docs, monkeypatch, order, block):
    monkeypatch.setattr(fluency, "BLOCK_BYTES", block)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) for i, t in texts}
    counts = Counter(tuple(w[k : k + n]) for w in words.values() for n in range(1, order + 1) for k in range(len(w) - n + 1))
    total = sum(map(len, words.values()))

    def log_score(w, k):
        for n in range(min(order, k + 1), 1, -1):
            gram = tuple(w[k - n + 1 : k + 1])
            if counts[gram] >= 2:
                return math.log(counts[gram] / counts[gram[:-1]]) + (order - n) * math.log(0.4)
        return math.log(counts[(w[k],)] / total) + (order - 1) * math.log(0.4)

    found = {r.doc_id: r for r in fluency.corpus_scores(docs, order).collect()}
    assert found.keys() == words.keys()
    for i, w in words.items():
        assert found[i].n_words == len(w)
        assert found[i].log_score == pytest.approx(sum(log_score(w, k) for k in range(len(w))), rel=1e-9, abs=1e-6)
        assert (found[i].mean_log_score is None) == (not w)
    assert fluency.corpus_scores(no_docs, order).count() == 0


def test_hashes_take_little_room_on_their_way():
    hashes = np.sort(np.random.default_rng(2).integers(0, 2**64, 100_000, dtype=np.uint64))
    leading, few = hashes >> np.uint64(40), np.arange(100_000, dtype=np.uint64) % 3
    for packed, unpacked, numbers, most in (
        (fluency._pack_ascending(hashes), fluency._unpack_ascending, hashes, 6.5),
        (fluency._pack_ascending(leading), fluency._unpack_ascending, leading, 2),
        (fluency._pack(few), fluency._unpack, few, 1),
        (fluency._pack(few[:0]), fluency._unpack, few[:0], 0),
    ):
        assert len(packed) <= most * len(numbers) + 100
        np.testing.assert_array_equal(unpacked(packed), numbers)


def test_scores_look_two_words_back(spark, tmp_path):
    """Texts made up for the test: the word after "b" is certain only if the word before "b" is known too."""
    rows = list(enumerate(["a b c", "a b c", "x b d", "x b d"]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = math.log(2 / 12) + 3 * math.log(0.4) + math.log(2 / 2) + math.log(2 / 2)
    assert [r.log_score for r in jobs.fluency(spark, str(tmp_path)).collect()] == pytest.approx([expected] * 4)


def test_marginals_equal_the_sum_over_all_taggings():
    pick = np.random.default_rng(3)
    scores, first = pick.normal(size=9), np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], dtype=bool)
    moves, opening = pick.normal(size=(2, 2)), pick.normal(size=2)
    total, ones, pairs = 0.0, np.zeros(9), np.zeros((9, 2, 2))
    for tags in product((0, 1), repeat=9):
        score = sum(t * s for t, s in zip(tags, scores, strict=True))
        score += sum(opening[t] if first[k] else moves[tags[k - 1], t] for k, t in enumerate(tags))
        total += math.exp(score)
        ones += np.array(tags) * math.exp(score)
        for k in range(1, 9):
            pairs[k, tags[k - 1], tags[k]] += math.exp(score)
    single, double = chain_marginals(scores, first, moves, opening)
    np.testing.assert_allclose(single, ones / total)
    np.testing.assert_allclose(double[1:][~first[1:]], (pairs / total)[1:][~first[1:]])


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = jobs.toxicity(spark, tables).join(jobs.table(spark, tables, "labels"), "doc_id").where("held_out").select("toxic", "predicted").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    assert sum(toxic) >= 0.85 * len(toxic)
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.03 * len(rows)


def test_spans_of_made_up_insults(spark, docs, no_docs):
    """Texts made up for the test: a third of them hold a word that stands for an insult."""
    rows = [(i, f"some plain words {i} Élan " + ("grumblefig you" if i % 3 == 0 else "thank you")) for i in range(90)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = learn_toxicity(made, made.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")))
    for r in toxic_spans(made, tagger).collect():
        assert (r.score > 0.5) == (r.doc_id % 3 == 0)
        assert [rows[r.doc_id][1][s.first : s.end] for s in r.spans] == (["grumblefig"] if r.doc_id % 3 == 0 else [])
    assert toxic_spans(docs, tagger).count() == docs.count()
    assert toxic_spans(no_docs, learn_toxicity(no_docs, made.select("doc_id", F.lit(1).alias("toxic")))).count() == 0


def exact_neighbours(rows, queries, k):
    usable = {i: np.array(v, dtype=float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, dtype=float)).all() and any(v)}
    out = {}
    for q in queries:
        if q in usable:
            cos = [(-float(usable[q] @ v) / math.sqrt(float(usable[q] @ usable[q]) * float(v @ v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
            out[q] = [i for _, i in sorted((round(c, 12), i) for c, i in cos)[:k]]
    return out


def test_nearest_vectors(spark, small_tables):
    odd = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.1]), (4, [2.0, 0.2]), (5, None), (6, [0.0, 0.0]), (7, [1.0, None]), (8, [float("nan"), 1.0]), (9, []), (10, [-1.0, 0.0]), (11, [1.0, 2.0, 3.0])]
    made = spark.createDataFrame(odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(made, made, k=2, width=50.0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {q: n for q, n in exact_neighbours(odd, range(12), 2).items() if n}
    assert nearest_vectors(made, made.where("false")).count() == 0
    assert nearest_vectors(made.where("false"), made).count() == 0

    vectors = jobs.table(spark, small_tables, "embeddings")
    exact = exact_neighbours([(r.vec_id, r.embedding) for r in vectors.collect()], range(0, 10**6, 50), 5)
    rows = jobs.similar_vectors(spark, small_tables).collect()
    assert len(rows) == sum(map(len, exact.values()))
    assert sum(r.vec_id in exact[r.query_id] for r in rows) >= 0.9 * sum(map(len, exact.values()))


def test_short_tables_give_all_their_vectors(spark, monkeypatch):
    """Made-up vectors that share no bucket, and ids that repeat: with an equal vector, and with another one."""
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 40)
    rows = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [0.0, 0.1, 1.0]), (4, [-1.0, 0.2, 0.0])]
    repeated = rows + [rows[2]] * 9 + [(4, [1.0, 1.0, 0.0])]
    for table in (rows, repeated):
        made = spark.createDataFrame(table, "vec_id long, embedding array<double>").withColumn("rank", F.lit(0))
        found = nearest_vectors(made, made.where("vec_id < 4"), k=5).collect()
        best = {}
        for (i, a), (j, b) in product(table, table):
            if i != j and i < 4:
                cosine = float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))
                best[i, j] = max(cosine, best.get((i, j), -2))
        assert len(found) == 9
        assert {(r.query_id, r.vec_id): r.score for r in found} == pytest.approx(best)
        assert [r.rank for r in sorted(found, key=lambda r: (r.query_id, -r.score, r.vec_id))] == [1, 2, 3] * 3


def test_licences_come_from_the_nearest_folder(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/COPYING.txt", "intro\nlicensed under the apache license version 2.0"),
        ("a/b/c/code.py", "nothing here"),
        ("a/code.py", None),
        ("a/b/own.py", "# This work is licensed under the GNU General Public License, version 3."),
        ("a/b/own.py", "second part of the same path"),
        ("other/file", "the license of a plain sentence with many other words in it"),
        ("top", ""),
        (None, "Released under the MIT License."),
        ("ab/file", "x"),
    ]
    found = scan_licenses(spark.createDataFrame([(i, *f, "x") for i, f in enumerate(files)], "doc_id int, path string, text string, license string"))
    assert {r.doc_id: (r.license, r.found_in, r.inherited) for r in found.collect()} == {
        0: ("MIT", "a/LICENSE", False),
        1: ("Apache-2.0", "a/b/COPYING.txt", False),
        2: ("Apache-2.0", "a/b/COPYING.txt", True),
        3: ("MIT", "a/LICENSE", True),
        4: ("GPL-3.0", "a/b/own.py", False),
        5: ("GPL-3.0", "a/b/own.py", False),
        **{i: (None, None, None) for i in (6, 7, 8, 9)},
    }


def test_licences_of_files_with_clashing_names_and_of_none(spark):
    """A file made up for the test, with columns named like those of inner steps."""
    made = spark.createDataFrame([("a/LICENSE", "MIT License", 1, 2, 3), ("a/b", None, 4, 5, 6)], "path string, text string, folder int, _own int, _given int")
    found = scan_licenses(made)
    assert {tuple(r)[:5] for r in found.collect()} == {("a/LICENSE", 1, 2, 3, "MIT"), ("a/b", 4, 5, 6, "MIT")}
    assert scan_licenses(made.where("false")).count() == 0


def test_usual_wordings_of_licences(spark):
    """Files made up for the test, with notices as they are usually written."""
    mit, bsd, gpl = (license_texts()[k] for k in ("MIT", "BSD-3-Clause", "GPL-3.0"))
    owned = mit.replace("<year> <copyright holders>", "2019 Some Body and other people")
    files = [
        ("MIT License", "MIT"),
        ("Licensed under the MIT License.", "MIT"),
        ("Copyright (c) 2020 Some Body. Released under the MIT license, see LICENSE for details.", "MIT"),
        ("# SPDX-License-Identifier: Apache-2.0\nimport os", "Apache-2.0"),
        ("// SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
        ("GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"),
        ("Distributed under the GPLv3", "GPL-3.0"),
        ("code\n\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.\n *\n * more", "GPL-2.0"),
        ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\nint x;", "MPL-2.0"),
        (owned, "MIT"),
        (owned[owned.index("Permission") :], "MIT"),
        ("".join(f"# {line}\n" for line in bsd.splitlines()) + "import os\nprint(os.name)\n" * 50, "BSD-3-Clause"),
        (gpl.replace("\n", "\r\n"), "GPL-3.0"),
        ("You need a license to drive a car, and the MIT has a fine library.", None),
    ]
    found = scan_licenses(spark.createDataFrame([(str(i), text) for i, (text, _) in enumerate(files)], "path string, text string"))
    assert {int(r.path): r.license for r in found.collect()} == {i: name for i, (_, name) in enumerate(files)}


def test_counts_beyond_32_bits(spark, monkeypatch):
    """Each block is made to report 100,000 times as many words, so that one occurs 3.6 billion times."""
    docs = spark.createDataFrame([(i, "a " * 3000 + "b " * 1000) for i in range(12)], "doc_id long, text string")
    monkeypatch.setattr(fluency, "BLOCK_BYTES", 2000)
    plain = fluency.corpus_scores(docs, order=1).first().log_score
    distinct = fluency._distinct
    monkeypatch.setattr(fluency, "_distinct", lambda grams: (distinct(grams)[0], distinct(grams)[1] * 100_000))
    more = fluency.corpus_scores(docs, order=1).first().log_score
    assert more - plain == pytest.approx(4000 * math.log(100_000))
