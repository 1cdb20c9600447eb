"""Operators on whole documents against plain Python versions."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultframe.llm import jobs
from vaultframe.llm.benchmark_overlap import benchmark_overlaps, remove_contaminated
from vaultframe.llm.bpe import encode_documents
from vaultframe.llm.line_dedup import drop_shared_lines
from vaultframe.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups, run_keys

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def similar_groups(texts, length=3, percent=90):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        grams = {tuple(words[k : k + length]) for k in range(len(words) - length + 1)}
        sets[i] = grams or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    holders = defaultdict(list)
    for i in sorted(sets):
        common = defaultdict(int)
        for gram in sets[i]:
            for j in holders[gram]:
                common[j] += 1
            holders[gram].append(i)
        for j, n in common.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark, docs, texts, small_tables, real_texts):
    assert {tuple(r) for r in near_duplicate_groups(docs, 3, 90).collect()} == similar_groups(texts)
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == similar_groups(texts, 5, 80)
    assert {tuple(r) for r in jobs.near_duplicates(spark, small_tables).collect()} == similar_groups(real_texts)


def test_many_near_copies_in_several_blocks(spark, monkeypatch):
    """Copies made up for the test: each differs from the first in up to five of 200 words."""
    import random

    monkeypatch.setattr("vaultframe.llm.near_duplicates.BLOCK_NGRAMS", 2_000)
    pick = random.Random(5)
    rows = []
    for i in range(120):
        words = [f"w{k}" for k in range(200)]
        for k in pick.sample(range(200), pick.randint(0, 5)):
            words[k] = f"n{pick.randint(0, 99)}"
        rows.append((i, " ".join(words)))
    made = spark.createDataFrame(rows, "doc_id long, text string")
    for limits in ((3, 90), (5, 80)):
        assert {tuple(r) for r in near_duplicate_groups(made, *limits).collect()} == similar_groups(rows, *limits)


def keys_of_sets(sets, percent):
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    keys, until = run_keys(np.concatenate([np.sort(s) for s in sets]), bounds, percent)
    return [set(keys[i:j].tolist()) for i, j in zip(until[:-1], until[1:], strict=True)]


def test_similar_sets_share_a_key():
    pick = np.random.default_rng(8)
    for percent in (30, 50, 80, 90):
        for size in [*range(1, 60), 300, 2000]:
            grams = pick.integers(0, 2**64, size, dtype=np.uint64)
            differing = size * (100 - percent) // 100
            cut = pick.integers(0, differing + 1)
            one, other = keys_of_sets([np.delete(grams, np.s_[:cut]), np.delete(grams, np.s_[cut:differing])], percent)
            assert not differing or one & other


def test_sets_with_a_common_passage_rarely_share_a_key():
    """Otherwise chains of unrelated documents grow together as a corpus grows."""
    pick = np.random.default_rng(9)
    passage = pick.integers(0, 2**64, 10, dtype=np.uint64)
    keys = keys_of_sets([np.concatenate([passage, pick.integers(0, 2**64, 240, dtype=np.uint64)]) for _ in range(300)], 80)
    holders = Counter(key for own in keys for key in own)
    assert sum(any(holders[key] > 1 for key in own) for own in keys) <= 15


def test_one_of_each_group_stays(docs, texts, no_docs):
    kept = keep_one_of_each_group(docs, 3, 90)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, group in similar_groups(texts) if i == group}
    assert near_duplicate_groups(no_docs).count() == 0


def without_shared_lines(texts, most):
    def key(line):
        return line.strip("\x20\x09\x0a\x0b\x0c\x0d").translate(LOWER)

    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = set()
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(holders[key(x)]) < most]
        out.add((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return out


def test_shared_lines(spark, docs, texts, no_docs, small_tables, real_texts):
    found = drop_shared_lines(docs, min_docs=3)
    assert set(docs.columns) <= set(found.columns)
    assert {(r.doc_id, r.n_lines, r.n_dropped, sha(r.text)) for r in found.collect()} == without_shared_lines(texts, 3)
    assert {tuple(r) for r in jobs.shared_lines(spark, small_tables).collect()} == without_shared_lines(real_texts, 10)
    assert drop_shared_lines(no_docs).count() == 0


def test_shared_lines_with_repeated_ids_and_clashing_names(spark):
    """Rows made up for the test: document 1 comes three times, and columns are named like those of inner steps."""
    rows = [(1, "own\nmenu"), (1, "own\nmenu"), (1, "other\nmenu"), (2, "Menu \nlast"), (None, "menu\nown")]
    docs = spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], "doc_id long, text string, _id int, id int, key int, _keys int")
    found = drop_shared_lines(docs, min_docs=2)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    kept = [(r.doc_id or 0, r.text, r.n_dropped, r._id, r._keys) for r in found.collect()]
    assert sorted(kept) == [(0, "own", 1, 1, 4), (1, "other", 1, 1, 4), (1, "own", 1, 1, 4), (1, "own", 1, 1, 4), (2, "last", 1, 1, 4)]


def overlaps(texts, items, window):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = pattern.findall((text or "").translate(LOWER))
        if words and item is not None:
            for k in range(max(1, len(words) - window + 1)):
                windows[tuple(words[k : k + window])].add(item)
    sizes = {len(w) for w in windows}
    out = {}
    for i, text in texts:
        words = pattern.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if (items_here := windows.get(tuple(words[k : k + size]))) is not None:
                    hit.update(range(k, k + size))
                    found |= items_here
        out[i] = (len(words), len(hit), sorted(found))
    return out


ITEMS = [(1, "Word3, word4 word5 word6 word7"), (2, "two; ONE"), (3, ""), (4, None), (None, "single"), (5, "word50 word51 word52 word53"), (6, "word50 word51 word52 word53"), (7, "x"), (8, "日本")]


@pytest.mark.parametrize("block_bytes", [1 << 20, 20])
def test_benchmark_passages(spark, docs, texts, no_docs, monkeypatch, block_bytes):
    monkeypatch.setattr("vaultframe.llm.benchmark_overlap.BLOCK_BYTES", block_bytes)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = overlaps(texts, ITEMS, 4)
    found = {r.doc_id: (r.n_words, sum(s.end - s.first for s in r.spans), sorted(r["items"])) for r in benchmark_overlaps(docs, items, 4).collect()}
    assert found == expected
    kept = remove_contaminated(docs, items, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, n, _) in expected.items() if n == 0}
    assert benchmark_overlaps(no_docs, items, 4).count() == 0
    assert {len(r.spans) for r in benchmark_overlaps(docs, items.where("false"), 4).collect()} == {0}


def test_rows_that_share_an_id_keep_their_own_passages(spark, monkeypatch):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "x y"), (1, None), (None, "c d e"), (2, "e f g"), (2, "a b e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b"), (2, "e f"), (3, "c d")], "item_id long, text string")
    expected = [(1, 4, 4), (1, 4, 4), (1, 2, 0), (1, 0, 0), (None, 3, 2), (2, 3, 2), (2, 4, 4)]
    for block_bytes in (1 << 20, 3):
        monkeypatch.setattr("vaultframe.llm.benchmark_overlap.BLOCK_BYTES", block_bytes)
        found = [(r.doc_id, r.n_words, sum(s.end - s.first for s in r.spans)) for r in benchmark_overlaps(docs, items, 2).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_benchmark_leaks_in_the_tables(spark, small_tables, real_texts):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()]
    expected = {(i, n, hit, len(found), sha(",".join(sorted(map(str, found)))), hit > 0) for i, (n, hit, found) in overlaps(real_texts, items, 10).items()}
    assert {tuple(r) for r in jobs.benchmark_leaks(spark, small_tables).collect()} == expected
    assert any(row[-1] for row in expected)


def tokenizer(name):
    from tokenizers import Tokenizer

    out = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    out.no_padding()
    out.no_truncation()
    return out


def test_word_bpe_equals_the_library(spark, docs, texts, no_docs, small_tables, real_texts):
    library = tokenizer("word_bpe_49k.json")
    path = jobs.tokenizer_file("word_bpe_49k.json")

    def expected(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        return ids, library.decode(ids, skip_special_tokens=False)

    assert {r.doc_id: (r.ids, r.decoded) for r in encode_documents(docs, path).collect()} == {i: expected(t) for i, t in texts}
    assert encode_documents(no_docs, path).count() == 0
    want = set()
    for i, text in real_texts:
        ids, decoded = expected(text)
        want.add((i, len(ids), sha(" ".join(map(str, ids))), sha(decoded)))
    assert {tuple(r) for r in jobs.word_bpe(spark, small_tables).collect()} == want


def test_token_files_give_back_every_document(spark, docs, texts, tmp_path, small_tables, real_texts):
    from vaultframe.llm.storage import stored
    from vaultframe.llm.token_files import read_checksums, with_stream_start, write_token_files

    library = tokenizer("byte_bpe_50k.json")

    def expected(rows):
        start, out = 0, set()
        for i, text in sorted(rows):
            ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
            out.add((i, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))))
            start += len(ids)
        return out

    folder = f"file://{tmp_path}/tokens"
    # very short sequences, so that documents cross sequences and batches
    index = stored(write_token_files(docs, jobs.tokenizer_file("byte_bpe_50k.json"), folder, length=3), "index")
    found = with_stream_start(read_checksums(index, folder), index).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert {tuple(r) for r in found.collect()} == expected(texts)
    assert {tuple(r) for r in jobs.token_files(spark, small_tables).collect()} == expected(real_texts)


def test_quality_on_held_out_documents(spark, small_tables):
    labels = jobs.table(spark, small_tables, "labels")
    rows = jobs.text_quality(spark, small_tables).join(labels, "doc_id").where("held_out").select(F.col("predicted") == F.col("quality")).collect()
    assert sum(r[0] for r in rows) >= 0.93 * len(rows)


def test_quality_of_odd_documents(spark, docs, no_docs):
    from vaultframe.llm.quality import keep_good, learn_quality, quality_scores

    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).unionByName(spark.createDataFrame([(999, 1), (3, None)], "doc_id long, quality int"))
    model = learn_quality(docs, labels)
    scores = [r.score for r in quality_scores(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert keep_good(docs, model, 0).count() == docs.count()
    assert keep_good(no_docs, learn_quality(no_docs, labels)).columns == docs.columns


def test_long_texts_of_different_words(spark):
    """Texts made up for the test: the first two differ in 0.1 % of 100,000 words, the third in all."""
    words = [f"w{i}" for i in range(100_000)]
    other = ["changed" if i % 1000 == 7 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(5, " ".join(words)), (4, " ".join(other)), (6, " ".join(reversed(words)))], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()} == {(5, 4), (4, 4), (6, 6)}
