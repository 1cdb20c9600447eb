"""Collocations against plain counting of every run of words."""

import re
from collections import Counter, defaultdict

import pytest

from vaultframe.llm import jobs
from vaultframe.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, most=4, keep=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, most + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        longer = Counter()
        for p in candidates:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], f[p])
        ranked = []
        for p in candidates:
            if 100 * longer[p] < 80 * f[p]:
                score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:keep], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


#: Texts made up for the test, with odd spaces, missing values, copies and phrases inside one another.
ROWS = [
    ("New York is a city. New  York, new york\tNew York", "en"),
    ("new york city hall is in new york city; New York City Hall!", "en"),
    ("new york city hall is in new york city; New York City Hall!", "en"),
    ("a a a a a a b", "en"), ("a a a a", None), ("a a\na a", "und"), ("é É é É x", "fr"), ("", "fr"), (None, "fr"), (" . , ", None),
    ("one two " * 20_000, "long"),
]


@pytest.mark.parametrize("filter_bits", [29, 3])
def test_phrases_equal_plain_counts(spark, monkeypatch, filter_bits):
    monkeypatch.setattr("vaultframe.llm.hash_filter.MOST_BITS", filter_bits)
    docs = spark.createDataFrame([(7, text, lang, "x", 1) for text, lang in ROWS], "doc_id long, text string, lang string, phrase string, n long").repartition(3)
    for least, keep in ((2, 2000), (1, 4)):
        found = collocations(docs, min_count=least, keep=keep)
        assert {tuple(r) for r in found.collect()} == expected(ROWS, least, keep=keep)
    assert collocations(docs.where("false")).count() == 0


def test_phrases_of_the_tables(spark, small_tables):
    rows = [(r.text, r.lang) for r in jobs.table(spark, small_tables, "documents").select("text", "lang").collect()]
    found = {tuple(r) for r in jobs.phrases(spark, small_tables).collect()}
    assert found == expected(rows, 30) and len(found) > 100
