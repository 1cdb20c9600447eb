"""Repeating stretches of words against a version that tries every period at every place."""

import random
import re

from vaultframe.llm.jobs import repeated_words
from vaultframe.llm.periodic_runs import periodic_runs


def stretches(words):
    n, out = len(words), []
    for period in range(1, n // 4 + 1):
        at = period
        while at < n:
            end = at
            while end < n and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            smaller = (all(words[k] == words[k - p] for k in range(start + p, start + length)) for p in range(1, period))
            if length >= max(6, 4 * period) and not any(smaller):
                out.append((start, length, period))
            at = max(end, at + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def expected(rows):
    out = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = stretches(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        out[i] = (runs, " ".join(w for k, w in enumerate(words) if k not in dropped))
    return out


def found(docs):
    return {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}


def made_texts():
    """Texts made up for the test: a few words in nested and overlapping repetitions."""
    pick, rows = random.Random(11), []
    for i in range(300):
        words = []
        for _ in range(pick.randint(0, 4)):
            block = [pick.choice(["a", "B", "b", "é"]) for _ in range(pick.randint(1, 9))]
            words += (block * 7)[: pick.randint(1, 60)]
        rows.append((i, pick.choice([" ", "\t\n"]).join(words * pick.choice([1, 1, 5]))))
    return rows


def test_every_stretch_is_found(spark, docs, no_docs, texts):
    rows = made_texts()
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)) == expected(rows)
    short = [(i, t) for i, t in texts if len(t or "") < 10_000]
    assert found(docs.where("text is null or length(text) < 10000")) == expected(short)
    assert found(no_docs) == {}


def test_one_word_over_and_over_in_a_long_text(spark):
    made = spark.createDataFrame([(1, "no " * 400_000), (None, " x" * 6), (1, "one two")], "doc_id long, text string")
    rows = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(made).collect())
    assert rows == [("1", [], "one two"), ("1", [(0, 400_000, 1)], "no"), ("None", [(0, 6, 1)], "x")]


def test_the_most_repeated_stretch(spark):
    rows = [(1, "a b a b a b a b a c c c c c c"), (2, "a a a a a a b " + "c d " * 12 + "e e e e e e"), (3, None)]
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in repeated_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert best == {1: (2, 9, 6, 1, 6000), 2: (3, 7, 24, 2, 12000), 3: (0, None, None, None, None)}
