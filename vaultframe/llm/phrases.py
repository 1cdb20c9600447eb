"""Phrases whose words occur together more often than apart, mined from a whole corpus.

Texts are never compared: prefix polynomials give every run of words a fingerprint, and fingerprints are
counted. A first pass finds the frequent pairs of words and makes a small filter of them. A phrase can only
be frequent if all its pairs are, so the second pass leaves most rare phrases out before they are shuffled. With each count comes a pointer to one occurrence, and only the phrases that turn out to be
frequent are read from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultframe.llm.hash_filter import hash_filter
from vaultframe.llm.storage import stored
from vaultframe.llm.text_arrays import Sequence, find_words, mix, text_slices

BLANKS = np.isin(np.arange(256), [0x20, 0x09])
#: Punctuation and line ends, which no phrase crosses.
PHRASE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SLICE_BYTES = 1 << 21


class WordRuns:
    """Fingerprints of the word runs in a slice of texts; the language is part of them."""

    def __init__(self, content: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.words = words = find_words(content, offsets, BLANKS | PHRASE_ENDS)
        ends = np.concatenate([[0], np.cumsum(PHRASE_ENDS[words.data])])
        new = (ends[words.start[1:]] != ends[words.end[:-1]]) | (words.doc[1:] != words.doc[:-1])
        self.piece = np.concatenate([[0], np.cumsum(new)])[: len(words.start)]
        self.language = languages[words.doc]
        self.hashes = Sequence(words.hashes())

    def starts(self, size: int) -> np.ndarray:
        """Numbers of the words that a run of `size` words within one piece starts with."""
        if size < 2:
            return np.arange(len(self.piece))
        return np.flatnonzero(self.piece[size - 1 :] == self.piece[: len(self.piece) - size + 1])

    def fingerprints(self, start: np.ndarray, size: int) -> np.ndarray:
        return mix(self.hashes.hash_between(start, start + size) ^ self.language[start])

    def checks(self) -> Sequence:
        """A second hash of each word, from its bytes, to tell apart runs that share a fingerprint."""
        of_bytes = Sequence(self.words.data)
        return Sequence(of_bytes.hash_between(self.words.start, self.words.end))


def _frequent_pairs(texts: DataFrame, min_count: int) -> DataFrame:
    """Fingerprints of the pairs of words that occur at least `min_count` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(2).to_numpy().astype(np.uint64)
            for first, end, content, offsets in text_slices(batch.column(1), SLICE_BYTES):
                runs = WordRuns(content, offsets, languages[first:end])
                found, n = np.unique(runs.fingerprints(runs.starts(2), 2), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["found", "n"])

    return texts.mapInArrow(count, "found long, n long").groupBy("found").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("found")


def _counted(texts: DataFrame, min_count: int, most_words: int) -> DataFrame:
    """Fingerprint, check, count and one occurrence (text, first byte, bytes) of every frequent run of words."""
    frequent = texts.sparkSession.sparkContext.broadcast(hash_filter(_frequent_pairs(texts, min_count)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, languages = (batch.column(i).to_numpy() for i in (0, 2))
            for first, end, content, offsets in text_slices(batch.column(1), SLICE_BYTES):
                runs = WordRuns(content, offsets, languages[first:end].astype(np.uint64))
                words, checks = runs.words, runs.checks()
                pairs = runs.starts(2)
                likely = np.zeros(len(words.start) + 1, dtype=bool)  # the pair that starts at a word is
                likely[pairs] = frequent.value.passes(runs.fingerprints(pairs, 2))
                for size in range(most_words + 1):
                    start = runs.starts(size)
                    for k in range(size - 1):
                        start = start[likely[start + k]]
                    found, check = runs.fingerprints(start, size), checks.hash_between(start, start + size)
                    order = np.argsort(found)
                    found, check, start = found[order], check[order], start[order]
                    new = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (check[1:] != check[:-1])])[: len(found)])
                    n, start = np.diff(np.append(new, len(found))), start[new]
                    at = words.start[start]
                    length = words.end[start + size - 1] - at if size else np.zeros_like(at)
                    columns = [found[new].view(np.int64), check[new].view(np.int64), n, keys[first:end][words.doc[start]], at - offsets[words.doc[start]], length]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["found", "check", "n", "source", "at", "length"])

    rows = texts.mapInArrow(count, "found long, check long, n long, source long, at long, length long")
    # any occurrence will do, and all three columns come from the same one
    one = [F.first(c).alias(c) for c in ("source", "at", "length")]
    return rows.groupBy("found", "check").agg(F.sum("n").alias("n"), *one).where(F.col("n") >= min_count)


def frequent_phrases(docs: DataFrame, min_count: int = 30, most_words: int = 4, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Runs of up to `most_words` words that occur at least `min_count` times in the texts of a language.

    Words are separated by spaces and tabs, A-Z counts as a-z, and no phrase crosses one of .,;:!? or a line
    end. Overlapping occurrences all count. A missing language is `und`. Null and empty texts have no words,
    and repeated rows count each time.

    Returns lang, phrase (words joined by a space), size (in words) and n; besides, the empty phrase of size
    0 gives the number of all words.
    """
    language = F.coalesce(F.col(language_column), F.lit("und"))
    texts = docs.select(F.xxhash64(language, text_column).alias("source"), F.col(text_column).alias("text"), F.xxhash64(language).alias("language"))
    counted = stored(_counted(texts, min_count, most_words), "phrases")
    sources = docs.select(F.xxhash64(language, text_column).alias("source"), language.alias("lang"), F.col(text_column).cast("binary").alias("content"))
    phrase = F.substring("content", (F.col("at") + 1).cast("int"), F.col("length").cast("int")).cast("string")
    phrase = F.regexp_replace(F.translate(phrase, UPPER, LOWER), "[ \t]+", " ")
    # copies of a text share their key, so a phrase may be read more than once
    read = sources.join(counted, "source").select("lang", phrase.alias("phrase"), "found", "check", "n").dropDuplicates(["found", "check"])
    return read.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("size"), "n")


def _part(words: Column, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, F.lit(first) if isinstance(first, int) else first, F.lit(size) if isinstance(size, int) else size), " ")


def collocations(docs: DataFrame, min_count: int = 30, most_words: int = 4, keep: int = 2000, contained_percent: int = 80, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The `keep` phrases of each language whose words belong together most.

    A phrase of two words or more is cut in two at each place; with a, l and r the counts of the phrase and
    of its parts, its score is the least of 2,000,000 * a / (l + r), rounded down, so 1,000,000 if the parts
    never occur apart. A phrase is left out if a longer frequent phrase holds it in `contained_percent` of its
    occurrences or more. See `frequent_phrases` for words, languages and missing values.

    Returns lang, rank (by score, then count, then text), phrase, a, l, r (at the cut that gave the score; of
    equal ones, the first), n (all words of the language) and score.
    """
    phrases = stored(frequent_phrases(docs, min_count, most_words, text_column, language_column), "phrase-counts")
    words, a = F.split("phrase", " "), F.col("n").alias("a")
    candidates = phrases.where("size > 1").select("lang", "phrase", "size", a, words.alias("words"))

    spans = [(first, size) for size in range(2, most_words) for first in range(1, most_words - size + 2)]
    inner = [F.when((F.col("size") > size) & (F.col("size") >= first + size - 1), _part(F.col("words"), first, size)) for first, size in spans]
    inside = candidates.select("lang", F.explode(F.array(F.lit(None).cast("string"), *inner)).alias("phrase"), "a").where("phrase is not null")
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))

    k = F.col("k")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), 1, k).alias("left"), _part(F.col("words"), k + 1, F.col("size")).alias("right"))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    kept = scored.join(inside, ["lang", "phrase"], "left").where(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {contained_percent}")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
    total = phrases.where("size = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
