"""Passages of benchmark items in training documents, found with sorted suffixes.

Documents are read in shards. In each shard, the word sequences ("suffixes") that could start a
benchmark passage are sorted, and every suffix of every benchmark item is looked up by binary search.
The benchmark travels to the tasks in blocks of bounded size, so it may be of any size itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.llm.text_arrays import NOT_ALPHANUMERIC, Words, find_words, ragged, text_slices

#: Bytes of benchmark text sent to every task at once.
BLOCK_BYTES = 32 << 20
SHARD_BYTES = 1 << 20
OVERLAPS = "doc_id long, digest long, n_words long, spans array<struct<first:long,end:long>>, items array<long>"


class Suffixes:
    """The distinct windows of a block of benchmark items, ready to be looked up in shards."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        self.window = window
        self.items = np.array([i for i, _ in items], dtype=np.int64)
        _, _, content, offsets = next(text_slices(pa.array([t for _, t in items], pa.string()), 1 << 62))
        words = find_words(content, offsets, NOT_ALPHANUMERIC)
        hashes = words.hashes()
        self.vocabulary = np.unique(hashes)
        bounds = words.first_of_doc()
        n = np.diff(bounds)
        size = np.minimum(n, window)
        count = np.where(n > 0, n - size + 1, 0)
        start = ragged(bounds[:-1], count)
        size = np.repeat(size, count)
        numbers = np.concatenate([self.number(hashes) if len(hashes) else hashes.astype(np.uint32), np.zeros(window, dtype=np.uint32)])
        rows = numbers[start[:, None] + np.arange(window)]
        rows[np.arange(window) >= size[:, None]] = 0
        lowest = as_keys(rows)
        self.lowest, self.which = np.unique(lowest, return_inverse=True)
        self.item_of_window = np.repeat(np.arange(len(items)), count)
        example = np.zeros(len(self.lowest), dtype=np.int64)
        example[self.which] = np.arange(len(rows))
        self.size = size[example]
        rows = rows[example]
        self.pairs = np.unique(self._pair(rows[:, 0], rows[:, 1] if window > 1 else rows[:, 0] * 0))
        rows[np.arange(window) >= self.size[:, None]] = 0xFFFFFFFF
        self.highest = as_keys(rows)
        order = np.argsort(self.which, kind="stable")
        self.window_items = self.item_of_window[order]
        self.window_first = np.searchsorted(self.which[order], np.arange(len(self.lowest) + 1))

    @staticmethod
    def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the benchmark's vocabulary, from 1; one more than all for other words."""
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == hashes, at + 1, len(self.vocabulary) + 1).astype(np.uint32)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length in words and window number of every occurrence in a shard."""
        none = np.zeros(0, dtype=np.int64)
        if len(words.start) == 0 or len(self.vocabulary) == 0:
            return none, none, none
        numbers = np.concatenate([self.number(words.hashes()), np.zeros(self.window, dtype=np.uint32)])
        doc = np.concatenate([words.doc, np.full(self.window, -1)])
        following = np.where(doc[1 : len(words.doc) + 1] == words.doc, numbers[1 : len(words.doc) + 1], 0)
        known = np.flatnonzero(numbers[: len(words.doc)] <= len(self.vocabulary))
        # a window of one word may stand before any word
        start = known[np.isin(self._pair(numbers[known], following[known]), self.pairs) | np.isin(self._pair(numbers[known], following[known] * 0), self.pairs)]
        rows = numbers[start[:, None] + np.arange(self.window)]
        rows[doc[start[:, None] + np.arange(self.window)] != words.doc[start][:, None]] = 0
        keys = as_keys(rows)
        order = np.argsort(keys)
        keys = keys[order]
        first, end = np.searchsorted(keys, self.lowest, side="left"), np.searchsorted(keys, self.highest, side="right")
        found = end - first
        return start[order[ragged(first, found)]], np.repeat(self.size, found), np.repeat(np.arange(len(found)), found)


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of 32-bit numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def _overlaps(words: Words, suffixes: Suffixes | None) -> tuple[np.ndarray, list[list[dict]], list[list[int]]]:
    """Of each document: number of words, merged spans of benchmark passages, and their items."""
    bounds = words.first_of_doc()
    spans: list[list[dict]] = [[] for _ in range(words.n_docs)]
    items: list[list[int]] = [[] for _ in range(words.n_docs)]
    if suffixes is not None:
        start, size, window = suffixes.find(words)
        if len(start):
            depth = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + size, -1)
            hit = np.concatenate([[0], (np.cumsum(depth)[:-1] > 0).astype(np.int8), [0]])
            change = np.diff(hit)
            cuts = bounds[(bounds > 0) & (bounds < len(words.start))]
            cuts = np.unique(cuts[(hit[cuts] == 1) & (hit[cuts + 1] == 1)])
            first = np.sort(np.concatenate([np.flatnonzero(change == 1), cuts]))
            end = np.sort(np.concatenate([np.flatnonzero(change == -1), cuts]))
            for doc, a, b in zip(words.doc[first].tolist(), first.tolist(), end.tolist(), strict=True):
                spans[doc].append({"first": a - int(bounds[doc]), "end": b - int(bounds[doc])})
            found = np.unique(np.stack([words.doc[start], window]), axis=1)
            many = np.diff(suffixes.window_first)[found[1]]
            item = suffixes.window_items[ragged(suffixes.window_first[found[1]], many)]
            for doc, i in np.unique(np.stack([np.repeat(found[0], many), item]), axis=1).T.tolist():
                items[doc].append(int(suffixes.items[i]))
    return np.diff(bounds), spans, items


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> Iterator[Suffixes]:
    """Windows of the benchmark, one bounded block of items at a time."""
    items = benchmark.select(F.col(id_column).cast("long").alias("item"), F.col(text_column).alias("text")).where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield Suffixes([(r.item, r.text) for r in rows], window)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Benchmark passages in every whole document.

    Words are runs of digits, letters a-z (upper case counts as lower) and characters beyond ASCII.
    A passage is `window` consecutive words of an item, or a shorter item as a whole. Items without
    words, and null items or ids, match nothing. A null or empty document has no words.

    Returns doc_id, n_words, spans (passages as word offsets, first and end, overlapping ones merged)
    and items (distinct ids of the items found), one row for each row of `docs`, also where ids repeat.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"), F.xxhash64(docs[text_column]).alias("digest"))

    def search(suffixes: Suffixes | None) -> DataFrame:
        def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, end, content, offsets in text_slices(batch.column(1), SHARD_BYTES):
                    n_words, spans, items = _overlaps(find_words(content, offsets, NOT_ALPHANUMERIC), suffixes)
                    span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
                    yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], batch.column(2)[first:end], pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.int64()))], ["doc_id", "digest", "n_words", "spans", "items"])

        return rows.mapInArrow(report, OVERLAPS)

    parts = [search(block) for block in _blocks(benchmark, "item_id", "text", window)] or [search(None)]
    if len(parts) == 1:
        return parts[0].drop("digest")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    # rows with the same id and text have the same passages: they are put together here and taken apart again
    copies = F.expr(f"array_repeat(0, cast(count(*) div {len(parts)} as int))").alias("copies")
    merged = found.groupBy("doc_id", "digest").agg(copies, F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    joined = """aggregate(spans, cast(array() as array<struct<first:bigint,end:bigint>>), (done, s) ->
        if(size(done) > 0 and element_at(done, -1).end >= s.first,
           concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first, 'end', greatest(element_at(done, -1).end, s.end)))),
           concat(done, array(s))))"""
    return merged.withColumn("spans", F.expr(joined)).withColumn("copy", F.explode("copies")).select("doc_id", "n_words", "spans", "items")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage (see `benchmark_overlaps`), with all their columns.

    Each row is decided by itself, so nothing is shuffled and repeated ids do no harm.
    """
    column = docs.columns.index(text_column)
    for suffixes in _blocks(benchmark, "item_id", "text", window):

        def keep(batches: Iterator[pa.RecordBatch], suffixes: Suffixes = suffixes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, end, content, offsets in text_slices(batch.column(column), SHARD_BYTES):
                    words = find_words(content, offsets, NOT_ALPHANUMERIC)
                    clean = np.ones(end - first, dtype=bool)
                    clean[words.doc[suffixes.find(words)[0]]] = False
                    yield batch.slice(first, end - first).filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
