"""Stretches of a text that repeat a few words over and over, found in one pass along its diagonals.

Comparing a text with itself, a stretch that repeats every q words is a diagonal of matches at lag q.
Each place continues or opens the diagonal of the nearest earlier place that ends in the same words,
and a diagonal that ends is a finished stretch if it was long enough. How many words must agree depends
on the lag: with at least twice as many words as the lag, no other lag can belong to the stretch. So a
place has one active lag for each range of lags, and a word repeated a million times costs no more than
any other text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vaultframe.llm.text_arrays import WHITESPACE, Sequence, Words, find_words, ragged, text_slices

#: Shortest stretch of words that counts, and how often its period must fit into it.
MIN_WORDS, MIN_EXPONENT = 6, 4
#: Any stretch that counts agrees with itself, one period on, in this many words at least.
SHORTEST_MATCH = MIN_WORDS - 1

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lag_ranges(most_words: int) -> Iterator[tuple[int, int, int]]:
    """(least lag, greatest lag, words that must agree) for all lags that fit into `most_words` words."""
    least = 1
    while MIN_EXPONENT * least <= most_words:
        match = max(SHORTEST_MATCH, (MIN_EXPONENT - 1) * least)
        greatest = 1 if least == 1 else (match + 1) // 2
        yield least, greatest, match
        least = greatest + 1


def _earlier(keys: np.ndarray, places: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Distance from each place to the nearest earlier one of its document with the same key, or 0."""
    order = np.argsort(keys, kind="stable")
    before, after = order[:-1], order[1:]
    same = (keys[before] == keys[after]) & (doc[places[before]] == doc[places[after]])
    lag = np.zeros(len(keys), dtype=np.int64)
    lag[after[same]] = places[after[same]] - places[before[same]]
    return lag


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of every stretch, ordered by first word, then period."""
    hashes = Sequence(words.hashes())
    doc, n = words.doc, len(words.start)
    places = np.arange(SHORTEST_MATCH - 1, n)
    places = places[doc[places] == doc[places - SHORTEST_MATCH + 1]]
    lag = _earlier(hashes.hash_between(places - SHORTEST_MATCH + 1, places + 1), places, doc)
    # only places that end in words which their document repeats can matter, earlier or later ones
    repeated = np.zeros(n, dtype=bool)
    repeated[places[lag > 0]] = repeated[places[lag > 0] - lag[lag > 0]] = True
    places = np.flatnonzero(repeated)
    found = [np.zeros((0, 3), dtype=np.int64)]
    most_words = int(np.bincount(doc).max()) if n else 0
    for least, greatest, match in lag_ranges(most_words):
        # a longer match needs all the shorter ones before it
        rank = np.arange(len(places)) - (match - SHORTEST_MATCH)
        places_here = places[(rank >= 0) & (places - places[np.maximum(rank, 0)] == match - SHORTEST_MATCH)]
        places_here = places_here[doc[places_here] == doc[places_here - match + 1]]
        if len(places_here) == 0:
            break
        lag = _earlier(hashes.hash_between(places_here - match + 1, places_here + 1), places_here, doc)
        active = (lag >= least) & (lag <= greatest)
        at, lag = places_here[active], lag[active]
        if len(at) == 0:
            continue
        opened = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(lag) != 0)]))
        last = at[np.append(opened[1:], len(at)) - 1]
        period = lag[opened]
        start = at[opened] - match + 1 - period
        length = last - start + 1
        long_enough = length >= np.maximum(MIN_WORDS, MIN_EXPONENT * period)
        found.append(np.column_stack([start, length, period])[long_enough])
    runs = np.concatenate(found)
    start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    return start, length, period


def _join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by one space."""
    start, doc = words.start[kept], words.doc[kept]
    size = words.end[kept] - start + 1
    data = np.append(words.data, np.uint8(0x20))[ragged(start, size)]
    ends = np.cumsum(size)
    data[ends - 1] = 0x20
    last = np.flatnonzero(np.append(doc[1:] != doc[:-1], True)) if len(doc) else np.zeros(0, dtype=np.int64)
    inside = np.ones(len(data), dtype=bool)
    inside[ends[last] - 1] = False
    bytes_of = np.bincount(doc, size, words.n_docs).astype(np.int64)
    bytes_of[doc[last]] -= 1
    offsets = np.concatenate([[0], np.cumsum(bytes_of)]).astype(np.int32)
    return pa.StringArray.from_buffers(words.n_docs, pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Stretches of every whole text that repeat the same words at least four times in a row.

    Words are separated by ASCII white space and must be equal, case included. A stretch has at least six
    words and four times its period, the smallest distance at which all its words are the same; no word
    beside it would continue it. Stretches of different periods may overlap.

    Returns doc_id, runs (start as a word number from 0, length and period in words; by start, then
    period) and collapsed: the text without the repeats, which is all words but those that a stretch holds
    after its first period, joined by one space. A null or empty text, or one of white space only, has no
    runs and collapses to an empty string. Rows that share an id, and null ids, are handled row by row;
    other columns are ignored.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, content, offsets in text_slices(batch.column(1)):
                words = find_words(content, offsets, WHITESPACE, lower=False)
                start, length, period = find_runs(words)
                doc = words.doc[start]
                change = np.zeros(len(words.start) + 1, dtype=np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                collapsed = _join_words(words, np.cumsum(change[:-1]) == 0)
                columns = [pa.array(x) for x in (start - words.first_of_doc()[doc], length, period)]
                bounds = np.searchsorted(doc, np.arange(words.n_docs + 1)).astype(np.int32)
                runs = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], runs, collapsed], ["doc_id", "runs", "collapsed"])

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return rows.mapInArrow(report, RUNS)
