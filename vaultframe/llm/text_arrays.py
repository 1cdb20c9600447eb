"""Words of a batch of texts as NumPy arrays: positions, document numbers and 64-bit hashes.

Every function works on the UTF-8 bytes of an Arrow string column, so a task handles millions of
words without making a Python string for each. Separators are ASCII bytes, which never occur
inside a longer UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and lower-case letters; apply after lower-casing A-Z.
NOT_ALPHANUMERIC = np.array([b < 128 and not (48 <= b <= 57 or 97 <= b <= 122) for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

#: An odd multiplier and its inverse modulo 2**64 for the rolling hash of byte strings.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES = np.random.default_rng(20_240_301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes of text handled at once: temporary arrays take about 60 times as much memory.
SLICE_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (a bijection, so it adds no collisions)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Powers:
    """Powers of the hash base and of its inverse, computed once per task and length."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) <= n:
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(n + 1, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))


_powers = Powers()


@dataclass
class Words:
    """The words of consecutive documents: word i is data[start[i]:end[i]] of document doc[i]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    n_docs: int
    _sums: np.ndarray

    def hash_between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * _powers.down[start] + (end - start).astype(np.uint64))

    def hashes(self) -> np.ndarray:
        return self.hash_between(self.start, self.end)

    def first_of_doc(self) -> np.ndarray:
        """Number of the first word of each document, with the number of all words at the end."""
        return np.searchsorted(self.doc, np.arange(self.n_docs + 1))


def text_slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about `most` bytes.

    Yields (first row, end row, bytes, offsets); nulls are empty texts. One text is never cut,
    so a longer one makes a run by itself.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1)
        yield row, end, content[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def find_words(content: np.ndarray, offsets: np.ndarray, separators: np.ndarray, lower: bool = True) -> Words:
    """Words of the texts that `offsets` bound in `content`, with A-Z lower-cased if `lower` is set.

    `separators` marks the byte values that stand between words.
    """
    data = LOWER[content] if lower else content
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    # a word also ends where its document does
    change = np.diff(inside)
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    doc = np.searchsorted(offsets, start, side="right") - 1
    _powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers.up[: len(data)], out=sums[1:])
    return Words(data, start, end, doc, len(offsets) - 1, sums)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each `length` consecutive entries of `words` (word hashes), order included."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + n]
    return mix(total)


class Sequence:
    """Hashes of runs of entries (such as word hashes) of any length, from one prefix polynomial."""

    def __init__(self, values: np.ndarray):
        _powers.reach(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(mix(values) * _powers.up[: len(values)], out=self._sums[1:])

    def hash_between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hash of the entries start[i] .. end[i] - 1, order included."""
        return mix((self._sums[end] - self._sums[start]) * _powers.down[start] + (end - start).astype(np.uint64))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all entries of the runs starts[i] .. starts[i] + lengths[i], one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
