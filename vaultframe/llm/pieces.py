"""Pre-tokenization of whole batches: texts to pieces, pieces to token ids.

Both public BPE vocabularies cut a text into pieces (words, numbers, punctuation) and encode each
piece by itself. The cut is made here on arrays of code points, and each distinct piece is encoded
once per Python worker; everything else is array indexing.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import numpy as np

from vaultframe.llm.text_arrays import mix, ragged

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: English endings that are pieces of their own when their apostrophe starts a piece.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


@cache
def _classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


@cache
def _lower_case() -> np.ndarray:
    """Lower-case code point of every code point that has a single one."""
    lower = (chr(c).lower() for c in range(0x110000))
    return np.fromiter((ord(x) if len(x) == 1 else c for c, x in enumerate(lower)), np.uint32, 0x110000)


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _BASE_INVERSE):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts one after another, and the bounds of each text."""
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32), bounds


def lower_nfc(texts: list[str]) -> list[str]:
    """Texts in composed form, lower-cased one code point at a time (so sigma has one lower form)."""
    out = []
    for text in texts:
        text = unicodedata.normalize("NFC", text)
        if "İ" in text:  # the only letter whose lower form has two code points
            text = text.replace("İ", "i̇")
        out.append(text)
    points, bounds = code_points(out)
    lowered = _lower_case()[points].tobytes().decode("utf-32-le", "surrogatepass")
    return [lowered[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def _split_endings(points: np.ndarray, starts: np.ndarray, text_end: np.ndarray) -> None:
    """Make 's, 't, 're and the like pieces where their apostrophe starts a piece. Changes `starts`."""
    marks = np.flatnonzero((points == 0x27) & starts[:-1])
    limits = text_end[np.searchsorted(text_end, marks, side="right")]
    for ending in ENDINGS:
        size = len(ending) + 1
        at = marks[marks + size <= limits]
        for i, letter in enumerate(ending, 1):
            at = at[points[at + i] == ord(letter)]
        starts[at + 1] = False
        starts[at + size] = True


def cut_pieces(points: np.ndarray, bounds: np.ndarray, keep_spaces: bool, classes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every piece; `classes` may give the class of every code point in another version of Unicode.

    With `keep_spaces`, one space belongs to the piece after it, other white space makes pieces
    too and digits stay together. Without it, white space is dropped and each digit is a piece.
    """
    n = len(points)
    kind = (_classes() if classes is None else classes)[points]
    first = np.zeros(n + 1, dtype=bool)
    first[bounds] = True
    space = kind == SPACE
    after_space = np.zeros(n, dtype=bool)
    after_space[1:] = space[:-1]
    after_space &= ~first[:-1]
    starts = np.ones(n + 1, dtype=bool)
    changes = np.ones(n, dtype=bool)
    changes[1:] = kind[1:] != kind[:-1]
    if keep_spaces:
        blank = np.zeros(n, dtype=bool)
        blank[1:] = points[:-1] == 0x20
        before_word = np.zeros(n, dtype=bool)
        before_word[:-1] = ~space[1:]
        before_word &= ~first[1:]
        starts[:-1] = np.where(space, changes | before_word, changes & ~(after_space & blank))
    else:
        starts[:-1] = changes | (kind == NUMBER)
    starts |= first
    _split_endings(points, starts, bounds[1:])
    start = np.flatnonzero(starts[:-1])
    end = np.append(start[1:], n)
    if not keep_spaces:
        words = ~space[start]
        start, end = start[words], end[words]
    return start, end


def hash_pieces(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    size = 1 << max(20, int(len(points) + 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(points) + 1, dtype=np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * up[: len(points)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


class PieceTable:
    """Token ids of every piece met so far, as sorted arrays; starts anew when `most` are held."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.start = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(1 << 16, dtype=np.uint16)
        self.used = 0

    def _add(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids = self.encode(pieces)
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for piece in ids for x in piece), np.uint16, int(size.sum()))
        if self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(self.used + 2 * len(flat), dtype=np.uint16)])
        self.pool[self.used : self.used + len(flat)] = flat
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.start = np.insert(self.start, at, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.used += len(flat)

    def lookup(self, points: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and how many each piece has."""
        if len(start) == 0:
            return np.zeros(0, dtype=np.uint16), np.zeros(0, dtype=np.int64)
        keys, example, which = np.unique(hash_pieces(points, start, end), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.most:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            new = example[~known]
            pieces = [points[a:b].tobytes().decode("utf-32-le", "surrogatepass") for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)]
            self._add(keys[~known], pieces)
            at = np.searchsorted(self.keys, keys)
        at = at[which]
        size = self.size[at]
        return self.pool[ragged(self.start[at], size)], size


def encode_texts(texts: list[str], table: PieceTable, special: dict[str, int], keep_spaces: bool, normalize: Callable[[list[str]], list[str]] | None = None) -> Iterator[np.ndarray]:
    """Token ids (uint16) of each text.

    The strings in `special` stand for one id each wherever they occur in a text; what lies
    between them is encoded as texts of its own.
    """
    parts: list[str] = []
    plan: list[list[int]] = []  # of each text: numbers of its parts, or -1 - id
    for text in texts:
        marks = []
        while special and (found := min(((i, s) for s in special if (i := text.find(s)) >= 0), default=None)):
            marks += [len(parts), -1 - special[found[1]]]
            parts.append(text[: found[0]])
            text = text[found[0] + len(found[1]) :]
        plan.append([*marks, len(parts)])
        parts.append(text)
    if normalize:
        parts = normalize(parts)
    points, bounds = code_points(parts)
    start, end = cut_pieces(points, bounds, keep_spaces)
    ids, size = table.lookup(points, start, end)
    until = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(start, bounds)]
    for steps in plan:
        runs = [ids[until[k] : until[k + 1]] if k >= 0 else np.array([-1 - k], dtype=np.uint16) for k in steps]
        yield runs[0] if len(runs) == 1 else np.concatenate(runs)
