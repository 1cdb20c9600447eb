"""Byte-level BPE in two steps: most words are tokens as they stand, the others are merged from bytes.

A minimal perfect hash gives every token of the vocabulary that can be a whole piece of text a place of
its own, in arrays without gaps. Whole batches of pieces are looked up in it at once. A piece that isn't
there is merged from its bytes: a heap holds the pairs of neighbours by rank, and a linked list the bytes
that are left.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from vaultframe.llm.pieces import LETTER, NUMBER, SPACE, code_points, cut_pieces, hash_pieces
from vaultframe.llm.text_arrays import mix, ragged, text_slices

#: Slots for each key that is still to be placed; more slots mean fewer levels.
SLOTS_PER_KEY = 1.5

ENCODED = "doc_id long, ids array<int>, packed binary, decoded string"


class PerfectHash:
    """Numbers 0 .. n - 1 for n distinct 64-bit keys.

    Each level has a bit for every slot that exactly one of its keys falls into; the other keys go on to
    the next, smaller level. A key's number is the rank of its bit among all bits.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # bits, and the rank of each
        placed = 0
        while len(keys):
            slots = self._slots(keys, len(self.levels), int(SLOTS_PER_KEY * len(keys)) + 1)
            taken = np.bincount(slots, minlength=int(SLOTS_PER_KEY * len(keys)) + 1)
            bits = taken == 1
            self.levels.append((bits, placed + np.cumsum(bits) - 1))
            placed += int(bits.sum())
            keys = keys[~bits[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0xA24BAED4963EE407 % 2**64)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; one that was never placed has any number, or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(self.levels):
            slots = self._slots(keys[left], level, len(bits))
            hit = bits[slots]
            out[left[hit]] = ranks[slots[hit]]
            left = left[~hit]
            if len(left) == 0:
                break
        return out


def merge_bytes(piece: bytes, ranks: dict[bytes, int], longest: int) -> list[int]:
    """Token ids of one piece: the two neighbours with the lowest rank are merged until none are left."""
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n))
    waiting: list[tuple[int, int, int]] = []

    def offer(start: int, end: int) -> None:
        if end - start <= longest and (rank := ranks.get(piece[start:end])) is not None:
            heapq.heappush(waiting, (rank, start, end))

    for i in range(n - 1):
        offer(i, i + 2)
    while waiting:
        _, start, end = heapq.heappop(waiting)
        middle = after[start]
        if middle >= end or after[middle] != end:
            continue  # one of the two has been merged with another neighbour
        after[start], after[middle] = end, n + 1
        before[end] = start
        if end < n:
            offer(start, after[end])
        if start:
            offer(before[start], end)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


def _character_classes() -> np.ndarray:
    """Class of every code point in the version of Unicode that the tokenizer library follows."""
    points = np.arange(0x110000, dtype=np.uint32)
    text = points[(points < 0xD800) | (points > 0xDFFF)].tobytes().decode("utf-32-le")
    single_bytes = {bytes([b]): b for b in range(256)}
    table = np.zeros(0x110000, dtype=np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        # what a pattern doesn't match is left out, and the rest comes back as its bytes
        matches = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}).encode_ordinary(text)
        table[code_points([bytes(matches).decode()])[0]] = kind
    return table


class ByteCodec:
    """Encoder and decoder for a file of ranked byte strings."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            pairs = [line.split() for line in f if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.longest = max(map(len, self.ranks))
        self.classes = _character_classes()
        self.merge = lru_cache(1 << 18)(lambda piece: merge_bytes(piece, self.ranks, self.longest))

        names = [b""] * (max(self.ranks.values()) + 1)
        whole: list[str] = []
        for token, rank in self.ranks.items():
            names[rank] = token
            try:
                whole.append(token.decode())
            except UnicodeDecodeError:
                pass  # part of a character, so never a piece of its own
        self.name_size = np.fromiter(map(len, names), np.int64, len(names))
        self.name_start = np.cumsum(self.name_size) - self.name_size
        self.names = np.frombuffer(b"".join(names), dtype=np.uint8)

        points, bounds = code_points(whole)
        keys = hash_pieces(points, bounds[:-1], bounds[1:])
        self.places = PerfectHash(keys)
        number = self.places.numbers(keys)
        self.keys, self.ids = np.zeros_like(keys), np.zeros(len(keys), dtype=np.int64)
        self.keys[number], self.ids[number] = keys, [self.ranks[t.encode()] for t in whole]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and the bounds of each text."""
        points, bounds = code_points(texts)
        start, end = cut_pieces(points, bounds, keep_spaces=True, classes=self.classes)
        keys = hash_pieces(points, start, end)
        number = self.places.numbers(keys)
        known = (number >= 0) & (self.keys[number] == keys)
        size = np.ones(len(keys), dtype=np.int64)
        missed = np.flatnonzero(~known)
        _, example, which = np.unique(keys[missed], return_index=True, return_inverse=True)
        pieces = [points[a:b].tobytes().decode("utf-32-le") for a, b in zip(start[missed[example]].tolist(), end[missed[example]].tolist(), strict=True)]
        merged = [self.merge(p.encode()) for p in pieces]
        merged_size = np.fromiter(map(len, merged), np.int64, len(merged))
        pool = np.fromiter((i for ids in merged for i in ids), np.int64, int(merged_size.sum()))
        size[missed] = merged_size[which]
        until = np.concatenate([[0], np.cumsum(size)])
        ids = np.empty(until[-1], dtype=np.int64)
        ids[until[:-1][known]] = self.ids[number[known]]
        ids[ragged(until[missed], size[missed])] = pool[ragged((np.cumsum(merged_size) - merged_size)[which], size[missed])]
        return ids, until[np.searchsorted(start, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text of each run of ids."""
        size = self.name_size[ids]
        offsets = np.concatenate([[0], np.cumsum(size)])[bounds].astype(np.int32)
        data = self.names[ragged(self.name_start[ids], size)]
        return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


@cache
def _codec(path: str) -> ByteCodec:
    return ByteCodec(path)


def encode_as_bytes(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text decoded from them.

    `ranks_path` names a file that every executor can read, with a token (in base64) and its rank on each
    line. There are no special tokens: marks such as <|endoftext|> are ordinary text. A null or empty text
    has no ids and decodes to an empty string. Rows that share an id, and null ids, are encoded row by row;
    other columns are ignored.

    Returns doc_id, ids, packed (the same ids as little-endian 32-bit integers, as token files hold them)
    and decoded, which is always the text itself.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_path)
        for batch in batches:
            for first, end, content, offsets in text_slices(batch.column(1)):
                data = content.tobytes()
                texts = [data[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                ids, bounds = codec.encode(texts)
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids.astype(np.int32)))
                packed = pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], lists, packed, codec.decode(ids, bounds)], ["doc_id", "ids", "packed", "decoded"])

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return rows.mapInArrow(encode, ENCODED)
