"""Byte-pair encoding without replaying merges: one pass over each word, then back-pointers.

For every prefix of a word there is exactly one token that its encoding ends with. An automaton
over the vocabulary finds all tokens that end at a position; the one to keep is the one that may
stand next to the last token of the prefix before it. Following these tokens back from the end of
the word gives the same ids as merging pairs in order of rank.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vaultframe.llm.pieces import PieceTable, encode_texts, lower_nfc
from vaultframe.llm.text_arrays import ragged, text_slices

WORD_END = "</w>"
#: Symbols that end a word are moved to this private range, so each symbol is one character.
_LAST = 0xE000
_NEVER = 1 << 62

ENCODED = "doc_id long, ids array<int>, decoded string"


def _byte_symbols() -> list[str]:
    """Printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordEncoder:
    """Encoder of single words for a vocabulary with word-end symbols."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.symbols = dict(enumerate(_byte_symbols()))
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # of a merged token: left, right, rank
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, merged = (self.vocabulary[x] for x in (left, right, left + right))
            self.merge_rank[a, b] = rank
            self.parts.setdefault(merged, (a, b, rank))
        self.automaton = ahocorasick.Automaton()
        for token, number in self.vocabulary.items():
            symbols = token.removesuffix(WORD_END)
            if symbols != token and symbols:
                symbols = symbols[:-1] + chr(_LAST + ord(symbols[-1]))
            self.automaton.add_word(symbols or token, (number, len(symbols or token)))
        self.automaton.make_automaton()
        self.compatible = lru_cache(1 << 17)(self._compatible)
        self.edge = cache(self._edge)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Pieces that form the left (0) or right (1) end of a token while it is merged, first to
        last, each with the rank of the merge that ends it."""
        steps, until = [], _NEVER
        while token in self.parts:
            steps.append((token, until))
            until = self.parts[token][2]
            token = self.parts[token][side]
        return [*steps, (token, until)][::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging in order of rank keeps a boundary between the two tokens."""
        a_steps, b_steps = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = a_steps[i], b_steps[j]
            rank = self.merge_rank.get((a, b))
            # of merges of one rank, the one further left comes first
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            if a_until == b_until == _NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode(self, word: str) -> list[int]:
        """Token ids of one word (a piece of text without white space)."""
        symbols = word.encode("utf-8", "replace").decode("latin-1").translate(self.symbols)
        symbols = symbols[:-1] + chr(_LAST + ord(symbols[-1]))
        last = [-1] * (len(symbols) + 1)  # of each prefix: the token that its encoding ends with
        origin = [0] * (len(symbols) + 1)  # and where this token starts
        compatible = self.compatible
        for end, (token, size) in self.automaton.iter(symbols):
            if last[end + 1] < 0:
                start = end + 1 - size
                if start == 0 or (last[start] >= 0 and compatible(last[start], token)):
                    last[end + 1] = token
                    origin[end + 1] = start
        ids, at = [], len(symbols)
        while at:
            ids.append(last[at])
            at = origin[at]
        return ids[::-1]


class Codec:
    """Encoder and decoder of whole texts; keeps the ids of words that it has met."""

    def __init__(self, path: str):
        self.words = WordEncoder(path)
        self.table = PieceTable(lambda pieces: [self.words.encode(p) for p in pieces])
        names = {number: token for token, number in [*self.words.vocabulary.items(), *self.words.special.items()]}
        content = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.name_size = np.fromiter(map(len, content), np.int64, len(content))
        self.name_start = np.cumsum(self.name_size) - self.name_size
        self.names = np.frombuffer(b"".join(content), dtype=np.uint8)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        return encode_texts(texts, self.table, self.words.special, keep_spaces=False, normalize=lower_nfc)

    def decode(self, ids: np.ndarray) -> bytes:
        """Tokens joined by one space, word-end marks included, in UTF-8."""
        return self.names[ragged(self.name_start[ids], self.name_size[ids])].tobytes()[:-1]


@cache
def _codec(path: str) -> Codec:
    return Codec(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text and the text decoded from them.

    `tokenizer_path` names a vocabulary file (BPE with word-end marks) that every executor can
    read. A null or empty text, or one of white space only, has no ids and decodes to an empty
    string. Repeated rows are encoded each by itself; other columns are ignored.

    Returns doc_id, ids (array of int) and decoded.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_path)
        for batch in batches:
            for first, end, content, offsets in text_slices(batch.column(1)):
                data = content.tobytes()
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                ids = list(codec.encode(texts))
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                values = pa.array(np.concatenate(ids).astype(np.int32))
                decoded = pa.array([codec.decode(x) for x in ids], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.ListArray.from_arrays(bounds, values), decoded], ["doc_id", "ids", "decoded"])

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return rows.mapInArrow(encode, ENCODED)
