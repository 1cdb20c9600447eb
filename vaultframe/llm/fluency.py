"""Language-model scores of documents from the n-gram counts of the whole corpus ("stupid backoff").

Documents are dealt out to blocks, and hashes of n-grams to buckets. Most n-grams occur in one block alone,
which then knows their count. So each block first sends the leading bits of its distinct n-grams, and every
bucket answers which of them other blocks may have too. Only those are sent in full; the buckets add up their
counts and answer with the totals, and the blocks sum up scores per document. An n-gram crosses the network
once a block, however common it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.llm.storage import stored
from vaultframe.llm.text_arrays import WHITESPACE, find_words, hash_runs, mix, text_slices

#: Bytes of text in a block.
BLOCK_BYTES = 16 << 20

LEADING = "block int, bucket int, leading binary"
MET = "block int, bucket int, met binary"
ASKED = "block int, bucket int, met binary, keys binary, counts binary"
TOTALS = "block int, bucket int, met binary, totals binary"
SUMS = "doc_id long, n_words long, known double, n_plain long"


def _grams(texts: pa.Table, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams that end at each word, for every length up to `order`, and the words' row numbers.

    Where a text is too short for the length, the hash is 0.
    """
    hashes: list[list[np.ndarray]] = [[] for _ in range(order)]
    docs = [np.zeros(0, dtype=np.int64)]
    for first, _, content, offsets in text_slices(texts["text"]):
        words = find_words(content, offsets, WHITESPACE)
        own = words.hashes()
        docs.append(words.doc + first)
        for size in range(1, order + 1):
            runs = np.zeros(len(own), dtype=np.uint64)
            if len(own) >= size:
                whole = words.doc[size - 1 :] == words.doc[: len(own) - size + 1]
                runs[size - 1 :] = np.where(whole, mix(hash_runs(own, size) + np.uint64(size)), 0)
            hashes[size - 1].append(runs)
    return [np.concatenate([np.zeros(0, dtype=np.uint64), *h]) for h in hashes], np.concatenate(docs)


def _distinct(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(np.concatenate(grams), return_counts=True)
    return (keys[1:], counts[1:]) if len(keys) and keys[0] == 0 else (keys, counts)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers (uint64) in little room: their bytes are put together by place, since the upper ones are mostly zero."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], decompressed_size=8 * n, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def _pack_ascending(numbers: np.ndarray) -> bytes:
    return _pack(np.diff(numbers, prepend=np.uint64(0)))


def _unpack_ascending(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed), dtype=np.uint64)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.uint64), *parts])


def _cut(values: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    return np.split(values, np.cumsum(lengths)[:-1])


def _met(answers: pa.Table, bounds: np.ndarray) -> np.ndarray:
    """Which keys of a block other blocks may have too, from the answers of all buckets in order."""
    bits = [np.unpackbits(np.frombuffer(m, dtype=np.uint8), count=n) for m, n in zip(answers["met"].to_pylist(), np.diff(bounds).tolist(), strict=True)]
    return np.concatenate(bits).astype(bool)


def _look_up(runs: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each n-gram by its hash, and 0 where there is no n-gram. `keys` are ascending and hold them all."""
    distinct, which = np.unique(runs, return_inverse=True)
    found = np.append(counts, 0)[np.searchsorted(keys, distinct)]
    return np.where(distinct == 0, 0, found)[which]


def _bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys start in the ascending keys of a block."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))


def corpus_scores(docs: DataFrame, order: int = 2, backoff: float = 0.4, min_count: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with n-gram counts taken from all of them.

    A word's score is count(n-gram) / count(its beginning) for the longest n-gram up to `order` words
    that the corpus holds at least `min_count` times, times `backoff` for each shorter length, down to
    the word's share of all words. Words are separated by ASCII white space, and A-Z counts as a-z.

    Returns doc_id, n_words, log_score (sum of the words' natural logarithms; 0 without words) and
    mean_log_score (null without words). Repeated rows count, and are scored, each by itself.
    """
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int"))

    # so many bits that few n-grams agree in them by chance
    unread = np.uint64(max(0, 63 - (order * size).bit_length()))

    def lead(key: tuple, group: pa.Table) -> pa.Table:
        keys, _ = _distinct(_grams(group, order)[0])
        bounds = _bucket_bounds(keys, blocks)
        leading = [_pack_ascending(keys[i:j] >> unread) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.table([pa.array(np.full(blocks, key[0].as_py()), pa.int32()), pa.array(np.arange(blocks), pa.int32()), pa.array(leading, pa.binary())], ["block", "bucket", "leading"])

    def meet(group: pa.Table) -> pa.Table:
        parts = [_unpack_ascending(x) for x in group["leading"].to_pylist()]
        _, which, times = np.unique(_joined(parts), return_inverse=True, return_counts=True)
        met = [np.packbits(x).tobytes() for x in _cut(times[which] > 1, [len(x) for x in parts])]
        return pa.table([group["block"], group["bucket"], pa.array(met, pa.binary())], ["block", "bucket", "met"])

    def ask(group: pa.Table, answers: pa.Table) -> pa.Table:
        keys, counts = _distinct(_grams(group, order)[0])
        bounds, answers = _bucket_bounds(keys, blocks), answers.sort_by("bucket")
        met = _met(answers, bounds)
        cuts = np.concatenate([[0], np.cumsum(met)])[bounds]
        keys, counts = keys[met], counts[met].astype(np.uint64)
        pairs = list(zip(cuts[:-1], cuts[1:], strict=True))
        packed = [pa.array(x, pa.binary()) for x in ([_pack_ascending(keys[i:j]) for i, j in pairs], [_pack(counts[i:j]) for i, j in pairs])]
        return pa.table([answers["block"], answers["bucket"], answers["met"], *packed], ["block", "bucket", "met", "keys", "counts"])

    def add_up(group: pa.Table) -> pa.Table:
        keys = [_unpack_ascending(x) for x in group["keys"].to_pylist()]
        _, which = np.unique(_joined(keys), return_inverse=True)
        counts = _joined([_unpack(x) for x in group["counts"].to_pylist()])
        total = np.bincount(which, counts)[which].astype(np.uint64) if len(which) else counts
        totals = [_pack(x) for x in _cut(total, [len(x) for x in keys])]
        return pa.table([group["block"], group["bucket"], group["met"], pa.array(totals, pa.binary())], ["block", "bucket", "met", "totals"])

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        grams, doc = _grams(group, order)
        keys, totals = _distinct(grams)
        answers = answers.sort_by("bucket")
        totals[_met(answers, _bucket_bounds(keys, blocks))] = _joined([_unpack(x) for x in answers["totals"].to_pylist()])
        # one length at a time takes less memory
        counts = [_look_up(runs, keys, totals) for runs in grams]
        known, plain = np.zeros(len(doc)), np.ones(len(doc), dtype=bool)
        for size in range(order, 1, -1):
            # the n-gram without its last word ends at the word before
            before = np.concatenate([[1], counts[size - 2][:-1]])
            found = plain & (counts[size - 1] >= min_count)
            known[found] = np.log(counts[size - 1][found] / before[found]) + (order - size) * np.log(backoff)
            plain &= ~found
        known[plain] = np.log(counts[0][plain]) + (order - 1) * np.log(backoff)
        rows = group.num_rows
        sums = [np.bincount(doc, minlength=rows), np.bincount(doc, known, rows), np.bincount(doc, plain, rows).astype(np.int64)]
        return pa.table([group["doc_id"], *(pa.array(x) for x in sums)], ["doc_id", "n_words", "known", "n_plain"])

    met = dealt.groupBy("block").applyInArrow(lead, LEADING).groupBy("bucket").applyInArrow(meet, MET)
    asked = dealt.groupBy("block").cogroup(met.groupBy("block")).applyInArrow(ask, ASKED)
    totals = asked.groupBy("bucket").applyInArrow(add_up, TOTALS)
    sums = stored(dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, SUMS), "fluency")
    # the share of a word needs the number of all words, which is known only now
    words = sums.agg(F.sum("n_words")).first()[0] or 1
    log_score = F.col("known") - F.col("n_plain") * F.log(F.lit(float(max(words, 1))))
    return sums.select("doc_id", "n_words", log_score.alias("log_score"), F.try_divide(log_score, F.col("n_words")).alias("mean_log_score"))
