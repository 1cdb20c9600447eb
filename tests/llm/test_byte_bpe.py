"""Byte-level BPE against the tiktoken library."""

import base64
import hashlib
import random
import struct

import numpy as np
import pytest
import tiktoken

from vaultframe.llm import jobs
from vaultframe.llm.byte_bpe import ByteCodec, PerfectHash, encode_as_bytes, merge_bytes

#: The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path():
    return jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(spark, docs, no_docs, texts, path, library):
    found = {r.doc_id: (r.ids, bytes(r.packed), r.decoded) for r in encode_as_bytes(docs, path).collect()}
    want = {i: library.encode_ordinary(text or "") for i, text in texts}
    assert found == {i: (want[i], struct.pack(f"<{len(want[i])}I", *want[i]), text or "") for i, text in texts}
    assert encode_as_bytes(no_docs, path).count() == 0


def test_texts_of_odd_characters(path, library):
    pick, codec = random.Random(7), ByteCodec(path)
    letters = [*" '\n\t\r 　sretvdlmSxé1²٣,-日😀́\x00\x85", "'s", "'ll", "  "]
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 30))) for _ in range(3000)]
    texts += ["".join(chr(pick.choice([pick.randrange(0xD800), pick.randrange(0xE000, 0x110000)])) for _ in range(40)) for _ in range(500)]
    texts.append("a" * 50_000 + "ab" * 20_000)
    ids, bounds = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == library.encode_ordinary_batch(texts)
    assert codec.decode(ids, bounds).to_pylist() == texts


def test_merging_finds_every_token(path):
    codec = ByteCodec(path)
    assert all(merge_bytes(token, codec.ranks, codec.longest) == [rank] for token, rank in list(codec.ranks.items())[::50])


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_perfect_hash_has_no_gaps(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)
    assert sorted(PerfectHash(keys).numbers(keys).tolist()) == list(range(n))


def test_digests_of_the_tables(spark, small_tables, real_texts, library):
    want = set()
    for i, text in real_texts:
        ids = library.encode_ordinary(text or "")
        want.add((i, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert {tuple(r) for r in jobs.byte_bpe(spark, small_tables).collect()} == want
