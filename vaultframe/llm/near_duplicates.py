"""Groups of near-duplicate documents: an exact join on the Jaccard similarity of their word n-grams.

The n-gram hashes of a set lie on a circle. Where two sets differ in few n-grams, these cut the circle into few
arcs, so some arcs hold several shared n-grams in a row. How many follows from the similarity alone. So
documents are first matched on hashes of several neighbours on the circle, which unrelated texts hardly ever
have in common, even if they share passages. Families of documents found in this way are then compared exactly,
as blocks of a sparse product of the document by n-gram matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.llm.components import connected_components
from vaultframe.llm.hash_filter import hash_filter
from vaultframe.llm.storage import stored
from vaultframe.llm.text_arrays import WHITESPACE, find_words, hash_runs, mix, ragged, text_slices

#: Of the n-grams of two similar sets, at least this percentage starts a run that both have. A lower number makes
#: runs longer, which fewer unrelated texts share, but more of them have to be compared.
SHARED_RUNS = 40
#: Large sets give only some of their runs as keys, so that similar ones still share this many on average. The chance
#: that they share none is about exp(-25), one in 70 billion.
SHARED_KEYS = 25
#: Bits of a key that are compared before whole keys are.
LEADING_BITS = 40
#: N-grams that a block of documents should hold.
BLOCK_NGRAMS = 200_000


def ngram_sets(content: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, and the bounds of each text's run.

    A text with fewer words than `length` has all its words as one n-gram, and one without words none.
    """
    words = find_words(content, offsets, WHITESPACE)
    hashes, bounds = words.hashes(), words.first_of_doc()
    grams = hash_runs(hashes, length)
    doc = words.doc[: len(grams)]
    whole = words.doc[length - 1 :][: len(grams)] == doc
    grams, doc = [grams[whole]], [doc[whole]]
    count = np.diff(bounds)
    for size in range(1, length):
        short = np.flatnonzero(count == size)
        if len(short):
            rows = hashes[bounds[short][:, None] + np.arange(size)]
            total = np.full(len(short), size, dtype=np.uint64)
            for i in range(size):
                total = total * np.uint64(0xD6E8FEB86659FD93) + rows[:, i]
            grams.append(mix(total))
            doc.append(short)
    grams, doc = np.concatenate(grams), np.concatenate(doc)
    order = np.argsort(grams)
    order = order[np.argsort(doc[order].astype(np.int32), kind="stable")]
    grams, doc = grams[order], doc[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    grams, doc = grams[fresh], doc[fresh]
    return grams, np.searchsorted(doc, np.arange(len(offsets)))


def run_length(percent: int) -> int:
    """How many neighbouring n-grams make a key.

    Each differing n-gram spoils at most as many runs as a run is long: of 100 n-grams in either of two sets,
    `percent` are shared, and the others end at most 100 - percent arcs, each with `length - 1` n-grams that start no run.
    """
    return max(0, percent - SHARED_RUNS) // (100 - percent) + 1


def run_keys(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of sets of ascending n-gram hashes, and the bounds of each set's keys.

    Two different sets that are similar enough share at least one key.
    """
    if percent >= 100:
        return grams[:0], np.zeros_like(bounds)  # only equal sets can match
    length, sizes = run_length(percent), np.diff(bounds)
    size, first = np.repeat(sizes, sizes), np.repeat(bounds[:-1], sizes)
    place = np.arange(len(grams)) - first
    scattered = mix(grams ^ np.uint64(0x5851F42D4C957F2D))
    total = np.zeros(len(grams), dtype=np.uint64)
    for i in range(length):
        # the first n-grams follow the last ones
        total += scattered[first + (place + i) % size]
    keys = mix(total)
    # the larger of two sets chooses fewer runs, all of which the other has chosen too
    shared = (percent - (length - 1) * (100 - percent)) / 100
    share = np.minimum(1, SHARED_KEYS / (shared * np.maximum(size, 1)))
    chosen = (size >= length) & ((keys & np.uint64(0xFFFFFF)) < (share * (1 << 24)).astype(np.uint64))
    return keys[chosen], np.concatenate([[0], np.cumsum(chosen)])[bounds]


def _describe(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """doc_id, set size, a 128-bit hash of the set, and its keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, content, offsets in text_slices(batch.column(1)):
                grams, bounds = ngram_sets(content, offsets, length)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams))])
                other = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(77)))])
                a, b = (x[bounds[1:]] - x[bounds[:-1]] for x in (sums, other))
                keys, until = run_keys(grams, bounds, percent)
                lists = pa.ListArray.from_arrays(until.astype(np.int32), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(np.diff(bounds), pa.int64()), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), lists], ["doc_id", "n_ngrams", "set_a", "set_b", "keys"])

    return docs.mapInArrow(describe, "doc_id long, n_ngrams long, set_a long, set_b long, keys array<long>")


def _shared_keys(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """doc_id and key for the keys that another of the sets in `nodes` has too, and a few more.

    `sets` has the columns doc_id, keys and id_hash. Most keys belong to one set alone. Their leading bits
    are counted first, which takes little room, and only keys whose leading bits occur again are written
    and shuffled with their documents.
    """
    share = sets.sparkSession.sparkContext.broadcast
    wanted = share(hash_filter(nodes))
    leading = np.uint64((2**LEADING_BITS - 1) << (64 - LEADING_BITS))

    def keys_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        lists = batch.column(1)
        owner = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
        chosen = wanted.value.passes(batch.column(2).to_numpy().view(np.uint64))[owner]
        return owner[chosen], lists.flatten().to_numpy().view(np.uint64)[chosen]

    def leading_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array((keys_of(batch)[1] & leading).view(np.int64))], ["leading"])

    again = sets.mapInArrow(leading_bits, "leading long").groupBy("leading").agg(F.count("*").alias("n")).where("n > 1").select("leading")
    met = share(hash_filter(again))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, keys = keys_of(batch)
            shared = met.value.passes(keys)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner[shared])), pa.array(keys[shared].view(np.int64))], ["doc_id", "key"])

    return sets.mapInArrow(keep, "doc_id long, key long")


def _ngrams(texts: DataFrame, length: int, ids: DataFrame) -> DataFrame:
    """doc_id and the n-gram hashes of the documents whose hashed id is in `ids`, and of a few more."""
    wanted = texts.sparkSession.sparkContext.broadcast(hash_filter(ids))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value.passes(batch.column(2).to_numpy().view(np.uint64))))
            for first, end, content, offsets in text_slices(batch.column(1)):
                grams, bounds = ngram_sets(content, offsets, length)
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], lists], ["doc_id", "ngrams"])

    return texts.select("doc_id", "text", F.xxhash64("doc_id").alias("id_hash")).mapInArrow(sets, "doc_id long, ngrams array<long>")


def link_within_block(nodes: np.ndarray, family: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block: a row of the sparse product at a time.

    Sets of one family are compared in order of size, and only with sets small enough to match. A set
    isn't compared again with those that it is connected to already.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((sizes, family))
    nodes, family, sizes = nodes[order], family[order], sizes[order]
    values = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(order)), sizes)
    by_value = np.argsort(values, kind="stable")
    column = np.empty(len(values), dtype=np.int64)
    ordered = values[by_value]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(values) else np.zeros(0, dtype=bool)
    column[by_value] = np.cumsum(new) - 1
    column_start = np.append(np.flatnonzero(new), len(values))
    holders = owner[by_value]
    row_start = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(len(order))
    links = []
    for i in range(len(order)):
        last = i + 1
        # bound by size: the smaller set must have at least the given share of the larger
        last = int(np.searchsorted(family, family[i], side="right"))
        last = i + 1 + int(np.searchsorted(sizes[i + 1 : last], sizes[i] * 100 // percent, side="right"))
        if last == i + 1 or (group[i + 1 : last] == group[i]).all():
            continue
        own = column[row_start[i] : row_start[i + 1]]
        common = np.bincount(holders[ragged(column_start[own], np.diff(column_start)[own])], minlength=last)[i + 1 : last]
        near = i + 1 + np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1 : last] - common))
        for j in near[group[near] != group[i]].tolist():
            if group[j] != group[i]:
                links.append((int(nodes[i]), int(nodes[j])))
                group[group == group[j]] = group[i]
    return links


def near_duplicate_groups(docs: DataFrame, length: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of `length`-word n-grams have a Jaccard similarity of `percent` / 100 or more.

    Words are separated by ASCII white space, and A-Z counts as a-z. A text with fewer words is one
    n-gram; one without words (null texts too) is linked with nothing. Links chain: a group holds all
    documents that links connect, whatever its size. Sets are told apart by 64-bit hashes of their n-grams, and
    a similar pair is missed with a chance of one in billions (see SHARED_KEYS).

    Returns doc_id, n_ngrams and component_id, the smallest doc_id of the group. Rows that share an
    id are one node; null ids are returned without a group.
    """
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    hashed = F.xxhash64("doc_id").alias("id_hash")
    described = stored(_describe(texts, length, percent), "ngram-sets")
    filled = described.where("n_ngrams > 0 and doc_id is not null")
    # of equal sets, one stands for all
    sets = stored(filled.groupBy("n_ngrams", "set_a", "set_b").agg(F.min("doc_id").alias("node")), "distinct-sets")
    members = stored(filled.select("doc_id", "n_ngrams", "set_a", "set_b").join(sets, ["n_ngrams", "set_a", "set_b"]).select("doc_id", "node"), "members")
    nodes = sets.select(F.col("node").alias("doc_id")).select(hashed).distinct()
    keys = stored(_shared_keys(filled.select("doc_id", "keys", hashed), nodes), "keys")
    smallest = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first <> last").select("key", "first")
    smallest = stored(smallest, "shared-keys")
    candidates = keys.join(smallest, "key").where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    families = connected_components(candidates)

    sized = families.join(filled.groupBy(F.col("doc_id").alias("node")).agg(F.max("n_ngrams").alias("n")), "node")
    blocks = stored(sized.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_NGRAMS).cast("int").alias("blocks")), "blocks")
    # a large family is dealt out to blocks, and each pair of blocks is compared in a task of its own
    placed = sized.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = stored(placed.select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "blocks", "block", "n"), "families")
    # families that fit in one block share tasks
    small = (placed.where("blocks = 1").agg(F.sum("n")).first()[0] or 0) // BLOCK_NGRAMS + 1
    rows = _ngrams(texts, length, placed.select(hashed).distinct()).join(placed.drop("n"), "doc_id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = rows.select("doc_id", "family", "ngrams", "blocks", "block", other.alias("other"))
    cell = F.when(F.col("blocks") == 1, F.struct(F.lit(-1).cast("long").alias("family"), F.pmod(F.xxhash64("family"), F.lit(small)).cast("int").alias("i"), F.lit(0).alias("j")))
    cell = cell.otherwise(F.struct(F.col("family"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id")
        found = link_within_block(group["doc_id"].to_numpy(), group["family"].to_numpy(), list(group["ngrams"]), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = cells.groupBy(cell.alias("cell")).applyInPandas(compare, "a long, b long")
    groups = connected_components(links)
    named = members.join(groups, "node", "left").select("doc_id", "node", F.coalesce("component", "node").alias("component_id"))
    return described.select("doc_id", "n_ngrams").join(named.groupBy("doc_id").agg(F.min("component_id").alias("component_id")), "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def keep_one_of_each_group(docs: DataFrame, length: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near duplicates, and of each group the one with the smallest id; all columns stay."""
    groups = near_duplicate_groups(docs, length, percent, id_column, text_column)
    others = groups.where("component_id <> doc_id").select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(others, id_column, "left_anti").select(*docs.columns)
