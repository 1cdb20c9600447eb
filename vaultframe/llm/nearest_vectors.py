"""Approximate nearest neighbours by cosine: locality-sensitive hashing with several probes a table.

Unit vectors are projected on random directions and cut into cells of fixed width; a bucket is a
combination of cells. A query looks in its own bucket and in those next to it that most likely hold
near vectors, in every table, and all vectors found are ranked by their exact cosine. A query that
meets too few vectors is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultframe.llm.storage import stored
from vaultframe.llm.text_arrays import mix, ragged

FOUND = "query_id long, vec_id long, score double"

#: Bytes of query vectors that travel to the tasks at once; more queries take more passes over the vectors.
BLOCK_BYTES = 32 << 20
CHUNK_VECTORS = 10_000


class BucketTables:
    """Random hash tables for vectors of one dimension; equal seeds give equal tables in every task."""

    def __init__(self, dimension: int, tables: int, hashes: int, width: float, probes: int, seed: int = 11):
        pick = np.random.default_rng(seed)
        self.directions = pick.standard_normal((dimension, tables * hashes))
        self.offsets = pick.uniform(0, width, tables * hashes)
        self.tables, self.hashes, self.width = tables, hashes, width
        self.probes = self._likely_probes(probes)

    def _likely_probes(self, most: int) -> list[tuple[int, ...]]:
        """Sets of the 2 * hashes nearest cell borders to cross, by expected squared distance."""
        m = self.hashes
        rank = np.arange(1, 2 * m + 1)
        near = rank <= m
        cost = np.where(near, rank * (rank + 1) / (4 * (m + 1) * (m + 2)), 1 - (2 * m + 1 - rank) / (m + 1) + (2 * m + 1 - rank) * (2 * m + 2 - rank) / (4 * (m + 1) * (m + 2)))
        # both borders of one cell can't be crossed at once; in order of distance they mirror each other
        sets = [s for size in range(4) for s in combinations(range(2 * m), size) if not any(2 * m - 1 - i in s for i in s)]
        return sorted(sets, key=lambda s: (sum(cost[i] for i in s), s))[:most]

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors @ self.directions + self.offsets) / self.width).reshape(len(vectors), self.tables, self.hashes)

    def _keys(self, cells: np.ndarray) -> np.ndarray:
        """64-bit key of the cells (last axis) in each table (second axis)."""
        keys = np.broadcast_to(np.arange(self.tables, dtype=np.uint64)[None, :], cells.shape[:2]).copy()
        for i in range(self.hashes):
            keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + cells[:, :, i].astype(np.int64).view(np.uint64))
        return keys

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Key of each vector's own bucket in each table."""
        return self._keys(np.floor(self._places(vectors)))

    def probe_buckets(self, queries: np.ndarray) -> np.ndarray:
        """Keys to visit for each query and table, likeliest first."""
        places = self._places(queries)
        cells = np.floor(places)
        below = places - cells
        order = np.argsort(np.concatenate([below, 1 - below], axis=2), axis=2)
        out = []
        for borders in self.probes:
            moved = cells.copy()
            for i in borders:
                hash_number, up = order[:, :, i] % self.hashes, order[:, :, i] >= self.hashes
                step = np.take_along_axis(moved, hash_number[:, :, None], 2) + np.where(up, 1, -1)[:, :, None]
                np.put_along_axis(moved, hash_number[:, :, None], step, 2)
            out.append(self._keys(moved))
        return np.stack(out, axis=2)


def meeting(buckets: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Whether each query (row) meets each vector (column) in some bucket of some table."""
    met = np.zeros((len(probes), len(buckets)), dtype=bool)
    for table in range(buckets.shape[1]):
        order = np.argsort(buckets[:, table])
        keys, wanted = buckets[order, table], probes[:, table].ravel()
        first = np.searchsorted(keys, wanted, side="left")
        found = np.searchsorted(keys, wanted, side="right") - first
        met[np.repeat(np.arange(len(wanted)) // probes.shape[2], found), order[ragged(first, found)]] = True
    return met


def _first_copies(ids: np.ndarray, matrix: np.ndarray, most: int) -> np.ndarray:
    """Rows to compare: of equal vectors, the `most` with the smallest ids, since ties go to smaller ids.

    An id that repeats with an equal vector counts once.
    """
    order = np.argsort(ids, kind="stable")
    _, group = np.unique(np.ascontiguousarray(matrix[order] + 0.0).view(f"V{matrix.shape[1] * 8}").ravel(), return_inverse=True)
    _, one_each = np.unique(np.stack([group, ids[order]]), axis=1, return_index=True)
    order, group = order[one_each], group[one_each]
    by_group = np.argsort(group, kind="stable")
    place = np.arange(len(group)) - np.searchsorted(group[by_group], group[by_group])
    return order[by_group[place < most]]


def _as_matrix(column: pa.Array, dimension: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors as rows of doubles, and their row numbers: not null or zero, and all finite."""
    sizes = np.diff(column.offsets.to_numpy())
    dimension = dimension or (int(np.bincount(sizes).argmax()) if len(sizes) else 0)
    values = column.values.cast(pa.float64()).fill_null(float("nan")).to_numpy(zero_copy_only=False)
    valid = np.flatnonzero((sizes == dimension) & column.is_valid().to_numpy(zero_copy_only=False)) if dimension else np.zeros(0, dtype=int)
    rows = values[column.offsets.to_numpy()[valid][:, None] + np.arange(dimension)]
    good = np.isfinite(rows).all(axis=1) & (rows != 0).any(axis=1)
    return rows[good], valid[good]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = 12, hashes: int = 6, width: float = 1.5, probes: int = 60, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The `k` nearest vectors found for each query, by cosine; a row with the query's id isn't its neighbour.

    Both tables hold an id and an array of numbers. Vectors that are null or zero, hold nulls or values
    that aren't finite, or differ in length from the query's take no part. Of equal cosines the smaller
    id comes first. Rows that share an id count as one, with the best of their cosines. A query whose
    buckets hold fewer than `k` vectors is compared with all vectors, so a list is shorter only where
    there are fewer. `queries` may be of any size: they are compared in blocks, and each block's result
    is stored before the next one is read. Each task ranks the vectors of its own part, so very common
    vectors do no harm.

    Returns query_id, rank (from 1), vec_id and score (the exact cosine in double precision).
    """
    as_rows = lambda table: table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where("id is not null and size(vector) > 0")
    wanted, rows = as_rows(queries), as_rows(vectors)
    found = []
    for length, count in wanted.groupBy(F.size("vector")).count().collect():
        hashing = BucketTables(length, tables, hashes, width, probes)
        blocks = -(-count * length * 8 // BLOCK_BYTES)
        for block in range(blocks):
            table = wanted.where((F.size("vector") == length) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).toArrow()
            matrix, which = _as_matrix(table["vector"].combine_chunks(), length)
            ids = table["id"].to_numpy()[which]
            hashed = stored(rows.mapInArrow(_ranker(matrix, ids, k, hashing), FOUND), "neighbours")
            enough = hashed.groupBy("query_id").agg(F.countDistinct("vec_id").alias("n")).where(F.col("n") >= k).select("query_id").toArrow()
            few = ~np.isin(ids, enough["query_id"].to_numpy())
            found.append(hashed)
            if few.any():
                found.append(stored(rows.mapInArrow(_ranker(matrix[few], ids[few], k, None), FOUND), "neighbours"))
    every = reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = every.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _ranker(queries: np.ndarray, ids: np.ndarray, k: int, hashing: BucketTables | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: the k best vectors of its part for every query, among those met in a bucket or all."""
    norms = np.sqrt((queries * queries).sum(axis=1))

    def compare(first: int, met: np.ndarray, vec_ids: np.ndarray, matrix: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cosines of the pairs met, for queries from `first` on (rows) and one chunk of vectors (columns)."""
        query, vec = np.nonzero(met & (ids[first : first + len(met), None] != vec_ids[None, :]))
        score = np.empty(len(query))
        for at in range(0, len(query), 100_000):
            part = slice(at, at + 100_000)
            # a fixed order of summation, so that equal vectors get equal scores
            score[part] = np.einsum("ij,ij->i", queries[first + query[part]], matrix[vec[part]])
        return first + query, vec_ids[vec], score / (norms[first + query] * sizes[vec])

    def best(query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
        """The k best vectors of each query; of rows with one id, the best."""
        order = np.lexsort((-score, vec, query))
        query, vec, score = query[order], vec[order], score[order]
        new = np.ones(len(query), dtype=bool)
        new[1:] = (query[1:] != query[:-1]) | (vec[1:] != vec[:-1])
        query, vec, score = query[new], vec[new], score[new]
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return query[place < k], vec[place < k], score[place < k]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_VECTORS):
                part = pa.concat_batches([batch.slice(at, CHUNK_VECTORS)])
                matrix, which = _as_matrix(part.column(1), queries.shape[1])
                vec_ids = part.column(0).to_numpy()[which]
                some = _first_copies(vec_ids, matrix, k + 1)
                if len(some) == 0:
                    continue
                vec_ids, matrix = vec_ids[some], matrix[some]
                sizes = np.sqrt((matrix * matrix).sum(axis=1))
                buckets = hashing.buckets(matrix / sizes[:, None]) if hashing else None
                chunk = [top]
                for first in range(0, len(queries), 256):
                    end = min(first + 256, len(queries))
                    met = meeting(buckets, hashing.probe_buckets(queries[first:end] / norms[first:end, None])) if hashing else np.ones((end - first, len(matrix)), dtype=bool)
                    chunk.append(best(*compare(first, met, vec_ids, matrix, sizes)))
                top = best(*(np.concatenate(x) for x in zip(*chunk, strict=True)))
        query, vec, score = top
        yield pa.RecordBatch.from_arrays([pa.array(ids[query], pa.int64()), pa.array(vec, pa.int64()), pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])

    return rank
