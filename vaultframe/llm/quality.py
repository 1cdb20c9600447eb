"""Text quality scores from a model that is learnt from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.llm.additive_model import AdditiveModel, fit_additive_model
from vaultframe.llm.text_arrays import WHITESPACE, find_words, text_slices

#: Most labelled documents that a model is fitted on. They are chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
SCORES = "doc_id long, score double"
N_FEATURES = 14

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, list(b".,;:?"))
_SYMBOL = ~(_LETTER | _DIGIT | _STOP | WHITESPACE)


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(values)])
    return (total[bounds[1:]] - total[bounds[:-1]]).astype(float)


def text_features(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of N_FEATURES surface features for each text; an empty text has zeros."""
    words = find_words(content, offsets, WHITESPACE)
    hashes, bounds = words.hashes(), words.first_of_doc()
    n = np.maximum(np.diff(bounds), 1)
    size = np.maximum(np.diff(offsets), 1)
    letters = np.maximum(_per_text(_LETTER[content], offsets), 1)
    same_doc = np.concatenate([[False], words.doc[1:] == words.doc[:-1]]) if len(hashes) else np.zeros(0, dtype=bool)
    repeated = same_doc.copy()
    repeated[1:] &= hashes[1:] == hashes[:-1]
    order = np.lexsort((hashes, words.doc))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (words.doc[order][1:] != words.doc[order][:-1])
    runs = np.diff(np.append(np.flatnonzero(fresh), len(order)))
    most = np.zeros(words.n_docs)
    np.maximum.at(most, words.doc[order][fresh], runs)
    last = content[words.end - 1] if len(hashes) else np.zeros(0, dtype=np.uint8)
    first = content[words.start] if len(hashes) else last
    length = words.end - words.start
    lines = _per_text(content == 10, offsets)
    return np.stack(
        [
            np.log1p(np.diff(bounds)),
            _per_text(length, bounds) / n,
            _per_text(_UPPER[content], offsets) / letters,
            _per_text(_SYMBOL[content], offsets) / size,
            _per_text(_DIGIT[content], offsets) / size,
            _per_text(fresh, bounds) / n,
            _per_text(repeated, bounds) / n,
            most / n,
            _per_text(_SYMBOL[last], bounds) / n,
            _per_text(_STOP[last], bounds) / n,
            _per_text(_UPPER[first], bounds) / n,
            _per_text(length > 15, bounds) / n,
            lines / n,
            _per_text(_SYMBOL[first] & (length == 1), bounds) / n,
        ],
        axis=1,
    )


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_column: str, text_column: str, balanced: bool = False) -> DataFrame:
    """Text and label of at most `most` labelled documents, chosen by a hash of their id.

    With `balanced`, each label has at most half of them.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    by_hash = (F.xxhash64("doc_id"), "doc_id")
    if balanced:
        chosen = known.where("label = 1").orderBy(*by_hash).limit(most // 2).unionByName(known.where("label = 0").orderBy(*by_hash).limit(most // 2))
    else:
        chosen = known.orderBy(*by_hash).limit(most)
    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text") -> AdditiveModel:
    """Fit a quality model to labels (doc_id, quality 0 or 1) of documents.

    At most `most` labelled documents are used; only their features reach Spark's driver. Labels that
    are null or name no document are left out; of several labels of one document the highest counts.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, content, offsets in text_slices(batch.column(0)):
                rows = text_features(content, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column(1)[first:end]], ["features", "label"])

    sample = training_sample(docs, labels, "quality", most, id_column, text_column)
    rows = sample.mapInArrow(describe, "features array<double>, label int").toArrow()
    features = np.array(rows["features"].to_pylist(), dtype=float).reshape(-1, N_FEATURES)
    return fit_additive_model(features, rows["label"].to_numpy().astype(float))


def quality_scores(docs: DataFrame, model: AdditiveModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; null and empty texts are scored alike."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, content, offsets in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(model.score(text_features(content, offsets)))], ["doc_id", "score"])

    return docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text")).mapInArrow(score, SCORES)


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """The documents that score at least `threshold`, with all their columns."""
    column = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, content, offsets in text_slices(batch.column(column)):
                yield batch.slice(first, end - first).filter(pa.array(model.score(text_features(content, offsets)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
