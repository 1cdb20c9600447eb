"""Toxic spans and document scores, learnt from documents that are labelled as a whole."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.llm.quality import training_sample
from vaultframe.llm.span_tagger import FEATURE_BITS, SpanTagger, fit_span_tagger
from vaultframe.llm.text_arrays import NOT_ALPHANUMERIC, Words, find_words, text_slices

#: Most labelled documents that marking words are sought in, and most whose words train the tagger.
TRAINING_DOCUMENTS = 20_000
TAGGED_DOCUMENTS = 1_600
#: Bytes of the beginnings of words that are features besides the whole word.
BEGINNINGS = (4, 5, 6, 7, 8, 10)
SCORES = "doc_id long, score double, spans array<struct<first:long,end:long,probability:double>>"


def word_features(words: Words) -> np.ndarray:
    """Hashes of the whole word and of its beginnings, one row a word."""
    columns = [words.hashes()]
    for size in BEGINNINGS:
        columns.append(words.hash_between(words.start, np.minimum(words.start + size, words.end)) ^ np.uint64(size))
    return np.stack(columns, axis=1)


def _numbers(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _first(words: Words) -> np.ndarray:
    return np.concatenate([[True], words.doc[1:] != words.doc[:-1]]) if len(words.doc) else np.zeros(0, dtype=bool)


def marking_features(sample: DataFrame) -> np.ndarray:
    """Features that occur in toxic documents far more often than chance allows, and hardly in others.

    `sample` has text and label. Counts are made by Spark; only the few features that pass come back.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, content, offsets in text_slices(batch.column(0)):
                words = find_words(content, offsets, NOT_ALPHANUMERIC)
                label = batch.column(1).to_numpy()[first + words.doc]
                hashes = word_features(words)
                doc = np.repeat(words.doc, hashes.shape[1])
                order = np.lexsort((hashes.ravel(), doc))
                flat, doc, label = hashes.ravel()[order], doc[order], np.repeat(label, hashes.shape[1])[order]
                new = np.ones(len(flat), dtype=bool)
                new[1:] = (flat[1:] != flat[:-1]) | (doc[1:] != doc[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(flat[new].view(np.int64)), pa.array(label[new], pa.int32())], ["feature", "label"])

    totals = sample.agg(F.count("*"), F.sum("label")).first()
    if not totals[1] or totals[1] == totals[0]:
        return np.zeros(0, dtype=np.uint64)
    counts = sample.mapInArrow(distinct, "feature long, label int").groupBy("feature").agg(F.sum("label").alias("toxic"), F.count("*").alias("docs"))
    # so many toxic documents in a row are chance less than once in a hundred vocabularies of a million
    least = max(3, math.ceil(math.log(1e-8) / math.log(totals[1] / totals[0])))
    found = counts.where((F.col("toxic") >= least) & (F.col("docs") - F.col("toxic") <= 0.1 * F.col("toxic"))).select("feature").toArrow()
    return np.sort(found["feature"].to_numpy().view(np.uint64))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> SpanTagger:
    """Fit a tagger to labels (doc_id, toxic 0 or 1) of whole documents.

    Words that mark toxic documents become tagged tokens in a smaller sample, and a conditional random
    field learns from these. Both samples are bounded and chosen by a hash of the id.
    """
    marks = marking_features(training_sample(docs, labels, "toxic", TRAINING_DOCUMENTS, id_column, text_column))

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, content, offsets in text_slices(batch.column(0)):
                words = find_words(content, offsets, NOT_ALPHANUMERIC)
                features = word_features(words)
                toxic = batch.column(1).to_numpy()[first + words.doc] == 1
                tags = np.isin(features, marks).any(axis=1) & toxic
                numbers = _numbers(features).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (numbers, _first(words), tags)], ["features", "first", "tags"])

    sample = training_sample(docs, labels, "toxic", TAGGED_DOCUMENTS, id_column, text_column, balanced=True)
    rows = sample.mapInArrow(tagged, "features binary, first binary, tags binary").toArrow()
    features, first, tags = (np.frombuffer(b"".join(rows[c].to_pylist()), dtype=t) for c, t in (("features", np.int32), ("first", bool), ("tags", bool)))
    return fit_span_tagger(features.reshape(-1, 1 + len(BEGINNINGS)), first.copy(), tags.astype(np.int64))


def toxic_spans(docs: DataFrame, tagger: SpanTagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score of every whole text, and its toxic spans.

    A document's score is the greatest probability that a word of it is toxic; without words it is 0.
    Spans are runs of words that are more likely toxic than not, as character offsets (first, end)
    with the greatest probability in the run.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, content, offsets in text_slices(batch.column(1)):
                words = find_words(content, offsets, NOT_ALPHANUMERIC)
                starts = _first(words)
                chance = shared.value.marginals(_numbers(word_features(words)), starts)
                score = np.zeros(end - first)
                np.maximum.at(score, words.doc, chance)
                spans: list[list[dict]] = [[] for _ in range(end - first)]
                toxic = np.flatnonzero(chance > 0.5)
                if len(toxic):
                    characters = np.concatenate([[0], np.cumsum((content & 0xC0) != 0x80)])
                    runs = np.split(toxic, np.flatnonzero((np.diff(toxic) > 1) | starts[toxic[1:]]) + 1)
                    for run in runs:
                        doc = int(words.doc[run[0]])
                        base = characters[offsets[doc]]
                        spans[doc].append({"first": int(characters[words.start[run[0]]] - base), "end": int(characters[words.end[run[-1]]] - base), "probability": float(chance[run].max())})
                span = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(score), pa.array(spans, pa.list_(span))], ["doc_id", "score", "spans"])

    return docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text")).mapInArrow(tag, SCORES)
