"""Jobs over the document tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.llm.benchmark_overlap import benchmark_overlaps
from vaultframe.llm.bpe import encode_documents
from vaultframe.llm.byte_bpe import encode_as_bytes
from vaultframe.llm.fluency import corpus_scores
from vaultframe.llm.line_dedup import drop_shared_lines
from vaultframe.llm.near_duplicates import near_duplicate_groups
from vaultframe.llm.nearest_vectors import nearest_vectors
from vaultframe.llm.periodic_runs import periodic_runs
from vaultframe.llm.phrases import collocations
from vaultframe.llm.quality import learn_quality, quality_scores
from vaultframe.llm.storage import stored, work_folder
from vaultframe.llm.token_files import read_checksums, with_stream_start, write_token_files
from vaultframe.llm.toxicity import learn_toxicity, toxic_spans


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """One document in five, chosen by a checksum of its id, never takes part in training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def judged(scores: DataFrame, threshold: float) -> DataFrame:
    """Columns of a classifier's result: doc_id, held_out, score and predicted (0 or 1)."""
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"), length=3, percent=90)
    return groups.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    docs = drop_shared_lines(table(spark, tables_dir, "documents").select("doc_id", "text"), min_docs=10)
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def word_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = encode_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(joined).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    encoded = encode_as_bytes(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2("packed", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(table(spark, tables_dir, "documents"), min_count=30, most_words=4, keep=2000)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of a benchmark item, and the items."""
    found = benchmark_overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), window=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(names.cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as fixed-length token sequences and read them back: place and checksum of each."""
    folder = work_folder(spark, "token-files")
    index = stored(write_token_files(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder), "token-index")
    return with_stream_start(read_checksums(index, folder), index).select("doc_id", "start", "n_tokens", "ids_crc32")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a document scoring 0.3 or more counts as good."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return judged(quality_scores(docs, model), 0.3)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with the spans that caused it."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    tagger = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scores = toxic_spans(docs, tagger)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest vectors of every fiftieth embedding."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document under the counts of one, two and three words in the whole corpus."""
    return corpus_scores(table(spark, tables_dir, "documents"), order=3)


def repeated_words(docs: DataFrame) -> DataFrame:
    """Stretches of repeating words in every text of `docs`: their number, the one that repeats most often
    (by length over period; of equal ones the first, then the one with the shorter period), and digests of
    all stretches and of the text without the repeats."""
    found = periodic_runs(docs)
    more_often = lambda r, best: r["length"] * best["period"] > best["length"] * r["period"]
    top = F.aggregate("runs", F.element_at("runs", 1), lambda best, r: F.when(more_often(r, best), r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n", "")
    listing = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.withColumn("top", F.when(F.size("runs") > 0, top)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"top.{name}").alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listing.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
