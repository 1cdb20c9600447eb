"""Clean a corpus and turn it into token ids: five stages, each working on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.llm.benchmark_overlap import remove_contaminated
from vaultframe.llm.bpe import encode_documents
from vaultframe.llm.jobs import held_out, table, tokenizer_file
from vaultframe.llm.line_dedup import drop_shared_lines
from vaultframe.llm.near_duplicates import keep_one_of_each_group
from vaultframe.llm.quality import keep_good, learn_quality
from vaultframe.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality model scores at 0.3 or more."""
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return keep_good(docs, learn_quality(docs, labels), threshold=0.3)


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; n_chars follows the new text."""
    return drop_shared_lines(docs, min_docs=10).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word n-grams, keep the one with the smallest id."""
    return keep_one_of_each_group(docs, length=5, percent=80)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or all words of a shorter one."""
    return remove_contaminated(docs, table(spark, tables_dir, "benchmark"), window=10)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left, and the text decoded from them."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("shared lines", own_lines),
    ("near duplicates", distinct_documents),
    ("benchmark passages", clean_of_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
