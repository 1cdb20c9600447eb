"""Removal of lines that many documents share, such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultframe.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII white space that is stripped from both ends of a line.
BLANKS = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """Array of each line's key: two hashes (96 bits) of the stripped line in lower case; null for a blank line."""

    def key(line: Column) -> Column:
        plain = F.btrim(line, F.lit(BLANKS))
        return F.when(plain != "", F.struct(F.xxhash64(plain).alias("a"), F.hash(plain).alias("b")))

    return F.transform(F.split(F.translate(text, UPPER, LOWER), "\n", -1), key)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop every line whose key occurs in at least `min_docs` documents, and join the others again.

    Lines end at a line feed. Lines are alike if they differ only in white space at their ends and in
    the case of A-Z; blank lines always stay. A null or empty text is one blank line. Documents are
    counted by id; rows that share an id count once and lose the same lines.

    Returns all columns of `docs` with the new text, plus n_lines (before) and n_dropped. These two
    replace columns of the same names.
    """
    # longer than any column's name, so that no name made here clashes with one of `docs`
    own = "_" * (1 + max(map(len, docs.columns)))
    row_id, row_drops, row_kept = f"{own}id", f"{own}drops", f"{own}kept"
    text = F.coalesce(F.col(text_column), F.lit(""))
    keys = docs.select(F.col(id_column).alias("id"), F.explode(F.array_distinct(line_keys(text))).alias("key"))
    lines = keys.where("key is not null").select("id", "key.a", "key.b")
    # most lines occur once: rows are counted first, without their ids, and ids only for lines that occur often.
    # What a join meets is written before, so that Spark can split a very common line.
    often = stored(lines.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("a", "b"), "frequent-lines")
    found = stored(lines.join(often, ["a", "b"], "left_semi"), "lines-found")
    shared = stored(found.groupBy("a", "b").agg(F.count_distinct("id").alias("n")).where(F.col("n") >= min_docs).select("a", "b"), "shared-lines")
    drops = found.join(shared, ["a", "b"], "left_semi").groupBy(F.col("id").alias(row_id)).agg(F.collect_set(F.struct("a", "b")).alias(row_drops))
    joined = docs.drop("n_lines", "n_dropped").join(drops, F.col(id_column).eqNullSafe(F.col(row_id)), "left")
    pairs = F.arrays_zip(F.split(text, "\n", -1).alias("line"), line_keys(text).alias("key"))
    kept = F.filter(pairs, lambda p: p["key"].isNull() | ~F.array_contains(F.col(row_drops), p["key"]))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    changed = joined.withColumn(row_kept, F.when(F.col(row_drops).isNotNull(), F.transform(kept, lambda p: p["line"])))
    return (
        changed.withColumn("n_lines", n_lines.cast("long"))
        .withColumn("n_dropped", F.when(F.col(row_kept).isNull(), 0).otherwise(F.col("n_lines") - F.size(row_kept)).cast("long"))
        .withColumn(text_column, F.when(F.col(row_kept).isNull(), text).otherwise(F.array_join(row_kept, "\n")))
        .drop(row_id, row_drops, row_kept)
    )
