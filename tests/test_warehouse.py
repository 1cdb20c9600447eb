"""Commits of several tables at once, and merges that rewrite only what they touch."""

import pytest
from pyspark.sql import functions as F
from vaultframe.functions.hashing import hash_key
from vaultframe.plans import loads
from vaultframe.sources.tables import Warehouse


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), buckets=100)
    rows = spark.range(20_000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("version"), F.lit("a").alias("v"))
    warehouse.merge_upsert("t", rows, ["k", "version"], "1")
    before = set(warehouse.folders("t"))
    # rows of a single bucket: two known keys and a new one
    in_bucket = F.pmod(F.xxhash64("k"), F.lit(100)) == 7
    changes = rows.where(in_bucket).limit(2).withColumn("v", F.lit("b")).unionByName(
        spark.range(20_000, 40_000).select(F.col("id").alias("k"), F.lit(0).cast("long").alias("version"), F.lit("c").alias("v")).where(in_bucket).limit(1)
    )
    merged = warehouse.merge_upsert("t", changes, ["k", "version"], "2")
    assert len(before) == 100 and len(set(warehouse.folders("t")) - before) == 1
    assert {r.v: r["count"] for r in merged.groupBy("v").count().collect()} == {"a": 19_998, "b": 2, "c": 1}
    assert warehouse.table("t", before="2").where("v = 'a'").count() == 20_000
    # nothing to change, and a table that was written without buckets
    assert warehouse.merge_upsert("t", changes.where("false"), ["k", "version"], "3").count() == 20_001
    warehouse.replace("u", rows, "1")
    assert warehouse.merge_upsert("u", changes, ["k", "version"], "2").where("v = 'a'").count() == 19_998


def test_no_table_changes_before_all_do(spark, tmp_path):
    warehouse, reader = Warehouse(spark, str(tmp_path)), Warehouse(spark, str(tmp_path))
    with warehouse.transaction():
        warehouse.append("a", spark.range(2), "1")
        warehouse.append("b", spark.range(3), "1")
        assert warehouse.table("a").count() == 2 and not reader.exists("a")
    assert (reader.table("a").count(), reader.table("b").count()) == (2, 3)
    with pytest.raises(ZeroDivisionError), warehouse.transaction():
        warehouse.forget_from("a")
        warehouse.append("b", spark.range(3), "2")
        1 / 0
    assert (warehouse.table("a").count(), warehouse.table("b").count()) == (2, 3)
    with pytest.raises(RuntimeError), warehouse.transaction():
        reader.append("a", spark.range(1), "2")
        warehouse.append("b", spark.range(1), "2")
    assert (warehouse.table("a").count(), warehouse.table("b").count()) == (3, 3)


def test_stored_hashes_take_little_more_than_their_bytes(spark, tmp_path):
    keys = spark.range(20_000).select(hash_key("id").alias("k"))
    Warehouse(spark, str(tmp_path)).replace("t", keys, "1")
    size = sum(f.stat().st_size for f in (tmp_path / "t").rglob("*.parquet"))
    assert size < 20_000 * 40


def test_hashes_are_merged_as_they_were_given(spark, tmp_path):
    rows = spark.range(100).select(hash_key("id").alias("k"), F.when(F.col("id") > 9, hash_key("id")).alias("other"))
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.merge_upsert("t", rows.limit(50), ["k"], "1", ["k", "other"])
    merged = warehouse.merge_upsert("t", rows, ["k"], "2", ["k", "other"])
    assert sorted(merged.collect(), key=str) == sorted(rows.collect(), key=str)
