"""Orders and lines deleted at their source: their status history, and the sales that still report them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.functions.hashing import hash_key, link_key, packed, record_source, unpacked
from vaultframe.functions.times import latest_instant
from vaultframe.operators.record_status import given_up, status_changes
from vaultframe.plans.build import VaultBuild

STATUS_TABLE = "sat_record_status"


def load_record_status(build: VaultBuild, notices: DataFrame, until: datetime | None = None) -> DataFrame:
    """Append the status changes of the build's runs to ``sat_record_status``; returns the stored table.

    ``notices`` are the accepted deletion notices of all runs. Those up to ``until`` (all, if None) that came
    after the last stored change are applied: earlier ones have done their work. An order's deletion also
    deletes its lines; its return leaves them deleted.
    """
    existing = build.existing(STATUS_TABLE)
    if until is not None:
        notices = notices.where(F.col("extract_ts") <= F.lit(until))
    since = None if existing is None else latest_instant(existing, "load_ts")
    if since is not None:
        notices = notices.where(F.col("extract_ts") > F.lit(since))
    order_pk, load_ts = hash_key("d_orderkey").alias("h_order_pk"), F.col("extract_ts").alias("load_ts")
    whole = notices.where("d_linenumber is null and d_partkey is null").select("source_system", order_pk, load_ts).distinct()
    single = notices.where("d_linenumber is not null and d_partkey is not null")
    line_source = record_source("source_system", "LINEITEM").alias("record_source")

    orders = build.stg_orders().select(F.col("h_order_pk").alias("hash_key"), "record_source", "load_ts")
    lines = build.stg_lineitem().select(F.col("l_order_lineitem_pk").alias("hash_key"), "record_source", "load_ts", "h_order_pk")
    owned = lines.select("hash_key", "record_source", "h_order_pk")
    links = build.table("lnk_order_lineitem")  # by every load, as later ones look up the lines of an order there
    if existing is not None:
        stored = links.join(whole, "h_order_pk", "left_semi")
        stored = stored.select(F.col("l_order_lineitem_pk").alias("hash_key"), "h_order_pk")
        owned = owned.unionByName(existing.select("hash_key", "record_source").join(stored, "hash_key").select(owned.columns))
    deleted = (
        whole.select(F.col("h_order_pk").alias("hash_key"), record_source("source_system", "ORDERS").alias("record_source"), "load_ts")
        .unionByName(single.select(link_key("d_orderkey", "d_linenumber", "d_partkey").alias("hash_key"), line_source, load_ts))
        .unionByName(whole.select("h_order_pk", line_source, "load_ts").join(owned, ["h_order_pk", "record_source"]).drop("h_order_pk"))
    )
    # every delivered row takes part, so the keys are packed for the shuffle
    short = lambda rows: None if rows is None else rows.withColumn("hash_key", packed("hash_key"))
    changes = status_changes(short(orders.unionByName(lines.drop("h_order_pk"))), short(deleted), short(existing))
    return build.store.put(STATUS_TABLE, changes.withColumn("hash_key", unpacked("hash_key")), "append", None)


def deleted_sales_lines(build: VaultBuild, notices: DataFrame) -> DataFrame:
    """Current sales lines that no source holds any more, with the net amount that reports should lose."""
    gone = given_up(load_record_status(build, notices)).withColumnRenamed("hash_key", "sales_key")
    current = build.table("fct_sales").where("is_current")
    return current.join(gone, "sales_key").select("sales_key", "h_customer_pk", "order_date_key", "net_amount", "deleted_at")
