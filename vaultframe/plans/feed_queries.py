"""Queries over the admitted extract rows themselves: snapshots, versions and feed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.functions.hashing import hash_text, hashdiff, packed, record_source
from vaultframe.functions.parsing import parse_whole_number
from vaultframe.operators.temporal import asof_join, interval_join, latest_per_key, validity_intervals
from vaultframe.sources.feeds import Admitted

SNAPSHOT_COLUMNS = ["c_custkey", "source_system", "extract_ts", "c_name", "c_address", "c_phone", "c_acctbal", "c_mktsegment"]


def customer_rows_with_fingerprints(customer_feed: DataFrame) -> DataFrame:
    """Customer extract rows with the two staging fingerprints, used to order repeats."""
    rs = record_source("source_system", "CUSTOMER")
    return customer_feed.select(
        "*",
        hashdiff(["c_name", "c_mktsegment"], rs).alias("hd_customer_core"),
        hashdiff(["c_phone", "c_acctbal", "c_address"], rs).alias("hd_customer_contact"),
    )


def customer_versions(customer_feed: DataFrame) -> DataFrame:
    """One customer row per (c_custkey, source_system, extract_ts).

    Several rows of one key in a file: the greatest contact fingerprint,
    then the greatest core fingerprint.
    """
    rows = customer_rows_with_fingerprints(customer_feed)
    return latest_per_key(
        rows,
        ["c_custkey", "source_system", "extract_ts"],
        [F.desc("hd_customer_contact"), F.desc("hd_customer_core")],
    )


def latest_customer_snapshot(admitted: Admitted) -> DataFrame:
    """Current row per customer and source system: from the latest accepted file holding it."""
    versions = customer_versions(admitted.customer)
    return latest_per_key(versions, ["c_custkey", "source_system"], [F.desc("extract_ts")]).select(*SNAPSHOT_COLUMNS)


def customer_last_per_day(admitted: Admitted) -> DataFrame:
    """Per customer, source system and UTC day: the row of that day's last file holding it."""
    versions = customer_versions(admitted.customer).withColumn("snapshot_date", F.to_date("extract_ts"))
    last = latest_per_key(versions, ["c_custkey", "source_system", "snapshot_date"], [F.desc("extract_ts")])
    return last.select(*SNAPSHOT_COLUMNS, "snapshot_date")


def customer_validity_intervals(admitted: Admitted) -> DataFrame:
    """Every delivered customer version, valid until the next delivery of that customer."""
    versions = customer_versions(admitted.customer).withColumnRenamed("extract_ts", "valid_from")
    iv = validity_intervals(versions, ["c_custkey", "source_system"], "valid_from", "valid_to", "is_current")
    return iv.select("c_custkey", "source_system", "valid_from", "valid_to", "is_current", "c_acctbal", "c_mktsegment")


LINE_VERSION_COLUMNS = [
    "l_orderkey",
    "l_linenumber",
    "l_partkey",
    "source_system",
    "extract_ts",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
    "l_shipdate",
    "hashdiff",
]


def line_versions_deduped(admitted: Admitted) -> DataFrame:
    """One row per line key, source and file: the greatest staging fingerprint wins."""
    rs = record_source("source_system", "LINEITEM")
    payload = ["l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_shipdate", "l_commitdate", "l_receiptdate"]
    staged = admitted.line.select("*", hashdiff(payload, rs).alias("hashdiff"))
    best = latest_per_key(
        staged, ["l_orderkey", "l_linenumber", "l_partkey", "source_system", "extract_ts"], [F.desc("hashdiff")]
    )
    return best.select(*LINE_VERSION_COLUMNS)


ORDER_PAYLOAD_COLUMNS = [
    "o_orderstatus",
    "o_totalprice",
    "o_orderdate",
    "o_orderpriority",
    "o_clerk",
    "o_shippriority",
    "o_comment",
]


def order_versions(admitted: Admitted) -> DataFrame:
    """One order row per (o_orderkey, source_system, extract_ts): greatest fingerprint, then customer."""
    rs = record_source("source_system", "ORDERS")
    rows = admitted.order.select("*", hashdiff(ORDER_PAYLOAD_COLUMNS, rs).alias("hashdiff"))
    return latest_per_key(
        rows, ["o_orderkey", "source_system", "extract_ts"], [F.desc("hashdiff"), F.desc_nulls_last("o_custkey")]
    )


ASOF_COLUMNS = [
    "l_orderkey",
    "l_linenumber",
    "l_partkey",
    "source_system",
    "extract_ts",
    "order_ts",
    "o_orderstatus",
    "o_orderdate",
    "o_custkey",
]


def line_order_asof(admitted: Admitted, how: str = "left") -> DataFrame:
    """Each line version with its order's latest version delivered at or before it."""
    probes = line_versions_deduped(admitted)
    orders = order_versions(admitted).select(
        F.col("o_orderkey").alias("l_orderkey"),
        "source_system",
        F.col("extract_ts").alias("order_ts"),
        "o_orderstatus",
        "o_orderdate",
        "o_custkey",
    )
    joined = asof_join(probes, orders, ["l_orderkey", "source_system"], "extract_ts", "order_ts", how)
    return joined.select(*ASOF_COLUMNS)


def order_customer_interval_join(admitted: Admitted) -> DataFrame:
    """Each order version with the customer versions valid at its load time (one per source)."""
    orders = order_versions(admitted).where(F.col("o_custkey").isNotNull())
    customers = customer_validity_intervals(admitted).select(
        F.col("c_custkey").alias("o_custkey"),
        F.col("source_system").alias("customer_source"),
        "valid_from",
        "valid_to",
        "c_mktsegment",
    )
    joined = interval_join(orders, customers, ["o_custkey"], "extract_ts", "valid_from", "valid_to", "left")
    return joined.select(
        "o_orderkey", "source_system", "extract_ts", "o_custkey", "customer_source", "valid_from", "c_mktsegment"
    )


def master_key_match(admitted: Admitted) -> DataFrame:
    """Distinct hand-typed master keys, their lenient parse and the customer they reach."""
    keys = admitted.master.select("customer_id").distinct().withColumn("parsed_id", parse_whole_number("customer_id"))
    customers = admitted.customer.select(F.col("c_custkey").alias("custkey")).distinct().withColumn(
        "parsed_id", F.col("custkey").cast("decimal(38,0)")
    )
    return keys.join(customers, "parsed_id", "left").select("customer_id", "parsed_id", "custkey")


FEED_KEYS = {
    "customer_feed": ["c_custkey", "source_system"],
    "order_feed": ["o_orderkey", "source_system"],
    "line_feed": ["l_orderkey", "l_linenumber", "l_partkey", "source_system"],
    "master_feed": ["customer_id"],
}


def feed_key_repeats(admitted: Admitted) -> DataFrame:
    """Business keys held by more than one row of one accepted file, per feed.

    Rows are dealt by key and file once, each as the SHA-256 of its values, which is shorter than
    they are: equal rows are counted there, and then the different rows of each key.
    """
    parts = []
    for feed, df in admitted.by_name().items():
        rows = df.drop("arrived_at")
        # NULL and empty text are the same key, but different rows
        texts = {f"_{k}": F.coalesce(k, F.lit("")) for k in FEED_KEYS[feed] if dict(rows.dtypes)[k] == "string"}
        key = [f"_{k}" if f"_{k}" in texts else k for k in FEED_KEYS[feed]]
        # as JSON, which leaves NULLs out
        values = F.sha2(F.to_json(F.struct(*rows.columns)), 256)
        dealt = rows.withColumns(texts).select(*key, "extract_ts", packed(values).alias("_row")).repartition(*key, "extract_ts")
        exact = dealt.groupBy(dealt.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = exact.groupBy(*key, "extract_ts").agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        per_key = per_key.withColumn("key_text", hash_text(*key)).drop(*key)
        parts.append(per_key.where(F.col("row_count") > 1).withColumn("feed", F.lit(feed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "key_text", "extract_ts", F.col("row_count").cast("bigint"), "distinct_rows")


def orphan_order_customers(admitted: Admitted) -> DataFrame:
    """Customer numbers on orders that no delivered customer row carries."""
    known = admitted.customer.select(F.col("c_custkey").alias("o_custkey")).distinct()
    orders = admitted.order.where(F.col("o_custkey").isNotNull())
    return (
        orders.join(known, "o_custkey", "left_anti")
        .groupBy("o_custkey")
        .agg(F.countDistinct("o_orderkey").alias("orders"), F.min("extract_ts").alias("first_ts"))
    )


def orphan_line_orders(admitted: Admitted) -> DataFrame:
    """Order numbers on lines that no delivered order row carries."""
    known = admitted.order.select(F.col("o_orderkey").alias("l_orderkey")).distinct()
    return (
        admitted.line.join(known, "l_orderkey", "left_anti")
        .groupBy("l_orderkey")
        .agg(
            F.countDistinct("l_linenumber", "l_partkey").alias("line_keys"),
            F.min("extract_ts").alias("first_ts"),
        )
    )


def lines_before_order(admitted: Admitted) -> DataFrame:
    """Line keys first delivered in an earlier run than their order header."""
    lines = admitted.line.groupBy("l_orderkey", "l_linenumber", "l_partkey").agg(
        F.min("extract_ts").alias("line_first_ts")
    )
    orders = admitted.order.groupBy(F.col("o_orderkey").alias("l_orderkey")).agg(
        F.min("extract_ts").alias("order_first_ts")
    )
    return (
        lines.join(orders, "l_orderkey", "inner")
        .where(F.col("line_first_ts") < F.col("order_first_ts"))
        .select("l_orderkey", "l_linenumber", "l_partkey", "line_first_ts", "order_first_ts")
    )
