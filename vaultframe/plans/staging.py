"""Staging: rename extract columns, add provenance, load time, hash keys and fingerprints.

Staging is one ``select`` per feed with no filter or join, so Catalyst inlines
it into every consumer and prunes the hashes a consumer does not read.
``load_ts`` is the run's ``extract_ts``, never the wall clock, so replaying a
run stages identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.functions.hashing import hash_key, hashdiff, link_key, record_source

CUSTOMER_RENAMES = [
    ("c_custkey", "customer_id"),
    ("c_name", "customer_name"),
    ("c_address", "customer_address"),
    ("c_nationkey", "nation_id"),
    ("c_phone", "phone"),
    ("c_acctbal", "account_balance"),
    ("c_mktsegment", "market_segment"),
    ("c_comment", "customer_comment"),
]

ORDER_RENAMES = [
    ("o_orderkey", "order_id"),
    ("o_custkey", "customer_id"),
    ("o_orderstatus", "order_status"),
    ("o_totalprice", "total_price"),
    ("o_orderdate", "order_date"),
    ("o_orderpriority", "order_priority"),
    ("o_clerk", "clerk"),
    ("o_shippriority", "ship_priority"),
    ("o_comment", "order_comment"),
]

LINE_RENAMES = [
    ("l_orderkey", "order_id"),
    ("l_linenumber", "line_number"),
    ("l_partkey", "part_id"),
    ("l_suppkey", "supplier_id"),
    ("l_quantity", "quantity"),
    ("l_extendedprice", "extended_price"),
    ("l_discount", "discount"),
    ("l_tax", "tax"),
    ("l_returnflag", "return_flag"),
    ("l_linestatus", "line_status"),
    ("l_shipdate", "ship_date"),
    ("l_commitdate", "commit_date"),
    ("l_receiptdate", "receipt_date"),
    ("l_shipinstruct", "ship_instruct"),
    ("l_shipmode", "ship_mode"),
    ("l_comment", "line_comment"),
]

CUSTOMER_CORE_PAYLOAD = ["customer_name", "market_segment"]
CUSTOMER_CONTACT_PAYLOAD = ["phone", "account_balance", "customer_address"]
ORDER_PAYLOAD = [
    "order_status",
    "total_price",
    "order_date",
    "order_priority",
    "clerk",
    "ship_priority",
    "order_comment",
]
LINE_PAYLOAD = ["quantity", "extended_price", "discount", "tax", "ship_date", "commit_date", "receipt_date"]


def _renamed(df: DataFrame, renames: list[tuple[str, str]]) -> list:
    return [F.col(src).alias(dst) for src, dst in renames]


def stage(
    df: DataFrame,
    renames: list[tuple[str, str]],
    entity: str,
    hash_columns: list[tuple[str, object]],
) -> DataFrame:
    """Generic stage: renames, record source, load time, then hash columns.

    ``hash_columns`` is a list of ``(name, expression)`` evaluated over the
    renamed columns; record_source and load_ts are available to them.
    """
    base = df.select(
        *_renamed(df, renames),
        record_source("source_system", entity).alias("record_source"),
        F.col("extract_ts").alias("load_ts"),
    )
    return base.select("*", *[expr.alias(name) for name, expr in hash_columns])


def stg_customer(customer_feed: DataFrame) -> DataFrame:
    """Staged customer rows: one per admitted extract row, exact repeats kept."""
    staged = stage(
        customer_feed,
        CUSTOMER_RENAMES,
        "CUSTOMER",
        [
            ("h_customer_pk", hash_key("customer_id")),
            ("hd_customer_core", hashdiff(CUSTOMER_CORE_PAYLOAD, "record_source")),
            ("hd_customer_contact", hashdiff(CUSTOMER_CONTACT_PAYLOAD, "record_source")),
        ],
    )
    return staged.select(
        *[dst for _, dst in CUSTOMER_RENAMES],
        "record_source",
        "h_customer_pk",
        "hd_customer_core",
        "hd_customer_contact",
        "load_ts",
    )


def stg_orders(order_feed: DataFrame) -> DataFrame:
    """Staged order rows; a guest order's NULL customer hashes as ''."""
    staged = stage(
        order_feed,
        ORDER_RENAMES,
        "ORDERS",
        [
            ("h_order_pk", hash_key("order_id")),
            ("h_customer_pk", hash_key("customer_id")),
            ("hashdiff", hashdiff(ORDER_PAYLOAD, "record_source")),
            ("l_order_customer_pk", link_key("order_id", "customer_id")),
        ],
    )
    return staged.select(
        *[dst for _, dst in ORDER_RENAMES],
        "record_source",
        "h_order_pk",
        "h_customer_pk",
        "hashdiff",
        "l_order_customer_pk",
        "load_ts",
    )


def stg_lineitem(line_feed: DataFrame) -> DataFrame:
    """Staged line rows; the link key is (order, line number, part)."""
    staged = stage(
        line_feed,
        LINE_RENAMES,
        "LINEITEM",
        [
            ("h_order_pk", hash_key("order_id")),
            ("h_product_pk", hash_key("part_id")),
            ("l_order_lineitem_pk", link_key("order_id", "line_number", "part_id")),
            ("hashdiff", hashdiff(LINE_PAYLOAD, "record_source")),
        ],
    )
    return staged.select(
        *[dst for _, dst in LINE_RENAMES],
        "record_source",
        "load_ts",
        "h_order_pk",
        "h_product_pk",
        "l_order_lineitem_pk",
        "hashdiff",
    )


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a stage to SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df
