"""Reports, checks and time travel over the built history and marts."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultframe.operators.quality import check_not_null, check_relationship, check_unique, union_all
from vaultframe.operators.temporal import interval_join, latest_per_key, open_end_ts
from vaultframe.operators.marts import resolve_pit
from vaultframe.plans.build import HASHES, VaultBuild

DEFAULT_AT_TS = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
DEFAULT_ON_DATE = date(2024, 3, 4)

UNIQUE_KEYS = {
    "hub_customer": ["h_customer_pk"],
    "hub_order": ["h_order_pk"],
    "hub_product": ["h_product_pk"],
    "lnk_order_customer": ["l_order_customer_pk"],
    "lnk_order_lineitem": ["l_order_lineitem_pk"],
    "sat_customer_core": ["h_customer_pk", "record_source", "load_ts"],
    "sat_customer_contact": ["h_customer_pk", "record_source", "load_ts"],
    "sat_order_core": ["h_order_pk", "record_source", "load_ts"],
    "sat_order_lineitem_measures": ["l_order_lineitem_pk", "record_source", "load_ts"],
    "dim_customer": ["h_customer_pk", "valid_from"],
    "fct_sales": ["sales_key", "valid_from"],
}

REQUIRED_COLUMNS = {
    "hub_customer": ["h_customer_pk", "load_ts", "bk_customer_id"],
    "hub_order": ["h_order_pk", "load_ts", "bk_order_id"],
    "hub_product": ["h_product_pk", "load_ts", "bk_part_id"],
    "lnk_order_customer": ["l_order_customer_pk", "h_order_pk", "h_customer_pk", "load_ts"],
    "lnk_order_lineitem": ["l_order_lineitem_pk", "h_order_pk", "h_product_pk", "load_ts"],
    "sat_customer_core": ["h_customer_pk", "load_ts"],
    "sat_customer_contact": ["h_customer_pk", "load_ts"],
    "sat_order_core": ["h_order_pk", "load_ts"],
    "sat_order_lineitem_measures": ["l_order_lineitem_pk", "load_ts"],
    "dim_customer": ["valid_from", "valid_to", "is_current"],
    "fct_sales": ["valid_from", "valid_to", "is_current"],
}

RELATIONSHIPS = [
    ("lnk_order_customer", "h_order_pk", "hub_order", "h_order_pk"),
    ("lnk_order_customer", "h_customer_pk", "hub_customer", "h_customer_pk"),
    ("lnk_order_lineitem", "h_order_pk", "hub_order", "h_order_pk"),
    ("lnk_order_lineitem", "h_product_pk", "hub_product", "h_product_pk"),
    ("sat_customer_core", "h_customer_pk", "hub_customer", "h_customer_pk"),
    ("sat_customer_contact", "h_customer_pk", "hub_customer", "h_customer_pk"),
    ("sat_order_core", "h_order_pk", "hub_order", "h_order_pk"),
    ("sat_order_lineitem_measures", "l_order_lineitem_pk", "lnk_order_lineitem", "l_order_lineitem_pk"),
    ("fct_sales", "h_customer_pk", "hub_customer", "h_customer_pk"),
]

AUDITED = [
    "hub_customer",
    "hub_order",
    "hub_product",
    "lnk_order_customer",
    "lnk_order_lineitem",
    "sat_customer_core",
    "sat_customer_contact",
    "sat_order_core",
    "sat_order_lineitem_measures",
]


def vault_check_unique(build: VaultBuild) -> DataFrame:
    return union_all([check_unique(build.table(t), cols, t, [c for c in cols if c in HASHES]) for t, cols in UNIQUE_KEYS.items()])


def vault_check_not_null(build: VaultBuild) -> DataFrame:
    return union_all([check_not_null(build.table(t), cols, t) for t, cols in REQUIRED_COLUMNS.items()])


def vault_check_relationship(build: VaultBuild) -> DataFrame:
    return union_all(
        [check_relationship(build.table(c), cc, build.table(p), pc, c) for c, cc, p, pc in RELATIONSHIPS]
    )


def load_audit(build: VaultBuild) -> DataFrame:
    """Rows each run appended to every hub, link and raw satellite."""
    parts = [
        build.table(t).groupBy("load_ts").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(t))
        for t in AUDITED
    ]
    return union_all(parts).select("table_name", "load_ts", "rows")


def current_sales(build: VaultBuild) -> DataFrame:
    return build.table("fct_sales").where(F.col("is_current"))


def sales_by_month(build: VaultBuild) -> DataFrame:
    """Current sales lines, quantity and net amount per order month."""
    calendar = F.broadcast(build.table("dim_date").select(F.col("date_key").alias("order_date_key"), "year_month"))
    return (
        current_sales(build)
        .join(calendar, "order_date_key", "left")
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("sales_lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("net_amount").alias("net_amount"),
        )
    )


def sales_by_segment_at_sale(build: VaultBuild) -> DataFrame:
    """Current net sales by the market segment the customer had on the fact version's load day."""
    facts = current_sales(build).withColumn("_sale_day", F.to_date("valid_from"))
    dims = build.table("dim_customer").select("h_customer_pk", "valid_from", "valid_to", "market_segment")
    dims = dims.withColumnRenamed("valid_from", "_dim_from").withColumnRenamed("valid_to", "_dim_to")
    joined = interval_join(facts, dims, ["h_customer_pk"], "_sale_day", "_dim_from", "_dim_to", "left")
    return joined.groupBy("market_segment").agg(
        F.count(F.lit(1)).alias("sales_lines"), F.sum("net_amount").alias("net_amount")
    )


def sales_by_current_segment(build: VaultBuild) -> DataFrame:
    """Current net sales by each customer's current market and business segment."""
    current = build.table("dim_customer").where(F.col("is_current")).select(
        "h_customer_pk", "market_segment", "business_segment"
    )
    return (
        current_sales(build)
        .join(current, "h_customer_pk", "left")
        .groupBy("market_segment", "business_segment")
        .agg(F.count(F.lit(1)).alias("sales_lines"), F.sum("net_amount").alias("net_amount"))
    )


def top_products_by_net(build: VaultBuild, k: int = 10) -> DataFrame:
    """The k products with the greatest current net sales (the limit is the feature).

    Per-product totals are a partial aggregate; the top-k is taken from those
    totals, one row per product, never from the sales rows.
    """
    totals = current_sales(build).groupBy("h_product_pk").agg(
        F.sum("net_amount").alias("net_amount"), F.count(F.lit(1)).alias("sales_lines")
    )
    top = totals.orderBy(F.desc("net_amount"), F.asc("h_product_pk")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("net_amount"), F.asc("h_product_pk"))).cast("int")
    )
    parts = build.table("dim_product").select("h_product_pk", "part_id")
    return ranked.join(parts, "h_product_pk", "left").select("rank", "h_product_pk", "part_id", "net_amount", "sales_lines")


def customer_version_counts(build: VaultBuild) -> DataFrame:
    """Versions per customer in the dimension and in the two raw customer satellites."""
    dim = build.table("dim_customer").groupBy("h_customer_pk").agg(
        F.count(F.lit(1)).alias("dim_versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.max(F.when(F.col("is_current"), F.col("valid_from"))).alias("current_valid_from"),
    )
    core = build.table("sat_customer_core").groupBy("h_customer_pk").agg(F.count(F.lit(1)).alias("core_versions"))
    contact = build.table("sat_customer_contact").groupBy("h_customer_pk").agg(
        F.count(F.lit(1)).alias("contact_versions")
    )
    return (
        dim.join(core, "h_customer_pk", "left")
        .join(contact, "h_customer_pk", "left")
        .select(
            "h_customer_pk",
            "dim_versions",
            "first_valid_from",
            "current_valid_from",
            F.coalesce("core_versions", F.lit(0)).alias("core_versions"),
            F.coalesce("contact_versions", F.lit(0)).alias("contact_versions"),
        )
    )


def order_status_durations(build: VaultBuild) -> DataFrame:
    """Closed status intervals per status: count, mean and greatest length in hours."""
    hours = (F.col("effective_to").cast("double") - F.col("effective_from").cast("double")) / 3600.0
    closed = build.table("eff_sat_order_status").where(F.col("effective_to") < open_end_ts())
    return closed.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("intervals"), F.avg(hours).alias("mean_hours"), F.max(hours).alias("max_hours")
    )


def order_reassignments(build: VaultBuild) -> DataFrame:
    """Orders linked to more than one customer, with the customer of their newest link."""
    return (
        build.table("lnk_order_customer")
        .groupBy("h_order_pk")
        .agg(
            F.countDistinct("h_customer_pk").alias("customers"),
            F.min("load_ts").alias("first_load_ts"),
            F.max("load_ts").alias("last_load_ts"),
            F.max(F.struct("load_ts", "h_customer_pk")).alias("_latest"),
        )
        .where(F.col("customers") > 1)
        .select("h_order_pk", "customers", "first_load_ts", "last_load_ts", F.col("_latest.h_customer_pk").alias("latest_customer"))
    )


def fact_as_of(build: VaultBuild, at_ts: datetime = DEFAULT_AT_TS) -> DataFrame:
    """The version of every sales line valid at ``at_ts``."""
    at = F.lit(at_ts).cast("timestamp")
    return (
        build.table("fct_sales")
        .where((F.col("valid_from") <= at) & (at < F.col("valid_to")))
        .select(
            "sales_key",
            "h_customer_pk",
            "h_product_pk",
            "order_date_key",
            "extended_price",
            "quantity",
            "discount",
            "net_amount",
            "valid_from",
        )
    )


def customer_state_as_of(build: VaultBuild, at_ts: datetime = DEFAULT_AT_TS) -> DataFrame:
    """Every customer's attributes at ``at_ts``, by following its latest PIT row by then."""
    at = F.lit(at_ts).cast("timestamp")
    pit = build.table("pit_customer").where(F.col("as_of_ts") <= at)
    latest = latest_per_key(pit, ["hk_customer"], [F.desc("as_of_ts")])
    state = resolve_pit(
        latest, build.table("sat_customer_core"), build.table("sat_customer_contact"), build.table("bv_customer_master_sat")
    )
    return state.select(
        "hk_customer",
        "as_of_ts",
        "customer_name",
        "market_segment",
        "phone",
        "account_balance",
        "customer_address",
        "business_segment",
        "vip_flag",
        "manager_id",
    )


def order_status_as_of(build: VaultBuild, at_ts: datetime = DEFAULT_AT_TS) -> DataFrame:
    """The status interval of every order and source in force at ``at_ts``."""
    at = F.lit(at_ts).cast("timestamp")
    return (
        build.table("eff_sat_order_status")
        .where((F.col("effective_from") <= at) & (at < F.col("effective_to")))
        .select("h_order_pk", "record_source", "order_status", "effective_from")
    )


def order_customer_as_of(build: VaultBuild, at_ts: datetime = DEFAULT_AT_TS) -> DataFrame:
    """The customer of each order's newest link loaded by ``at_ts``."""
    at = F.lit(at_ts).cast("timestamp")
    links = build.table("lnk_order_customer").where(F.col("load_ts") <= at)
    return (
        links.groupBy("h_order_pk")
        .agg(F.max(F.struct("load_ts", "h_customer_pk")).alias("_l"))
        .select("h_order_pk", F.col("_l.h_customer_pk").alias("h_customer_pk"), F.col("_l.load_ts").alias("link_load_ts"))
    )


def customer_dimension_as_of(build: VaultBuild, on_date: date = DEFAULT_ON_DATE) -> DataFrame:
    """Each customer's dimension version valid on ``on_date``."""
    d = F.lit(on_date).cast("date")
    return (
        build.table("dim_customer")
        .where((F.col("valid_from") <= d) & (d < F.col("valid_to")))
        .select("h_customer_pk", "customer_key", "valid_from", "market_segment", "account_balance", "business_segment", "vip_flag")
    )


def sales_restatements(build: VaultBuild) -> DataFrame:
    """How each load changed the net sales of every order month.

    A version of the sales fact adds its net amount when it starts and takes
    it away when it ends; both count in the month of the version's own order
    date. Summed over all loads, a month's changes are its current net sales.
    """
    facts = build.table("fct_sales").select(
        "sales_key", "valid_from", "valid_to", "is_current", "net_amount",
        F.date_format("order_date_key", "yyyy-MM").alias("year_month"),
    )
    # one row per line: the start of its first version
    firsts = facts.groupBy("sales_key").agg(F.min("valid_from").alias("_first"))
    zero = F.lit(0).cast("decimal(26,4)")
    started = facts.join(firsts, "sales_key").select(
        F.col("valid_from").alias("changed_at"), "year_month", (F.col("valid_from") == F.col("_first")).cast("long").alias("new"),
        (F.col("valid_from") != F.col("_first")).cast("long").alias("revised"), F.col("net_amount").alias("added"), zero.alias("removed"),
    )
    ended = facts.where(~F.col("is_current")).select(
        F.col("valid_to").alias("changed_at"), "year_month", F.lit(0).cast("long").alias("new"), F.lit(0).cast("long").alias("revised"),
        zero.alias("added"), F.col("net_amount").alias("removed"),
    )
    added, removed = (F.coalesce(F.sum(c), F.lit(0)).cast("decimal(36,4)") for c in ("added", "removed"))
    return (
        started.unionByName(ended)
        .groupBy("changed_at", "year_month")
        .agg(F.sum("new").alias("new_lines"), F.sum("revised").alias("revised_lines"), added.alias("net_added"), removed.alias("net_removed"))
        .withColumn("net_change", (F.col("net_added") - F.col("net_removed")).cast("decimal(37,4)"))
    )


def late_versions_recovered(usual: VaultBuild, lenient: VaultBuild) -> DataFrame:
    """Satellite versions that only the build with a lookback on its date watermarks stores."""
    parts = []
    for name, key, date_column in (
        ("sat_order_core", "h_order_pk", "order_date"),
        ("sat_order_lineitem_measures", "l_order_lineitem_pk", "ship_date"),
    ):
        same = [key, "record_source", "load_ts", "hashdiff"]
        saved = lenient.table(name).join(usual.table(name).select(*same), same, "left_anti")
        parts.append(
            saved.select(
                F.lit(name).alias("satellite"), F.col(key).alias("hash_key"), "record_source", "load_ts",
                F.col(date_column).alias("business_date"), "hashdiff",
            )
        )
    return union_all(parts)
