"""What each load did: fates of landed rows, changes of the master list, moved orders, and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultframe.functions.hashing import hash_key
from vaultframe.functions.parsing import parse_whole_number
from vaultframe.operators.quality import union_all
from vaultframe.operators.temporal import latest_per_key, validity_intervals
from vaultframe.operators.vault import changed_vs_latest, split_by_watermark, with_master_values
from vaultframe.plans.build import VaultBuild
from vaultframe.plans.reports import current_sales


def load_reconciliation(build: VaultBuild) -> DataFrame:
    """Every landed row of every file, counted under what became of it in each raw satellite.

    A row is rejected with its file, late (behind the date watermark), repeated (another row of its key in
    the file was kept), unchanged (equal to the latest stored version) or stored. The five add up to the
    rows that landed.
    """
    sources = [
        ("sat_customer_core", "customer_feed", "h_customer_pk", build.stg_customer(), None),
        ("sat_customer_contact", "customer_feed", "h_customer_pk", build.stg_customer(), None),
        ("sat_order_core", "order_feed", "h_order_pk", build.stg_orders(), build.order_watermark()),
        ("sat_order_lineitem_measures", "line_feed", "l_order_lineitem_pk", build.stg_lineitem(), build.line_watermark()),
    ]
    none = F.lit(0).cast("long")
    parts = []
    for satellite, feed, key, staged, watermark in sources:
        if watermark is not None:
            staged, _ = split_by_watermark(build.spark, staged, watermark, build.watermarks(satellite))
        per_key = staged.groupBy("load_ts", key, "record_source").agg(F.count("*").alias("n"))
        per_run = per_key.groupBy("load_ts").agg(F.sum("n").alias("in_time"), F.count("*").alias("versions"))
        stored = build.table(satellite).groupBy("load_ts").agg(F.count("*").alias("stored"))
        runs = per_run.join(stored, "load_ts", "left").select(F.col("load_ts").alias("extract_ts"), F.lit(True).alias("accepted"), "in_time", "versions", "stored")
        files = build.admitted.decisions.where(F.col("feed") == feed).join(runs, ["extract_ts", "accepted"], "left")
        in_time, versions, kept = (F.coalesce(c, none) for c in ("in_time", "versions", "stored"))
        parts.append(
            files.select(
                F.lit(satellite).alias("satellite"),
                "extract_ts",
                "arrived_at",
                F.col("row_count").alias("landed_rows"),
                F.when(F.col("accepted"), none).otherwise(F.col("row_count")).alias("rejected_rows"),
                F.when(F.col("accepted"), F.col("row_count") - in_time).otherwise(none).alias("late_rows"),
                (in_time - versions).alias("repeated_rows"),
                (versions - kept).alias("unchanged_rows"),
                kept.alias("stored_rows"),
            )
        )
    return union_all(parts)


def master_list_changes(build: VaultBuild) -> DataFrame:
    """Entries that joined or left the master list, or changed, from each accepted list to the next.

    Numbers are compared as numbers, however they were typed. ``version_stored`` tells whether the
    business satellite stored a version for the entry's customer in that run.
    """
    typed = build.admitted.master.withColumnRenamed("extract_ts", "load_ts")
    entry = F.coalesce(parse_whole_number("customer_id").cast("string"), F.col("customer_id"))
    entries = with_master_values(typed.withColumn("entry", entry))
    entries = latest_per_key(entries, ["load_ts", "entry"], [F.desc("hashdiff")])
    values = F.struct("hashdiff", "segment", "vip_flag", "manager_id")
    # one row per list, so a single window over all of them is small
    following = typed.select("load_ts").distinct().withColumn("next_list", F.lead("load_ts").over(Window.orderBy("load_ts")))
    after = entries.select("load_ts", "entry", values.alias("new"), F.lit(None).alias("old"))
    before = entries.join(following, "load_ts").where("next_list is not null").select(F.col("next_list").alias("load_ts"), "entry", F.lit(None).alias("new"), values.alias("old"))
    both = after.unionByName(before).groupBy("load_ts", "entry").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    change = F.when(F.col("old").isNull(), "joined").when(F.col("new").isNull(), "left").when(F.col("old.hashdiff") != F.col("new.hashdiff"), "changed")
    customers = build.table("hub_customer").select("h_customer_pk", F.col("bk_customer_id").cast("string").alias("entry"))
    versions = build.table("bv_customer_master_sat").select("h_customer_pk", "load_ts").join(customers, "h_customer_pk")
    versions = versions.select("load_ts", "entry", F.lit(True).alias("stored")).distinct()
    compared = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in ("segment", "vip_flag", "manager_id") for side in ("old", "new")]
    return (
        both.withColumn("change", change)
        .where("change is not null")
        .join(versions, ["load_ts", "entry"], "left")
        .select("load_ts", "entry", "change", *compared, F.coalesce("stored", F.lit(False)).alias("version_stored"))
    )


def order_customer_periods(build: VaultBuild) -> DataFrame:
    """Periods in which an order belonged to one customer, per source; a return to an earlier customer is a new period."""
    order = ["h_order_pk", "record_source"]
    named = build.stg_orders().select(*order, "load_ts", "hashdiff", "h_customer_pk", "l_order_customer_pk")
    deliveries = latest_per_key(named, [*order, "load_ts"], [F.desc("hashdiff"), F.desc("h_customer_pk")])
    moves = changed_vs_latest(deliveries, order, "h_customer_pk", None).withColumn("effective_from", F.col("load_ts"))
    periods = validity_intervals(moves, order, "effective_from", "effective_to", "is_open")
    return periods.select(*order, "l_order_customer_pk", "h_customer_pk", "effective_from", "load_ts", "effective_to")


def customer_cohorts(build: VaultBuild) -> DataFrame:
    """Customers by the month of their first order: how many bought in each month since, and for how much.

    Guest orders, and sales without a customer or an order date, are left out.
    """
    months = F.year("order_date_key") * 12 + F.month("order_date_key") - 1
    sales = current_sales(build).where("h_customer_pk is not null and order_date_key is not null").where(F.col("h_customer_pk") != hash_key(F.lit("")))
    # summed per customer and month first: the window then sees one row for each month with sales
    monthly = sales.groupBy("h_customer_pk", months.alias("month")).agg(F.sum("net_amount").alias("net_amount"))
    placed = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("h_customer_pk")))
    cells = placed.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("net_amount").cast("decimal(36,4)").alias("net_amount")
    )
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    name = F.format_string("%04d-%02d", F.expr("cohort div 12").cast("int"), F.col("cohort") % 12 + 1)
    return cells.select(name.alias("cohort_month"), "months_since", everyone.alias("cohort_customers"), "active_customers", "net_amount")
