"""Runnable jobs: each takes a session and the folder holding the landed feeds.

Every job reads ``customer_feed``, ``order_feed``, ``line_feed`` and
``master_feed`` (Parquet) from ``feeds_dir``, admits their files and returns
a DataFrame; jobs about deleted rows also read ``delete_feed``. Jobs over the history rebuild it in one pass from all admitted
runs (equal to loading the runs one by one); the load jobs write versioned
tables under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.operators import marts
from vaultframe.plans import baskets, deletions, erasure, feed_queries, history_reports, loads, reports
from vaultframe.plans.build import LoadOptions, VaultBuild, WarehouseStore
from vaultframe.plans.staging import as_view
from vaultframe.session import configure
from vaultframe.sources.feeds import Admitted, admit, backdated_admission, batch_admission as admission_decisions, read_deletions, read_feeds
from vaultframe.streaming.arrivals import load_arrivals as stream_load_arrivals
from vaultframe.streaming.upsert import customer_current_upsert as stream_customer_upsert


def _admitted(spark: SparkSession, feeds_dir: str) -> Admitted:
    configure(spark)
    return admit(spark, read_feeds(spark, feeds_dir))


def _build(spark: SparkSession, feeds_dir: str, options: LoadOptions | None = None) -> VaultBuild:
    return VaultBuild(spark, _admitted(spark, feeds_dir), options=options)


def _table(name: str, options: LoadOptions | None = None):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        admitted = _admitted(spark, feeds_dir)
        warehouse = loads.fresh_warehouse(spark, name.replace("_", "-"))
        tag = loads.run_tag(admitted.runs[-1]) if admitted.runs else "0"
        return VaultBuild(spark, admitted, store=WarehouseStore(warehouse, tag), options=options).build([name])[name]

    job.__name__ = name
    job.__doc__ = f"Store ``{name}`` and the tables that it needs in a new warehouse, from all admitted runs; returns the stored table."
    return job


# ------------------------------------------------------------- admission and staging


def batch_admission(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Admission decision for every landed extract file of the four feeds."""
    configure(spark)
    return admission_decisions(read_feeds(spark, feeds_dir))


def stg_customer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Staged customer rows of all accepted files, exposed as the view ``stg_customer``; nothing stored."""
    return as_view(_build(spark, feeds_dir).stg_customer(), "stg_customer")


def stg_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Staged order rows of all accepted files, exposed as the view ``stg_orders``."""
    return as_view(_build(spark, feeds_dir).stg_orders(), "stg_orders")


def stg_lineitem(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Staged order line rows of all accepted files, exposed as the view ``stg_lineitem``."""
    return as_view(_build(spark, feeds_dir).stg_lineitem(), "stg_lineitem")


# ------------------------------------------------------------- history and marts

hub_customer = _table("hub_customer")
hub_order = _table("hub_order")
hub_product = _table("hub_product")
lnk_order_customer = _table("lnk_order_customer")
lnk_order_lineitem = _table("lnk_order_lineitem")
sat_customer_core = _table("sat_customer_core")
sat_customer_contact = _table("sat_customer_contact")
sat_order_core = _table("sat_order_core")
sat_order_lineitem_measures = _table("sat_order_lineitem_measures")
bv_customer_master_sat = _table("bv_customer_master_sat")
eff_sat_order_status = _table("eff_sat_order_status")
pit_customer = _table("pit_customer")
pit_order = _table("pit_order")
pit_order_customer = _table("pit_order_customer")
dim_customer = _table("dim_customer")
dim_date = _table("dim_date")
dim_product = _table("dim_product")
fct_sales = _table("fct_sales")


# change histories without the business-date watermarks
sat_order_core_no_watermark = _table("sat_order_core", LoadOptions(order_watermark=False))
sat_lineitem_measures_no_watermark = _table("sat_order_lineitem_measures", LoadOptions(line_watermark=False))


def bv_customer_master_sat_latest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Master satellite variant that compares every customer with its latest version each run."""
    from vaultframe.operators.vault import load_business_satellite_latest

    build = _build(spark, feeds_dir)
    versions = load_business_satellite_latest(build.table("hub_customer"), build.master_lists())
    return loads.fresh_warehouse(spark, "master-latest").append("bv_customer_master_sat_latest", versions, "0")


def eff_sat_order_customer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store the periods in which each order belonged to each customer; returns the stored table."""
    periods = history_reports.order_customer_periods(_build(spark, feeds_dir))
    return loads.fresh_warehouse(spark, "order-customers").append("eff_sat_order_customer", periods, "0")


def sat_record_status(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store the history of which orders and lines exist at their source; returns the stored table."""
    store = WarehouseStore(loads.fresh_warehouse(spark, "record-status"), "0")
    build = VaultBuild(spark, _admitted(spark, feeds_dir), store=store)
    return deletions.load_record_status(build, read_deletions(spark, feeds_dir))


def dim_date_sunday0(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Calendar with weekdays counted from Sunday 0 (the weekend test then flags Saturday only)."""
    calendar = marts.date_dimension(_build(spark, feeds_dir).table("sat_order_core"), "order_date", "sunday0")
    return loads.fresh_warehouse(spark, "calendar").replace("dim_date_sunday0", calendar, "0")


def fact_dropped_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Line-measure versions the sales fact omits because their order had no version yet."""
    build = _build(spark, feeds_dir)
    return marts.dropped_fact_versions(build.line_versions(), build.stored("sat_order_core"))


def watermark_dropped_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Staged order and line rows that the business-date watermarks dropped."""
    build = _build(spark, feeds_dir)
    parts = []
    for sat, hk, date_col in (
        ("sat_order_core", "h_order_pk", "order_date"),
        ("sat_order_lineitem_measures", "l_order_lineitem_pk", "ship_date"),
    ):
        dropped = build.watermark_drops(sat)
        parts.append(
            dropped.groupBy(
                F.col(hk).alias("hash_key"), "record_source", "load_ts", F.col(date_col).alias("business_date"), "_mark"
            )
            .agg(F.count(F.lit(1)).alias("dropped_rows"))
            .select(
                F.lit(sat).alias("satellite"),
                "hash_key",
                "record_source",
                "load_ts",
                "business_date",
                F.col("_mark").alias("watermark"),
                "dropped_rows",
            )
        )
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------- checks and reports


def _report(fn):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        return fn(_build(spark, feeds_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


vault_check_unique = _report(reports.vault_check_unique)
vault_check_not_null = _report(reports.vault_check_not_null)
vault_check_relationship = _report(reports.vault_check_relationship)
load_audit = _report(reports.load_audit)
sales_by_month = _report(reports.sales_by_month)
sales_restatements = _report(reports.sales_restatements)
sales_by_segment_at_sale = _report(reports.sales_by_segment_at_sale)
sales_by_current_segment = _report(reports.sales_by_current_segment)
top_products_by_net = _report(reports.top_products_by_net)
customer_version_counts = _report(reports.customer_version_counts)
order_status_durations = _report(reports.order_status_durations)
order_reassignments = _report(reports.order_reassignments)
fact_as_of = _report(reports.fact_as_of)
customer_state_as_of = _report(reports.customer_state_as_of)
order_status_as_of = _report(reports.order_status_as_of)
order_customer_as_of = _report(reports.order_customer_as_of)
customer_dimension_as_of = _report(reports.customer_dimension_as_of)
load_reconciliation = _report(history_reports.load_reconciliation)
master_list_changes = _report(history_reports.master_list_changes)
customer_cohorts = _report(history_reports.customer_cohorts)
products_bought_together = _report(baskets.products_bought_together)


def deleted_sales_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales lines that the fact reports as current although every source has deleted them."""
    return deletions.deleted_sales_lines(_build(spark, feeds_dir), read_deletions(spark, feeds_dir))


def inactive_customer_erasure(spark: SparkSession, feeds_dir: str, inactive_days: int = 365) -> DataFrame:
    """Load the customer tables, then erase name, phone and address of customers without recent orders from them."""
    admitted = _admitted(spark, feeds_dir)
    warehouse = loads.fresh_warehouse(spark, "erasure")
    loads.apply_batch(spark, admitted, warehouse, list(admitted.runs), tables=["dim_customer"])
    return erasure.erase_inactive_customers(warehouse, admitted, inactive_days)[0]


def fct_sales_rebuild_equality(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the sales fact run by run, rebuild it from the finished history, and compare the two row by row."""
    warehouse = loads.fresh_warehouse(spark, "fact-equality")
    return loads.compare_rebuilt_fact(spark, _admitted(spark, feeds_dir), warehouse)


# ------------------------------------------------------------- feed-level queries


def late_versions_recovered(spark: SparkSession, feeds_dir: str, lookback_days: int = 90) -> DataFrame:
    """Order and line versions that a lookback on the date watermarks saves from being dropped."""
    admitted = _admitted(spark, feeds_dir)
    return reports.late_versions_recovered(
        VaultBuild(spark, admitted), VaultBuild(spark, admitted, options=LoadOptions(lookback_days=lookback_days))
    )


def _feed(fn):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        return fn(_admitted(spark, feeds_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


feed_key_repeats = _feed(feed_queries.feed_key_repeats)
orphan_order_customers = _feed(feed_queries.orphan_order_customers)
orphan_line_orders = _feed(feed_queries.orphan_line_orders)
lines_before_order = _feed(feed_queries.lines_before_order)
latest_customer_snapshot = _feed(feed_queries.latest_customer_snapshot)
customer_last_per_day = _feed(feed_queries.customer_last_per_day)
line_versions_deduped = _feed(feed_queries.line_versions_deduped)
customer_validity_intervals = _feed(feed_queries.customer_validity_intervals)
master_key_match = _feed(feed_queries.master_key_match)
interval_join = _feed(feed_queries.order_customer_interval_join)


def asof_join_left(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every line version with its order's latest version at or before it (NULL when none)."""
    return feed_queries.line_order_asof(_admitted(spark, feeds_dir), "left")


def asof_join_inner(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """As ``asof_join_left``, dropping line versions without an order version."""
    return feed_queries.line_order_asof(_admitted(spark, feeds_dir), "inner")


# ------------------------------------------------------------- loads


def initial_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """First full run into a new warehouse; returns each table's row count."""
    configure(spark)
    warehouse = loads.fresh_warehouse(spark, "initial")
    return loads.initial_load(spark, read_feeds(spark, feeds_dir), warehouse)


def backfill_rebuild(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Full refresh that takes in backdated extracts, with each table's row count before and after.

    The business-date watermarks are off, so that backdated changes aren't dropped again.
    """
    configure(spark)
    feeds = read_feeds(spark, feeds_dir)
    warehouse = loads.fresh_warehouse(spark, "backfill")
    options = LoadOptions(order_watermark=False, line_watermark=False)
    # the counts of the first build are stored, since the refresh gives its tables up
    before = warehouse.replace("counts_before", loads.initial_load(spark, feeds, warehouse, options), "0")
    after = loads.initial_load(spark, feeds, warehouse, options, backdated_admission(feeds))
    return before.withColumnRenamed("row_count", "rows_before").join(after.withColumnRenamed("row_count", "rows_after"), "table_name")


def incremental_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load all admitted runs but the last in one pass, then apply the last run
    incrementally; returns each table's row count after the increment."""
    configure(spark)
    feeds = read_feeds(spark, feeds_dir)
    admitted = admit(spark, feeds)
    warehouse = loads.fresh_warehouse(spark, "incremental")
    if len(admitted.runs) > 1:
        loads.apply_batch(spark, admitted, warehouse, list(admitted.runs[:-1]))
    if admitted.runs:
        return loads.incremental_load(spark, feeds, warehouse, admitted.runs[-1])
    return loads.table_counts(warehouse)


def scheduled_daily_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Replay the landing history on a daily schedule; returns the per-file decisions."""
    configure(spark)
    warehouse = loads.fresh_warehouse(spark, "daily")
    return loads.scheduled_daily_load(spark, read_feeds(spark, feeds_dir), warehouse)


def restart_after_stop(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stop a mid-history load half way, rerun it, and compare every table with a rebuild."""
    configure(spark)
    feeds = read_feeds(spark, feeds_dir)
    admitted = admit(spark, feeds)
    warehouse = loads.fresh_warehouse(spark, "restart")
    stop_run = admitted.runs[len(admitted.runs) // 2]
    return loads.restart_after_stop(spark, feeds, warehouse, stop_run, stop_after=9)


def customer_current_upsert(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current-state customer table kept by a file stream over the landed customer feed."""
    configure(spark)
    warehouse = loads.fresh_warehouse(spark, "upsert")
    return stream_customer_upsert(spark, feeds_dir, warehouse)


def load_arrivals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stream the files landed in ``feeds_dir`` into a new warehouse and load every
    accepted run incrementally; returns each landed file's decision and whether it was applied."""
    configure(spark)
    warehouse = loads.fresh_warehouse(spark, "arrivals")
    return stream_load_arrivals(spark, feeds_dir, warehouse)
