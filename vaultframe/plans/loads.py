"""Loads: the first full run, one incremental batch, the daily schedule and restarts.

A load applies one batch of admitted runs to the stored tables in dependency
order and commits all of them together under the batch's tag (its last run's
load time). So a load stopped at any point changes no table, and run again with
the same load time it leaves every table as one uninterrupted run would. A load older than the last one
committed is rejected: strict load-time watermarks would otherwise skip it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.functions.times import from_micros, instant, micros
from vaultframe.operators.marts import line_versions, versioned_fact
from vaultframe.operators.quality import union_all
from vaultframe.plans.build import LATEST_TABLES, TABLE_NAMES, LoadOptions, VaultBuild, WarehouseStore, seen, with_fingerprints
from vaultframe.sources.feeds import Admitted, Feeds, admit, delivered_files, read_master_list
from vaultframe.sources.tables import Warehouse, checkpoint_root, work_table


class StaleLoadError(ValueError):
    """A load's time is older than a load already committed."""


class LoadStopped(Exception):
    """Ends a load before its tables are committed."""


def run_tag(ts: datetime) -> str:
    return instant(ts).strftime("%Y%m%dT%H%M%S%f")


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A new, empty warehouse folder under the session's shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return Warehouse(spark, f"{root}/vaultframe-{purpose}-{uuid.uuid4().hex[:12]}")


def last_tag(warehouse: Warehouse) -> str | None:
    tags = [t for name in TABLE_NAMES for t in warehouse.tags(name)]
    return max(tags) if tags else None


def apply_batch(
    spark: SparkSession,
    admitted: Admitted,
    warehouse: Warehouse,
    runs: list[datetime],
    options: LoadOptions | None = None,
    tables: list[str] | None = None,
) -> dict[str, DataFrame]:
    """Apply the runs ``runs`` (one batch) to the warehouse and commit the tables together.

    ``tables`` limits the load to a prefix of the dependency order.
    """
    runs = sorted(map(instant, runs))
    tag = run_tag(runs[-1])
    previous = last_tag(warehouse)
    if previous is not None and previous > tag:
        raise StaleLoadError(f"load at {runs[-1]} is older than the committed load {previous}")
    with warehouse.transaction():
        build = VaultBuild(spark, admitted, runs, WarehouseStore(warehouse, tag), options)
        return build.build(tables or TABLE_NAMES)


def replay_from(
    spark: SparkSession, admitted: Admitted, warehouse: Warehouse, first: datetime, options: LoadOptions | None = None
) -> list[datetime]:
    """Apply the admitted runs from ``first`` on, one by one; returns them.

    If later loads are stored already, as when a file of an older run lands
    late, every table first goes back to its state before ``first``. All of this
    is one commit: until the last run is applied, readers see the earlier tables.
    """
    first = instant(first)
    runs = [r for r in admitted.runs if r >= first]
    with warehouse.transaction():
        for name in [*TABLE_NAMES, *LATEST_TABLES]:
            warehouse.forget_from(name, run_tag(first))
        for run in runs:
            apply_batch(spark, admitted, warehouse, [run], options)
    return runs


def table_counts(warehouse: Warehouse, tables: list[str] | None = None) -> DataFrame:
    """(table_name, row_count) of the committed tables, computed by Spark."""
    parts = [
        warehouse.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in (tables or TABLE_NAMES)
        if warehouse.exists(t)
    ]
    return union_all(parts)


def initial_load(
    spark: SparkSession,
    feeds: Feeds,
    warehouse: Warehouse,
    options: LoadOptions | None = None,
    decisions: DataFrame | None = None,
) -> DataFrame:
    """Build every table from all admitted runs in one pass, discarding any earlier history.

    The earlier tables stay until the new ones are complete. ``decisions`` replaces the
    usual admission rule (see ``admit``).
    """
    admitted = admit(spark, feeds, decisions=decisions)
    with warehouse.transaction():
        for name in [*TABLE_NAMES, *LATEST_TABLES]:
            warehouse.forget_from(name)
        if admitted.runs:
            apply_batch(spark, admitted, warehouse, list(admitted.runs), options)
    return table_counts(warehouse)


def incremental_load(
    spark: SparkSession,
    feeds: Feeds,
    warehouse: Warehouse,
    run: datetime,
    options: LoadOptions | None = None,
) -> DataFrame:
    """Apply the admitted files of one run to the existing tables."""
    run = instant(run)
    admitted = admit(spark, feeds, until=run)
    if run not in admitted.runs:
        raise ValueError(f"no accepted file carries the run {run}")
    apply_batch(spark, admitted, warehouse, [run], options)
    return table_counts(warehouse)


def load_master_lists(spark: SparkSession, warehouse: Warehouse, lists: Mapping[datetime, str]) -> DataFrame:
    """Load hand-kept CSV master lists into the table ``customer_master``, in order of their run.

    Each list replaces the whole table, so rows that left the list are gone and loading a
    list again changes nothing. Returns the stored table.
    """
    if not lists:
        raise ValueError("no master list to load")
    for run, path in sorted(lists.items()):
        table = warehouse.replace("customer_master", read_master_list(spark, path), run_tag(run))
    return table


def load_run_by_run(
    spark: SparkSession, feeds: Feeds, warehouse: Warehouse, options: LoadOptions | None = None
) -> DataFrame:
    """Replay the whole history one admitted run at a time."""
    admitted = admit(spark, feeds)
    for run in admitted.runs:
        apply_batch(spark, admitted, warehouse, [run], options)
    return table_counts(warehouse)


def compare_rebuilt_fact(spark: SparkSession, admitted: Admitted, warehouse: Warehouse) -> DataFrame:
    """Load the sales fact run by run, and compare it with one derived in a single pass from the finished tables.

    One row for each version in either fact: its customer versions in both, and whether all columns but the
    load time agree. A row loaded on a day with several runs may miss the day's last customer changes.
    """
    for run in admitted.runs:
        apply_batch(spark, admitted, warehouse, [run], tables=["fct_sales"])
    loaded = warehouse.table("fct_sales")
    if loaded is None:
        raise ValueError("no run to load")
    # a batch of the last run alone: every row is then derived with all that is known at the end
    measures, orders = (with_fingerprints(name, warehouse.stored(name)) for name in ("sat_order_lineitem_measures", "sat_order_core"))
    lines = work_table(line_versions(measures), "line-versions")
    dimensions = [warehouse.table(name) for name in ("pit_customer", "dim_product", "dim_date")]
    rebuilt = seen("fct_sales", versioned_fact(spark, lines, orders, warehouse.stored("lnk_order_customer"), *dimensions, [admitted.runs[-1]]))
    version = ["sales_key", "valid_from"]
    values = F.struct(*[c for c in loaded.columns if c not in (*version, "load_ts")])
    both = loaded.select(*version, values.alias("loaded")).join(rebuilt.select(*version, values.alias("rebuilt")), version, "full")
    keys = [F.col(f"{side}.customer_key").alias(f"{side}_customer_key") for side in ("loaded", "rebuilt")]
    return both.select(*version, *keys, F.col("loaded").eqNullSafe(F.col("rebuilt")).alias("equal"))


def scheduled_daily_load(
    spark: SparkSession,
    feeds: Feeds,
    warehouse: Warehouse,
    options: LoadOptions | None = None,
    run_at: timedelta = timedelta(hours=23, minutes=59, seconds=59),
) -> DataFrame:
    """Daily schedule without catch-up: each day, take the files landed since the
    previous day's run, decide their admission and apply each admitted run in order.

    Returns the day's decisions per file: ``tick, feed, extract_ts, arrived_at,
    row_count, accepted, applied``. Decisions only look at files that arrived
    earlier, so deciding day by day equals deciding over the whole stack.
    """
    arrivals = sorted(r["d"] for r in delivered_files(feeds).select(F.to_date("arrived_at").alias("d")).distinct().collect())
    log: list[tuple] = []
    seen: set[tuple] = set()
    for day in arrivals:
        tick = instant(datetime(day.year, day.month, day.day) + run_at)
        landed = Feeds(*(feed.where(F.col("arrived_at") <= F.lit(tick)) for feed in feeds.by_name().values()))
        admitted = admit(spark, landed)
        rows = admitted.decisions.select("feed", micros("extract_ts"), micros("arrived_at"), "row_count", "accepted").collect()
        new = [r for r in rows if (r.feed, r.extract_ts, r.arrived_at) not in seen]
        seen |= {(r.feed, r.extract_ts, r.arrived_at) for r in new}
        runs = [from_micros(r.extract_ts) for r in new if r.accepted]
        if runs:
            replay_from(spark, admitted, warehouse, min(runs), options)
        log += [(tick, r.feed, from_micros(r.extract_ts), from_micros(r.arrived_at), r.row_count, r.accepted, r.accepted) for r in new]
    schema = (
        "tick timestamp, feed string, extract_ts timestamp, arrived_at timestamp, row_count bigint, "
        "accepted boolean, applied boolean"
    )
    return spark.createDataFrame(log, schema)


def restart_after_stop(
    spark: SparkSession,
    feeds: Feeds,
    warehouse: Warehouse,
    stop_run: datetime,
    stop_after: int,
    options: LoadOptions | None = None,
) -> DataFrame:
    """Load run by run, stopping the load of ``stop_run`` after ``stop_after`` tables,
    then rerun that load with the same load time and finish the history.

    Returns per table the committed rows, the rows of a one-pass rebuild of
    the same runs, and the rows in either but not both (0 when equal).
    """
    admitted = admit(spark, feeds)
    stop_run = instant(stop_run)
    for run in admitted.runs:
        if run == stop_run:
            with suppress(LoadStopped), warehouse.transaction():
                apply_batch(spark, admitted, warehouse, [run], options, TABLE_NAMES[:stop_after])
                raise LoadStopped
        apply_batch(spark, admitted, warehouse, [run], options)
    rebuild = VaultBuild(spark, admitted, list(admitted.runs), None, options)
    rebuild.build()
    parts = []
    for name in TABLE_NAMES:
        got = warehouse.table(name)
        want = rebuild.table(name).select(*got.columns)
        diff = got.exceptAll(want).unionByName(want.exceptAll(got))
        for measure, df in (("rows", got), ("rebuild_rows", want), ("differing_rows", diff)):
            parts.append(
                df.agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(name).alias("table_name"), F.lit(measure).alias("measure"), "n"
                )
            )
    counts = union_all(parts)
    return counts.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("measure") == m, F.col("n"))).alias(m) for m in ("rows", "rebuild_rows", "differing_rows")]
    )
