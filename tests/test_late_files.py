"""Files that land in parts, late or out of order, interrupted commits and the driver's time zone."""

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scenario import T1, scenario_feeds
from vaultframe.plans import feed_queries, loads, reports
from vaultframe.sources.feeds import Feeds, admit
from vaultframe.sources.tables import Warehouse
from vaultframe.streaming.upsert import customer_current_upsert


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


@pytest.fixture(scope="module")
def feeds(spark):
    return scenario_feeds(spark)


def test_customer_files_in_parts_and_out_of_order(spark, feeds, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    runs = [r[0] for r in feeds.customer.select("extract_ts").distinct().orderBy(F.desc("extract_ts")).collect()]
    # the newest file is handled first; each file lands as one part per customer
    for number, run in enumerate(runs):
        for key in (1, 5):
            part = feeds.customer.where((F.col("extract_ts") == F.lit(run)) & (F.col("c_custkey") == key))
            part.coalesce(1).write.parquet(f"{landing}/customer_feed-{number}-{key}")
        found = customer_current_upsert(spark, str(landing), warehouse)
    assert _rows(found) == _rows(feed_queries.latest_customer_snapshot(admit(spark, feeds)).select(*found.columns))


def test_initial_load_discards_earlier_history(spark, feeds, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    loads.initial_load(spark, feeds, warehouse)
    first = Feeds(*(df.where(F.col("extract_ts") == F.lit(T1)) for df in feeds.by_name().values()))
    counts = {r.table_name: r.row_count for r in loads.initial_load(spark, first, warehouse).collect()}
    assert counts["sat_customer_core"] == counts["hub_customer"] == 2


def test_a_stopped_commit_leaves_the_last_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.append("numbers", spark.range(3), "1")
    # what a writer leaves that was stopped before it renamed its log file
    (tmp_path / "_log" / "0000000001.json.1f.part").write_text("")
    assert Warehouse(spark, str(tmp_path)).table("numbers").count() == 3
    warehouse.append("numbers", spark.range(2), "2")
    assert Warehouse(spark, str(tmp_path)).table("numbers").count() == 5
    sizes = [p.stat().st_size for p in (tmp_path / "_log").glob("*.json")]
    assert max(sizes) == min(sizes)


def test_runs_in_a_repeated_hour(spark, feeds, monkeypatch):
    """Two runs, 05:30 and 06:30 UTC, are both 01:30 in New York on the day that summer time ends."""
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        first = F.timestamp_micros(F.lit(1_730_611_800_000_000))
        one = feeds.customer.where(F.col("extract_ts") == F.timestamp_micros(F.lit(1_704_067_200_000_000)))
        twice = one.withColumn("extract_ts", first).unionByName(one.withColumn("extract_ts", first + F.expr("interval 1 hour")))
        twice = twice.withColumn("arrived_at", F.col("extract_ts"))
        admitted = admit(spark, Feeds(twice, feeds.order.limit(0), feeds.line.limit(0), feeds.master.limit(0)))
        assert [loads.run_tag(r)[:13] for r in admitted.runs] == ["20241103T0530", "20241103T0630"]
        assert admitted.customer.count() == twice.count()
        assert spark.range(1).select(F.unix_seconds(F.lit(reports.DEFAULT_AT_TS))).first()[0] == 1_709_553_600
    finally:
        monkeypatch.undo()
        time.tzset()
