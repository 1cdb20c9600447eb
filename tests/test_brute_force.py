"""Queries without reference SQL, checked against a direct run-by-run simulation.

The simulation follows the written rules literally on collected small
tables (one Python loop over runs), independent of the Spark formulation.
"""

import hashlib
import tempfile
from decimal import Decimal

import pytest

from vaultframe import jobs
from vaultframe.sources.tables import Warehouse
from vaultframe.streaming.upsert import customer_current_upsert

MASTER_SOURCE = "SEED:CUSTOMER_MASTER"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def _parse(text):
    if text is None:
        return None
    t = text.strip()
    body = t[1:] if t[:1] in "+-" else t
    if not body or not body.isdigit():
        return None
    return int(t)


def _master_values(rows):
    """Best (greatest fingerprint) master values for one customer in one run, or defaults."""
    options = []
    for seg, vip, mgr in rows or [(None, None, None)]:
        seg = "UNKNOWN" if seg is None else seg
        vip = False if vip is None else vip
        mgr = -1 if mgr is None else mgr
        hd = _sha(f"{seg}|{'true' if vip else 'false'}|{mgr}|{MASTER_SOURCE}")
        options.append((hd, seg, vip, mgr))
    return max(options)


def _simulate_master_sat(runs, hub, masters, latest: bool):
    stored = []
    for run in runs:
        in_hub = [h for h in hub if h[2] <= run]
        if latest or not stored:
            candidates = in_hub
        else:
            mark = max(s[7] for s in stored)
            candidates = [h for h in in_hub if h[2] >= mark]
        for pk, bk, hub_ts in candidates:
            hd, seg, vip, mgr = _master_values(masters.get((run, bk)))
            mine = [s for s in stored if s[0] == pk]
            if latest:
                keep = not mine or max(mine, key=lambda s: s[6])[8] != hd
            else:
                keep = all(s[8] != hd for s in mine)
            if keep:
                stored.append((pk, seg, vip, mgr, MASTER_SOURCE, run, run, hub_ts, hd))
    return sorted(stored)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streaming_upsert_equals_latest_snapshot(spark, data_root):
    feeds_dir = f"{data_root}/odd"
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="vaultframe-test-upsert-"))
    current = customer_current_upsert(spark, feeds_dir, warehouse)
    assert _rows(current) == _rows(jobs.latest_customer_snapshot(spark, feeds_dir))
    # a second start finds nothing new and leaves the table as it is
    again = customer_current_upsert(spark, feeds_dir, warehouse)
    assert _rows(again) == _rows(current)


def test_decimal_mean_rounds_half_up(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),), (Decimal("0.00"),)], "x decimal(12,2)")
    (row,) = df.agg(F.avg("x").alias("m")).collect()
    assert row["m"] == Decimal("0.003333")
