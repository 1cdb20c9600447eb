"""Feeds that do not all arrive in every run, on small made-up rows."""

import dataclasses
import random
from datetime import date, timedelta

from scenario import LATE, T1, T3, T4
from vaultframe.functions.times import instant
from vaultframe.operators import vault
from vaultframe.sources.feeds import MASTER_FEED

FLOOR = date(1992, 1, 1)


def test_run_without_master_list_keeps_the_earlier_one(spark):
    hub = spark.createDataFrame(
        [("a", 1, instant(T1)), ("b", 2, instant(T3))], "h_customer_pk string, bk_customer_id long, load_ts timestamp"
    )
    rows = [("1", "X", T1), ("2", "Y", T1), ("2", "Z", T4)]
    master = spark.createDataFrame([(k, s, True, 7, instant(t), instant(t + LATE)) for k, s, t in rows], MASTER_FEED)

    def found(sat):
        return sorted(tuple(r) for r in sat.select("h_customer_pk", "load_ts", "segment").collect())

    assert found(vault.load_business_satellite(hub, master)) == [("a", T1, "X"), ("b", T3, "Y"), ("b", T4, "Z")]
    every = vault.load_business_satellite_latest(hub, master)
    assert found(every) == [("a", T1, "X"), ("a", T4, "UNKNOWN"), ("b", T3, "Y"), ("b", T4, "Z")]


def test_watermarks_equal_a_walk_over_the_runs(spark):
    draw = random.Random(5)
    runs = [T1 + timedelta(days=i) for i in range(6)]
    rows = [
        (draw.choice("abcd"), "ERP", run, f"{draw.randrange(999):03}", draw.choice([None, *range(30)]))
        for run in runs for _ in range(9)
    ]
    rows = [(*r[:4], None if r[4] is None else FLOOR + timedelta(days=r[4])) for r in rows]
    expected, stored, first = [], None, True
    for run in runs:
        mark = None if first else stored or FLOOR
        best = {}
        for key, _, at, fingerprint, day in rows:
            if at == run and (first or (day is not None and day >= mark)):
                best[key] = max(best.get(key, ("", None)), (fingerprint, day), key=lambda x: x[0])
        stored = max([d for _, d in best.values() if d is not None] + ([stored] if stored else []), default=None)
        expected.append((instant(run), mark))
        first = False
    staged = spark.createDataFrame(
        [(k, s, instant(t), h, d) for k, s, t, h, d in rows],
        "k string, record_source string, load_ts timestamp, hashdiff string, day date",
    )
    assert vault.run_watermarks(staged, "k", "hashdiff", vault.DateWatermark("day", FLOOR), None) == expected
