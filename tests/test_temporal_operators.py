"""The generic as-of and interval joins against brute force on random small tables."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vaultframe.operators.temporal import asof_join, interval_join

BASE = datetime(2024, 3, 1)
keys = st.one_of(st.none(), st.integers(0, 3))
times = st.integers(0, 12).map(lambda h: BASE + timedelta(hours=h))
right_rows = st.lists(st.tuples(keys, times, st.integers(0, 99)), max_size=12)
left_rows = st.lists(st.tuples(keys, times), max_size=12)


def brute_asof(left, right, inner):
    out = []
    for i, (k, t) in enumerate(left):
        best = None
        for rk, rt, v in right:
            if k is None or rk != k or rt > t:
                continue
            if best is None or (rt, -v) > (best[0], -best[1]):
                best = (rt, v)
        if best is None and inner:
            continue
        out.append((i, k, t, None if best is None else best[0], None if best is None else best[1]))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=left_rows, right=right_rows, inner=st.booleans())
def test_asof_join_matches_brute_force(spark, left, right, inner):
    from pyspark.sql import functions as F

    l_df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(left)], "i int, k int, t timestamp")
    r_df = spark.createDataFrame(right, "k int, rt timestamp, v int")
    # ties on (key, time) go to the smallest value
    got = asof_join(l_df, r_df, ["k"], "t", "rt", "inner" if inner else "left", [F.asc("v")])
    rows = sorted(((r["i"], r["k"], r["t"], r["rt"], r["v"]) for r in got.collect()), key=repr)
    assert rows == brute_asof(left, right, inner)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=left_rows, spans=st.lists(st.tuples(keys, times, st.integers(0, 6)), max_size=10))
def test_interval_join_matches_brute_force(spark, left, spans):
    right = [(k, s, s + timedelta(hours=d), j) for j, (k, s, d) in enumerate(spans)]
    l_df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(left)], "i int, k int, t timestamp")
    r_df = spark.createDataFrame(right, "k int, s timestamp, e timestamp, j int")
    got = interval_join(l_df, r_df, ["k"], "t", "s", "e", "left")
    rows = sorted(((r["i"], r["j"]) for r in got.collect()), key=repr)
    want = []
    for i, (k, t) in enumerate(left):
        hits = [j for rk, s, e, j in right if k is not None and rk == k and s <= t < e]
        want += [(i, j) for j in hits] or [(i, None)]
    assert rows == sorted(want, key=repr)


def test_joins_of_a_key_with_very_many_versions(spark):
    """300,000 versions and as many probes of one key: comparing all pairs would take hours."""
    from pyspark.sql import functions as F

    n = 300_000
    hour = lambda c: F.timestamp_seconds(1_000_000_000 + 3600 * c)
    versions = spark.range(n).select(F.lit("k").alias("k"), hour(F.col("id")).alias("s"), hour(F.col("id") + 1).alias("e"), "id")
    probes = spark.range(n).select(F.lit("k").alias("k"), (hour(F.col("id")) + F.expr("interval 5 minutes")).alias("t"), F.col("id").alias("want"))
    assert asof_join(probes, versions.drop("e"), ["k"], "t", "s", "inner").where("id = want").count() == n
    assert interval_join(probes, versions, ["k"], "t", "s", "e", "inner").where("id = want").count() == n
