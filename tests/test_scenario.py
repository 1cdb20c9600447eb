"""Hand-worked expectations on a made-up four-run history."""

import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from scenario import T1, T2, T3, T4, scenario_feeds
from vaultframe.functions.hashing import hash_of
from vaultframe.functions.times import instant
from vaultframe.plans import loads
from vaultframe.sources.feeds import admit

OPEN_TS = datetime(9999, 12, 31)
OPEN_DATE = date(9999, 12, 31)


@pytest.fixture(scope="module")
def feeds(spark):
    return scenario_feeds(spark)


def _key(spark, value):
    return spark.range(1).select(hash_of(F.lit(value)).alias("k")).first()["k"]


def test_admission_rejects_replay_and_backdated(spark, feeds):
    admitted = admit(spark, feeds)
    assert admitted.runs == tuple(map(instant, (T1, T2, T3, T4)))
    rejected = admitted.decisions.where(~F.col("accepted")).collect()
    assert len(rejected) == 2 and all(r["feed"] == "customer_feed" for r in rejected)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())
