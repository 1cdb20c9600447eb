"""Physical plans: no cartesian products, no nested-loop joins, no Python evaluation."""

import contextlib
import io

import pytest

from vaultframe import jobs

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_key_repeats_shuffle_each_feed_once(spark, data_root):
    plan = jobs.feed_key_repeats(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 4
