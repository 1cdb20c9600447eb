"""Status history of orders and lines: made-up deliveries and deletion notices, and loads run by run."""

import tempfile
from scenario import T1, T2, T3, T4, scenario_feeds
from vaultframe.operators.record_status import given_up, status_changes
from vaultframe.plans import loads
from vaultframe.plans.deletions import deleted_sales_lines, load_record_status
from vaultframe.sources.feeds import admit
from vaultframe.sources.tables import Warehouse

EVENTS = "hash_key string, record_source string, load_ts timestamp"


def test_a_deletion_needs_an_earlier_delivery_and_beats_one_of_its_run(spark):
    delivered = [("early", "A", T2), ("both", "A", T1), ("both", "A", T1), ("back", "A", T1), ("back", "A", T3), ("other", "A", T1), ("other", "B", T1)]
    deleted = [("early", "A", T1), ("both", "A", T1), ("both", "A", T2), ("back", "A", T2), ("other", "A", T4), ("never", "A", T1)]
    status = status_changes(spark.createDataFrame(delivered, EVENTS), spark.createDataFrame(deleted, EVENTS))
    assert {(r.hash_key, r.record_source, r.load_ts, r.status) for r in status.collect()} == {
        ("early", "A", T2, "live"),
        ("both", "A", T1, "deleted"),
        ("back", "A", T1, "live"), ("back", "A", T2, "deleted"), ("back", "A", T3, "live"),
        ("other", "A", T1, "live"), ("other", "B", T1, "live"), ("other", "A", T4, "deleted"),
    }
    assert [tuple(r) for r in given_up(status).collect()] == [("both", T1)]


def test_rebuilt_fact_equals_the_loaded_one_with_two_runs_a_day(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="vaultframe-equality-"))
    compared = loads.compare_rebuilt_fact(spark, admit(spark, scenario_feeds(spark)), warehouse).collect()
    assert len(compared) == warehouse.table("fct_sales").count() > 2
    assert all(r.equal and r.loaded_customer_key == r.rebuilt_customer_key is not None for r in compared)
