"""Personal data of a made-up customer without recent orders disappears from all stored copies."""

from datetime import date

from pyspark.sql import functions as F

from scenario import T1, T2, T3, T4, _order, scenario_feeds
from vaultframe.functions.hashing import hash_key
from vaultframe.plans import loads
from vaultframe.plans.erasure import erase_inactive_customers
from vaultframe.sources.feeds import ORDER_FEED, Feeds, admit
from vaultframe.sources.tables import Warehouse


def test_names_are_gone_from_every_file(spark, tmp_path):
    feeds = scenario_feeds(spark)
    recent = spark.createDataFrame([_order(12, 5, "O", date(2024, 1, 4), T4)], ORDER_FEED)
    admitted = admit(spark, Feeds(feeds.customer, feeds.order.unionByName(recent), feeds.line, feeds.master))
    warehouse = Warehouse(spark, str(tmp_path))
    for runs in ([T1, T2], [T3], [T4]):
        loads.apply_batch(spark, admitted, warehouse, runs, tables=["dim_customer"])
    tables = ["sat_customer_core", "sat_customer_contact", "dim_customer"]
    before = {name: warehouse.table(name).count() for name in tables}
    dimension, left = erase_inactive_customers(warehouse, admitted)
    assert left == [] and {name: warehouse.table(name).count() for name in tables} == before
    assert {(r.customer_name, r.phone, r.customer_address, r.last_order_date, r.erased) for r in dimension.collect()} == {
        (None, None, None, date(1995, 1, 6), True),
        ("Bolt", "555-0100", "1 Main St", date(2024, 1, 4), False),
    }
    inactive = F.col("h_customer_pk") == hash_key(F.lit("1"))
    for name, column in (("sat_customer_core", "customer_name"), ("sat_customer_contact", "phone"), ("dim_customer", "customer_name")):
        on_disk = spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_path}/{name}")
        assert on_disk.count() == before[name] and on_disk.where(inactive).where(F.col(column).isNotNull()).count() == 0
    again = sorted(map(repr, dimension.collect()))
    assert sorted(map(repr, erase_inactive_customers(warehouse, admitted)[0].collect())) == again
