"""Erase personal data of customers who no longer order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.functions.hashing import hash_key, hashdiff
from vaultframe.functions.times import latest_instant
from vaultframe.plans.build import latest_table
from vaultframe.plans.staging import CUSTOMER_CONTACT_PAYLOAD, CUSTOMER_CORE_PAYLOAD
from vaultframe.sources.feeds import Admitted
from vaultframe.sources.tables import Warehouse, work_table

PERSONAL = ["customer_name", "phone", "customer_address"]
#: Tables that hold personal data, with what their fingerprints are made from.
ERASED_TABLES = {"sat_customer_core": CUSTOMER_CORE_PAYLOAD, "sat_customer_contact": CUSTOMER_CONTACT_PAYLOAD, "dim_customer": None}


def erase_inactive_customers(warehouse: Warehouse, admitted: Admitted, inactive_days: int = 365) -> tuple[DataFrame, list[str]]:
    """Empty name, phone and address of inactive customers in every stored version of them.

    A customer is inactive whose last order is more than ``inactive_days`` older than the latest order extract;
    customers who never ordered stay as they are. Fingerprints are made anew from what is left, and earlier
    versions of the tables are given up. Returns the customer dimension with each customer's last order date,
    and the folders with old copies that earlier loads wrote, which are left to the owner to remove.
    """
    ordered = admitted.order.where("o_custkey is not null").groupBy("o_custkey").agg(F.max("o_orderdate").alias("last_order_date"))
    latest = latest_instant(admitted.order, "extract_ts")
    inactive = F.lit(False) if latest is None else F.col("last_order_date") < F.lit(latest.date() - timedelta(days=inactive_days))
    customers = work_table(ordered.select(hash_key("o_custkey").alias("h_customer_pk"), "last_order_date", inactive.alias("erased")), "last-orders")
    gone = customers.where("erased").select("h_customer_pk", "erased")
    with warehouse.transaction():
        for name, payload in ERASED_TABLES.items():
            table = warehouse.table(name)
            rows = table.join(gone, "h_customer_pk", "left")
            for column in set(PERSONAL).intersection(table.columns):
                rows = rows.withColumn(column, F.when(F.col("erased").isNull(), F.col(column)))
            if payload is not None:
                rows = rows.withColumn("hashdiff", F.when(F.col("erased"), hashdiff(payload, "record_source")).otherwise(F.col("hashdiff")))
                warehouse.forget_from(latest_table(name))  # the next load derives it from the history again
            warehouse.rewrite(name, rows.select(table.columns))
    touched = [*ERASED_TABLES, *(latest_table(name) for name, payload in ERASED_TABLES.items() if payload)]
    left = [folder for name in touched for folder in warehouse.delete_old_copies(name)]
    dimension = warehouse.table("dim_customer").join(customers, "h_customer_pk", "left")
    columns = ["h_customer_pk", "valid_from", *PERSONAL, "market_segment", "account_balance", "last_order_date"]
    return dimension.select(*columns, F.coalesce("erased", F.lit(False)).alias("erased")), left
