"""How a load builds its tables: side by side, stored without hashes, and from new line versions alone."""

import pytest

from scenario import  scenario_feeds
from vaultframe.plans import loads
from vaultframe.sources.tables import Warehouse


@pytest.mark.parametrize("name", ["hub_order", "lnk_order_lineitem", "sat_order_lineitem_measures", "eff_sat_order_status", "pit_order", "pit_order_customer", "fct_sales"])
def test_loads_store_no_hashes_of_orders_and_lines(loaded, name):
    assert all(kind == "string" for column, kind in loaded.table(name).dtypes if column.endswith("_pk"))
    texts = [column for column, kind in loaded.stored(name).dtypes if kind == "string"]
    assert not {"h_order_pk", "h_customer_pk", "h_product_pk", "l_order_lineitem_pk", "sales_key", "hashdiff"}.intersection(texts)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    loads.initial_load(spark, scenario_feeds(spark), warehouse)
    return warehouse
