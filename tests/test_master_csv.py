"""Hand-kept master lists in CSV files: quoting, replacement, and loads that take their list from them."""

import dataclasses

from scenario import T1, T2
from vaultframe.plans import loads
from vaultframe.sources.tables import Warehouse

HEADER = "customer_id,segment,vip_flag,manager_id\n"


def test_each_list_replaces_the_one_before(spark, tmp_path):
    first, second = tmp_path / "first.csv", tmp_path / "second.csv"
    first.write_text(HEADER + "1,OLD,true,5\n")
    second.write_bytes((HEADER + '" 0012 ","a, ""b""\r\nc\nd",true,7\n#REF!,Gärtnerei 店,,\n#REF!,Gärtnerei 店,,\n,,false,-1\n').encode())
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    want = sorted([(" 0012 ", 'a, "b"\r\nc\nd', True, 7), *2 * [("#REF!", "Gärtnerei 店", None, None)], (None, None, False, -1)], key=str)
    for _ in range(2):
        table = loads.load_master_lists(spark, warehouse, {T2: str(second), T1: str(first)})
        assert table.dtypes == [("customer_id", "string"), ("segment", "string"), ("vip_flag", "boolean"), ("manager_id", "int")]
        assert sorted(map(tuple, table.collect()), key=str) == want
