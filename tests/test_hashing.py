from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from vaultframe.functions.hashing import hash_key, hash_of, link_key
from vaultframe.functions.parsing import parse_whole_number

EMPTY = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_known_vectors(spark):
    df = spark.createDataFrame([(1, 10, 7, None)], "a bigint, b bigint, c bigint, n bigint")
    row = df.select(
        hash_key("a").alias("one"),
        link_key("b", "a").alias("pair"),
        link_key("b", "a", "c").alias("triple"),
        hash_key("n").alias("null_key"),
    ).first()
    assert row["one"] == "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"
    assert row["pair"] == "1b498da55817441f04f91f9fd5f89e8a49ebb2fce72c7ae2c88f6c4ce68cc2ed"
    assert row["triple"] == "cd756beb9aabc4c250056f7d848d121676e9d519207d53f1522a5235bdca542c"
    assert row["null_key"] == EMPTY


def test_typed_text_rendering(spark):
    df = spark.createDataFrame(
        [(Decimal("-5.00"), date(2024, 3, 1), True, None, "LOGISTICS ")],
        "m decimal(12,2), d date, b boolean, s string, t string",
    )
    row = df.select(
        hash_of("m", "d", "b", "s").alias("h"),
        F.sha2(F.lit("-5.00|2024-03-01|true|"), 256).alias("expected"),
        hash_of("t").alias("padded"),
        hash_of(F.lit("LOGISTICS")).alias("plain"),
    ).first()
    assert row["h"] == row["expected"]
    assert row["padded"] != row["plain"]


def test_lenient_key_parse(spark):
    # Hand-typed keys made up for the test: padded, zero-filled, signed and junk.
    keys = [("0012",), (" 12 ",), ("+7",), ("-7",), ("n/a",), ("",), ("C-12",), ("1.5",), (None,)]
    rows = spark.createDataFrame(keys, "k string").select("k", parse_whole_number("k").alias("p")).collect()
    got = {r["k"]: r["p"] for r in rows}
    assert got["0012"] == Decimal(12) and got[" 12 "] == Decimal(12)
    assert got["+7"] == Decimal(7) and got["-7"] == Decimal(-7)
    assert got["n/a"] is None and got[""] is None and got["C-12"] is None and got["1.5"] is None and got[None] is None


def test_csv_master_list_is_delivered_with_every_run(spark, tmp_path):
    from datetime import datetime

    from vaultframe.sources.feeds import read_master_csv

    # A made-up master list: a padded key, a zero-filled key and a junk key.
    path = tmp_path / "customer_master.csv"
    path.write_text("customer_id,segment,vip_flag,manager_id\n 1 ,KEY_ACCOUNT,true,11\n007,TRADE,false,\nn/a,TRADE,false,13\n")
    runs = [datetime(2024, 1, 1), datetime(2024, 1, 2, 6)]
    rows = read_master_csv(spark, str(path), runs).collect()
    assert len(rows) == 6
    assert {r["extract_ts"] for r in rows} == set(runs)
    assert all(r["arrived_at"] == r["extract_ts"] for r in rows)
    assert {r["customer_id"] for r in rows} == {" 1 ", "007", "n/a"}
