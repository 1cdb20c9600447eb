"""Landed extract feeds: declared schemas, typed reads and batch admission.

A feed is a stack of extract files. Every row carries the ``extract_ts`` of
the run it belongs to and the ``arrived_at`` time its file landed, so a file
is the set of rows of one feed sharing ``(extract_ts, arrived_at)``.

Admission rule: a file is accepted when its ``extract_ts`` is later than the
``extract_ts`` of every file of the same feed that arrived earlier. A second
delivery of a loaded run and a backdated file are therefore rejected before
any table is written. Files sharing an ``arrived_at`` do not reject each
other, and reading the files one by one in arrival order gives the same
decisions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultframe.functions.times import from_micros, instant, micros

MONEY = T.DecimalType(12, 2)

CUSTOMER_FEED = T.StructType(
    [
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_address", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_phone", T.StringType()),
        T.StructField("c_acctbal", MONEY),
        T.StructField("c_mktsegment", T.StringType()),
        T.StructField("c_comment", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("extract_ts", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

ORDER_FEED = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", MONEY),
        T.StructField("o_orderdate", T.DateType()),
        T.StructField("o_orderpriority", T.StringType()),
        T.StructField("o_clerk", T.StringType()),
        T.StructField("o_shippriority", T.IntegerType()),
        T.StructField("o_comment", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("extract_ts", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

LINE_FEED = T.StructType(
    [
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", MONEY),
        T.StructField("l_extendedprice", MONEY),
        T.StructField("l_discount", MONEY),
        T.StructField("l_tax", MONEY),
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", T.DateType()),
        T.StructField("l_commitdate", T.DateType()),
        T.StructField("l_receiptdate", T.DateType()),
        T.StructField("l_shipinstruct", T.StringType()),
        T.StructField("l_shipmode", T.StringType()),
        T.StructField("l_comment", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("extract_ts", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

MASTER_FEED = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("vip_flag", T.BooleanType()),
        T.StructField("manager_id", T.IntegerType()),
        T.StructField("extract_ts", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

DELETE_FEED = T.StructType(
    [
        T.StructField("d_orderkey", T.LongType()),
        T.StructField("d_linenumber", T.IntegerType()),
        T.StructField("d_partkey", T.LongType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("extract_ts", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

#: The feeds that every load takes in; deletion notices are read apart, by ``read_deletions``.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "customer_feed": CUSTOMER_FEED,
    "order_feed": ORDER_FEED,
    "line_feed": LINE_FEED,
    "master_feed": MASTER_FEED,
}

FILE_COLUMNS = ["extract_ts", "arrived_at"]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Columns absent from ``df`` become typed NULLs, so a partial extract still
    stages and hashes (an absent value hashes as an empty slot).
    """
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one landed feed (Parquet) and conform it to its declared schema."""
    return conform(spark.read.parquet(path), FEED_SCHEMAS[name])


def read_master_list(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV master list: customer_id, segment, vip_flag and manager_id, one row per record.

    Text in double quotes may hold commas, line breaks and doubled quotes; an empty cell is
    NULL. Keys stay text as typed, so the lenient key match applies to them too.
    """
    schema = T.StructType([f for f in MASTER_FEED.fields if f.name not in FILE_COLUMNS])
    return spark.read.csv(path, schema=schema, header=True, multiLine=True, escape='"', lineSep="\n", mode="FAILFAST")


def read_master_csv(spark: SparkSession, path: str, runs: list[datetime]) -> DataFrame:
    """A static CSV master list delivered unchanged with every run in ``runs``, shaped like ``master_feed``."""
    return read_master_lists(spark, {run: path for run in runs})


def read_master_lists(spark: SparkSession, lists: Mapping[datetime, str]) -> DataFrame:
    """The CSV master lists of several runs, shaped like ``master_feed``, so that a load can take them instead."""
    out = conform(spark.createDataFrame([], MASTER_FEED), MASTER_FEED)
    for run, path in sorted(lists.items()):
        stamped = read_master_list(spark, path).withColumn("extract_ts", F.lit(run).cast("timestamp"))
        out = out.unionByName(conform(stamped.withColumn("arrived_at", F.col("extract_ts")), MASTER_FEED))
    return out


@dataclass(frozen=True)
class Feeds:
    """The four landed feeds, as raw (not yet admitted) typed DataFrames."""

    customer: DataFrame
    order: DataFrame
    line: DataFrame
    master: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customer_feed": self.customer,
            "order_feed": self.order,
            "line_feed": self.line,
            "master_feed": self.master,
        }


def read_feeds(spark: SparkSession, feeds_dir: str) -> Feeds:
    """Read ``<feeds_dir>/<feed>.parquet`` for the four feeds."""
    base = feeds_dir.rstrip("/")
    return Feeds(
        customer=read_feed(spark, f"{base}/customer_feed.parquet", "customer_feed"),
        order=read_feed(spark, f"{base}/order_feed.parquet", "order_feed"),
        line=read_feed(spark, f"{base}/line_feed.parquet", "line_feed"),
        master=read_feed(spark, f"{base}/master_feed.parquet", "master_feed"),
    )


def delivered_files(feeds: Feeds) -> DataFrame:
    """One row per landed file: feed, extract_ts, arrived_at, row_count.

    A partial aggregate on two columns per feed, so the scan reads only the
    file columns and the shuffle carries one row per file and task.
    """
    parts = [
        df.groupBy(*FILE_COLUMNS).agg(F.count(F.lit(1)).alias("row_count")).withColumn("feed", F.lit(name))
        for name, df in feeds.by_name().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("feed", "extract_ts", "arrived_at", "row_count")


def admit_files(files: DataFrame) -> DataFrame:
    """Apply the admission rule to a file list (feed, extract_ts, arrived_at, ...).

    The window runs over one row per (feed, arrival time); that is file
    metadata, a few rows per run, never data rows.
    """
    arrivals = files.groupBy("feed", "arrived_at").agg(F.max("extract_ts").alias("arrival_max_ts"))
    earlier = Window.partitionBy("feed").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    arrivals = arrivals.withColumn("earlier_max_ts", F.max("arrival_max_ts").over(earlier)).drop("arrival_max_ts")
    return (
        files.join(arrivals, ["feed", "arrived_at"], "left")
        .withColumn(
            "accepted",
            F.col("earlier_max_ts").isNull() | (F.col("extract_ts") > F.col("earlier_max_ts")),
        )
        .drop("earlier_max_ts")
    )


def batch_admission(feeds: Feeds) -> DataFrame:
    """Admission decision per landed file of all four feeds."""
    return admit_files(delivered_files(feeds)).select(
        "feed", "extract_ts", "arrived_at", "row_count", "accepted"
    )


@dataclass(frozen=True)
class Admitted:
    """Feeds restricted to accepted files, plus the ordered run list.

    ``runs`` is the sorted list of distinct ``extract_ts`` of accepted files
    over all feeds: the load times of the history. It is metadata whose size
    is the number of loads, never the number of rows.
    """

    customer: DataFrame
    order: DataFrame
    line: DataFrame
    master: DataFrame
    decisions: DataFrame
    runs: tuple[datetime, ...]

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customer_feed": self.customer,
            "order_feed": self.order,
            "line_feed": self.line,
            "master_feed": self.master,
        }


# A file list longer than this is joined with a shuffle instead of broadcast.
MAX_BROADCAST_FILES = 100_000


def _accepted_rows(spark: SparkSession, feed_df: DataFrame, accepted: list[tuple]) -> DataFrame:
    if not accepted:
        return feed_df.limit(0)
    files = spark.createDataFrame(accepted, "extract_ts timestamp, arrived_at timestamp")
    if len(accepted) <= MAX_BROADCAST_FILES:
        files = F.broadcast(files)
    return feed_df.join(files, FILE_COLUMNS, "left_semi")


def backdated_admission(feeds: Feeds) -> DataFrame:
    """Decisions that take in backdated files: of each extract, the file that arrived first is applied."""
    first = Window.partitionBy("feed", "extract_ts")
    files = delivered_files(feeds).withColumn("accepted", F.col("arrived_at") == F.min("arrived_at").over(first))
    return files.select("feed", "extract_ts", "arrived_at", "row_count", "accepted")


def admit(
    spark: SparkSession, feeds: Feeds, until: datetime | None = None, decisions: DataFrame | None = None
) -> Admitted:
    """Decide admission and keep only the rows of accepted files.

    ``until`` optionally limits the history to runs with ``extract_ts`` at or
    before it (used to load one run at a time). ``decisions`` replaces the
    usual admission rule, see ``batch_admission``.
    """
    decisions = batch_admission(feeds) if decisions is None else decisions
    until = None if until is None else instant(until)
    accepted = decisions.where("accepted").select("feed", micros("extract_ts"), micros("arrived_at")).collect()
    rows = [{"feed": r[0], "extract_ts": from_micros(r[1]), "arrived_at": from_micros(r[2])} for r in accepted]
    per_feed: dict[str, list[tuple]] = {name: [] for name in FEED_SCHEMAS}
    runs = set()
    for r in rows:
        if until is not None and r["extract_ts"] > until:
            continue
        per_feed[r["feed"]].append((r["extract_ts"], r["arrived_at"]))
        runs.add(r["extract_ts"])
    raw = feeds.by_name()
    kept = {name: _accepted_rows(spark, raw[name], per_feed[name]) for name in FEED_SCHEMAS}
    return Admitted(
        customer=kept["customer_feed"],
        order=kept["order_feed"],
        line=kept["line_feed"],
        master=kept["master_feed"],
        decisions=decisions,
        runs=tuple(sorted(runs)),
    )


def admit_deletions(spark: SparkSession, notices: DataFrame) -> DataFrame:
    """The deletion notices of accepted files, by the same rule as for the other feeds."""
    files = notices.groupBy(*FILE_COLUMNS).agg(F.count("*").alias("row_count")).withColumn("feed", F.lit("delete_feed"))
    accepted = admit_files(files).where("accepted").select(micros("extract_ts"), micros("arrived_at")).collect()
    return _accepted_rows(spark, notices, [(from_micros(r[0]), from_micros(r[1])) for r in accepted])


def read_deletions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accepted rows of ``<feeds_dir>/delete_feed.parquet``: orders and lines that their source has deleted."""
    notices = conform(spark.read.parquet(f"{feeds_dir.rstrip('/')}/delete_feed.parquet"), DELETE_FEED)
    return admit_deletions(spark, notices)
