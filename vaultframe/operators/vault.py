"""Raw and business vault loaders.

Every loader takes a *batch* of staged rows that may span one or several
runs (distinct ``load_ts``) and the table as stored before the batch
(``existing``; ``None`` for a first load), and returns the rows to append.
Loading the runs one at a time or all at once gives the same table, so the
same code serves the daily load and a one-pass rebuild of the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultframe.functions.times import distinct_instants, from_micros
from vaultframe.functions.hashing import hashdiff as hashdiff_of
from vaultframe.functions.parsing import parse_whole_number
from vaultframe.operators.temporal import latest_per_key, validity_intervals

# A run list longer than this is joined with a shuffle instead of broadcast.
MAX_BROADCAST_RUNS = 100_000


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_RUNS else df


# ---------------------------------------------------------------- hubs and links


def unseen(rows: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows whose keys ``existing`` doesn't hold; a NULL key equals another one, as their hashes do."""
    if existing is None:
        return rows
    stored = existing.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    return rows.join(stored, [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys], "left_anti")


def first_loads(staged: DataFrame, business_keys: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Unseen business keys of a hub, or relationships of a link, with the first run that brought them.

    Per combination of keys: ``load_ts`` is the earliest run holding it and
    ``record_source`` the least source among its rows in that run. The
    minimum of a (load_ts, record_source) struct is a partial aggregate, so
    a key repeated across runs is collapsed before the shuffle. Hash keys are derived from
    the business keys, which are numbers, when the result is read.
    """
    first = staged.groupBy(*business_keys).agg(F.min(F.struct("load_ts", "record_source")).alias("_f"))
    return unseen(first.select(*business_keys, "_f.record_source", "_f.load_ts"), existing, business_keys)


# ---------------------------------------------------------------- satellites


@dataclass(frozen=True)
class DateWatermark:
    """A business-date watermark: later runs keep rows dated on or after the
    greatest date stored so far, less ``lookback_days`` (``floor`` when nothing
    is stored)."""

    column: str
    floor: date
    lookback_days: int = 0


def reduce_versions(staged: DataFrame, key: str, hashdiff: str, dealt_by: Sequence[str] = ()) -> DataFrame:
    """One row per (key, record_source, load_ts): the greatest hashdiff wins."""
    return latest_per_key(staged, [*dealt_by, key, "record_source", "load_ts"], [F.desc(hashdiff)])


def run_watermarks(
    staged: DataFrame,
    key: str,
    hashdiff: str,
    watermark: DateWatermark,
    existing: DataFrame | None,
    dealt_by: Sequence[str] = (),
) -> list[tuple[datetime, date | None]]:
    """The watermark that each run with staged rows applies (None: the run is unfiltered).

    The mark of a run depends on what the runs before it stored. One pass notes for
    every row the greatest date among the rows that would win against it: the row wins
    once the mark has passed that date. What comes back is a row per run and such date,
    so its size follows the calendar, and the runs are walked over that. A winner that is
    not stored repeats the latest stored version, and so its date, which lets the
    greatest stored date advance from the winners alone. ``dealt_by`` is as in ``load_satellite``.
    """
    col = watermark.column
    better = Window.partitionBy(*dealt_by, key, "record_source", "load_ts").orderBy(F.desc(hashdiff))
    above = better.rowsBetween(Window.unboundedPreceding, -1)
    ranked = staged.select(
        F.unix_micros("load_ts").alias("run"),
        F.col(col).alias("own"),
        F.max(col).over(above).alias("beaten_by"),
        (F.row_number().over(better) == 1).alias("best"),
    )
    by_run: dict[int, list] = {}
    for run, beaten_by, best, own in ranked.groupBy("run", "beaten_by", "best").agg(F.max("own")).collect():
        by_run.setdefault(run, []).append((own, beaten_by, best))

    stored_max, stored_rows = (None, 0) if existing is None else existing.agg(F.max(col), F.count(F.lit(1))).first()
    first = stored_rows == 0
    marks: list[tuple[datetime, date | None]] = []
    for run in sorted(by_run):
        if first:
            mark = None
            dates = [own for own, _, best in by_run[run] if best and own is not None]
        else:
            mark = watermark.floor if stored_max is None else stored_max - timedelta(days=watermark.lookback_days)
            dates = [
                own for own, beaten_by, _ in by_run[run]
                if own is not None and own >= mark and (beaten_by is None or beaten_by < mark)
            ]
        marks.append((from_micros(run), mark))
        stored_max = max([*dates, *([] if stored_max is None else [stored_max])], default=None)
        first = False
    return marks


def watermark_table(spark: SparkSession, marks: list[tuple[datetime, date | None]]) -> DataFrame:
    return spark.createDataFrame(marks, "load_ts timestamp, _mark date")


def split_by_watermark(
    spark: SparkSession, staged: DataFrame, watermark: DateWatermark, marks: list[tuple[datetime, date | None]]
) -> tuple[DataFrame, DataFrame]:
    """(kept, dropped) staged rows under the per-run marks; dropped rows carry ``_mark``."""
    tagged = staged.join(_small(watermark_table(spark, marks), len(marks)), "load_ts", "inner")
    keep = F.col("_mark").isNull() | (F.col(watermark.column) >= F.col("_mark"))
    kept = tagged.where(keep).drop("_mark")
    dropped = tagged.where(~keep)
    return kept, dropped


def latest_stored(existing: DataFrame, keys: Sequence[str], value: str, batch_keys: DataFrame) -> DataFrame:
    """Latest stored ``value`` per key, for the keys of a batch only.

    The semi join first cuts the stored history down to the keys the batch
    touches before the aggregate shuffles it.
    """
    touched = existing.join(batch_keys, list(keys), "left_semi")
    return touched.groupBy(*keys).agg(F.max_by(value, "load_ts").alias("_prev_latest"))


def latest_fingerprints(versions: DataFrame, key: str, date_column: str | None = None) -> DataFrame:
    """Per key and source, the latest version's load time and fingerprint, and the greatest business date of all versions.

    The result can stand in for the versions as the ``existing`` table of ``load_satellite``, and be
    reduced again together with newer versions.
    """
    dates = [] if date_column is None else [F.max(date_column).alias(date_column)]
    latest = [F.max_by("hashdiff", "load_ts").alias("hashdiff"), F.max("load_ts").alias("load_ts")]
    return versions.groupBy(key, "record_source").agg(*latest, *dates)


def changed_vs_latest(
    versions: DataFrame,
    keys: Sequence[str],
    hashdiff: str,
    existing: DataFrame | None,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Versions whose fingerprint differs from the key's previous version.

    Within the batch the previous version is the one of the key's previous
    run (a resend equal to the latest stored version is never stored, so it
    is that version); for the batch's first run it is the latest stored one.
    So A→B→A keeps three versions and an unchanged resend none.
    """
    w = Window.partitionBy(*dealt_by, *keys).orderBy("load_ts")
    out = versions.withColumn("_prev", F.lag(hashdiff).over(w))
    if existing is not None:
        latest = latest_stored(existing, keys, "hashdiff", versions.select(*keys).distinct())
        out = out.join(latest, list(keys), "left").withColumn(
            "_prev", F.coalesce(F.col("_prev"), F.col("_prev_latest"))
        )
        out = out.drop("_prev_latest")
    return out.where(F.col("_prev").isNull() | (F.col("_prev") != F.col(hashdiff))).drop("_prev")


def load_satellite(
    staged: DataFrame,
    key: str,
    payload: Sequence[str],
    hashdiff: str,
    columns: Sequence[str],
    existing: DataFrame | None = None,
    watermark: DateWatermark | None = None,
    marks: list[tuple[datetime, date | None]] | None = None,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Versions that differ from the latest stored one per (key, record_source).

    With a ``watermark``, the first run ever keeps all rows, every later run only
    rows dated on or after the greatest date stored before it; the others are dropped.
    ``marks`` may pass the per-run marks when they are already known.
    ``dealt_by`` names columns that ``key`` determines and by which ``staged`` is already
    repartitioned: rows then cross the network before they are hashed, and only once.
    """
    rows = staged
    if watermark is not None:
        if marks is None:
            marks = run_watermarks(staged, key, hashdiff, watermark, existing, dealt_by)
        rows, _ = split_by_watermark(staged.sparkSession, staged, watermark, marks)
    rows = rows.select(*dealt_by, key, "record_source", "load_ts", hashdiff, *payload)
    if not dealt_by:
        # one shuffle serves both the choice within a run and the comparison between runs
        rows = rows.repartition(key, "record_source")
    versions = reduce_versions(rows, key, hashdiff, dealt_by)
    stored = changed_vs_latest(versions, [key, "record_source"], hashdiff, existing, dealt_by)
    if hashdiff != "hashdiff":
        stored = stored.withColumnRenamed(hashdiff, "hashdiff")
    return stored.select(*columns)


# ---------------------------------------------------------------- business satellites

MASTER_SOURCE = "SEED:CUSTOMER_MASTER"
MASTER_DEFAULTS = {"segment": "UNKNOWN", "vip_flag": False, "manager_id": -1}
MASTER_COLUMNS = [
    "h_customer_pk",
    "segment",
    "vip_flag",
    "manager_id",
    "record_source",
    "effective_from",
    "load_ts",
    "hub_load_ts",
    "hashdiff",
]


def master_list(master: DataFrame) -> DataFrame:
    """Master rows with the hand-typed key parsed leniently (``list_run``, ``bk``)."""
    parsed = parse_whole_number("customer_id")
    return master.select(
        F.col("extract_ts").alias("list_run"),
        parsed.try_cast("bigint").alias("bk"),
        "segment",
        "vip_flag",
        "manager_id",
    ).where(F.col("bk").isNotNull())


def with_master_values(df: DataFrame) -> DataFrame:
    """Apply defaults to matched (or missing) master values and fingerprint them."""
    seg = F.coalesce(F.col("segment"), F.lit(MASTER_DEFAULTS["segment"]))
    vip = F.coalesce(F.col("vip_flag"), F.lit(MASTER_DEFAULTS["vip_flag"]))
    mgr = F.coalesce(F.col("manager_id"), F.lit(MASTER_DEFAULTS["manager_id"]))
    out = df.withColumn("segment", seg).withColumn("vip_flag", vip).withColumn("manager_id", mgr)
    return out.withColumn("hashdiff", hashdiff_of(["segment", "vip_flag", "manager_id"], F.lit(MASTER_SOURCE)))


def _master_points(hub: DataFrame, master: DataFrame, since: datetime | None, until_next_load: bool) -> DataFrame:
    """Customers with their master values at every run where these can change.

    That is the run that brought the customer, each later run whose list names it, and the
    list after such a run, which may no longer name it. So the work follows the number of
    customers and master rows, not customers times runs. A run without a list of its own
    keeps the earlier one. Of several master rows for one customer, the greatest
    fingerprint wins. ``until_next_load`` ends a customer's points at the next run that
    brought new customers; ``since`` leaves out earlier runs.
    """
    spark = hub.sparkSession
    lists, loads = distinct_instants(master, "extract_ts"), distinct_instants(hub, "load_ts")
    spans = [
        (
            load,
            max((x for x in lists if x <= load), default=None),
            following if until_next_load else None,
        )
        for load, following in zip(loads, [*loads[1:], None])
    ]
    span = spark.createDataFrame(spans, "hub_load_ts timestamp, first_list timestamp, until timestamp")
    next_list = spark.createDataFrame(list(zip(lists, [*lists[1:], None])), "list_run timestamp, next_run timestamp")
    customers = hub.select(
        "h_customer_pk", F.col("bk_customer_id").alias("bk"), F.col("load_ts").alias("hub_load_ts")
    ).join(_small(span, len(spans)), "hub_load_ts")
    masters = master_list(master)

    in_span = lambda run: F.col("until").isNull() | (F.col(run) <= F.col("until"))
    named = masters.select("list_run", "bk").distinct().join(_small(next_list, len(lists)), "list_run")
    later = (
        customers.join(named, "bk")
        .where((F.col("list_run") >= F.coalesce("first_list", "hub_load_ts")) & in_span("list_run"))
        .withColumn("run", F.explode(F.array("list_run", "next_run")))
        .where((F.col("run") > F.col("hub_load_ts")) & in_span("run"))
        .select("h_customer_pk", "bk", "hub_load_ts", "run", F.col("run").alias("list_run"))
        .distinct()
    )
    points = customers.select(
        "h_customer_pk", "bk", "hub_load_ts", F.col("hub_load_ts").alias("run"), F.col("first_list").alias("list_run")
    ).unionByName(later)
    if since is not None:
        points = points.where(F.col("run") >= F.lit(since))
    valued = with_master_values(points.join(masters, ["list_run", "bk"], "left"))
    return latest_per_key(valued, ["h_customer_pk", "run"], [F.desc("hashdiff")])


def _master_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "h_customer_pk",
        "segment",
        "vip_flag",
        "manager_id",
        F.lit(MASTER_SOURCE).alias("record_source"),
        F.col("run").alias("effective_from"),
        F.col("run").alias("load_ts"),
        "hub_load_ts",
        "hashdiff",
    )


def load_business_satellite(
    hub: DataFrame, master: DataFrame, since: datetime | None = None, existing: DataFrame | None = None
) -> DataFrame:
    """Master attributes (or defaults) per customer; a fingerprint is stored once.

    ``hub`` is the customer hub as stored after the batch (``bk_customer_id,
    h_customer_pk, load_ts``) and ``master`` all admitted master rows up to the end of
    the batch, which starts at ``since``. In a run the candidates are the hub rows loaded
    at or after the greatest ``hub_load_ts`` stored so far. That mark is always the latest
    earlier run that brought new customers (new customers are always stored), so each hub
    row is a candidate from its own run up to the next run with new customers. A candidate
    is stored the first time its customer shows a fingerprint (A→B→A stores two rows).
    """
    valued = _master_points(hub, master, since if existing is not None else None, until_next_load=True)
    values = ["run", "hub_load_ts", "segment", "vip_flag", "manager_id"]
    first_seen = valued.groupBy("h_customer_pk", "hashdiff").agg(F.min(F.struct(*values)).alias("_f"))
    rows = first_seen.select("h_customer_pk", "hashdiff", *[F.col(f"_f.{v}").alias(v) for v in values])
    if existing is not None:
        rows = rows.join(existing.select("h_customer_pk", "hashdiff"), ["h_customer_pk", "hashdiff"], "left_anti")
    return _master_rows(rows)


def load_business_satellite_latest(hub: DataFrame, master: DataFrame) -> DataFrame:
    """Variant over the whole history that re-checks every customer each run against its latest version."""
    valued = _master_points(hub, master, None, until_next_load=False)
    before = F.lag("hashdiff").over(Window.partitionBy("h_customer_pk").orderBy("run"))
    changed = valued.withColumn("_prev", before).where(F.col("_prev").isNull() | (F.col("_prev") != F.col("hashdiff")))
    return _master_rows(changed)


# ---------------------------------------------------------------- effectivity and PIT

EFF_COLUMNS = ["h_order_pk", "record_source", "order_status", "effective_from", "load_ts", "effective_to"]


def effectivity_satellite(order_sat: DataFrame, order_link: DataFrame, since: datetime | None = None) -> DataFrame:
    """Status intervals per (order, record source), of all orders or of those with rows loaded from ``since`` on.

    An order without new versions or links keeps its intervals, so a merge needs the others alone.

    Only versions whose (order, record source) occurs in the link count; a
    semi join keeps an order linked to several customers from doubling its
    rows. Every stored version opens an interval, even with an unchanged status.
    """
    keys = ["h_order_pk", "record_source"]
    if since is not None:
        new = [df.where(F.col("load_ts") >= F.lit(since)).select(*keys) for df in (order_sat, order_link)]
        order_sat = order_sat.join(new[0].unionByName(new[1]).distinct(), keys, "left_semi")
    linked = order_sat.join(
        order_link.select("h_order_pk", "record_source").distinct(), ["h_order_pk", "record_source"], "left_semi"
    )
    versions = linked.select(
        "h_order_pk", "record_source", "order_status", F.col("load_ts").alias("effective_from")
    ).withColumn("load_ts", F.col("effective_from"))
    iv = validity_intervals(versions, ["h_order_pk", "record_source"], "effective_from", "effective_to", None)
    return iv.select(*EFF_COLUMNS)


PIT_CUSTOMER_COLUMNS = ["hk_customer", "as_of_ts", "core_load_ts", "contact_load_ts", "master_load_ts", "load_ts"]


def build_pit(
    sats: dict[str, DataFrame],
    key: str,
    out_key: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Point-in-time rows: at every instant any satellite changed, each satellite's version.

    The satellites' (key, load_ts) are unioned with one flag column each and
    grouped per instant; a running maximum per satellite gives the pointer
    (NULL before its first version). The window is partitioned by the key
    and holds one row per instant of that key. With ``existing``, only
    instants not stored yet are returned.
    """
    names = list(sats)
    parts = []
    for name, df in sats.items():
        cols = [F.col(key).alias(out_key), F.col("load_ts").alias("as_of_ts")]
        cols += [F.lit(n == name).alias(f"_is_{n}") for n in names]
        parts.append(df.select(*cols))
    timeline = parts[0]
    for p in parts[1:]:
        timeline = timeline.unionByName(p)
    instants = timeline.groupBy(out_key, "as_of_ts").agg(*[F.max(f"_is_{n}").alias(f"_is_{n}") for n in names])
    w = Window.partitionBy(out_key).orderBy("as_of_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pit = instants.select(
        out_key,
        "as_of_ts",
        *[F.max(F.when(F.col(f"_is_{n}"), F.col("as_of_ts"))).over(w).alias(f"{n}_load_ts") for n in names],
        F.col("as_of_ts").alias("load_ts"),
    )
    if existing is not None:
        pit = pit.join(existing.select(out_key, "as_of_ts"), [out_key, "as_of_ts"], "left_anti")
    return pit


def customer_pit(
    core: DataFrame, contact: DataFrame, master: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    pit = build_pit({"core": core, "contact": contact, "master": master}, "h_customer_pk", "hk_customer", existing)
    return pit.select(*PIT_CUSTOMER_COLUMNS)


PIT_ORDER_COLUMNS = ["h_order_pk", "record_source", "as_of_ts", "eff_load_ts", "load_ts"]


def build_interval_pit(eff: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """At every interval start, the interval of the same order and source in force.

    Intervals of an order don't overlap, so that is the one that starts.
    """
    keys = ["h_order_pk", "record_source"]
    start = F.col("effective_from")
    pit = eff.select(*keys, start.alias("as_of_ts"), F.col("load_ts").alias("eff_load_ts"), start.alias("load_ts"))
    if existing is not None:
        pit = pit.join(existing.select(*keys, "as_of_ts"), [*keys, "as_of_ts"], "left_anti")
    return pit.select(*PIT_ORDER_COLUMNS)


PIT_ORDER_CUSTOMER_COLUMNS = ["h_order_pk", "h_customer_pk", "record_source", "as_of_ts", "link_load_ts", "load_ts"]


def build_link_pit(link: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """At every link load, the latest row of that relationship loaded by then: the one just loaded."""
    keys = ["h_order_pk", "h_customer_pk", "record_source"]
    pit = link.select(*keys, *[F.col("load_ts").alias(c) for c in ("as_of_ts", "link_load_ts", "load_ts")]).distinct()
    if existing is not None:
        pit = pit.join(existing.select(*keys, "as_of_ts"), [*keys, "as_of_ts"], "left_anti")
    return pit.select(*PIT_ORDER_CUSTOMER_COLUMNS)
