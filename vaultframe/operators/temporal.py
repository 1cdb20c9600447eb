"""Temporal building blocks: newest row per key, validity intervals, as-of and interval joins.

All of them partition by an entity key, so they scale with the number of
keys. Both joins first answer each distinct (key, time) that the left side
asks for, and then join the answers back by equality. So work grows with the
rows on both sides, however many versions a key has, and a key that holds a
large share of the left rows is split by adaptive execution's skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The open end of a half-open validity interval.
OPEN_END_DATE = "9999-12-31"
OPEN_END_TS = "9999-12-31 00:00:00"


def open_end_ts() -> Column:
    return F.lit(OPEN_END_TS).cast("timestamp")


def open_end_date() -> Column:
    return F.lit(OPEN_END_DATE).cast("date")


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (``QUALIFY row_number() = 1``).

    ``order`` lists sort expressions, for example ``[F.desc('load_ts'),
    F.desc('hashdiff')]``; it should be total so the choice is deterministic.
    Spark plans a partial top-1 (``WindowGroupLimit``) before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def last_per_day(df: DataFrame, keys: Sequence[str], ts: str, day_col: str = "day") -> DataFrame:
    """Last row per key and UTC calendar day of ``ts``."""
    with_day = df.withColumn(day_col, F.to_date(ts))
    return latest_per_key(with_day, [*keys, day_col], [F.desc(ts)])


def validity_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end_col: str = "valid_to",
    current_col: str | None = "is_current",
    open_end: Column | None = None,
) -> DataFrame:
    """Close each version at the next version's start; the last stays open.

    ``start`` must be unique per key. The open end defaults to
    ``9999-12-31 00:00:00`` (or the date, for a date column).
    """
    w = Window.partitionBy(*keys).orderBy(start)
    nxt = F.lead(start).over(w)
    if open_end is None:
        dtype = dict(df.dtypes)[start]
        open_end = open_end_date() if dtype == "date" else open_end_ts()
    out = df.withColumn("_next", nxt).withColumn(end_col, F.coalesce(F.col("_next"), open_end))
    if current_col:
        out = out.withColumn(current_col, F.col("_next").isNull())
    return out.drop("_next")


def _key_condition(left_keys: Sequence[str], right_keys: Sequence[str]) -> Column:
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        c = F.col(lk) == F.col(rk)
        cond = c if cond is None else cond & c
    return cond


def _attach(left: DataFrame, answers: DataFrame, on: Sequence[str], at: str, how: str) -> DataFrame:
    """Join ``answers`` (keys, ``_asked`` and the columns to add) to the left rows with their key and time."""
    names = {k: f"_r_{k}" for k in on}
    answers = answers.withColumnsRenamed(names)
    cond = _key_condition([*on, at], [*names.values(), "_asked"])
    return left.join(answers, cond, how).drop(*names.values(), "_asked")


# Cell widths of the time grid: powers of two of a microsecond, from 72 minutes to 36 years and all time.
GRID_LEVELS = (32, 35, 38, 41, 44, 47, 50, 63)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    at: str,
    start: str,
    end: str,
    how: str = "left",
) -> DataFrame:
    """Join where the keys match and ``start <= at < end`` (NULL ``end`` is open).

    ``on`` names key columns present on both sides; intervals of a key may overlap.
    Times lie on a grid whose cells come in several widths. An interval is entered
    where cells are at least as wide as it is long, so in two of them at most, however
    long it is or if it has no end. A time is looked up in its cell of each width, and
    so is compared only with intervals near it.
    """
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    length = F.when(F.col(end).isNotNull(), micros(end) - micros(start))
    level = F.lit(GRID_LEVELS[-1])
    for bits in GRID_LEVELS[-2::-1]:
        level = F.when(length <= 1 << bits, F.lit(bits)).otherwise(level)
    cell = lambda time: F.call_function("shiftright", time, F.col("_level"))
    entered = right.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))).withColumn("_level", level)
    cells = F.array_distinct(F.array(cell(micros(start)), cell(F.coalesce(micros(end) - 1, micros(start)))))
    # an interval without an end reaches from the cell of its start to that of all later times
    cells = F.when(F.col("_level") == GRID_LEVELS[-1], F.array(F.lit(0).cast("long"))).otherwise(cells)
    entered = entered.withColumn("_cell", F.explode(cells))

    asked = left.select(*on, F.col(at).alias("_asked")).distinct().withColumn("_level", F.explode(F.array(*map(F.lit, GRID_LEVELS))))
    looked = F.when(F.col("_level") == GRID_LEVELS[-1], F.lit(0).cast("long")).otherwise(cell(micros("_asked")))
    met = asked.withColumn("_cell", looked).join(entered, [*on, "_level", "_cell"])
    met = met.where((F.col("_asked") >= F.col(start)) & (F.col(end).isNull() | (F.col("_asked") < F.col(end))))
    return _attach(left, met.drop("_level", "_cell"), on, at, how)


def latest_at(asked: DataFrame, on: Sequence[str], at: str, sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """For every distinct key and time in ``asked``, the latest row of each source at or before that time.

    ``sources`` maps a name to a DataFrame, which has the key columns ``on`` and one row per
    key and time, and to its time column. Returns the keys, ``_asked`` and for each source a
    struct of its other columns (NULL if it has no such row). All sources and the times asked
    for go through one sorted stream per key, which holds each distinct time once per source.
    """
    others = {name: [c for c in df.columns if c not in on] for name, (df, _) in sources.items()}
    row = {name: F.struct(*others[name]) for name in sources}
    empty = {name: F.lit(None).cast(df.select(row[name].alias("r")).schema["r"].dataType) for name, (df, _) in sources.items()}
    stream = asked.select(*on, F.col(at).alias("_asked")).distinct().select("*", F.lit(True).alias("_wanted"), *[empty[n].alias(n) for n in sources])
    for name, (df, time) in sources.items():
        known = df.where(F.col(time).isNotNull())
        for k in on:
            known = known.where(F.col(k).isNotNull())
        columns = [(row[n] if n == name else empty[n]).alias(n) for n in sources]
        stream = stream.unionByName(known.select(*on, F.col(time).alias("_asked"), F.lit(False).alias("_wanted"), *columns))
    so_far = Window.partitionBy(*on).orderBy("_asked").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = stream.select(*on, "_asked", "_wanted", *[F.last(n, ignorenulls=True).over(so_far).alias(n) for n in sources])
    return found.where("_wanted").drop("_wanted")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_ts: str,
    right_ts: str,
    how: str = "left",
    right_order: Sequence[Column] | None = None,
) -> DataFrame:
    """Attach the latest right row with ``right_ts <= left_ts`` for the same key.

    ``on`` names key columns present on both sides; the other right columns
    are carried. When several right rows share a key and time, the first
    under ``right_order`` is used. ``how='left'`` keeps probes without a
    match (right columns NULL); ``how='inner'`` drops them. Right rows with
    a NULL key or time never match. The left side is read twice, so store it
    first if it is costly.
    """
    if right_order:
        right = latest_per_key(right, [*on, right_ts], list(right_order))
    found = latest_at(left, on, left_ts, {"_right": (right, right_ts)}).where("_right is not null")
    return _attach(left, found.select(*on, "_asked", "_right.*"), on, left_ts, how)


def high_water_mark(df: DataFrame | None, col: str, floor=None):
    """Greatest value of ``col``, or ``floor`` when the table is absent or empty."""
    if df is None:
        return floor
    value = df.agg(F.max(col)).first()[0]
    return floor if value is None else value


def since_watermark(df: DataFrame, col: str, mark) -> DataFrame:
    """Rows at or after ``mark`` (inclusive); all rows when ``mark`` is None."""
    return df if mark is None else df.where(F.col(col) >= F.lit(mark))


def after_watermark(df: DataFrame, col: str, mark) -> DataFrame:
    """Rows strictly after ``mark``; all rows when ``mark`` is None."""
    return df if mark is None else df.where(F.col(col) > F.lit(mark))


def first_successor(current: DataFrame, new: DataFrame, keys: Sequence[str], start: str) -> DataFrame:
    """Per open version in ``current``, the earliest later ``start`` in ``new``.

    Returns ``keys, start, next_start``. The join is on the key plus a
    later-start condition; the minimum is a partial aggregate.
    """
    n = new.select(*keys, F.col(start).alias("_n_start"))
    for k in keys:
        n = n.withColumnRenamed(k, f"_n_{k}")
    cond = _key_condition(keys, [f"_n_{k}" for k in keys]) & (F.col("_n_start") > F.col(start))
    return (
        current.select(*keys, start)
        .join(n, cond, "inner")
        .groupBy(*keys, start)
        .agg(F.min("_n_start").alias("next_start"))
    )


def ts_literal(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")
