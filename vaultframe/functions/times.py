"""Instants between Spark and Python, independent of the time zone of the driver's machine."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def instant(value: datetime) -> datetime:
    """The time in UTC; a time without a zone is taken as UTC."""
    return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)


def micros(column: str) -> Column:
    """Microseconds since 1970 of a timestamp column, to be collected and read with ``from_micros``.

    Collected timestamps would be local times, of which one hour a year occurs twice.
    """
    return F.unix_micros(F.col(column)).alias(column)


def from_micros(value: int) -> datetime:
    return _EPOCH + timedelta(microseconds=value)


def distinct_instants(rows: DataFrame, column: str) -> list[datetime]:
    """The distinct times in a column, in order; for load times and the like, which are few."""
    return sorted(from_micros(r[0]) for r in rows.select(micros(column)).distinct().collect() if r[0] is not None)


def latest_instant(rows: DataFrame, column: str) -> datetime | None:
    """The greatest time in a column."""
    value = rows.agg(F.unix_micros(F.max(column))).first()[0]
    return None if value is None else from_micros(value)
