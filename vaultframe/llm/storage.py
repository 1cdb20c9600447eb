"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vaultframe.sources.tables import checkpoint_root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, still missing folder below the session's checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as Parquet and read them back: they are computed once, and a lost executor costs
    nothing but the tasks it was running. The files stay until the checkpoint folder is cleared."""
    path = work_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
