"""Which business keys still exist at their source, as a history of status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIVE, DELETED = "live", "deleted"
KEY = ["hash_key", "record_source"]


def status_changes(delivered: DataFrame, deleted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Statuses that a batch of runs gives to keys, where they differ from the key's previous one.

    ``delivered`` and ``deleted`` hold hash_key, record_source and load_ts, and may repeat. Within a run a
    deletion beats a delivery; a key that was never delivered by then has no status. ``existing`` is the
    history before the batch.
    """
    came = delivered.select(*KEY, "load_ts", F.lit(True).alias("known"), F.lit(False).alias("gone"))
    went = deleted.select(*KEY, "load_ts", F.lit(False).alias("known"), F.lit(True).alias("gone"))
    # one shuffle serves the grouping and the comparison between runs
    runs = came.unionByName(went).repartition(*KEY)
    runs = runs.groupBy(*KEY, "load_ts").agg(F.max("known").alias("known"), F.max("gone").alias("gone"))
    if existing is not None:
        # the status before the batch takes part as a run without a time, which sorts first
        touched = existing.join(runs.select(*KEY).distinct(), KEY, "left_semi")
        before = touched.groupBy(*KEY).agg((F.max_by("status", "load_ts") == DELETED).alias("gone"))
        runs = runs.unionByName(before.select(*KEY, F.lit(None).cast("timestamp").alias("load_ts"), F.lit(True).alias("known"), "gone"))
    in_order = Window.partitionBy(*KEY).orderBy("load_ts")
    known = runs.withColumn("known", F.max("known").over(in_order)).where("known")
    changes = known.withColumn("was_gone", F.lag("gone").over(in_order)).where("load_ts is not null and not gone <=> was_gone")
    return changes.select(*KEY, "load_ts", F.when(F.col("gone"), DELETED).otherwise(LIVE).alias("status"))


def given_up(status: DataFrame) -> DataFrame:
    """Keys whose latest status is deleted in every source that has delivered them.

    ``deleted_at`` is the run in which the last of these sources gave the key up.
    """
    latest = status.groupBy(*KEY).agg(F.max_by("status", "load_ts").alias("status"), F.max("load_ts").alias("load_ts"))
    keys = latest.groupBy("hash_key").agg(F.bool_and(F.col("status") == DELETED).alias("gone"), F.max("load_ts").alias("deleted_at"))
    return keys.where("gone").drop("gone")
