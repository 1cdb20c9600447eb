"""Keep a current-state customer table from a stream of landed customer files.

The landing folder is read with Structured Streaming's file source; each
micro-batch is handled by ``foreachBatch``:

1. its rows are added to a table of all landed rows, and its files (rows that
   share ``extract_ts, arrived_at``) to a log; a file may come in several parts;
2. the admission rule decides over all files of the log, by arrival time;
3. the accepted rows and the stored rows of the same customers are reduced to
   one per (c_custkey, source_system), the row of the latest file, repeats in
   a file broken by the greatest contact then core fingerprint, and upserted;
4. if a file that was handled out of order changes an earlier decision, the
   table is built again from the accepted landed rows instead.

All writes are versioned by the micro-batch's tag, so a batch replayed after
a stop recomputes from the state before it and commits the same result; the
stream checkpoint keeps a committed batch from running again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.functions.times import from_micros, micros
from vaultframe.operators.temporal import latest_per_key
from vaultframe.plans.feed_queries import SNAPSHOT_COLUMNS, customer_rows_with_fingerprints
from vaultframe.sources.feeds import CUSTOMER_FEED, conform
from vaultframe.sources.tables import Warehouse

CURRENT_TABLE = "customer_current"
FILE_LOG = "customer_file_log"
LANDED_TABLE = "customer_landed"
KEYS = ["c_custkey", "source_system"]


def _decide(files: list[tuple[datetime, datetime]], seen_max: datetime | None) -> list[tuple[datetime, datetime, bool]]:
    """Admission of new files given the greatest extract_ts of files that arrived before them."""
    out = []
    by_arrival: dict[datetime, list[datetime]] = {}
    for extract_ts, arrived_at in files:
        by_arrival.setdefault(arrived_at, []).append(extract_ts)
    running = seen_max
    for arrived_at in sorted(by_arrival):
        extracts = by_arrival[arrived_at]
        for extract_ts in sorted(extracts):
            out.append((extract_ts, arrived_at, running is None or extract_ts > running))
        top = max(extracts)
        running = top if running is None or top > running else running
    return out


def _latest(rows: DataFrame) -> DataFrame:
    """One row per customer and source system: that of the latest file."""
    order = [F.desc("extract_ts"), F.desc("hd_customer_contact"), F.desc("hd_customer_core")]
    return latest_per_key(customer_rows_with_fingerprints(rows.select(*SNAPSHOT_COLUMNS)), KEYS, order).select(*SNAPSHOT_COLUMNS)


def apply_customer_files(spark: SparkSession, warehouse: Warehouse, batch: DataFrame, tag: str) -> None:
    """Admit the files of one micro-batch and bring the current table up to date."""
    file_key = ["extract_ts", "arrived_at"]
    new = [tuple(map(from_micros, r)) for r in batch.select(*map(micros, file_key)).distinct().collect()]
    if not new:
        return
    log = warehouse.table(FILE_LOG, before=tag)
    rows = [] if log is None else log.select(*map(micros, file_key), "accepted").collect()
    before = {(from_micros(r[0]), from_micros(r[1])): r[2] for r in rows}
    decisions = _decide(sorted({*before, *new}), None)
    landed = warehouse.append(LANDED_TABLE, batch, tag)
    decided = spark.createDataFrame(decisions, "extract_ts timestamp, arrived_at timestamp, accepted boolean")
    accepted = decided.where("accepted").select(*file_key)
    if any(before.get((e, a), ok) != ok for e, a, ok in decisions):
        warehouse.replace(CURRENT_TABLE, _latest(landed.join(accepted, file_key, "left_semi")), tag)
    else:
        rows = batch.join(accepted, file_key, "left_semi").select(*SNAPSHOT_COLUMNS)
        current = warehouse.table(CURRENT_TABLE, before=tag)
        if current is not None:
            rows = rows.unionByName(current.join(rows.select(*KEYS).distinct(), KEYS, "left_semi"))
        warehouse.merge_upsert(CURRENT_TABLE, _latest(rows), KEYS, tag)
    warehouse.replace(FILE_LOG, decided, tag)


def customer_current_upsert(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    file_glob: str = "customer_feed*",
    files_per_batch: int = 1,
) -> DataFrame:
    """Run the stream over every file landed so far (``availableNow``) and return the table.

    Rerunning with the same warehouse resumes from the stream checkpoint and
    applies only files that landed since.
    """
    stream = (
        spark.readStream.format("parquet")
        .schema(CUSTOMER_FEED)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(f"{landing_dir.rstrip('/')}/{file_glob}")
    )

    def handle(batch: DataFrame, epoch_id: int) -> None:
        with warehouse.transaction():
            apply_customer_files(spark, warehouse, conform(batch, CUSTOMER_FEED), f"{epoch_id:012d}")

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{warehouse.root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = warehouse.table(CURRENT_TABLE)
    if current is None:
        return spark.createDataFrame([], conform(spark.createDataFrame([], CUSTOMER_FEED), CUSTOMER_FEED).select(*SNAPSHOT_COLUMNS).schema)
    return current
