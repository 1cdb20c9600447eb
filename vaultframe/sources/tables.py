"""Stored tables: a warehouse of Parquet directories with append, replace and upsert.

Plain Parquet has no transactions, so every write goes to a fresh directory
named by the load and a random suffix, and one numbered commit log names the
directories that hold each version of each table. Creating the next log file
is the commit, for all tables that a load has written: a load stopped at any
point leaves every table as it was, and readers never see tables of two loads
together. Overwriting a path that a plan is still reading is never needed.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultframe.functions.hashing import packed, unpacked

LOG_DIR = "_log"
BUCKET = "_bucket"
#: Into how many buckets a merged table is dealt unless the warehouse says otherwise.
DEFAULT_BUCKETS = 32
#: Hash keys are hex text, which zstd halves and the default codec leaves as it is.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Uses the checkpoint folder the session already names (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``). Only a local-mode session without
    one gets a fresh private folder; a cluster session must name a shared one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if configured:
            return configured
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = configured or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vaultframe-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_table(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as Parquet below the checkpoint folder and read them back.

    A join that reads them shuffles both of its sides plainly, so adaptive execution can
    split a hot key; a window right below a join would prevent that.
    """
    path = f"{checkpoint_root(rows.sparkSession).rstrip('/')}/vaultframe-{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class _FileSystem:
    """Small-file access through Hadoop's FileSystem API, for any scheme Spark can write."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.root = self._fs.makeQualified(self._path(root)).toString()

    def list_names(self, folder: str) -> list[str]:
        p = self._path(folder)
        if not self._fs.exists(p):
            return []
        return [st.getPath().getName() for st in self._fs.listStatus(p)]

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a new file; False when it already exists (another commit won).

        The text is written under another name first and then renamed, so a
        writer stopped part way leaves no half file. Loads of one warehouse
        must not overlap: object stores can't refuse a rename to a name that
        another load has just taken.
        """
        p = self._path(path)
        if self._fs.exists(p):
            return False
        part = self._path(f"{path}.{uuid.uuid4().hex}.part")
        out = self._fs.create(part, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return bool(self._fs.rename(part, p))


class Warehouse:
    """A folder of named tables, versioned by load tag, with atomic commits.

    The commit log ``_log/<n>.json`` lists changes: versions of tables (one per
    load tag; tags sort in load order) with the folders that they add, or
    versions that are given up. A log file describes only what its load changed,
    so its size doesn't depend on the length of the history. What is written
    inside ``transaction()`` is committed together at its end, or not at all;
    a write outside one is a commit of its own.

    Reading ``before=tag`` gives the table as it stood before that load, so
    a load stopped at any point and rerun with the same tag starts from the
    same state and commits the same contents. The log files are small and
    handled by the driver through Hadoop's FileSystem API; table data is read
    and written by Spark. On a cluster ``root`` must be a shared path.

    Merged tables are dealt into ``buckets`` folders by a hash of their first key
    column, and a merge rewrites only the buckets that its changes fall into.
    Choose the number so that a bucket of the largest table has a few gigabytes;
    a table keeps the number that it was first written with.

    A table may have a ``view``: SQL expressions that make the columns readers see from the
    stored ones. Hash keys hardly compress, so tables store the numbers behind them and derive
    the keys when they are read.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self._files = _FileSystem(spark, root.rstrip("/"))
        self.root = self._files.root.rstrip("/")
        self._committed: dict[str, list[dict]] = {}  # versions of each table, as of the log files read so far
        self._commits = 0
        self._pending: list[dict] | None = None  # changes of the open transaction
        self._made: set[str] = set()  # table folders that this object has written

    # ------------------------------------------------------------- commit log

    def _log_file(self, number: int) -> str:
        return f"{self.root}/{LOG_DIR}/{number:010d}.json"

    def _read_log(self) -> None:
        """Take in log files that were committed since the last look; they never change."""
        names = self._files.list_names(f"{self.root}/{LOG_DIR}")
        numbers = sorted(int(n[: -len(".json")]) for n in names if n.endswith(".json"))
        for number in numbers[self._commits :]:
            for change in json.loads(self._files.read_text(self._log_file(number))):
                self._committed[change["table"]] = _after(self._committed.get(change["table"], []), change)
            self._commits = number + 1

    @contextmanager
    def transaction(self) -> Iterator[Warehouse]:
        """Commit everything written inside at once; if it fails, nothing is.

        Reads through this object see what has been written so far, other
        readers only what is committed. A transaction inside another is part of it.
        """
        if self._pending is not None:
            yield self
            return
        self._read_log()
        self._pending = []
        try:
            yield self
            changes = self._pending
        finally:
            self._pending = None
        if changes and not self._files.create_text(self._log_file(self._commits), json.dumps(changes)):
            raise RuntimeError("another load has committed in the meantime; rerun this one")

    def _versions(self, name: str) -> list[dict]:
        if self._pending is None:
            self._read_log()
        versions = self._committed.get(name, [])
        for change in self._pending or []:
            if change["table"] == name:
                versions = _after(versions, change)
        return versions

    def _version(self, name: str, before: str | None = None) -> dict | None:
        versions = [v for v in self._versions(name) if before is None or v["tag"] < before]
        return versions[-1] if versions else None

    def _commit(self, name: str, tag: str, schema: T.StructType, parts: list[str], keeps: str, buckets: int | None = None, view: Sequence[str] = ()) -> DataFrame:
        """Add version ``tag``: new folders, besides ``all``, the ``others`` or ``none`` of the folders before.

        The others are those of buckets that aren't among the new folders.
        """
        with self.transaction():
            self._pending.append(
                {"table": name, "tag": tag, "schema": schema.jsonValue(), "parts": parts, "keeps": keeps, "buckets": buckets, "view": list(view)}
            )
            return self._read(self._version(name))

    # ------------------------------------------------------------- reading

    def exists(self, name: str, before: str | None = None) -> bool:
        return self._version(name, before) is not None

    def tags(self, name: str) -> list[str]:
        return [v["tag"] for v in self._versions(name)]

    def folders(self, name: str) -> list[str]:
        """The folders that hold the table's current rows."""
        version = self._version(name)
        return [] if version is None else list(version["parts"])

    def _stored(self, version: dict) -> DataFrame:
        schema = T.StructType.fromJson(version["schema"])
        if not version["parts"]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*version["parts"])

    def _read(self, version: dict) -> DataFrame:
        rows = self._stored(version)
        return rows.selectExpr(*version["view"]) if version.get("view") else rows

    def table(self, name: str, before: str | None = None) -> DataFrame | None:
        """The table's contents (as of before ``before``), or None."""
        version = self._version(name, before)
        return None if version is None else self._read(version)

    def stored(self, name: str, before: str | None = None) -> DataFrame | None:
        """As ``table``, with the stored columns instead of those of the view."""
        version = self._version(name, before)
        return None if version is None else self._stored(version)

    def added(self, name: str) -> DataFrame:
        """The rows that the latest append to a table brought, with the stored columns."""
        version = self._version(name)
        return self._stored({**version, "parts": version["parts"][-1:]})

    # ------------------------------------------------------------- writing

    def forget_from(self, name: str, tag: str = "") -> None:
        """Give up the versions of ``tag`` and later loads (all, if empty); their files stay."""
        if any(t >= tag for t in self.tags(name)):
            with self.transaction():
                self._pending.append({"table": name, "tag": tag})

    def _new_folder(self, name: str, tag: str) -> str:
        folder = f"{self.root}/{name}/{tag}-{uuid.uuid4().hex[:8]}"
        self._made.add(folder)
        return folder

    def rewrite(self, name: str, df: DataFrame) -> DataFrame:
        """Put ``df`` in place of the table and of all its earlier versions, to erase values from them.

        The old files stay until ``delete_old_copies``, which the transaction has to be committed for.
        """
        tag = self._version(name)["tag"]
        with self.transaction():
            self.forget_from(name)
            return self.replace(name, df, tag)

    def delete_old_copies(self, name: str) -> list[str]:
        """Delete folders of a table that hold none of its current rows, if this object wrote them.

        Returns those that other loads wrote: removing them is up to the owner of the warehouse.
        """
        if self._pending is not None:
            raise RuntimeError("old copies can only be deleted after the commit")
        parts = self.folders(name)
        folders = [f"{self.root}/{name}/{n}" for n in self._files.list_names(f"{self.root}/{name}")]
        old = [f for f in folders if not any(part == f or part.startswith(f"{f}/") for part in parts)]
        for folder in self._made.intersection(old):
            self._files.delete(folder)
        return sorted(set(old) - self._made)

    def replace(self, name: str, df: DataFrame, tag: str, view: Sequence[str] = ()) -> DataFrame:
        """Rebuild the table in full as version ``tag``."""
        path = self._new_folder(name, tag)
        df.write.parquet(path, mode="errorifexists", compression=COMPRESSION)
        return self._commit(name, tag, df.schema, [path], "none", view=view)

    def append(self, name: str, delta: DataFrame, tag: str, view: Sequence[str] = ()) -> DataFrame:
        """Insert-only write: version ``tag`` is the previous version plus the delta."""
        path = self._new_folder(name, tag)
        delta.write.parquet(path, mode="errorifexists", compression=COMPRESSION)
        return self._commit(name, tag, delta.schema, [path], "all", view=view)

    def _write_buckets(self, df: DataFrame, key: str, buckets: int, folder: str, hashes: Sequence[str]) -> list[str]:
        """Write rows dealt into buckets, and return the folders of those that have any."""
        dealt = df.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets))).withColumns({c: packed(c) for c in hashes})
        # few files for each bucket, but large buckets are still written by several tasks
        dealt.hint("rebalance", F.col(BUCKET)).withColumns({c: unpacked(c) for c in hashes}).write.parquet(folder, partitionBy=BUCKET, compression=COMPRESSION)
        return [f"{folder}/{n}" for n in sorted(self._files.list_names(folder)) if n.startswith(f"{BUCKET}=")]

    def merge_upsert(self, name: str, changes: DataFrame, keys: list[str], tag: str, hashes: Sequence[str] = (), view: Sequence[str] = ()) -> DataFrame:
        """Replace matched rows, insert the rest, delete nothing.

        ``hashes`` names columns of hash keys, which are packed while rows are dealt into
        buckets. ``changes`` must hold one row per key. They are computed and written once, which
        shows the buckets that they touch; only these are read, merged and written again.
        """
        before = self._version(name, tag)
        buckets = (before or {}).get("buckets") or self.buckets
        folder = self._new_folder(name, tag)
        if before is None:
            return self._commit(name, tag, changes.schema, self._write_buckets(changes, keys[0], buckets, folder, hashes), "none", buckets, view)
        staged = self._write_buckets(changes, keys[0], buckets, f"{folder}-changes", hashes)
        touched = {_bucket_of(part) for part in staged}
        old = [part for part in before["parts"] if before["buckets"] is None or _bucket_of(part) in touched]
        parts = []
        if staged:
            changed = self._stored({"schema": changes.schema.jsonValue(), "parts": staged})
            kept = self._stored({"schema": before["schema"], "parts": old}).join(changed.select(keys), keys, "left_anti")
            parts = self._write_buckets(kept.unionByName(changed), keys[0], buckets, folder, hashes)
        self._files.delete(f"{folder}-changes")
        return self._commit(name, tag, changes.schema, parts, "others" if before["buckets"] or not staged else "none", buckets if staged else before["buckets"], view)


def _bucket_of(part: str) -> str:
    return part.rsplit("/", 1)[-1]


def _after(versions: list[dict], change: dict) -> list[dict]:
    """The versions of a table after a change: it ends those of its own and later loads."""
    versions = [v for v in versions if v["tag"] < change["tag"]]
    if "schema" not in change:
        return versions
    before = versions[-1]["parts"] if versions else []
    if change["keeps"] == "none":
        before = []
    elif change["keeps"] == "others":
        new = {_bucket_of(part) for part in change["parts"]}
        before = [part for part in before if _bucket_of(part) not in new]
    return [*versions, {**{k: change[k] for k in ("tag", "schema", "buckets", "view")}, "parts": before + change["parts"]}]
