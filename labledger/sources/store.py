"""A thin versioned store over Parquet folders.

Parquet tables cannot be updated in place, and a job must never overwrite a
path its own plan is reading.  So every publish writes new folders, one per
table, and records them in a manifest written last: a batch whose manifest
rows are missing was never published, and readers never see it.  The new
tables, their audit rows and the rejected posts of one batch are recorded
in the same manifest write, so they appear together.

* ``snapshot``: the folder holds the whole table;
* ``append``: the folder holds rows added to the previous state;
* ``upsert:<key columns>``: the folder holds every row of the keys it
  touches; on read those keys' earlier rows are replaced by it.  Only the
  changed keys are written, so an update batch costs the size of its
  changes, and ``compact`` folds the deltas back into one snapshot.

A single writer per store is assumed.  The initial state points at the
source folder's files without copying them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from labledger.schemas import SCHEMAS
from labledger.sources.tables import Tables, table_path

MANIFEST_SCHEMA = StructType([
    StructField("batch_id", LongType()),
    StructField("name", StringType()),
    StructField("kind", StringType()),
    StructField("path", StringType()),
    StructField("published_at", TimestampType()),
    StructField("source", StringType()),
])


class Store:
    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh``: ``root`` is a new, empty folder, so there is nothing to read."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest: list[tuple] | None = [] if fresh else None
        self._sources: set[str] = set()

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> list[tuple]:
        """Published (batch_id, name, kind, path) rows, in batch order.

        The manifest holds one small row per table per batch, so reading it
        on the driver is cheap however large the tables are.  It is read
        once per ``Store`` and then kept up to date by this (single) writer.
        """
        if self._manifest is None:
            self._manifest = self._read_manifest()
        return list(self._manifest)

    def refresh(self) -> None:
        """Forget the cached manifest, to see batches published elsewhere."""
        self._manifest = None

    def _read_manifest(self) -> list[tuple]:
        try:
            df = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
            rows = df.select("batch_id", "name", "kind", "path", "source").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        self._sources = {r.source for r in rows if r.source}
        return sorted((r.batch_id, r.name, r.kind, r.path) for r in rows)

    def is_published(self, batch_id: int) -> bool:
        return any(b == batch_id for b, *_ in self.manifest())

    def is_handled(self, source: str) -> bool:
        """Whether what ``source`` names, such as a stream's micro-batch, was published."""
        self.manifest()
        return source in self._sources

    def next_batch_id(self) -> int:
        ids = [b for b, *_ in self.manifest()]
        return (max(ids) + 1) if ids else 0

    def seed_from(self, source_root: str, names: list[str]) -> None:
        """Start the store from tables in ``source_root`` (read in place)."""
        self._record(0, [(n, "snapshot", table_path(source_root, n)) for n in names])

    def publish(self, batch_id: int, frames: dict[str, tuple[str, DataFrame]],
                source: str | None = None) -> None:
        """Write each (kind, DataFrame) under the batch, then record them all.

        ``source`` names where the batch came from, for ``is_handled``; a
        batch whose source was handled is a replay and changes nothing.  Any
        other use of a published batch id is an error.

        The folders are written as concurrent Spark jobs; the manifest rows
        are written only after every folder is complete.
        """
        if source is not None and self.is_handled(source):
            return
        if self.is_published(batch_id):
            raise ValueError(f"batch {batch_id} is already published in {self.root}")
        entries = [(name, kind, f"{self.root}/{name}/batch={batch_id}")
                   for name, (kind, _) in frames.items()]

        def write(item):
            (_, df), (_, _, path) = item
            df.write.mode("overwrite").parquet(path)

        with ThreadPoolExecutor(max_workers=max(1, min(8, len(frames)))) as pool:
            list(pool.map(write, zip(frames.values(), entries)))
        self._record(batch_id, entries, source)

    def _record(self, batch_id: int, entries: list[tuple[str, str, str]], source: str | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(batch_id, n, k, p, now, source) for n, k, p in entries]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.manifest_path))
        if self._manifest is not None:
            self._manifest = sorted(self._manifest + [r[:4] for r in rows])
            self._sources |= {source} if source else set()

    def entries(self, name: str) -> list[tuple[str, str]]:
        """(kind, folder) entries making up the current state of ``name``."""
        out: list[tuple[str, str]] = []
        for _, n, kind, path in self.manifest():
            if n != name:
                continue
            out = [(kind, path)] if kind == "snapshot" else out + [(kind, path)]
        return out

    def paths(self, name: str) -> list[str]:
        return [path for _, path in self.entries(name)]

    def deltas_since_snapshot(self, name: str) -> int:
        return sum(1 for kind, _ in self.entries(name) if kind.startswith("upsert:"))

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(*paths)

    def read(self, name: str) -> DataFrame:
        """The current state: the snapshot, then appends and upserts in order.

        Consecutive appends are read in one scan.  An upsert removes the rows
        of its keys with an anti join whose other side is just the delta's
        distinct keys, then adds the delta's rows.
        """
        entries = self.entries(name)
        if not entries:
            raise KeyError(f"{name} is not in the store at {self.root}")
        state, pending = None, []
        for kind, path in entries:
            if not kind.startswith("upsert:"):
                pending.append(path)
                continue
            if pending:
                part = self._scan(name, pending)
                state = part if state is None else state.unionByName(part)
                pending = []
            keys = kind.split(":", 1)[1].split(",")
            delta = self._scan(name, [path])
            if state is not None:
                state = (state.join(delta.select(*keys).distinct(), keys, "left_anti")
                         .select(*delta.columns).unionByName(delta))
            else:
                state = delta
        if pending:
            part = self._scan(name, pending)
            state = part if state is None else state.unionByName(part)
        return state

    def compact(self, name: str, batch_id: int) -> None:
        """Publish the current state of ``name`` as one snapshot."""
        self.publish(batch_id, {name: ("snapshot", self.read(name))})

    def tables(self) -> Tables:
        """The current state of every table in the store."""
        names = {n for _, n, *_ in self.manifest()}
        return Tables(self.spark, None, {n: self.read(n) for n in names})


def open_store(spark: SparkSession, root: str, source_root: str | None = None,
               names: list[str] | None = None, fresh: bool = False) -> Store:
    """Open a store, seeding it from ``source_root`` when it is new."""
    store = Store(spark, root, fresh=fresh)
    if source_root is not None and not store.manifest():
        store.seed_from(source_root, names or [n for n in SCHEMAS if n != "laboratory_audit"])
    return store

