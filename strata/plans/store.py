"""A writable warehouse folder.

Layout under ``root`` (all Parquet):

* ``bronze_<entity>/batch=<id>/``: landing logs, append-only; a batch is
  written whole with dynamic partition overwrite, so a retried batch replaces
  its own earlier attempt instead of adding copies;
* ``quarantine_added/batch=<id>/`` and ``quarantine_resolved/batch=<id>/``:
  new entries and status changes, folded on read;
* ``marks/batch=<id>/``: progress marks per (stage, source, resource), the
  latest recorded one wins;
* ``pipeline_runs/batch=<id>/``: task-attempt events (start, finish), folded
  per attempt on read;
* ``<table>/v=<version>/``: silver, history and gold tables; each rewrite is
  a new version and readers take the newest committed one, so a table is
  never overwritten while a plan reads it;
* ``<table>/v=<version>/buckets=<n>/bucket=<b>/``: silver and history, divided by a
  hash of their key. ``<table>/m=<version>/`` holds the buckets that a merge rewrote.
  Each bucket is read from where it was last written. Rows that never change again
  (closed versions of a customer) are in bucket -1, to which merges only add.

An optional ``seed`` folder supplies the initial contents (operational
tables, logs, quarantine and run log) without being written to.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.quarantine import next_id
from strata.sources.tables import (hadoop_path, read_bronze, read_pipeline_runs, read_quarantine, read_source,
                                   table_path)
from strata.spec import BRONZE_SCHEMA, CUSTOMERS, ENTITIES, PIPELINE_RUNS_SCHEMA, QUARANTINE_SCHEMA

# Tables that merges keep up to date, with the key whose hash gives a row's bucket.
MERGE_KEYS = {f"silver_{e.name}": e.key for e in ENTITIES.values()} | {"customer_history": CUSTOMERS.key}
# Rows of such a table that no merge changes again.
FINAL_ROWS = {"customer_history": "valid_to is not null"}
FINAL = -1
# A bucket holds about this many bytes of the logs, within the bounds on the number of buckets.
BYTES_PER_BUCKET, FEWEST_BUCKETS, MOST_BUCKETS = 1 << 30, 16, 8192
# A read lists the folders of every merge since the table was last written whole, so one merge in so many does that.
MERGES_PER_REWRITE = 100

MARKS_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()), T.StructField("source_system", T.StringType()),
    T.StructField("resource", T.StringType()), T.StructField("mark_ts", T.TimestampType()),
    T.StructField("mark_num", T.LongType()), T.StructField("recorded_at", T.TimestampType()),
    T.StructField("covers", T.StringType())])
RESOLUTION_SCHEMA = T.StructType([
    T.StructField("quarantine_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("resolved_at", T.TimestampType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a path (file or folder); 0 when it does not exist."""
    p, fs = hadoop_path(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root
        self.seed = seed

    def _dir(self, name: str) -> str:
        return os.path.join(self.root, name)

    # Tables written by several concurrent jobs keep one lane folder per writer.
    LANED = ("quarantine_added", "quarantine_resolved", "marks", "pipeline_runs")

    def _read_with_batch(self, name: str, schema: T.StructType) -> DataFrame:
        extra = [T.StructField("lane", T.StringType())] if name in self.LANED else []
        full = T.StructType(list(schema.fields) + extra + [T.StructField("batch", T.StringType())])
        df = self.spark.read.schema(full).parquet(self._dir(name))
        return df.drop("lane") if extra else df

    def _appended(self, name: str, schema: T.StructType, exclude_batch: str | None = None) -> DataFrame | None:
        if not list_dirs(self.spark, self._dir(name)):
            return None
        df = self._read_with_batch(name, schema)
        if exclude_batch is not None:
            df = df.where(F.col("batch") != F.lit(exclude_batch))
        return df.drop("batch")

    def _append(self, name: str, batch: str, df: DataFrame, lane: str | None = None) -> None:
        """Write ``df`` as batch ``batch``, replacing an earlier attempt of the same batch.

        Laned tables get a folder per ``lane`` so that concurrent jobs (one per
        source) never commit into the same output folder.
        """
        path = self._dir(name)
        if name in self.LANED:
            path = os.path.join(path, f"lane={lane or 'main'}")
        (df.withColumn("batch", F.lit(batch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))

    def _empty(self, schema) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def log_bytes(self) -> int:
        """Bytes held by all landing logs (seed and appended batches)."""
        total = 0
        for name in ENTITIES:
            total += total_bytes(self.spark, self.log_path(name))
            if self.seed:
                total += total_bytes(self.spark, table_path(self.spark, self.seed, f"bronze_{name}"))
        return total

    # Operational tables (read only).
    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.seed, name)

    # Landing logs.
    def log(self, name: str, exclude_batch: str | None = None) -> DataFrame:
        parts = []
        if self.seed:
            parts.append(read_bronze(self.spark, self.seed, name))
        added = self._appended(f"bronze_{name}", BRONZE_SCHEMA, exclude_batch)
        if added is not None:
            parts.append(added)
        return reduce(DataFrame.unionByName, parts) if parts else self._empty(BRONZE_SCHEMA)

    def log_path(self, name: str) -> str:
        return self._dir(f"bronze_{name}")

    def log_batch(self, name: str, batch: str) -> DataFrame:
        """The rows one batch appended to a log (none when it landed nothing)."""
        if not list_dirs(self.spark, self._dir(f"bronze_{name}")):
            return self._empty(BRONZE_SCHEMA)
        return self._batch_rows(f"bronze_{name}", BRONZE_SCHEMA, batch)

    def _batch_rows(self, name: str, schema: T.StructType, batch: str) -> DataFrame:
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])
        return (self.spark.read.schema(with_batch).parquet(self._dir(name))
                .where(F.col("batch") == F.lit(batch)).drop("batch"))

    def append_log(self, name: str, batch: str, rows: DataFrame) -> None:
        self._append(f"bronze_{name}", batch, rows.select("ingestion_id", "ingested_at", "payload"))

    # Quarantine.
    def quarantine(self, exclude_batch: str | None = None) -> DataFrame:
        """Entries with their latest status; ``exclude_batch`` leaves out one batch's additions."""
        parts = []
        if self.seed:
            parts.append(read_quarantine(self.spark, self.seed))
        added = self._appended("quarantine_added", QUARANTINE_SCHEMA, exclude_batch)
        if added is not None:
            parts.append(added)
        entries = reduce(DataFrame.unionByName, parts) if parts else self._empty(QUARANTINE_SCHEMA)
        resolved = self._appended("quarantine_resolved", RESOLUTION_SCHEMA)
        if resolved is None:
            return entries
        latest = resolved.groupBy("quarantine_id").agg(
            F.max(F.struct("resolved_at", "status")).alias("_r"))
        return (entries.join(latest, "quarantine_id", "left")
                .withColumn("status", F.coalesce(F.col("_r.status"), F.col("status")))
                .withColumn("resolved_at", F.coalesce(F.col("_r.resolved_at"), F.col("resolved_at")))
                .select(*QUARANTINE_SCHEMA.fieldNames()))

    def quarantine_base(self) -> int:
        """One above the largest id of the seed's quarantine.

        It never changes, so ids derived from it and from a landing's own id can't
        meet, whichever job or stream adds an entry and however often.
        """
        return next_id(read_quarantine(self.spark, self.seed)) if self.seed else 1

    def append_quarantine(self, batch: str, rows: DataFrame, lane: str | None = None) -> None:
        self._append("quarantine_added", batch, rows.select(*QUARANTINE_SCHEMA.fieldNames()), lane)

    def quarantine_added_where(self, condition) -> DataFrame:
        """The entries added by the batches that satisfy ``condition`` (on the ``batch`` column)."""
        if not list_dirs(self.spark, self._dir("quarantine_added")):
            return self._empty(QUARANTINE_SCHEMA)
        return self._read_with_batch("quarantine_added", QUARANTINE_SCHEMA).where(condition).drop("batch")

    def quarantine_batch(self, batch: str) -> DataFrame:
        """The entries one batch added."""
        return self.quarantine_added_where(F.col("batch") == F.lit(batch))

    def append_resolutions(self, batch: str, rows: DataFrame) -> None:
        self._append("quarantine_resolved", batch, rows.select("quarantine_id", "status", "resolved_at"), "resolve")

    # Progress marks.
    def marks(self) -> DataFrame:
        added = self._appended("marks", MARKS_SCHEMA)
        if added is None:
            return self.spark.createDataFrame([], MARKS_SCHEMA)
        latest = added.groupBy("stage", "source_system", "resource").agg(
            F.max(F.struct("recorded_at", "mark_ts", "mark_num")).alias("_m"))
        return latest.select("stage", "source_system", "resource", "_m.mark_ts", "_m.mark_num",
                             "_m.recorded_at")

    def mark(self, stage: str, source_system: str, resource: str):
        rows = (self.marks().where((F.col("stage") == stage) & (F.col("source_system") == source_system)
                                   & (F.col("resource") == resource)).collect())
        return (rows[0]["mark_ts"], rows[0]["mark_num"]) if rows else (None, None)

    def set_mark(self, batch: str, stage: str, source_system: str, resource: str,
                 mark_ts: dt.datetime | None = None, mark_num: int | None = None,
                 recorded_at: dt.datetime | None = None, covers: str | None = None) -> None:
        """Record a mark; ``covers`` names the log batch whose landing it accounts for."""
        row = [(stage, source_system, resource, mark_ts, mark_num, recorded_at or dt.datetime.now(dt.timezone.utc),
                covers)]
        self._append("marks", f"{batch}-{stage}-{resource}", self.spark.createDataFrame(row, MARKS_SCHEMA), resource)

    def covered_batches(self, stage: str, resource: str) -> set[str]:
        """Log batches already accounted for by a recorded mark of ``stage``."""
        added = self._appended("marks", MARKS_SCHEMA)
        if added is None:
            return set()
        rows = (added.where((F.col("stage") == stage) & (F.col("resource") == resource)
                            & F.col("covers").isNotNull()).select("covers").distinct().collect())
        return {r["covers"] for r in rows}

    def log_batches(self, name: str) -> list[str]:
        """Names of the batches appended to a log."""
        return [d[len("batch="):] for d in list_dirs(self.spark, self._dir(f"bronze_{name}"))
                if d.startswith("batch=")]

    def seed_log(self, name: str) -> DataFrame | None:
        if self.seed:
            return read_bronze(self.spark, self.seed, name)
        return None

    def log_batches_rows(self, name: str, batches: list[str]) -> DataFrame | None:
        """The rows of the given batches of a log (partition-pruned), or None when there are none."""
        if not batches:
            return None
        with_batch = T.StructType(list(BRONZE_SCHEMA.fields) + [T.StructField("batch", T.StringType())])
        return (self.spark.read.schema(with_batch).parquet(self._dir(f"bronze_{name}"))
                .where(F.col("batch").isin(batches)).drop("batch"))

    # Run log.
    def pipeline_runs(self) -> DataFrame:
        parts = []
        if self.seed:
            parts.append(read_pipeline_runs(self.spark, self.seed))
        added = self._appended("pipeline_runs", PIPELINE_RUNS_SCHEMA)
        if added is not None:
            key = ["run_id", "task_id", "try_number"]
            rest = [c for c in PIPELINE_RUNS_SCHEMA.fieldNames() if c not in key]
            folded = added.groupBy(*key).agg(F.max(F.struct(
                F.col("finished_at").isNotNull().alias("_done"), *[F.col(c) for c in rest])).alias("_a"))
            parts.append(folded.select(*key, *[F.col(f"_a.{c}").alias(c) for c in rest])
                         .select(*PIPELINE_RUNS_SCHEMA.fieldNames()))
        return reduce(DataFrame.unionByName, parts) if parts else self._empty(PIPELINE_RUNS_SCHEMA)

    def record_attempt(self, event_id: str, row: dict) -> None:
        values = [tuple(row.get(c) for c in PIPELINE_RUNS_SCHEMA.fieldNames())]
        self._append("pipeline_runs", event_id, self.spark.createDataFrame(values, PIPELINE_RUNS_SCHEMA),
                     row.get("resource"))

    # Versioned tables.
    def _current(self, name: str) -> list[str]:
        """Folders of the newest whole version and the merges after it, oldest first; none without a table."""
        found: list[str] = []
        dirs = [d for d in list_dirs(self.spark, self._dir(name)) if d.startswith(("v=", "m="))]
        for d in sorted(dirs, key=lambda d: int(d[2:]), reverse=True):
            if path_exists(self.spark, os.path.join(self._dir(name), d, "_SUCCESS")):
                found.insert(0, d)
                if d.startswith("v="):
                    return found
        return []

    def versions(self, name: str) -> list[int]:
        return sorted(int(d[2:]) for d in list_dirs(self.spark, self._dir(name)) if d.startswith(("v=", "m="))
                      and path_exists(self.spark, os.path.join(self._dir(name), d, "_SUCCESS")))

    def has_table(self, name: str) -> bool:
        return bool(self._current(name))

    def _bucket_folders(self, name: str) -> tuple[int, dict[int, list[str]]]:
        """The number of buckets (0: the table isn't divided) and the folders that hold each."""
        count, folders = 0, {}
        for version in self._current(name):
            path = os.path.join(self._dir(name), version)
            for parent in [d for d in list_dirs(self.spark, path) if d.startswith("buckets=")]:
                count = int(parent.split("=")[1])
                for d in list_dirs(self.spark, os.path.join(path, parent)):
                    bucket, earlier = int(d.split("=")[1]), folders.get(int(d.split("=")[1]), [])
                    folders[bucket] = (earlier if bucket == FINAL else []) + [os.path.join(path, parent, d)]
        return count, folders

    def table(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """The table's rows; with ``like``, only the changeable ones in the buckets that the keys of ``like`` fall in."""
        current = self._current(name)
        if not current:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        count, folders = self._bucket_folders(name)
        if not count:
            return self.spark.read.parquet(os.path.join(self._dir(name), current[0]))
        schema = self.spark.read.parquet(next(iter(folders.values()))[0]).schema
        if like is not None:
            touched = {r[0] for r in like.select(self._bucket(name, count)).distinct().collect()}  # at most MOST_BUCKETS numbers
            folders = {b: paths for b, paths in folders.items() if b in touched}
        paths = [path for found in folders.values() for path in found]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self._empty(schema)

    def _bucket(self, name: str, count: int):
        return F.pmod(F.xxhash64(F.col(MERGE_KEYS[name]).cast("string")), F.lit(count)).cast("int")

    def write_table(self, name: str, df: DataFrame, version: int, merged: bool = False) -> DataFrame:
        """Write ``df`` as a new version (at least ``version``, above every existing one); read the table back.

        A plan may read the table's current version while this writes the
        next one, so a merge never overwrites its own input. With ``merged``, ``df``
        replaces only the buckets it has rows in: it must hold all their changeable rows.
        """
        current = self._current(name)
        if current:
            version = max(version, int(current[-1][2:]) + 1)
        path = os.path.join(self._dir(name), f"{'m' if merged else 'v'}={version}")
        if name not in MERGE_KEYS:
            df.write.mode("overwrite").parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)
        count = self._bucket_folders(name)[0] if merged else min(max(self.log_bytes() // BYTES_PER_BUCKET, FEWEST_BUCKETS), MOST_BUCKETS)
        bucket = self._bucket(name, count)
        final = F.expr(FINAL_ROWS.get(name, "false"))
        (df.repartition(bucket).withColumns({"buckets": F.lit(count), "bucket": F.when(final, FINAL).otherwise(bucket)})
         .write.mode("overwrite").partitionBy("buckets", "bucket").parquet(path))
        if not merged and not list_dirs(self.spark, path):  # no rows: a file is needed that tells the columns
            self._empty(df.schema).write.mode("overwrite").parquet(path)
        if len(current) >= MERGES_PER_REWRITE and merged:
            return self.write_table(name, self.table(name), version + 1)
        return self.table(name)

    def merge_table(self, name: str, incoming: DataFrame, version: int, newer, merge) -> DataFrame:
        """Bring ``incoming`` rows into a table, reading and writing only the buckets of their keys.

        ``newer(incoming, stored)`` gives the rows that change the stored ones and
        ``merge(stored, changes)`` the new rows for their buckets. Rows that were merged
        before change nothing, and then nothing is written.
        """
        if not self._bucket_folders(name)[0]:  # no rows so far, or written before the table was divided
            stored = self.write_table(name, self.table(name), version)
            if not self._bucket_folders(name)[0]:
                return self.write_table(name, merge(stored, newer(incoming, stored)), version)
        incoming = incoming.persist()
        changes = newer(incoming, self.table(name, incoming)).persist()
        try:
            if not changes.isEmpty():
                self.write_table(name, merge(self.table(name, changes), changes), version, True)
        finally:
            changes.unpersist()
            incoming.unpersist()
        return self.table(name)


def run_version(now: dt.datetime) -> int:
    """A table version number that rises with the run's start time."""
    return int(now.timestamp() * 1000)


ALL_ENTITIES = tuple(ENTITIES)
