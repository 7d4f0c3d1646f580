"""The pipeline's steps as resumable Structured Streaming queries.

Landing logs are read as file streams in landing order. Each micro-batch is
handed to ``foreachBatch``, which runs the same batch operators as the
scheduled jobs and writes the batch's output under its epoch id:

* ``validate_stream``: rejects not yet quarantined become open entries;
* ``upsert_stream``: the batch's latest candidates are merged into silver;
* ``history_stream``: every landing in the batch is snapshotted, in order.

Stream progress lives in the query's checkpoint. Replaying an epoch after a
failure rewrites that epoch's own quarantine entries. Tables are extended from
their newest version, whoever wrote it, by rewriting only the buckets of the keys
that changed. The merge and snapshot rules ignore what they have already absorbed,
so a replay writes nothing. No
event-time watermark is used: the merge must see late rows, not drop them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import candidates
from strata.plans.jobs import merge_history, merge_silver, new_rejects, quarantine_rows
from strata.plans.store import WarehouseStore
from strata.sources.tables import hadoop_path, table_path
from strata.spec import BRONZE_SCHEMA, CUSTOMERS, DEFAULT_SOURCE_SYSTEM, ENTITIES


def log_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landing log as a file stream: ``bronze_<name>.parquet`` in ``folder``, a file or a directory of files, or else ``bronze_<name>``."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = table_path(spark, folder, f"bronze_{name}")
    path, files = hadoop_path(spark, location)
    if files.getFileStatus(path).isDirectory():
        return reader.option("recursiveFileLookup", "true").parquet(location)
    return reader.option("pathGlobFilter", os.path.basename(location)).parquet(folder)  # a stream watches a directory


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def validate_stream(store: WarehouseStore, logs_folder: str, checkpoint: str, now: dt.datetime,
                    source_system: str = DEFAULT_SOURCE_SYSTEM, files_per_batch: int | None = None) -> dict:
    """Validate all five logs as streams, quarantining rejects not listed yet.

    Every micro-batch records one validation attempt in the run log with the
    rows it inspected and those it wrote to the quarantine.
    Returns per log the (epoch, inspected, rejected) of each batch this run.
    """
    spark = store.spark
    counts: dict[str, list] = {}
    for name in ENTITIES:
        def handle(batch: DataFrame, epoch: int, name=name) -> None:
            tag = f"stream-{name}-{epoch}"
            started = dt.datetime.now(dt.timezone.utc)
            fresh = new_rejects(batch, store.quarantine(exclude_batch=tag), name)
            store.append_quarantine(tag, quarantine_rows(fresh, name, store.quarantine_base(), 0, now, source_system),
                                    lane=f"stream-{name}")
            inspected, rejected = batch.count(), store.quarantine_batch(tag).count()
            store.record_attempt(tag, {
                "run_id": f"stream__{epoch}", "dag_id": None, "task_id": f"validate_{name}.{source_system}",
                "try_number": 1, "stage": "validation", "source_system": source_system, "resource": name,
                "status": "success", "started_at": started, "finished_at": dt.datetime.now(dt.timezone.utc),
                "rows_inspected": inspected, "rows_rejected": rejected})
            counts.setdefault(name, []).append((epoch, inspected, rejected))
        _run(log_stream(spark, logs_folder, name, files_per_batch), handle, os.path.join(checkpoint, name))
    return counts


def upsert_stream(store: WarehouseStore, logs_folder: str, checkpoint: str, name: str = "orders",
                  files_per_batch: int | None = None) -> DataFrame:
    """Keep ``silver_<name>`` current from its log read as a stream; returns the final table."""
    spark = store.spark

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_silver(store, name, batch, epoch + 1)

    _run(log_stream(spark, logs_folder, name, files_per_batch), handle, checkpoint)
    return store.table(f"silver_{name}")


def history_stream(store: WarehouseStore, logs_folder: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Extend customer history from the customers log read as a stream, one snapshot per landing."""
    spark = store.spark

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_history(store, candidates(batch, store.quarantine(), CUSTOMERS), epoch + 1)

    _run(log_stream(spark, logs_folder, CUSTOMERS.name, files_per_batch), handle, checkpoint)
    return store.table("customer_history")


def stream_added(store: WarehouseStore) -> DataFrame:
    """Every quarantine entry the validation streams added."""
    return store.quarantine_added_where(F.col("batch").startswith("stream-"))
