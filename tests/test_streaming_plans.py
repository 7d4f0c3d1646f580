"""Streaming equals batch across batch splits and restarts; plans stay JVM-side and balanced."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from strata import catalog
from strata.operators.history import snapshot_history
from strata.operators.merge import candidates, silver
from strata.operators.validate import validate
from strata.plans.store import WarehouseStore
from strata.sources.tables import read_bronze, read_quarantine
from strata.spec import CUSTOMERS, ENTITIES
from strata.streaming import jobs as S

UTC = dt.timezone.utc


def _split_log(spark, folder: str, name: str, parts: int):
    """The log cut into ``parts`` ranges of ingestion id; returns a fresh folder and the range frames."""
    out = tempfile.mkdtemp(prefix="strata-logs-", dir="/tmp")
    log = read_bronze(spark, folder, name)
    bounds = log.approxQuantile("ingestion_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    frames = []
    for i in range(parts):
        part = log
        if edges[i] is not None:
            part = part.where(F.col("ingestion_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("ingestion_id") <= edges[i + 1])
        frames.append(part)
    return out, frames


def _publish(out: str, name: str, index: int, frame) -> None:
    """Land one range as a new file group of the log folder the stream watches."""
    frame.coalesce(1).write.parquet(os.path.join(out, f"bronze_{name}", f"part-{index}"))


def test_upsert_stream_restarts_and_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out, parts = _split_log(spark, folder, "orders", 3)
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="strata-store-", dir="/tmp"), seed=folder)
    checkpoint = os.path.join(out, "checkpoint")
    _publish(out, "orders", 0, parts[0])
    S.upsert_stream(store, out, checkpoint, "orders", files_per_batch=1)
    for i, p in enumerate(parts[1:], start=1):
        _publish(out, "orders", i, p)
    final = S.upsert_stream(store, out, checkpoint, "orders", files_per_batch=1)   # restart, two more batches
    expected = silver(read_bronze(spark, folder, "orders"), read_quarantine(spark, folder), ENTITIES["orders"])
    assert sorted(final.collect()) == sorted(expected.collect())
    assert len(store.versions("silver_orders")) == 3


def test_history_stream_equals_snapshot(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out, parts = _split_log(spark, folder, "customers", 3)
    for i, p in enumerate(parts):
        _publish(out, "customers", i, p)
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="strata-store-", dir="/tmp"), seed=folder)
    got = S.history_stream(store, out, os.path.join(out, "checkpoint"), files_per_batch=1)
    cands = candidates(read_bronze(spark, folder, "customers"), read_quarantine(spark, folder), CUSTOMERS)
    expected = snapshot_history(cands, CUSTOMERS.key)
    def key(r):
        return r.customer_id, r.valid_from
    assert sorted(got.collect(), key=key) == sorted(expected.collect(), key=key)


def test_streams_read_logs_stored_as_directories_of_files(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ENTITIES:
        read_bronze(spark, folder, name).repartition(3).write.parquet(str(tmp_path / f"bronze_{name}.parquet"))
    read_quarantine(spark, folder).write.parquet(str(tmp_path / "quarantine.parquet"))
    for query in (catalog.stream_customer_history, catalog.stream_upsert_orders):
        expected = sorted(map(str, query(spark, folder).collect()))
        assert expected and sorted(map(str, query(spark, str(tmp_path)).collect())) == expected


def test_validate_stream_adds_each_reject_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="strata-store-", dir="/tmp"), seed=folder)
    checkpoint = tempfile.mkdtemp(prefix="strata-ck-", dir="/tmp")
    now = dt.datetime(2027, 1, 1, tzinfo=UTC)
    first = S.validate_stream(store, folder, checkpoint, now)
    again = S.validate_stream(store, folder, checkpoint, now)   # a restart finds nothing new
    added = S.stream_added(store)
    existing = read_quarantine(spark, folder)
    expected = set()
    for name in ENTITIES:
        listed = {r.ingestion_id for r in existing.where(F.col("bronze_table") == name).collect()}
        expected |= {(name, r.ingestion_id) for r in validate(read_bronze(spark, folder, name), ENTITIES[name])
                     .collect() if r.ingestion_id not in listed}
    got = [(r.bronze_table, r.ingestion_id) for r in added.collect()]
    assert sorted(got) == sorted(expected) and len(got) == len(set(got))
    assert added.select("quarantine_id").distinct().count() == len(got)
    assert sum(r for batches in first.values() for _, _, r in batches) == len(got)
    assert all(not batches for batches in again.values())
    logged = store.pipeline_runs().where(F.col("run_id").startswith("stream__")).collect()
    assert sum(r.rows_rejected for r in logged) == len(got)
    assert {r.resource for r in logged} == set(ENTITIES)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_no_cartesian(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("fct_order_items", "revenue_by_country", "customer_country_at_order", "check_relationships",
                 "zero_row_streak", "validate_records"):
        plan = _plan(getattr(catalog, name)(spark, folder))
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, (name, banned)


def test_incremental_extract_pushes_the_mark_into_the_scan(spark, data_dir):
    df = catalog.extract_incremental(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in plan
