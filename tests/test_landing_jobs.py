"""Extraction, payload round trips, landing ids and the jobs' failure safety."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs as J
from strata.plans.store import WarehouseStore
from strata.sources import landing as L
from strata.spec import ENTITIES

UTC = dt.timezone.utc


@pytest.fixture()
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _sorted(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def _store(spark, folder):
    return WarehouseStore(spark, tempfile.mkdtemp(prefix="strata-store-", dir="/tmp"), seed=folder)


def test_extraction_is_strictly_after_the_mark(spark):
    """Half of the rows share one instant, to the microsecond before the next."""
    tied = dt.datetime(2024, 2, 29, 23, 59, 59, 999_999, tzinfo=UTC)
    rows = spark.range(40).select("id", F.when(F.col("id") % 2 == 0, F.lit(tied)).otherwise(
        F.lit(tied + dt.timedelta(microseconds=1))).alias("updated_at"))
    sizes = {None: 40, tied - dt.timedelta(microseconds=1): 40, tied: 20, tied + dt.timedelta(microseconds=1): 0}
    assert {mark: L.extract(rows, mark).count() for mark in sizes} == sizes


def test_payload_round_trip_is_exact(spark):
    schema = ENTITIES["shipments"].source_schema()
    rows = [(1, 7, "Kestrel  Express ", dt.datetime(2026, 1, 2, 3, 4, 5, 123456, tzinfo=UTC), None,
             dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 1, 2, 3, 4, 5, 123456, tzinfo=UTC)),
            (2, 8, "Ĉarrier ünïcode", None, None, dt.datetime(2026, 1, 1, tzinfo=UTC),
             dt.datetime(2026, 1, 1, tzinfo=UTC))]
    src = spark.createDataFrame(rows, schema)
    encoded = src.select("id", L.encode_payload(src).alias("payload"))
    text = encoded.where("id = 2").first().payload
    assert '"shipped_at":null' in text and '"delivered_at":null' in text
    back = encoded.select(F.from_json("payload", schema).alias("r")).select("r.*")
    assert sorted(back.collect()) == sorted(src.collect())
    products = ENTITIES["products"].source_schema()
    p = spark.createDataFrame([(1, "S", "N", "C", Decimal("0.50"), rows[0][5], rows[0][6])], products)
    assert '"price":"0.50"' in p.select(L.encode_payload(p)).first()[0]


def test_ingest_lands_changes_once_and_rerun_adds_nothing(spark, folder):
    store = _store(spark, folder)
    now = dt.datetime(2027, 1, 1, tzinfo=UTC)
    before = store.log("orders").agg(F.max("ingestion_id")).first()[0]
    landed = J.ingest(store, "orders", J.Run("r1", now))
    rows = landed.collect()
    assert rows and all(r.ingestion_id > before for r in rows)
    assert len({r.ingestion_id for r in rows}) == len(rows) and len({r.ingested_at for r in rows}) == 1
    mark = store.log("orders", exclude_batch=J.Run("r1", now).batch("ingest_orders.storefront_db_00"))
    assert all(r.updated_at > L.log_state(mark).first().landed_through for r in rows)
    again = J.ingest(store, "orders", J.Run("r2", now))
    assert again.count() == 0
    runs = store.pipeline_runs().where(F.col("run_id").isin("r1", "r2")).collect()
    assert {(r.run_id, r.status, r.rows_extracted) for r in runs} == {("r1", "success", len(rows)),
                                                                      ("r2", "success", 0)}


def test_retry_after_stop_between_write_and_mark_lands_no_row_twice(spark, folder):
    store = _store(spark, folder)
    now = dt.datetime(2027, 1, 1, tzinfo=UTC)
    run = J.Run("r1", now)
    batch = run.batch("ingest_order_items.storefront_db_00")
    rows = L.extract(store.source("order_items"), L.log_state(store.log("order_items")).first()["landed_through"])
    encoded = rows.select("id", "updated_at", L.encode_payload(rows).alias("payload"))
    J.land_batch(store, "order_items", batch, encoded, now)   # the write happened, the job then stopped
    total = store.log("order_items").count()
    J.ingest(store, "order_items", run)                         # retry of the same run
    assert store.log("order_items").count() == total
    J.ingest(store, "order_items", J.Run("r2", now))            # the next scheduled run
    assert store.log("order_items").count() == total
    ids = store.log("order_items").select("ingestion_id")
    assert ids.distinct().count() == total


def test_screen_quarantines_once_and_advances_mark(spark, folder):
    store = _store(spark, folder)
    now = dt.datetime(2027, 1, 1, tzinfo=UTC)
    before = store.quarantine().count()
    added = J.screen(store, "order_items", J.Run("r1", now)).collect()
    assert store.quarantine().count() == before + len(added)
    assert all(r.status == "open" and r.resolved_at is None for r in added)
    assert J.screen(store, "order_items", J.Run("r2", now)).count() == 0
    assert store.quarantine().select("bronze_table", "ingestion_id").distinct().count() == before + len(added)
    _, mark = store.mark("validation", "storefront_db_00", "order_items")
    assert mark == store.log("order_items").agg(F.max("ingestion_id")).first()[0]


def test_incremental_transforms_equal_full_refresh(spark, folder):
    store = _store(spark, folder)
    now = dt.datetime(2027, 1, 1, tzinfo=UTC)
    J.transform_dimensions(store, J.Run("r1", now))
    J.refresh_silver(store, "shipments", J.Run("r1", now))
    J.transform_orders(store, J.Run("r1", now))
    for name in ENTITIES:
        J.ingest(store, name, J.Run("r2", now + dt.timedelta(hours=1)))
    later = J.Run("r3", now + dt.timedelta(hours=2))
    J.transform_dimensions(store, later)
    J.transform_orders(store, later)
    J.transform_shipments(store, later)
    incremental = {n: _sorted(store.table(n)) for n in
                   ("silver_orders", "silver_order_items", "silver_shipments", "customer_history", "fct_orders",
                    "fct_order_items")}
    J.full_refresh(store, J.Run("r4", now + dt.timedelta(hours=3)))
    for name, rows in incremental.items():
        assert _sorted(store.table(name)) == rows, name


def test_cycle_rerun_resumes_from_marks_without_duplicates(spark, folder):
    store = _store(spark, folder)
    now = dt.datetime(2027, 1, 1, tzinfo=UTC)
    first = {r.table_name: r.row_count for r in J.warehouse_cycle(store, J.Run("c1", now)).collect()}
    again = {r.table_name: r.row_count for r in
             J.warehouse_cycle(store, J.Run("c2", now + dt.timedelta(minutes=5))).collect()}
    assert first == again
    assert first["bronze_orders"] > store.seed_log("orders").count()
    assert store.log("orders").select("ingestion_id").distinct().count() == first["bronze_orders"]
