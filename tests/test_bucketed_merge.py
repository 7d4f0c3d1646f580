"""Merges read and write only the buckets of the keys that changed, and equal a full rebuild."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from strata.operators.history import snapshot_history
from strata.operators.merge import candidates, silver
from strata.plans import jobs as J
from strata.plans.store import FINAL, WarehouseStore
from strata.spec import CUSTOMERS, ENTITIES
from tests.rows import bronze, customer, empty_quarantine, order, ts

NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _store(spark) -> WarehouseStore:
    return WarehouseStore(spark, tempfile.mkdtemp(prefix="strata-buckets-", dir="/tmp"))


def _files(store: WarehouseStore, name: str) -> set[str]:
    return {os.path.join(folder, f) for folder, _, files in os.walk(os.path.join(store.root, name))
            for f in files if f.endswith(".parquet")}


def _bucket(path: str) -> int:
    return int(os.path.basename(os.path.dirname(path)).split("=")[1])


def _rows(df, like) -> list[str]:
    return sorted(map(str, df.select(*like.columns).collect()))


def test_a_merge_rewrites_only_touched_buckets(spark):
    """Of 200 orders three change, one is new, and one lands late with an older version."""
    store, none = _store(spark), empty_quarantine(spark)
    first = [(i, ts(2), order(i, ts(1))) for i in range(1, 201)]
    later = [(300 + i, ts(5), order(i, ts(4), status="shipped")) for i in (7, 50, 121, 900)]
    late = [(400, ts(5), order(33, dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)))]
    J.merge_silver(store, "orders", bronze(spark, first), 1)
    before = _files(store, "silver_orders")
    assert len({_bucket(f) for f in before}) == 16
    merged = J.merge_silver(store, "orders", bronze(spark, later + late), 2)
    added = _files(store, "silver_orders") - before
    assert 1 <= len({_bucket(f) for f in added}) <= 4
    rebuilt = silver(bronze(spark, first + later + late), none, ENTITIES["orders"])
    assert _rows(merged, rebuilt) == _rows(rebuilt, rebuilt)
    J.merge_silver(store, "orders", bronze(spark, later + late), 3)  # once more
    assert _files(store, "silver_orders") == before | added


def test_closed_versions_are_added_and_never_rewritten(spark):
    store = _store(spark)
    runs = [[(i, ts(2), customer(i, ts(1))) for i in range(1, 41)],
            [(100 + i, ts(4), customer(i, ts(3), city="Ålesund")) for i in (3, 9)],
            # two landings of one customer, so that a version is opened and closed at once
            [(200, ts(6), customer(3, ts(5), city="Oulu")), (201, ts(8), customer(3, ts(7), city="Turku")), (202, ts(8), customer(77, ts(7)))]]
    landed, closed = [], []
    for version, rows in enumerate(runs, start=1):
        before = _files(store, "customer_history")
        landed += rows
        found = J.merge_history(store, candidates(bronze(spark, rows), empty_quarantine(spark), CUSTOMERS), version)
        added = [f for f in _files(store, "customer_history") - before if _bucket(f) == FINAL]
        closed.append(spark.read.parquet(*added).count() if added else 0)
        expected = snapshot_history(candidates(bronze(spark, landed), empty_quarantine(spark), CUSTOMERS), CUSTOMERS.key)
        assert _rows(found, expected) == _rows(expected, expected)
    assert closed == [0, 2, 2]


def test_a_table_that_began_empty_takes_rows(spark):
    store = _store(spark)
    assert J.merge_silver(store, "orders", bronze(spark, []), 1).count() == 0
    assert J.merge_silver(store, "orders", bronze(spark, []), 2).count() == 0
    assert J.merge_silver(store, "orders", bronze(spark, [(1, ts(2), order(5, ts(1)))]), 3).first().order_id == 5


def test_many_merges_end_in_one_whole_version(spark, monkeypatch):
    monkeypatch.setattr("strata.plans.store.MERGES_PER_REWRITE", 2)
    store = _store(spark)
    for day in range(1, 5):
        found = J.merge_silver(store, "orders", bronze(spark, [(day, ts(day + 1), order(day % 2, ts(day)))]), day)
    assert {(r.order_id, r.bronze_ingestion_id) for r in found.collect()} == {(0, 4), (1, 3)}
    assert len(store._current("silver_orders")) <= 2
