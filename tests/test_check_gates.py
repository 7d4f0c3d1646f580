"""Checks that fail their task, and hold up what depends on them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import health as H
from strata.plans import checks as CK
from strata.plans import jobs as J
from strata.plans.layers import Layers
from strata.spec import PIPELINE_RUNS_SCHEMA
from tests.rows import customer, item, order, product, shipment, ts
from tests.test_recovery import _folder, _seeded

NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _shop(spark):
    """A store whose logs hold one customer, product, order, line and shipment."""
    return _seeded(spark, customers=[(1, ts(2), customer(101, ts(1)))], products=[(1, ts(2), product(201, ts(1)))],
                   orders=[(1, ts(2), order(1001, ts(1)))], order_items=[(1, ts(2), item(1, ts(1)))],
                   shipments=[(1, ts(2), shipment(1, ts(1)))])


def _attempts(store, stage="checks"):
    rows = store.pipeline_runs().where(F.col("stage") == stage).collect()
    return {r["task_id"]: (r["status"], r["error_message"]) for r in rows}


def test_each_source_is_judged_by_its_own_thresholds(spark):
    """Half of both logs is rejected; only customers are allowed that much."""
    broken = {"id": "none"}
    store = _seeded(spark, customers=[(1, ts(2), customer(1, ts(1))), (2, ts(2), broken)],
                    products=[(1, ts(2), product(1, ts(1))), (2, ts(2), broken)])
    run = J.Run("night", NOW, thresholds={"customers": J.SourceThresholds(rejection_rate=50.5)})
    for name in ("customers", "products"):
        assert J.screen(store, name, run).count() == 1
    found = _attempts(store)
    assert found[f"check_customers.{run.source_system}"] == ("success", None)
    status, message = found[f"check_products.{run.source_system}"]
    assert status == "failed" and "observed=50.0, threshold=5" in message
    gate = {r["resource"]: r["ready"] for r in J.source_gate(store, run).collect()}
    assert gate["customers"] and not gate["products"]


def test_a_fired_global_check_fails_its_run(spark):
    store = _seeded(spark)
    run = J.Run("hour", NOW)
    J.global_checks(store, run, (H.STUCK_RUNS,))
    assert _attempts(store) == {f"check_{H.STUCK_RUNS}": ("success", None)}
    stuck = dict.fromkeys(PIPELINE_RUNS_SCHEMA.fieldNames()) | {
        "run_id": "early", "dag_id": "d", "task_id": "t", "try_number": 1, "stage": "ingestion", "source_system": "s",
        "resource": "orders", "status": "running", "started_at": NOW - dt.timedelta(minutes=16)}
    store.record_attempt("early.t", stuck)
    later = J.Run("next-hour", NOW)
    with pytest.raises(J.CheckFailed, match="observed=1"):
        J.global_checks(store, later, (H.STUCK_RUNS,))
    failed = store.pipeline_runs().where("run_id = 'next-hour'").first()
    assert failed["status"] == "failed" and "observed=1" in failed["error_message"]
    assert [r["observed_value"] for r in store.table(J.alerts_table((H.STUCK_RUNS,))).collect()] == [1.0]


def test_a_repeated_order_leaves_both_facts_unbuilt(spark, monkeypatch):
    layers = Layers(spark, _shop(spark).seed, stage_dir=_folder())
    monkeypatch.setattr(layers, "silver", lambda name, silver=layers.silver: (
        silver(name).unionByName(silver(name)) if name == "orders" else silver(name)))
    for fact in ("fct_orders", "fct_order_items"):
        monkeypatch.setattr(layers, fact, lambda: pytest.fail("built on a table that failed its check"))
    report = {(r["table_name"], r["column_name"], r["check"]): (r["failures"], r["passed"]) for r in CK.quality_report(layers).collect()}
    assert report["silver_orders", "order_id", "unique"] == (1, False)
    assert report["fct_orders", None, "built"] == report["fct_order_items", None, "built"] == (1, False)
    assert report["dim_customer", "customer_sk", "unique"] == (0, True)
    assert not [k for k in report if k[0].startswith("fct_") and k[2] != "built"]


def test_every_check_is_reported_when_all_models_are_fit(spark):
    layers = Layers(spark, _shop(spark).seed, stage_dir=_folder())
    tables = CK.gold_and_silver(layers)
    assert sorted(map(str, CK.quality_report(layers).collect())) == sorted(map(str, CK.quality_report_of(tables, layers).collect()))
