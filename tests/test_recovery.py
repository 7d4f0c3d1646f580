"""Jobs and streams that stop half-way, start on existing tables or meet odd but valid data."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators.history import snapshot_history
from strata.operators.merge import candidates, silver
from strata.operators.reports import revenue_period_comparison
from strata.operators.validate import validate
from strata.plans import jobs as J
from strata.plans.store import WarehouseStore
from strata.sources.tables import read_bronze, table_path
from strata.spec import CUSTOMERS, ENTITIES
from strata.streaming import jobs as S
from tests.rows import bronze, customer, empty_quarantine, item, order, product, shipment, ts

RUN = J.Run("night", dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc))


def _folder() -> str:
    return tempfile.mkdtemp(prefix="strata-recovery-", dir="/tmp")


def _seeded(spark, **logs) -> WarehouseStore:
    """A store whose seed has the given logs, the other tables empty."""
    seed = _folder()
    for name in ENTITIES:
        bronze(spark, logs.get(name, [])).write.parquet(os.path.join(seed, f"bronze_{name}"))
        spark.createDataFrame([], ENTITIES[name].source_schema()).write.parquet(os.path.join(seed, f"src_{name}"))
    empty_quarantine(spark).write.parquet(os.path.join(seed, "quarantine"))
    from strata.spec import PIPELINE_RUNS_SCHEMA
    spark.createDataFrame([], PIPELINE_RUNS_SCHEMA).write.parquet(os.path.join(seed, "pipeline_runs"))
    return WarehouseStore(spark, _folder(), seed=seed)


@pytest.mark.parametrize("name", ["orders", "customers"])
@pytest.mark.parametrize("existing", [False, True])
def test_stream_stopped_after_a_write_loses_nothing(spark, monkeypatch, name, existing):
    """Four batches of one row; the stream fails once the second is written, and is started again."""
    make = order if name == "orders" else customer
    rows = [(i, ts(i + 1), make(500 + i, ts(i))) for i in range(1, 5)]
    store, logs = _seeded(spark, **{name: [(90, ts(9), make(999, ts(8)))]}), _folder()
    expected = list(rows)
    if existing:
        J.refresh_silver(store, "orders", RUN) if name == "orders" else J.refresh_history(store, RUN)
        expected.append((90, ts(9), make(999, ts(8))))
    for i, row in enumerate(rows):
        bronze(spark, [row]).coalesce(1).write.parquet(os.path.join(logs, f"bronze_{name}", f"part-{i}"))
    run = (lambda: S.upsert_stream(store, logs, os.path.join(logs, "state"), "orders", 1)) if name == "orders" else (
        lambda: S.history_stream(store, logs, os.path.join(logs, "state"), 1))
    write, calls = store.write_table, []

    def failing(*args):
        write(*args)
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(store, "write_table", failing)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    found = run()
    log = bronze(spark, expected)
    if name == "orders":
        batch = silver(log, empty_quarantine(spark), ENTITIES[name])
    else:
        batch = snapshot_history(candidates(log, empty_quarantine(spark), CUSTOMERS), CUSTOMERS.key)
    assert sorted(map(str, found.select(*batch.columns).collect())) == sorted(map(str, batch.collect()))


def test_screening_works_with_any_join(spark):
    """A log without rejects, with the join shuffled: nothing is quarantined and the mark advances."""
    store = _seeded(spark, orders=[(5, ts(2), order(1, ts(1))), (8, ts(3), order(2, ts(2)))])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert J.screen(store, "orders", RUN).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert store.mark("validation", RUN.source_system, "orders")[1] == 8
    assert store.mark("ready", RUN.source_system, "orders")[0] is not None


def test_parallel_and_streamed_screening_never_share_an_id_and_a_fired_check_is_logged(spark):
    bad = {n: [(i, ts(2), "no object") for i in range(1, 8)] for n in ENTITIES}
    store = _seeded(spark, **bad)
    J.concurrently(*[lambda n=n: J.screen(store, n, RUN) for n in ENTITIES])
    logs, state = _folder(), _folder()
    for start in (20, 40):
        for n in ENTITIES:
            bronze(spark, [(i, ts(3), "[]") for i in range(start, start + 9)]).write.parquet(os.path.join(logs, f"bronze_{n}", f"part-{start}"))
        S.validate_stream(store, logs, state, RUN.now)
    assert store.quarantine().count() == store.quarantine().select("quarantine_id").distinct().count() == 5 * (7 + 9 + 9)
    checks = store.pipeline_runs().where("stage = 'checks'").collect()
    assert len(checks) == 5 and all(r.status == "failed" and r.error_message for r in checks)
    assert store.mark("ready", RUN.source_system, "orders") == (None, None)


def test_tables_are_found_through_any_path_and_a_missing_log_is_an_error(spark):
    store = _seeded(spark, orders=[(5, ts(2), order(1, ts(1)))])
    assert read_bronze(spark, f"file://{store.seed}", "orders").count() == 1
    assert table_path(spark, f"file://{store.seed}", "quarantine").endswith("/quarantine")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        WarehouseStore(spark, _folder(), seed=_folder()).log("orders").count()


def test_cycle_builds_every_table_from_data_that_only_breaks_row_rules(spark):
    """A line of quantity 0 and a delivery before its shipping are valid by contract and reach both facts."""
    store = _seeded(spark, customers=[(1, ts(2), customer(3, ts(1)))], products=[(1, ts(2), product(4, ts(1)))],
                    orders=[(1, ts(3), order(5, ts(2), customer_id=3, placed=ts(2)))],
                    order_items=[(1, ts(3), item(6, ts(2), order_id=5, product_id=4, quantity=0))],
                    shipments=[(1, ts(9), shipment(7, ts(8), order_id=5, shipped=ts(8), delivered=ts(7)))])
    counts = {r.table_name: r.row_count for r in J.warehouse_cycle(store, RUN).collect()}
    assert len(counts) == 17 and counts["quarantine"] == 0
    assert counts["fct_orders"] == counts["fct_order_items"] == 1
    assert store.table("fct_orders").first().delivered_at is not None


@pytest.mark.parametrize("name, change, field", [
    ("customers", {"email": "a@b.com\n"}, "email"), ("customers", {"email": "a b@c.com"}, "email"),
    ("customers", {"id": "7\n"}, "id"), ("customers", {"signup_date": "2026-01-02\n"}, "signup_date"),
    ("products", {"price": "-0.001"}, "price")])
def test_values_just_outside_the_contract(spark, name, change, field):
    row = {"customers": customer, "products": product}[name](1, ts(1)) | change
    found = validate(bronze(spark, [(1, ts(2), row)]), ENTITIES[name]).collect()
    assert [[e.loc for e in r.errors] for r in found] == [[field]]


def test_a_repeated_key_is_still_an_object(spark):
    import json
    text = json.dumps(product(1, ts(1)))[:-1] + ', "name": "again"}'
    assert validate(bronze(spark, [(1, ts(2), text)]), ENTITIES["products"]).count() == 0


def test_revenue_changes_are_whole_doubles(spark):
    """Three months: 30.00, nothing, 10.00; then 0.07 after 10.00."""
    lines = spark.createDataFrame([(20260105, 3, "10.00"), (20260301, 1, "10.00"), (20260402, 1, "0.07"), (None, 5, "1.00")],
                                  "order_date_sk int, quantity int, p string").withColumn("unit_price", F.col("p").cast("decimal(10,2)"))
    found = revenue_period_comparison(lines).orderBy("month").collect()
    assert [(str(r.revenue), r.mom_change) for r in found] == [("30.00", None), ("0.00", -1.0), ("10.00", None), ("0.07", -9.93 / 10)]


def test_backlog_and_decisions(spark):
    from strata.operators.health import quarantine_backlog
    from strata.spec import QUARANTINE_SCHEMA

    def entry(i, table, status, day, *fields):
        closed = None if status == "open" else ts(20)
        return i, "made_up_db", table, None, table, i, [(f, "invalid_value", "made up") for f in fields], status, ts(day), closed

    rows = [entry(1, "orders", "open", 3, "id", "status", "status"), entry(2, "orders", "open", 2, "status", None), entry(3, "orders", "wont_fix", 1, "id"),
            entry(4, "products", "open", 9, "sku", "price"), entry(5, "shipments", "open", 9), entry(6, "customers", "superseded", 1)]
    entries = spark.createDataFrame(rows, QUARANTINE_SCHEMA)
    found = {tuple(r) for r in quarantine_backlog(entries, ts(10)).collect()}
    assert found == {("orders", 2, 192.0, "status", 2), ("products", 1, 24.0, "price", 1), ("shipments", 1, 24.0, None, 0)}

    store = _seeded(spark)
    store.append_quarantine("first", entries)
    decisions = spark.createDataFrame([(1, "wont_fix"), (3, "revalidated"), (4, "revalidated"), (99, "wont_fix")], "quarantine_id long, status string")
    for _ in range(2):
        after = {r.quarantine_id: (r.status, r.resolved_at is not None) for r in J.review_quarantine(store, decisions, RUN).collect()}
        assert after == {1: ("wont_fix", True), 2: ("open", False), 3: ("wont_fix", True), 4: ("revalidated", True),
                         5: ("open", False), 6: ("superseded", True)}
    with pytest.raises(ValueError):
        J.review_quarantine(store, spark.createDataFrame([(1, "open")], "quarantine_id long, status string"), RUN)


def test_run_performance_of_one_day(spark):
    """Made-up attempts: two good runs, one of them retried, one failed, one still running, one on the next day."""
    from strata.operators.health import run_performance
    from strata.spec import PIPELINE_RUNS_SCHEMA

    def attempt(run, status, minute, length, rows=None, number=1, day=4):
        start = ts(day, 23, minute)
        values = {"run_id": run, "task_id": "t", "try_number": number, "stage": "ingestion", "source_system": "s", "resource": "r", "status": status,
                  "started_at": start, "finished_at": None if length is None else start + dt.timedelta(seconds=length), "rows_extracted": rows}
        return tuple(values.get(c) for c in PIPELINE_RUNS_SCHEMA.fieldNames())

    runs = spark.createDataFrame([attempt("a", "success", 0, 1.5, 10), attempt("b", "failed", 1, 5), attempt("b", "success", 2, 4, 7, 2),
                                  attempt("c", "failed", 3, 9), attempt("d", "running", 4, None), attempt("e", "success", 0, 2, day=5)], PIPELINE_RUNS_SCHEMA)
    found = [tuple(r)[3:] for r in run_performance(runs).orderBy("run_date").collect()]
    assert found == [(dt.date(2026, 1, 4), 4, 1, 1, 1, 17, 1.5, 64.0), (dt.date(2026, 1, 5), 1, 0, 0, 0, 0, 2.0, 2.0)]
