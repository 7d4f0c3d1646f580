"""Scheduled jobs over a writable warehouse store.

Each job is one task of the pipeline: land a source's changes, screen new
landings against the contract, refresh silver and history, rebuild gold,
run the checks. Every job records its attempt in the run log (start, then
finish with counts or the error) and counts what it has written, because a
live source can change between two actions. Only scalars (a mark, a count, a base id) reach the
driver.

Failure safety:
* landing ids and quarantine ids are derived from the data and a base read
  from the stored table, so a retried batch gets the same ids and replaces
  its own earlier attempt (dynamic partition overwrite of its batch);
* the ingestion mark is read back from the landed log itself, so a stop
  between writing a batch and recording the mark cannot land a row twice;
* tables are written as new versions, never overwritten in place.
"""

from __future__ import annotations

import datetime as dt
import traceback
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import dimensional as G
from strata.operators import health as H
from strata.operators import quarantine as QO
from strata.operators import reconcile as RC
from strata.operators.history import extend_history, snapshot_history
from strata.operators.merge import candidates, merge_upsert, newer_than_target, silver, silver_increment
from strata.operators.validate import validate
from strata.plans import checks as CK
from strata.plans.store import WarehouseStore, run_version
from strata.session import size_shuffles
from strata.sources import landing as L
from strata.spec import CUSTOMERS, DEFAULT_SOURCE_SYSTEM, ENTITIES


def concurrently(*steps):
    """Run independent steps (each writing its own tables) as concurrent Spark jobs; return their results.

    Only steps that write distinct folders may run together; the shared
    append-only tables (run log, marks, quarantine additions) give each source
    its own lane folder for that reason.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


class CheckFailed(RuntimeError):
    """Raised by a check job when its check fires; the message names every alert."""


@dataclass(frozen=True)
class SourceThresholds:
    """From which values on a source's own checks fire."""
    zero_row_runs: int = H.THRESHOLDS[H.ZERO_ROW_RUNS]
    rejection_rate: float = H.THRESHOLDS[H.REJECTION_RATE]


@dataclass
class Run:
    """One scheduled run: its id, start instant, attempt number and the thresholds of sources that have their own."""
    run_id: str
    now: dt.datetime
    dag_id: str | None = None
    try_number: int = 1
    source_system: str = DEFAULT_SOURCE_SYSTEM
    thresholds: dict[str, SourceThresholds] = field(default_factory=dict)
    version: int = field(init=False)

    def __post_init__(self):
        self.version = run_version(self.now)

    def batch(self, task: str) -> str:
        return f"{self.run_id}.{task}".replace("/", "_").replace(":", "_").replace("+", "_")


class Attempt:
    """Context manager recording a task attempt in the run log."""

    def __init__(self, store: WarehouseStore, run: Run, task_id: str, stage: str, resource: str):
        self.store, self.run = store, run
        self.row = {"run_id": run.run_id, "dag_id": run.dag_id, "task_id": task_id,
                    "try_number": run.try_number, "stage": stage, "source_system": run.source_system,
                    "resource": resource, "status": "running", "started_at": run.now}
        self.event = run.batch(f"{task_id}.{run.try_number}")

    def __enter__(self):
        self.store.record_attempt(self.event + ".start", self.row)
        return self

    def finish(self, **counts):
        self.row.update(counts)

    def __exit__(self, exc_type, exc, tb):
        done = dict(self.row, finished_at=dt.datetime.now(dt.timezone.utc))
        if exc is None:
            done["status"] = "success"
        else:
            done.update(status="failed", error_message="".join(traceback.format_exception_only(exc)).strip())
        try:
            self.store.record_attempt(self.event + ".finish", done)
        except Exception:
            if exc is None:
                raise
        return False


# ---------------------------------------------------------------- landing

def _landed_view(rows: DataFrame) -> DataFrame:
    """id, updated_at, ingestion_id, ingested_at, payload of landed rows, read from the payloads."""
    return rows.select(F.get_json_object("payload", "$.id").cast("long").alias("id"),
                       L.payload_updated_at(F.col("payload")).alias("updated_at"),
                       "ingestion_id", "ingested_at", "payload")


def landing_state(store: WarehouseStore, name: str, source_system: str, exclude_batch: str | None = None):
    """(landed_through, last_ingestion_id) of a log without scanning all of it.

    The latest ingestion mark records both after every landed batch. Only
    batches no mark accounts for (a batch written by a run that stopped
    before recording its mark) and, before any mark exists, the seed log are
    read; their newest ``updated_at`` and largest id are folded in.
    """
    recorded_ts, recorded_id = store.mark("ingestion", source_system, name)
    covered = store.covered_batches("ingestion", name)
    loose = [b for b in store.log_batches(name) if b not in covered and b != exclude_batch]
    parts = [store.log_batches_rows(name, loose)]
    if recorded_id is None:
        parts.append(store.seed_log(name))
    parts = [p for p in parts if p is not None]
    through, last = recorded_ts, recorded_id
    if parts:
        state = L.log_state(reduce(DataFrame.unionByName, parts)).first()
        if state["landed_through"] is not None:
            through = max(filter(None, [through, state["landed_through"]]))
        if state["last_ingestion_id"] is not None:
            last = max(filter(None, [last, state["last_ingestion_id"]]))
    return through, last


def land_batch(store: WarehouseStore, name: str, batch: str, rows: DataFrame, landed_at: dt.datetime,
               last_id: int | None = None):
    """Append encoded rows (``id``, ``updated_at``, ``payload``) as one batch of a log.

    ``last_id`` is the log's largest landing id (read from the log when not
    given). Returns (landed rows as written, row count, greatest updated_at,
    largest landing id written).
    """
    if last_id is None:
        last_id = L.next_base_id(store.log(name, exclude_batch=batch)) - 1
    landed = L.land(rows, last_id + 1, landed_at)
    store.append_log(name, batch, landed)
    written = _landed_view(store.log_batch(name, batch))
    stats = written.agg(F.count("*"), F.max("updated_at"), F.max("ingestion_id")).first()
    return written, *stats


def ingest(store: WarehouseStore, name: str, run: Run) -> DataFrame:
    """Land the source rows changed since the log's high-water mark; advance the mark."""
    task = f"ingest_{name}.{run.source_system}"
    batch = run.batch(task)
    with Attempt(store, run, task, "ingestion", name) as attempt:
        mark, last_id = landing_state(store, name, run.source_system, exclude_batch=batch)
        changed = L.extract(store.source(name), mark)
        encoded = changed.select("id", "updated_at", L.encode_payload(changed).alias("payload"))
        landed, count, batch_mark, batch_last = land_batch(store, name, batch, encoded, run.now, last_id or 0)
        new_mark = max(filter(None, [mark, batch_mark]), default=None)
        if count:
            store.set_mark(batch, "ingestion", run.source_system, name, mark_ts=new_mark,
                           mark_num=max(filter(None, [last_id, batch_last])), covers=batch)
        attempt.finish(rows_extracted=count, rows_loaded=count, watermark=new_mark)
    return landed


def backfill(store: WarehouseStore, name: str, run: Run) -> DataFrame:
    """Land again the source rows that the warehouse lacks and no later ingest would extract.

    They are no later than the ingestion mark, which stays where it is. A rerun of the
    same run replaces its batch, and a later run finds nothing left to land.
    """
    task = f"backfill_{name}.{run.source_system}"
    batch = run.batch(task)
    with Attempt(store, run, task, "backfill", name) as attempt:
        through, last_id = landing_state(store, name, run.source_system, exclude_batch=batch)
        current = silver(store.log(name, exclude_batch=batch), store.quarantine(), ENTITIES[name])
        found = RC.differences(store.source(name), current, ENTITIES[name], F.lit(through).cast("timestamp"))
        missed = RC.current_source(store.source(name)).join(RC.out_of_reach(found), "id", "left_semi")
        encoded = missed.select("id", "updated_at", L.encode_payload(missed).alias("payload"))
        landed, count, _, _ = land_batch(store, name, batch, encoded, run.now, last_id or 0)
        attempt.finish(rows_extracted=count, rows_loaded=count)
    return landed


# ---------------------------------------------------------------- screening

def quarantine_rows(rejects: DataFrame, table: str, base_id: int, id_floor: int, now: dt.datetime,
                    source_system: str) -> DataFrame:
    """Open quarantine entries for rejects; see ``operators.quarantine.entries``."""
    return QO.entries(rejects, table, base_id, id_floor, now, source_system)


def new_rejects(log: DataFrame, quarantine: DataFrame, name: str) -> DataFrame:
    """Rejected rows of ``log`` whose (table, ingestion id) the quarantine does not hold yet."""
    return QO.not_listed(validate(log, ENTITIES[name]), quarantine, name)


def screen(store: WarehouseStore, name: str, run: Run) -> DataFrame:
    """Validate landings above the validation mark, quarantine new rejects, advance the mark."""
    task = f"validate_{name}.{run.source_system}"
    batch = run.batch(task)
    with Attempt(store, run, task, "validation", name) as attempt:
        _, mark = store.mark("validation", run.source_system, name)
        floor = mark or 0
        log = store.log(name).where(F.col("ingestion_id") > F.lit(floor))
        count, last = log.agg(F.count("*"), F.max("ingestion_id")).first()
        inspected = log.where(F.col("ingestion_id") <= F.lit(last or 0))  # what lands meanwhile waits for the next run
        fresh = QO.not_listed(validate(inspected, ENTITIES[name]), store.quarantine(exclude_batch=batch), name, floor)
        store.append_quarantine(batch, quarantine_rows(fresh, name, store.quarantine_base(), 0, run.now, run.source_system),
                                lane=name)
        added = store.quarantine_batch(batch)
        if count:
            store.set_mark(batch, "validation", run.source_system, name, mark_num=last)
        attempt.finish(rows_inspected=count, rows_rejected=added.count())
    check_source(store, name, run)
    return added


def source_alerts(runs: DataFrame, run: Run) -> DataFrame:
    """The source checks that fire in a run log, each source judged by its own thresholds."""
    alike: dict[SourceThresholds, list[str]] = {}
    for name in ENTITIES:
        alike.setdefault(run.thresholds.get(name, SourceThresholds()), []).append(name)
    return reduce(DataFrame.unionByName, [
        H.source_alerts(runs.where(F.col("resource").isin(names)), own.zero_row_runs, own.rejection_rate)
        for own, names in alike.items()])


def _checked(store: WarehouseStore, run: Run, task: str, resource: str, alerts: DataFrame) -> None:
    """Record a check task in the run log; if an alert fired, the task fails with the message and ``CheckFailed`` is raised."""
    fired = H.alert_summary(alerts).collect()
    with Attempt(store, run, task, "checks", resource):
        if fired:
            raise CheckFailed(fired[0]["message"])


def check_source(store: WarehouseStore, name: str, run: Run) -> bool:
    """Whether a source passes its checks, with the source's own thresholds.

    If one fires, the check's task fails with the message in the run log and the
    source isn't marked ready.
    """
    own = store.pipeline_runs().where((F.col("source_system") == run.source_system) & (F.col("resource") == name))
    try:
        _checked(store, run, f"check_{name}.{run.source_system}", name, source_alerts(own, run))
    except CheckFailed:
        return False
    store.set_mark(run.batch(f"ready_{name}"), "ready", run.source_system, name, mark_ts=run.now)
    return True


def source_gate(store: WarehouseStore, run: Run) -> DataFrame:
    """Ready flag and message per source, from the run log including this run."""
    runs = store.pipeline_runs()
    return H.source_gate(runs, source_alerts(runs, run))


def resolve_quarantine(store: WarehouseStore, run: Run) -> DataFrame:
    """Mark open entries superseded when their record later landed again in a valid form."""
    logs = {name: store.log(name) for name in ENTITIES}
    resolutions = QO.superseded(store.quarantine(), logs).select(
        "quarantine_id", "status", F.lit(run.now).cast("timestamp").alias("resolved_at"))
    store.append_resolutions(run.batch("resolve_quarantine"), resolutions)
    return store.quarantine()


def review_quarantine(store: WarehouseStore, decisions: DataFrame, run: Run) -> DataFrame:
    """Close open entries as someone decided; the whole quarantine afterwards.

    ``decisions`` has quarantine_id and status. A status that doesn't close an entry is
    refused. Entries that are closed already stay as they are, so a repeated run changes nothing.
    """
    closing = F.coalesce(F.col("status").isin(*QO.RESOLVED_STATUSES), F.lit(False))
    if not decisions.where(~closing).isEmpty():
        raise ValueError(f"a decision must be one of {', '.join(QO.RESOLVED_STATUSES)}")
    still_open = store.quarantine().where("status = 'open'").select("quarantine_id")
    chosen = decisions.groupBy("quarantine_id").agg(F.max("status").alias("status")).join(still_open, "quarantine_id", "left_semi")
    store.append_resolutions(run.batch("review_quarantine"), chosen.withColumn("resolved_at", F.lit(run.now).cast("timestamp")))
    return store.quarantine()


# ---------------------------------------------------------------- silver, history, gold

def refresh_silver(store: WarehouseStore, name: str, run: Run, full: bool = False) -> DataFrame:
    """Merge a log's unabsorbed landings into its silver table (or build it whole)."""
    log, table = store.log(name), f"silver_{name}"
    if not full and store.has_table(table):
        log = silver_increment(log, store.table(table))
    return merge_silver(store, name, log, run.version, full)


def merge_silver(store: WarehouseStore, name: str, landings: DataFrame, version: int, full: bool = False) -> DataFrame:
    """Merge landings into a silver table; only the buckets of the keys they change are rewritten."""
    entity, table = ENTITIES[name], f"silver_{name}"
    incoming = silver(landings, store.quarantine(), entity)
    if full or not store.has_table(table):
        return store.write_table(table, incoming, version)
    return store.merge_table(table, incoming, version, lambda new, old: newer_than_target(new, old, entity.key),
                             lambda old, new: merge_upsert(old, new, entity.key))


def refresh_history(store: WarehouseStore, run: Run, full: bool = False) -> DataFrame:
    """Snapshot every customer landing newer than the history's mark; append and close versions."""
    log, quarantine = store.log(CUSTOMERS.name), store.quarantine()
    cands = candidates(log, quarantine, CUSTOMERS)
    landed_through, _ = store.mark("snapshot", run.source_system, CUSTOMERS.name)
    full = full or landed_through is None
    written = merge_history(store, cands if full else cands.where(F.col("ingested_at") > F.lit(landed_through)), run.version, full)
    recent = log if landed_through is None else log.where(F.col("ingested_at") > F.lit(landed_through))
    newest = recent.agg(F.max("ingested_at").alias("m")).first()["m"] or landed_through
    store.set_mark(run.batch("snapshot"), "snapshot", run.source_system, CUSTOMERS.name, mark_ts=newest)
    return written


def merge_history(store: WarehouseStore, cands: DataFrame, version: int, full: bool = False) -> DataFrame:
    """Extend the customer history by landings newer than it.

    Closed versions are added to those stored, which aren't read or written again;
    open ones are rewritten in the buckets of the customers that changed.
    """
    key, table = CUSTOMERS.key, "customer_history"
    if full or not store.has_table(table):
        return store.write_table(table, snapshot_history(cands, key), version)
    return store.merge_table(table, cands, version, lambda new, old: newer_than_target(new, old, key, ("updated_at",)),
                             lambda old, new: extend_history(old, new, key))


def _checks(store: WarehouseStore, run: Run, tables: dict[str, DataFrame], label: str,
            with_sources: bool = False) -> DataFrame:
    """Run the declared checks of ``tables``, store the report and return it."""
    report = CK.quality_report_of(tables, _StoreLayers(store), with_sources)
    return store.write_table(f"quality_{label}", report, run.version)


class _StoreLayers:
    """The bits of ``Layers`` the checks need, served from a store."""

    def __init__(self, store: WarehouseStore):
        self.store = store

    def quarantine(self):
        return self.store.quarantine()

    def pipeline_runs(self):
        return self.store.pipeline_runs()

    def source(self, name):
        return self.store.source(name)


def transform_dimensions(store: WarehouseStore, run: Run, full: bool = False) -> DataFrame:
    """Refresh silver customers and products, extend history, rewrite both dimensions, check them."""
    silver_customers, silver_products, history = concurrently(
        lambda: refresh_silver(store, "customers", run, full=True),
        lambda: refresh_silver(store, "products", run, full),
        lambda: refresh_history(store, run, full))
    blocked = CK.failed_tables(_checks(store, run, {"silver_customers": silver_customers,
                                                 "silver_products": silver_products}, "silver_dimensions"))
    steps = {}
    if "silver_customers" not in blocked:
        steps["dim_customer"] = lambda: store.write_table("dim_customer", G.dim_customer(history), run.version)
    if "silver_products" not in blocked:
        steps["dim_product"] = lambda: store.write_table("dim_product", G.dim_product(silver_products), run.version)
    built = dict(zip(steps, concurrently(*steps.values()))) if steps else {}
    _checks(store, run, built, "dimensions")
    return built.get("dim_customer", store.table("dim_customer") if store.has_table("dim_customer") else None)


def _rebuild_fct_orders(store: WarehouseStore, run: Run) -> DataFrame:
    return store.write_table("fct_orders", G.fct_orders(store.table("silver_orders"), store.table("silver_shipments"),
                                                        store.table("customer_history")), run.version)


def transform_orders(store: WarehouseStore, run: Run, full: bool = False) -> DataFrame:
    """Merge silver orders and lines, rewrite both facts, check them."""
    steps = [lambda: refresh_silver(store, "orders", run, full), lambda: refresh_silver(store, "order_items", run, full)]
    if not store.has_table("silver_shipments"):
        steps.append(lambda: refresh_silver(store, "shipments", run, full))
    orders, lines = concurrently(*steps)[:2]
    blocked = CK.failed_tables(_checks(store, run, {"silver_orders": orders, "silver_order_items": lines},
                                    "silver_orders"))
    built = {}
    if not blocked:
        products, history = store.table("silver_products"), store.table("customer_history")
        built["fct_orders"], built["fct_order_items"] = concurrently(
            lambda: _rebuild_fct_orders(store, run),
            lambda: store.write_table("fct_order_items", G.fct_order_items(lines, orders, products, history),
                                      run.version))
        _checks(store, run, built, "facts")
    return built.get("fct_order_items")


def transform_shipments(store: WarehouseStore, run: Run, full: bool = False) -> DataFrame:
    """Merge silver shipments and bring new shipments into the order fact in the same run."""
    shipments = refresh_silver(store, "shipments", run, full)
    blocked = CK.failed_tables(_checks(store, run, {"silver_shipments": shipments}, "silver_shipments"))
    if not blocked and store.has_table("silver_orders") and store.has_table("customer_history"):
        _rebuild_fct_orders(store, run)
    return shipments


WRITTEN_TABLES = ("silver_customers", "silver_products", "silver_orders", "silver_order_items",
                  "silver_shipments", "customer_history", "dim_date", "dim_customer", "dim_product",
                  "fct_orders", "fct_order_items")


def row_counts(store: WarehouseStore, names) -> DataFrame:
    return counts_of({n: store.table(n) for n in names})


def counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of every table, 0 for empty ones."""
    return reduce(DataFrame.unionByName, [df.agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
                                          for n, df in tables.items()])


def full_refresh(store: WarehouseStore, run: Run) -> DataFrame:
    """Rebuild every silver, history and gold table from the whole logs; then run the checks."""
    spark = store.spark
    size_shuffles(spark, store.log_bytes())
    concurrently(*[lambda n=n: refresh_silver(store, n, run, full=True) for n in ENTITIES],
                 lambda: refresh_history(store, run, full=True))
    history, orders = store.table("customer_history"), store.table("silver_orders")
    products = store.table("silver_products")
    concurrently(
        lambda: store.write_table("dim_date", G.dim_date(spark), run.version),
        lambda: store.write_table("dim_customer", G.dim_customer(history), run.version),
        lambda: store.write_table("dim_product", G.dim_product(products), run.version),
        lambda: _rebuild_fct_orders(store, run),
        lambda: store.write_table("fct_order_items", G.fct_order_items(
            store.table("silver_order_items"), orders, products, history), run.version))
    tables = {n: store.table(n) for n in WRITTEN_TABLES if n != "customer_history"}
    _checks(store, run, tables, "full_refresh", with_sources=True)
    return row_counts(store, WRITTEN_TABLES)


GLOBAL_CHECKS = (H.OPEN_QUARANTINE, H.OLDEST_QUARANTINE, H.STUCK_RUNS)


def alerts_table(checks: tuple[str, ...]) -> str:
    """Where ``global_checks`` stores its alerts: schedules that run other checks have tables of their own."""
    return "alerts" if checks == GLOBAL_CHECKS else "_".join(("alerts", *checks))


def global_checks(store: WarehouseStore, run: Run, checks: tuple[str, ...] = GLOBAL_CHECKS) -> None:
    """The scheduled cross-source checks at the run's instant.

    The alerts are stored, none if nothing fires. If one fires, the task fails with the
    message in the run log, and ``CheckFailed`` tells the scheduler.
    """
    alerts = store.write_table(alerts_table(checks), H.global_alert_rows(store.quarantine(), store.pipeline_runs(), run.now, checks),
                               run.version)
    _checked(store, run, "_".join(("check", *checks)), "warehouse", alerts)


def build_missing(store: WarehouseStore, run: Run) -> None:
    """Build every table that has no version yet; those that have one stay as they are."""
    for name in ENTITIES:
        if not store.has_table(f"silver_{name}"):
            refresh_silver(store, name, run)
    if not store.has_table("customer_history"):
        refresh_history(store, run)
    history, orders, products = (store.table(n) for n in ("customer_history", "silver_orders", "silver_products"))
    gold = {"dim_customer": lambda: G.dim_customer(history), "dim_product": lambda: G.dim_product(products),
            "fct_orders": lambda: G.fct_orders(orders, store.table("silver_shipments"), history),
            "fct_order_items": lambda: G.fct_order_items(store.table("silver_order_items"), orders, products, history)}
    for name, build in gold.items():
        if not store.has_table(name):
            store.write_table(name, build(), run.version)


def warehouse_cycle(store: WarehouseStore, run: Run) -> DataFrame:
    """One full cycle: land, screen, gate, transform, calendar, quality, global checks; row counts after."""
    size_shuffles(store.spark, store.log_bytes())
    concurrently(*[lambda n=n: ingest(store, n, run) for n in ENTITIES])
    concurrently(*[lambda n=n: screen(store, n, run) for n in ENTITIES])
    gate = {r["resource"]: r["ready"] for r in source_gate(store, run).where(F.col("source_system") == run.source_system).collect()}
    if gate.get("customers", True) and gate.get("products", True):
        transform_dimensions(store, run)
    if gate.get("orders", True) and gate.get("order_items", True):
        for name in ("products", "shipments"):
            if not store.has_table(f"silver_{name}"):
                refresh_silver(store, name, run)
        if not store.has_table("customer_history"):
            refresh_history(store, run)
        transform_orders(store, run)
    if gate.get("shipments", True):
        transform_shipments(store, run)
    build_missing(store, run)
    store.write_table("dim_date", G.dim_date(store.spark), run.version)
    _checks(store, run, {n: store.table(n) for n in WRITTEN_TABLES if n != "customer_history"}, "cycle",
            with_sources=True)
    with suppress(CheckFailed):  # the tables are right all the same; the run log and the alerts tell what fired
        global_checks(store, run)
    logs = {f"bronze_{n}": store.log(n) for n in ENTITIES}
    return row_counts(store, WRITTEN_TABLES).unionByName(counts_of(logs | {"quarantine": store.quarantine()}))
