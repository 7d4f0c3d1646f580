"""Named warehouse queries over a folder of stored tables.

Each function takes ``(spark, folder)`` and returns a DataFrame; parameters
that a scheduler would pass (the evaluation instant, marks, a customer id)
are keyword arguments with the values of the standard evaluation. Jobs that
must write tables write them under a fresh folder in the session's shared
checkpoint location and return what they wrote.

Beside this module, ``reference`` holds reference SQL (DuckDB dialect, over
the stored tables registered as views under their names) that states what a
query returns; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import version_key
from strata.operators import dimensional as G
from strata.operators import health as H
from strata.operators import quarantine as QO
from strata.operators import reconcile as RC
from strata.operators import reports as B
from strata.operators.history import point_in_time_join as _pit
from strata.operators.merge import (exclude_quarantined as _exclude, latest_per_key as _latest,
                                    merge_upsert as _merge, newer_than_target as _newer, silver as _silver,
                                    silver_increment as _increment)
from strata.operators.validate import typed_projection as _typed, validate as _validate
from strata.operators.validate import validate_all
from strata.plans import checks as CK
from strata.plans import jobs as J
from strata.plans.layers import Layers
from strata.plans.store import WarehouseStore
from strata.session import new_run_dir
from strata.sources import landing as L
from strata.sources.tables import (read_all_bronze, read_bronze, read_pipeline_runs, read_quarantine,
                                   read_source)
from strata.spec import ENTITIES
from strata.streaming import jobs as S

UTC = dt.timezone.utc
# Evaluation settings of the standard scheduled run.
AS_OF = dt.datetime(2027, 1, 1, tzinfo=UTC)
SPLIT_AT = dt.datetime(2026, 7, 1, tzinfo=UTC)
PRODUCT_MARK = dt.datetime(2026, 6, 1, tzinfo=UTC)
BUSIEST_CUSTOMER = 3


def _layers(spark: SparkSession, folder: str, label: str, stage: bool = True) -> Layers:
    """Layers over ``folder``; with ``stage`` the layers a query reuses are written once and read back."""
    return Layers(spark, folder, stage_dir=new_run_dir(spark, label) if stage else None)


# ---------------------------------------------------------------- silver

def _silver_query(name: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return J.refresh_silver(_store(spark, folder, f"silver_{name}"), name, _run(f"silver_{name}", AS_OF))
    query.__name__ = f"silver_{name}"
    query.__doc__ = f"Merge landed {name.replace('_', ' ')} into their current state and return the table written."
    return query


silver_customers = _silver_query("customers")
silver_products = _silver_query("products")
silver_orders = _silver_query("orders")
silver_order_items = _silver_query("order_items")
silver_shipments = _silver_query("shipments")


def _orders_split(spark: SparkSession, folder: str, split_at: dt.datetime):
    bronze = read_bronze(spark, folder, "orders")
    quarantine = read_quarantine(spark, folder)
    before = bronze.where(F.col("ingested_at") < F.lit(split_at))
    after = bronze.where(F.col("ingested_at") >= F.lit(split_at))
    entity = ENTITIES["orders"]
    return bronze, quarantine, _silver(before, quarantine, entity), after, entity


def silver_increment(spark: SparkSession, folder: str, split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Landed orders a target built from landings before ``split_at`` has not absorbed yet."""
    bronze, _, target, _, _ = _orders_split(spark, folder, split_at)
    return _increment(bronze, target)


def newer_than_target(spark: SparkSession, folder: str, split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Orders landed from ``split_at`` on whose latest version beats the target built before it."""
    _, quarantine, target, after, entity = _orders_split(spark, folder, split_at)
    incoming = _silver(after, quarantine, entity)
    return _newer(incoming, target, entity.key)


def merge_upsert(spark: SparkSession, folder: str, split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """The orders target built before ``split_at`` merged with the changes landed after it."""
    _, quarantine, target, after, entity = _orders_split(spark, folder, split_at)
    changes = _newer(_silver(after, quarantine, entity), target, entity.key)
    merged = _merge(target, changes, entity.key)
    path = new_run_dir(spark, "merge_upsert")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def exclude_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Landed orders not listed in the quarantine for their table, whatever the entry's status."""
    return _exclude(read_bronze(spark, folder, "orders"), read_quarantine(spark, folder), "orders")


def typed_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed orders cast to typed columns (no quarantine exclusion)."""
    return _typed(read_bronze(spark, folder, "orders"), ENTITIES["orders"]).drop("ingested_at")


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid version of every order item (no quarantine exclusion)."""
    entity = ENTITIES["order_items"]
    typed = _typed(read_bronze(spark, folder, "order_items"), entity).drop("ingested_at")
    return _latest(typed, entity.key)


# ---------------------------------------------------------------- validation

def _validate_query(name: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return _validate(read_bronze(spark, folder, name), ENTITIES[name])
    query.__name__ = f"validate_{name}"
    query.__doc__ = f"Landed {name.replace('_', ' ')} rows that break the contract, with every field error."
    return query


validate_customers = _validate_query("customers")
validate_products = _validate_query("products")
validate_orders = _validate_query("orders")
validate_order_items = _validate_query("order_items")
validate_shipments = _validate_query("shipments")


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected landing of the five logs, tagged with its table."""
    return validate_all(read_all_bronze(spark, folder))


# ---------------------------------------------------------------- history and gold

def customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer history, one row per version seen by per-landing snapshots, and return it."""
    return J.refresh_history(_store(spark, folder, "customer_snapshot"), _run("customer_snapshot", AS_OF))


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """The zone-independent key of every customer version."""
    history = _layers(spark, folder, "surrogate_key", stage=False).history()
    return history.select("customer_id", "valid_from",
                          version_key(F.col("customer_id"), F.col("valid_from")).alias("customer_sk"))


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the start of the customer version valid when it was placed."""
    layers = _layers(spark, folder, "point_in_time_join")
    orders = layers.silver("orders").select("order_id", "customer_id", "order_date")
    versions = layers.history().select("customer_id", "valid_from", "valid_to",
                                       F.col("valid_from").alias("version_valid_from"))
    return _pit(orders, versions, "customer_id", "order_date", ["version_valid_from"], spread_by=["order_id"])


def with_unknown_member(spark: SparkSession, folder: str) -> DataFrame:
    """Silver products with the placeholder product added once."""
    return G.with_unknown_product(_layers(spark, folder, "with_unknown_member", stage=False).silver("products"))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Write current products with the unknown member, and return them."""
    return _layers(spark, folder, "dim_product").dim_product()


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Write every customer version with the unknown member, and return them."""
    return _layers(spark, folder, "dim_customer").dim_customer()


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar, 2000-01-01 to 2099-12-31."""
    return G.dim_date(spark)


def date_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar keys of every shipment's shipped and delivered times."""
    return G.shipment_date_keys(_layers(spark, folder, "date_key_lookup", stage=False).silver("shipments"))


def dimension_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line's product key, '-1' when the product is unknown."""
    layers = _layers(spark, folder, "dimension_lookup")
    lines = layers.silver("order_items").select("order_item_id", "product_id")
    return G.lookup_product(lines, layers.silver("products"), spread_by=["order_item_id"])


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _layers(spark, folder, "fct_orders").fct_orders()


def fct_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _layers(spark, folder, "fct_order_items").fct_order_items()


# ---------------------------------------------------------------- business questions

def _counted(layers: Layers) -> DataFrame:
    return B.counted_lines(layers.fct_order_items(), layers.silver("orders"))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder, "revenue_by_country")
    return B.revenue_by_country(_counted(layers), layers.dim_customer())


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return B.daily_revenue(_counted(_layers(spark, folder, "daily_revenue")))


def revenue_period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return B.revenue_period_comparison(_counted(_layers(spark, folder, "revenue_period_comparison")))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder, "top_products")
    return B.top_products(_counted(layers), layers.dim_product())


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder, "category_performance")
    return B.category_performance(_counted(layers), layers.dim_product())


def orders_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return B.orders_per_day(_layers(spark, folder, "orders_per_day").fct_orders())


def pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    return B.pending_orders(_layers(spark, folder, "pending_orders", stage=False).silver("orders"))


def delayed_shipments(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return B.delayed_shipments(_layers(spark, folder, "delayed_shipments", stage=False).silver("shipments"), as_of)


def order_status_lookup(spark: SparkSession, folder: str, customer_id: int = BUSIEST_CUSTOMER) -> DataFrame:
    layers = _layers(spark, folder, "order_status_lookup")
    return B.order_status_lookup(layers.silver("orders"), layers.silver("shipments"), customer_id)


def customer_country_at_order(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder, "customer_country_at_order")
    return B.customer_country_at_order(layers.silver("orders"), layers.history(), layers.silver("customers"))


def customer_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return B.customer_change_history(_layers(spark, folder, "customer_change_history", stage=False).history())


# ---------------------------------------------------------------- quality

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every declared not-null column of the silver and gold tables."""
    layers = _layers(spark, folder, "check_not_null")
    return CK.not_null_checks(CK.gold_and_silver(layers))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values in declared unique keys (the order fact's grain included)."""
    layers = _layers(spark, folder, "check_unique")
    return CK.unique_checks(CK.gold_and_silver(layers), layers)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null foreign keys without a parent, in the facts and in the source tables."""
    layers = _layers(spark, folder, "check_relationships")
    return CK.relationship_checks(CK.gold_and_silver(layers), layers)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """The source's row rules audited on silver, the quarantine and the run log."""
    layers = _layers(spark, folder, "check_constraints")
    tables = CK.gold_and_silver(layers, ("silver_orders", "silver_products", "silver_order_items",
                                         "silver_shipments"))
    return CK.constraint_checks(tables, layers)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared check of the built models with pass or fail."""
    return CK.quality_report(_layers(spark, folder, "quality_report"))


# ---------------------------------------------------------------- pipeline health

def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return H.run_log(read_pipeline_runs(spark, folder))


def zero_row_streak(spark: SparkSession, folder: str) -> DataFrame:
    return H.zero_row_streak(read_pipeline_runs(spark, folder))


def rejection_rate(spark: SparkSession, folder: str) -> DataFrame:
    return H.rejection_rate(read_pipeline_runs(spark, folder))


def open_quarantine_count(spark: SparkSession, folder: str) -> DataFrame:
    return H.open_quarantine_count(read_quarantine(spark, folder))


def oldest_quarantine_age(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return H.oldest_quarantine_age(read_quarantine(spark, folder), as_of)


def quarantine_backlog(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Open quarantine entries per landing log, the oldest one's age and the field that fails most."""
    return H.quarantine_backlog(read_quarantine(spark, folder), as_of)


def run_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily runs, failures, retries, rows and durations per source and stage."""
    return H.run_performance(read_pipeline_runs(spark, folder))


def stuck_runs(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return H.stuck_runs(read_pipeline_runs(spark, folder), as_of)


def source_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return H.source_alerts(read_pipeline_runs(spark, folder))


def global_alerts(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return H.global_alert_rows(read_quarantine(spark, folder), read_pipeline_runs(spark, folder), as_of)


def alert_summary(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every fired source and global check in one message."""
    runs = read_pipeline_runs(spark, folder)
    alerts = H.source_alerts(runs).unionByName(H.global_alert_rows(read_quarantine(spark, folder), runs, as_of))
    return H.alert_summary(alerts)


def source_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: whether its transform may run, and why not."""
    runs = read_pipeline_runs(spark, folder)
    return H.source_gate(runs, H.source_alerts(runs))


def _global_check(check: str):
    def query(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
        store = _store(spark, folder, f"check_{check}")
        with suppress(J.CheckFailed):  # the rows returned say the same
            J.global_checks(store, _run(f"check_{check}", as_of), (check,))
        return H.single_check_report(store.table(J.alerts_table((check,))))
    query.__doc__ = f"The scheduled {check} check: its alert with a message when it fires, else no row; then its run has failed."
    return query


global_checks_frequent = _global_check(H.STUCK_RUNS)
global_checks_hourly = _global_check(H.OPEN_QUARANTINE)
global_checks_daily = _global_check(H.OLDEST_QUARANTINE)


# ---------------------------------------------------------------- sources and landing logs

def extract_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with its declared types (no mark yet)."""
    return L.extract(read_source(spark, folder, "customers"), None)


def extract_incremental(spark: SparkSession, folder: str, mark: dt.datetime | None = PRODUCT_MARK) -> DataFrame:
    """Products changed strictly after ``mark``."""
    return L.extract(read_source(spark, folder, "products"), mark)


def encode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Every shipment row as the JSON payload text a landing log stores."""
    rows = read_source(spark, folder, "shipments")
    return rows.select("id", L.encode_payload(rows).alias("payload"))


def read_bronze_since(spark: SparkSession, folder: str, since: int | None = None) -> DataFrame:
    """Order-item landings with ids strictly above ``since`` (None means 0)."""
    log = read_bronze(spark, folder, "order_items")
    return log.where(F.col("ingestion_id") > F.lit(since or 0))


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing log's resume points, recovered from the log itself."""
    return L.high_water_marks(read_all_bronze(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields found in each landing log against the declared ones."""
    return RC.schema_drift(read_all_bronze(spark, folder))


def reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows that silver lacks, has outdated or has otherwise, and whether the next ingest mends them."""
    layers = _layers(spark, folder, "reconcile_sources").prepare(*ENTITIES)
    found = [RC.differences(layers.source(n), layers.silver(n), e, L.log_state(layers.bronze(n)).select("landed_through").scalar())
             .select(F.lit(n).alias("resource"), "*") for n, e in ENTITIES.items()]
    return reduce(DataFrame.unionByName, found)


# ---------------------------------------------------------------- jobs that write

def _store(spark: SparkSession, folder: str, label: str) -> WarehouseStore:
    """A fresh writable warehouse under the shared checkpoint folder, seeded with ``folder``'s tables."""
    return WarehouseStore(spark, new_run_dir(spark, label), seed=folder)


def _run(label: str, now: dt.datetime) -> J.Run:
    return J.Run(run_id=f"scheduled__{now.isoformat()}", now=now, dag_id=label)


def _ingest_query(name: str):
    def query(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
        return J.ingest(_store(spark, folder, f"ingest_{name}"), name, _run(f"ingest_{name}", now))
    query.__name__ = f"ingest_{name}"
    query.__doc__ = f"Land {name.replace('_', ' ')} changed since the log's high-water mark and advance the mark."
    return query


ingest_customers = _ingest_query("customers")
ingest_products = _ingest_query("products")
ingest_orders = _ingest_query("orders")
ingest_order_items = _ingest_query("order_items")
ingest_shipments = _ingest_query("shipments")


def land_bronze(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Append every product row, encoded, to the products log as one batch; return what landed."""
    store = _store(spark, folder, "land_bronze")
    rows = store.source("products")
    encoded = rows.select("id", "updated_at", L.encode_payload(rows).alias("payload"))
    landed, _, _, _ = J.land_batch(store, "products", _run("land_bronze", now).batch("land_products"), encoded, now)
    return landed


def backfill_missed(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Land the source rows that incremental ingests can no longer reach; return them."""
    store, run = _store(spark, folder, "backfill_missed"), _run("backfill_missed", now)
    landed = J.concurrently(*[lambda n=n: J.backfill(store, n, run) for n in ENTITIES])
    return reduce(DataFrame.unionByName, [df.select(F.lit(n).alias("resource"), "id", "updated_at", "ingestion_id", "ingested_at", "payload")
                                          for n, df in zip(ENTITIES, landed)])


def _screen_query(name: str):
    def query(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
        return J.screen(_store(spark, folder, f"screen_{name}"), name, _run(f"ingest_{name}", now))
    query.__name__ = f"screen_{name}"
    query.__doc__ = f"Validate new {name.replace('_', ' ')} landings, quarantine rejects, advance the mark."
    return query


screen_customers = _screen_query("customers")
screen_products = _screen_query("products")
screen_orders = _screen_query("orders")
screen_order_items = _screen_query("order_items")
screen_shipments = _screen_query("shipments")


def quarantine_append(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """The whole quarantine after adding every not-yet-listed reject of the five logs as open."""
    store = _store(spark, folder, "quarantine_append")
    run = _run("quarantine_append", now)
    quarantine = store.quarantine()
    rejects = {name: _validate(store.log(name), ENTITIES[name]) for name in ENTITIES}
    added = QO.append(quarantine, rejects, now, run.source_system).join(
        quarantine.select("quarantine_id"), "quarantine_id", "left_anti")
    store.append_quarantine(run.batch("append"), added, lane="append")
    return store.quarantine()


def quarantine_resolve(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """The whole quarantine after superseding open entries whose record later landed valid."""
    return J.resolve_quarantine(_store(spark, folder, "quarantine_resolve"), _run("quarantine_resolve", now))


def transform_dimensions(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Refresh customer and product silver, extend history, rewrite the dimensions; dim_customer."""
    return J.transform_dimensions(_store(spark, folder, "transform_dimensions"), _run("transform_dimensions", now))


def transform_orders(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Merge order and line silver, rewrite both facts; fct_order_items.

    Dimensions and shipments are refreshed first, as their own jobs would have.
    """
    store = _store(spark, folder, "transform_orders")
    run = _run("transform_orders", now)
    J.transform_dimensions(store, run)
    J.refresh_silver(store, "shipments", run)
    return J.transform_orders(store, run)


def transform_shipments(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Merge shipment silver and bring new shipments into the order fact; silver_shipments."""
    store = _store(spark, folder, "transform_shipments")
    run = _run("transform_shipments", now)
    J.refresh_silver(store, "orders", run)
    J.refresh_history(store, run)
    return J.transform_shipments(store, run)


def full_refresh(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Rebuild every silver, history and gold table from the whole logs; row count per table."""
    return J.full_refresh(_store(spark, folder, "full_refresh"), _run("full_refresh", now))


def warehouse_cycle(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """One whole cycle over the warehouse; row count per written table afterwards."""
    return J.warehouse_cycle(_store(spark, folder, "warehouse_cycle"), _run("warehouse_cycle", now))


# ---------------------------------------------------------------- streaming

def stream_validate(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """The quarantine entries added by validating the five logs as streams."""
    store = _store(spark, folder, "stream_validate")
    S.validate_stream(store, folder, new_run_dir(spark, "stream_validate_checkpoint"), now)
    return S.stream_added(store)


def stream_upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders kept current from the orders log read as a stream."""
    store = _store(spark, folder, "stream_upsert_orders")
    return S.upsert_stream(store, folder, new_run_dir(spark, "stream_upsert_checkpoint"), "orders")


def stream_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customer history extended from the customers log read as a stream."""
    store = _store(spark, folder, "stream_customer_history")
    return S.history_stream(store, folder, new_run_dir(spark, "stream_history_checkpoint"))


def source_freshness(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per landing log: minutes since its newest landing at ``as_of`` against the source's cadence."""
    cadences = {name: e.cadence_minutes for name, e in ENTITIES.items()}
    return H.landing_freshness(read_all_bronze(spark, folder), cadences, as_of)


# ---------------------------------------------------------------- reference SQL

def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for the queries that have one."""
    from strata.catalog.reference import SQL
    return dict(SQL)
