"""The declared quality checks of the retail warehouse, and the health report.

Declarations live here as data (which columns must be filled, which keys
must be unique, which references must resolve, which row rules hold); the
generic operators in ``operators.quality`` evaluate them. A check run over
freshly built tables is the gate before anything downstream reads them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import quality as Q
from strata.plans.layers import Layers
from strata.spec import ORDER_STATUSES, PAYMENT_METHODS, QUARANTINE_STATUSES, RUN_STATUSES

SILVER = ("customers", "products", "orders", "order_items", "shipments")

# Columns allowed to be null, per table; every other column is checked.
NULLABLE = {
    "silver_customers": {"city"},
    "dim_customer": {"city"},
    "silver_shipments": {"shipped_at", "delivered_at"},
    "fct_orders": {"carrier", "shipped_at", "shipped_at_sk", "delivered_at", "delivered_at_sk"},
}


# Models in the order they are built, and what each is built from.
LEVELS = (tuple(f"silver_{n}" for n in SILVER), ("dim_customer", "dim_product", "dim_date"), ("fct_orders", "fct_order_items"))
BUILT_FROM = {
    "dim_customer": {"silver_customers"},
    "dim_product": {"silver_products"},
    "fct_orders": {"silver_orders", "silver_shipments", "dim_customer"},
    "fct_order_items": {"silver_order_items", "silver_orders", "dim_customer", "dim_product"},
}


def gold_and_silver(layers: Layers, tables: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The named tables (all by default), built side by side."""
    if tables is None:
        layers.prepare_all()
    built = {f"silver_{n}": (lambda n=n: layers.silver(n)) for n in SILVER}
    built.update({
        "dim_customer": layers.dim_customer,
        "dim_product": layers.dim_product,
        "dim_date": layers.dim_date,
        "fct_orders": layers.fct_orders,
        "fct_order_items": layers.fct_order_items,
    })
    names = tuple(built) if tables is None else tables
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        return dict(zip(names, pool.map(lambda name: built[name](), names)))


def not_null_checks(tables: dict[str, DataFrame]) -> DataFrame:
    return Q.union_all([
        Q.not_null_counts(df, name, [c for c in df.columns if c not in NULLABLE.get(name, set())])
        for name, df in tables.items()])


SILVER_KEYS = {"silver_customers": "customer_id", "silver_products": "product_id", "silver_orders": "order_id",
               "silver_order_items": "order_item_id", "silver_shipments": "shipment_id"}


def unique_checks(tables: dict[str, DataFrame], layers: Layers, with_sources: bool = True) -> DataFrame:
    parts = [Q.unique_violations(tables[t], t, [k]) for t, k in SILVER_KEYS.items() if t in tables]
    declared = [("dim_customer", ["customer_sk"], None),
                ("dim_customer", ["customer_id"], F.col("is_current")),
                ("dim_product", ["product_sk"], None),
                ("dim_date", ["date_sk"], None),
                ("fct_orders", ["order_sk"], None),
                ("fct_order_items", ["order_item_sk"], None)]
    parts += [Q.unique_violations(tables[t], t, cols, where) for t, cols, where in declared if t in tables]
    if with_sources:
        parts += [Q.unique_violations(layers.quarantine(), "quarantine", ["bronze_table", "ingestion_id"]),
                  Q.unique_violations(layers.source("customers"), "src_customers", ["email"]),
                  Q.unique_violations(layers.source("products"), "src_products", ["sku"])]
    return Q.union_all(parts)


RELATION_TABLES = [("fct_orders", "dim_customer"), ("fct_order_items", "dim_customer"),
                   ("fct_order_items", "dim_product"), ("fct_order_items", "fct_orders"),
                   ("fct_orders", "dim_date"), ("fct_order_items", "dim_date")]
CONSTRAINED = ("silver_orders", "silver_products", "silver_order_items", "silver_shipments")


def relationship_checks(tables: dict[str, DataFrame], layers: Layers, with_sources: bool = True) -> DataFrame:
    gold = [("fct_orders", "customer_sk", "dim_customer", "customer_sk"),
            ("fct_order_items", "customer_sk", "dim_customer", "customer_sk"),
            ("fct_order_items", "product_sk", "dim_product", "product_sk"),
            ("fct_order_items", "order_id", "fct_orders", "order_id"),
            ("fct_orders", "order_date_sk", "dim_date", "date_sk"),
            ("fct_orders", "shipped_at_sk", "dim_date", "date_sk"),
            ("fct_orders", "delivered_at_sk", "dim_date", "date_sk"),
            ("fct_order_items", "order_date_sk", "dim_date", "date_sk")]
    parts = [Q.orphans(tables[c], c, cc, tables[p], p, pc) for c, cc, p, pc in gold
             if c in tables and p in tables]
    if with_sources:
        src = {n: layers.source(n) for n in SILVER}
        refs = [("orders", "customer_id", "customers"), ("order_items", "order_id", "orders"),
                ("shipments", "order_id", "orders"), ("order_items", "product_id", "products")]
        parts += [Q.orphans(src[c], f"src_{c}", cc, src[p], f"src_{p}", "id") for c, cc, p in refs]
    return Q.union_all(parts)


def constraint_checks(tables: dict[str, DataFrame], layers: Layers, with_bookkeeping: bool = True) -> DataFrame:
    rules = {
        "silver_orders": {"status_allowed": F.col("status").isin(*ORDER_STATUSES),
                          "payment_method_allowed": F.col("payment_method").isin(*PAYMENT_METHODS)},
        "silver_products": {"price_non_negative": F.col("price") >= 0},
        "silver_order_items": {"quantity_positive": F.col("quantity") > 0,
                               "unit_price_non_negative": F.col("unit_price") >= 0},
        "silver_shipments": {"delivered_requires_shipped": F.col("delivered_at").isNull()
                             | F.col("shipped_at").isNotNull(),
                             "delivered_after_shipped": F.col("delivered_at") >= F.col("shipped_at")},
    }
    parts = [Q.constraint_failures(tables[t], t, r) for t, r in rules.items() if t in tables]
    if with_bookkeeping:
        parts.append(Q.constraint_failures(layers.quarantine(), "quarantine", {
            "status_allowed": F.col("status").isin(*QUARANTINE_STATUSES),
            "resolution_consistent": (F.col("status") == "open") == F.col("resolved_at").isNull()}))
        parts.append(Q.constraint_failures(layers.pipeline_runs(), "pipeline_runs", {
            "status_allowed": F.col("status").isin(*RUN_STATUSES)}))
    return Q.union_all(parts)


def quality_report_of(built: dict[str, DataFrame], layers, with_sources: bool = True,
                      parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every declared check over the given tables with its failures and ``passed``.

    ``with_sources`` adds the checks on the quarantine, the run log and the
    operational tables. Checks whose tables are not among ``built`` are skipped.
    ``parents`` are tables that ``built`` may refer to, without checks of their own.
    """
    known = {**(parents or {}), **built}
    parts = []
    if built:
        parts.append(not_null_checks(built).select("table_name", "column_name",
                                                   F.lit("not_null").alias("check"), "failures"))
        parts.append(unique_checks(built, layers, with_sources).select(
            "table_name", F.col("column_names").alias("column_name"), F.lit("unique").alias("check"),
            "failures"))
    if with_sources or any(c in built and p in known for c, p in RELATION_TABLES):
        parts.append(relationship_checks(known, layers, with_sources).select(
            F.substring_index("child", ".", 1).alias("table_name"),
            F.substring_index("child", ".", -1).alias("column_name"),
            F.lit("relationships").alias("check"), "failures"))
    if with_sources or any(t in built for t in CONSTRAINED):
        parts.append(constraint_checks(built, layers, with_sources).select(
            "table_name", F.lit(None).cast("string").alias("column_name"), F.col("check_name").alias("check"),
            "failures"))
    return Q.union_all(parts).withColumn("passed", F.col("failures") == 0)


def failed_tables(report: DataFrame) -> set[str]:
    """Tables unfit to build on: with nulls, repeated keys or dangling references.

    Row rules only report. They are stricter than the contract, and a row that the
    contract accepts must not hold up everything after it.
    """
    structural = F.col("check").isin("not_null", "unique", "relationships")
    return {r["table_name"] for r in report.where(~F.col("passed") & structural).select("table_name").distinct().collect()}


def quality_report(layers: Layers) -> DataFrame:
    """Build the models in order and check each before those that depend on it; every check with pass or fail.

    A model that depends on an unfit one isn't built. It has one row instead of its
    checks: ``built``, not passed, with the number of unfit models it depends on.
    """
    unfit: set[str] = set()
    checked: dict[str, DataFrame] = {}
    reports = []
    for i, level in enumerate(LEVELS):
        held = {name: len(unfit & BUILT_FROM.get(name, set())) for name in level}
        built = gold_and_silver(layers, tuple(name for name in level if not held[name]))
        last = i + 1 == len(LEVELS)
        if built or last:
            report = layers.stored(f"quality_{i}", quality_report_of(built, layers, last, checked))
            unfit |= set() if last else failed_tables(report)
            reports.append(report)
        missing = [(name, None, "built", n, False) for name, n in held.items() if n]
        if missing:
            reports.append(layers.spark.createDataFrame(missing, reports[0].schema))
            unfit |= {name for name, *_ in missing}
        checked |= built
    return Q.union_all(reports)
