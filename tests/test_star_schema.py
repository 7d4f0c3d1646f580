"""The facts and reports of a small made-up shop, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from strata.operators import dimensional as G
from strata.operators import reports as B
from strata.operators.history import snapshot_history
from strata.operators.merge import candidates, silver
from strata.spec import CUSTOMERS, ENTITIES
from tests.rows import bronze, customer, empty_quarantine, item, order, product, shipment, ts

NOVEMBER = dt.datetime(2025, 11, 20, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def shop(spark):
    """Customer 61 moves from Chile to Kenya on the 10th; order 5 is cancelled, order 3 is from November."""
    none = empty_quarantine(spark)
    landed = {
        "customers": [customer(61, ts(2), country="Chile"), customer(62, ts(2), country="Fiji"), customer(61, ts(10), country="Kenya")],
        "products": [product(31, ts(1), name="Kettle", category="Kitchen"), product(32, ts(1), name="Rug", category="Floor")],
        "orders": [order(1, ts(5), 61, placed=ts(5)), order(2, ts(12), 61, "shipped", placed=ts(12)),
                   order(3, ts(3), 62, "delivered", placed=NOVEMBER), order(4, ts(6), 99, placed=ts(6)),
                   order(5, ts(7), 62, "cancelled", placed=ts(7))],
        "order_items": [item(11, ts(5), 1, 31, 2, "15.50"), item(12, ts(5), 1, 32, 1, "80.00"), item(13, ts(12), 2, 31, 1, "16.00"),
                        item(14, ts(3), 3, 32, 3, "70.00"), item(15, ts(6), 4, 77, 1, "5.05"), item(16, ts(7), 5, 31, 9, "15.50"),
                        item(17, ts(7), 1000, 31, 9, "15.50")],
        "shipments": [shipment(21, ts(13), 2, "Parcelwing", ts(13)), shipment(22, ts(14), 2, "Kite", ts(14), ts(15))]}
    logs = {name: bronze(spark, [(i, ts(20, i), row) for i, row in enumerate(rows, 1)]) for name, rows in landed.items()}
    tables = {name: silver(log, none, ENTITIES[name]) for name, log in logs.items()}
    tables["history"] = snapshot_history(candidates(logs["customers"], none, CUSTOMERS), CUSTOMERS.key)
    tables["lines"] = G.fct_order_items(tables["order_items"], tables["orders"], tables["products"], tables["history"])
    return {name: spark.createDataFrame(df.collect(), df.schema) for name, df in tables.items()}


def _counted(shop):
    return B.counted_lines(shop["lines"], shop["orders"])


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_lines_know_the_customer_as_of_the_order(spark, shop):
    versions = {r.customer_sk: (r.customer_id, r.country) for r in G.dim_customer(shop["history"]).collect()}
    products = {r.product_sk: r.product_name for r in G.dim_product(shop["products"]).collect()}
    found = {r.order_item_id: (*versions[r.customer_sk], products[r.product_sk], r.order_date_sk) for r in shop["lines"].collect()}
    assert found == {11: (61, "Chile", "Kettle", 20260105), 12: (61, "Chile", "Rug", 20260105), 13: (61, "Kenya", "Kettle", 20260112),
                     14: (-1, "unknown", "Rug", 20251120), 15: (-1, "unknown", "unknown", 20260106), 16: (62, "Fiji", "Kettle", 20260107)}


def test_an_order_has_a_row_for_each_shipment(shop):
    facts = G.fct_orders(shop["orders"], shop["shipments"], shop["history"])
    assert _rows(facts, "order_id", "carrier", "shipped_at_sk", "delivered_at_sk") == [
        (1, None, None, None), (2, "Kite", 20260114, 20260115), (2, "Parcelwing", 20260113, None),
        (3, None, None, None), (4, None, None, None), (5, None, None, None)]
    assert [r.orders for r in B.orders_per_day(facts).where("date_sk = 20260112").collect()] == [1]


def test_revenue_leaves_out_cancelled_orders(shop):
    lines = _counted(shop)
    by_country = B.revenue_by_country(lines, G.dim_customer(shop["history"]))
    assert _rows(by_country, "rank", "country", "revenue", "orders") == [
        (1, "unknown", Decimal("215.05"), 2), (2, "Chile", Decimal("111.00"), 1), (3, "Kenya", Decimal("16.00"), 1)]
    products = G.dim_product(shop["products"])
    assert _rows(B.category_performance(lines, products), "rank", "category", "revenue", "units", "orders") == [
        (1, "Floor", Decimal("290.00"), 4, 2), (2, "Kitchen", Decimal("47.00"), 3, 2), (3, "unknown", Decimal("5.05"), 1, 1)]
    assert _rows(B.top_products(lines, products), "rank", "product_name", "units") == [(1, "Rug", 4), (2, "Kettle", 3)]


def test_a_month_without_revenue_is_filled(shop):
    months = B.revenue_period_comparison(_counted(shop))
    assert _rows(months, "month", "revenue", "mom_change") == [
        (dt.date(2025, 11, 1), Decimal("210.00"), None), (dt.date(2025, 12, 1), Decimal("0.00"), -1.0),
        (dt.date(2026, 1, 1), Decimal("132.05"), None)]


def test_country_at_order_and_now(shop):
    for rows_per_split in (1, None):
        found = B.customer_country_at_order(shop["orders"], shop["history"], shop["customers"], rows_per_split)
        assert _rows(found, "order_id", "country_at_order", "current_country", "moved") == [
            (1, "Chile", "Kenya", True), (2, "Kenya", "Kenya", False), (3, "unknown", "Fiji", False),
            (4, "unknown", None, False), (5, "Fiji", "Fiji", False)]


def test_each_table_is_read_once_for_the_line_fact(spark, shop, tmp_path):
    for name in ("order_items", "orders", "products", "history"):
        shop[name].write.parquet(str(tmp_path / name))
    stored = [spark.read.parquet(str(tmp_path / name)) for name in ("order_items", "orders", "products", "history")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = G.fct_order_items(*stored)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("FileScan") == 4 and plan.count("SortMergeJoin") == 3
