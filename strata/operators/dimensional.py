"""Gold: the star schema built from silver and the customer history.

Three dimensions (calendar, customer versions, current products) and two
facts (orders with their shipments, order lines). Each dimension carries one
placeholder row with key ``'-1'`` so unmatched lookups still join.

Date keys are computed from the instant (its UTC date as ``YYYYMMDD`` when it
lies in the calendar) rather than joined to the calendar table: the result is
the same lookup without a join. Customer versions attach by a point-in-time
join; hot customers and hot products are split across tasks
(``operators.joins``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.keys import (CALENDAR_END, CALENDAR_START, id_key, instant_date_key,
                                   version_key)
from strata.operators.history import point_in_time_join
from strata.operators.joins import DEFAULT_ROWS_PER_SPLIT, split_hot_keys_join

UNKNOWN_KEY = "-1"
UNKNOWN_TEXT = "unknown"
OPEN_END = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)
EARLIEST = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)

DIM_DATE_SCHEMA = "full_date date, date_sk int, day_of_month int, day_of_week int, month_number int, " \
                  "calendar_quarter int, calendar_year int, is_weekend boolean"


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in ``[start, end)``: key, day, ISO weekday (Monday 1), month, quarter, year, weekend."""
    days = (end - start).days
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    iso_dow = F.weekday(F.col("full_date")) + 1
    return (spark.range(0, days, numPartitions=1).select(d.alias("full_date"))
            .select("full_date",
                    (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date"))
                    .cast("int").alias("date_sk"),
                    F.dayofmonth("full_date").alias("day_of_month"),
                    iso_dow.alias("day_of_week"),
                    F.month("full_date").alias("month_number"),
                    F.quarter("full_date").alias("calendar_quarter"),
                    F.year("full_date").alias("calendar_year"),
                    iso_dow.isin(6, 7).alias("is_weekend")))


def product_rows(silver_products: DataFrame) -> DataFrame:
    return silver_products.select("product_id", "sku", "product_name", "category", "price")


def _zero_price():
    from decimal import Decimal
    return Decimal("0.00")


def with_unknown_product(products: DataFrame) -> DataFrame:
    """Add the placeholder product (id -1, 'unknown' texts, price 0.00) unless it is already there.

    The input rows pass unchanged, so applying it twice still gives one placeholder.
    """
    rows = product_rows(products)
    unknown = rows.sparkSession.createDataFrame(
        [(-1, UNKNOWN_TEXT, UNKNOWN_TEXT, UNKNOWN_TEXT, _zero_price())], rows.schema)
    return rows.unionByName(unknown.join(rows.select("product_id"), "product_id", "left_anti"))


def dim_product(silver_products: DataFrame) -> DataFrame:
    """Current products (type 1) keyed by the MD5 of the id, plus the unknown member."""
    rows = product_rows(silver_products)
    dim = rows.select(id_key(F.col("product_id")).alias("product_sk"), *rows.columns)
    unknown = dim.sparkSession.createDataFrame(
        [(UNKNOWN_KEY, -1, UNKNOWN_TEXT, UNKNOWN_TEXT, UNKNOWN_TEXT, _zero_price())], dim.schema)
    return dim.unionByName(unknown)


CUSTOMER_ATTRS = ["email", "first_name", "last_name", "country", "city", "is_active", "signup_date"]


def customer_versions_keyed(history: DataFrame) -> DataFrame:
    """History versions with their surrogate key: customer_id, valid_from, customer_sk."""
    return history.select("customer_id", "valid_from",
                          version_key(F.col("customer_id"), F.col("valid_from")).alias("customer_sk"))


def dim_customer(history: DataFrame) -> DataFrame:
    """Every customer version with key, current flag and closed-or-open validity, plus the unknown member."""
    dim = history.select(
        version_key(F.col("customer_id"), F.col("valid_from")).alias("customer_sk"),
        "customer_id", *CUSTOMER_ATTRS,
        F.col("valid_to").isNull().alias("is_current"),
        "valid_from",
        F.coalesce(F.col("valid_to"), F.lit(OPEN_END)).alias("valid_to"))
    unknown = dim.sparkSession.createDataFrame(
        [(UNKNOWN_KEY, -1, UNKNOWN_TEXT, UNKNOWN_TEXT, UNKNOWN_TEXT, UNKNOWN_TEXT, None, False,
          dt.date(1900, 1, 1), True, EARLIEST, OPEN_END)],
        T.StructType([T.StructField(f.name, f.dataType, True) for f in dim.schema.fields]))
    return dim.unionByName(unknown)


def attach_customer_version(facts: DataFrame, history: DataFrame, at: str = "order_date",
                            spread_by: list[str] | None = None,
                            rows_per_split: int | None = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Add ``customer_sk`` of the customer version valid at ``at``; ``'-1'`` when none."""
    keyed = history.select("customer_id", "valid_from", "valid_to",
                           version_key(F.col("customer_id"), F.col("valid_from")).alias("customer_sk"))
    joined = point_in_time_join(facts, keyed, "customer_id", at, ["customer_sk"],
                                spread_by=spread_by, rows_per_split=rows_per_split)
    return joined.withColumn("customer_sk", F.coalesce(F.col("customer_sk"), F.lit(UNKNOWN_KEY)))


def lookup_product(lines: DataFrame, silver_products: DataFrame, spread_by: list[str] | None = None,
                   rows_per_split: int | None = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Add ``product_sk``: the product dimension's key for the line's product, ``'-1'`` when absent."""
    known = silver_products.select("product_id", id_key(F.col("product_id")).alias("product_sk"))
    joined = split_hot_keys_join(lines, known, ["product_id"], "left", spread_by=spread_by,
                                 rows_per_split=rows_per_split)
    return joined.withColumn("product_sk", F.coalesce(F.col("product_sk"), F.lit(UNKNOWN_KEY)))


def shipment_date_keys(silver_shipments: DataFrame) -> DataFrame:
    """shipment_id with the calendar keys of its shipped and delivered times."""
    return silver_shipments.select("shipment_id",
                                   instant_date_key(F.col("shipped_at")).alias("shipped_at_sk"),
                                   instant_date_key(F.col("delivered_at")).alias("delivered_at_sk"))


FCT_ORDERS_COLUMNS = ["order_sk", "order_id", "customer_sk", "status", "payment_method", "order_date",
                      "order_date_sk", "carrier", "shipped_at", "shipped_at_sk", "delivered_at",
                      "delivered_at_sk", "updated_at"]


def fct_orders(silver_orders: DataFrame, silver_shipments: DataFrame, history: DataFrame,
               rows_per_split: int | None = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """One row per (order, shipment); an order without shipment keeps one row with null shipment columns."""
    orders = attach_customer_version(
        silver_orders.select("order_id", "customer_id", "status", "payment_method", "order_date", "updated_at"),
        history, spread_by=["order_id"], rows_per_split=rows_per_split)
    ships = silver_shipments.select("order_id", "carrier", "shipped_at", "delivered_at")
    joined = orders.join(ships, "order_id", "left")
    return joined.select(
        id_key(F.col("order_id")).alias("order_sk"), "order_id", "customer_sk", "status", "payment_method",
        "order_date", instant_date_key(F.col("order_date")).alias("order_date_sk"),
        "carrier", "shipped_at", instant_date_key(F.col("shipped_at")).alias("shipped_at_sk"),
        "delivered_at", instant_date_key(F.col("delivered_at")).alias("delivered_at_sk"),
        "updated_at")


FCT_ORDER_ITEMS_COLUMNS = ["order_item_sk", "order_item_id", "order_id", "customer_sk", "product_sk",
                           "quantity", "unit_price", "order_date_sk"]


def fct_order_items(silver_order_items: DataFrame, silver_orders: DataFrame, silver_products: DataFrame,
                    history: DataFrame, rows_per_split: int | None = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Lines of known orders with customer version, product key, order date key, quantity and price.

    Lines whose order is not in silver are dropped; lines whose product is
    unknown get ``'-1'``. Orders get their customer version before they meet their
    lines, so that join has fewer rows and hot keys are counted on stored tables.
    """
    orders = attach_customer_version(silver_orders.select("order_id", "customer_id", "order_date"), history,
                                     spread_by=["order_id"], rows_per_split=rows_per_split)
    lines = lookup_product(silver_order_items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
                           silver_products, spread_by=["order_item_id"], rows_per_split=rows_per_split)
    return lines.join(orders, "order_id").select(
        id_key(F.col("order_item_id")).alias("order_item_sk"), "order_item_id", "order_id", "customer_sk",
        "product_sk", "quantity", "unit_price", instant_date_key(F.col("order_date")).alias("order_date_sk"))
