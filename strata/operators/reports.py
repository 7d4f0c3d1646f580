"""Business questions answered from the star schema.

Revenue counts order lines whose order is neither cancelled nor returned;
it is the exact decimal sum of ``quantity * unit_price``. Every report
aggregates before it joins a dimension, so hot customers or products are
combined map-side and the joins see one row per key. Rankings run over the
aggregated result (one row per country, category or month), never over facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dimensional import UNKNOWN_KEY, UNKNOWN_TEXT
from strata.operators.history import point_in_time_join
from strata.operators.joins import DEFAULT_ROWS_PER_SPLIT, hot_keys, split_hot_keys_join

EXCLUDED_STATUSES = ("cancelled", "returned")
PENDING_STATUS = "processing"
MONEY = "decimal(38,2)"


def line_revenue() -> F.Column:
    return (F.col("quantity") * F.col("unit_price")).cast(MONEY)


def counted_lines(fct_order_items: DataFrame, silver_orders: DataFrame,
                  excluded: tuple[str, ...] = EXCLUDED_STATUSES) -> DataFrame:
    """Fact lines whose order's current status counts toward revenue (a semi join to orders)."""
    live = silver_orders.where(~F.col("status").isin(*excluded)).select("order_id")
    return fct_order_items.join(live, "order_id", "left_semi")


def _rank_desc(col: str) -> F.Column:
    # Over an aggregated result: one row per group, so this window is small.
    return F.rank().over(Window.orderBy(F.col(col).desc())).cast("int")


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Per order day with counted lines: full_date, revenue, lines and distinct orders."""
    per_day = (lines.where(F.col("order_date_sk").isNotNull())
               .groupBy(F.col("order_date_sk").alias("date_sk"))
               .agg(F.sum(line_revenue()).cast(MONEY).alias("revenue"),
                    F.count(F.lit(1)).alias("lines"),
                    F.count_distinct("order_id").alias("orders")))
    return per_day.select("date_sk", F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("full_date"),
                          "revenue", "lines", "orders")


def orders_per_day(fct_orders: DataFrame) -> DataFrame:
    """Distinct orders per order day; an order with two shipment rows counts once."""
    return (fct_orders.where(F.col("order_date_sk").isNotNull())
            .groupBy(F.col("order_date_sk").alias("date_sk"))
            .agg(F.count_distinct("order_id").alias("orders"))
            .select("date_sk", F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("full_date"),
                    "orders"))


def _per_order(lines: DataFrame, key: str) -> DataFrame:
    """Revenue and units per (key, order): the map-side pre-aggregate every ranking starts from."""
    return lines.groupBy(key, "order_id").agg(F.sum(line_revenue()).alias("revenue"),
                                              F.sum("quantity").cast("long").alias("units"))


def revenue_by_country(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue and distinct orders by the customer's country at order time, ranked by revenue."""
    per_version = (_per_order(lines, "customer_sk").groupBy("customer_sk")
                   .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    countries = dim_customer.select("customer_sk", "country")
    joined = per_version.join(countries, "customer_sk", "left").withColumn(
        "country", F.coalesce(F.col("country"), F.lit(UNKNOWN_TEXT)))
    by_country = joined.groupBy("country").agg(F.sum("revenue").cast(MONEY).alias("revenue"),
                                               F.sum("orders").cast("long").alias("orders"))
    return by_country.select("country", "revenue", "orders", _rank_desc("revenue").alias("rank"))


def category_performance(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per current product category, ranked by revenue."""
    per_product_order = _per_order(lines, "product_sk")
    categories = dim_product.select("product_sk", "category")
    joined = per_product_order.join(categories, "product_sk", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit(UNKNOWN_TEXT)))
    per_category_order = joined.groupBy("category", "order_id").agg(F.sum("revenue").alias("revenue"),
                                                                   F.sum("units").alias("units"))
    by_category = per_category_order.groupBy("category").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("orders"))
    return by_category.select("category", "revenue", "units", "orders", _rank_desc("revenue").alias("rank"))


def top_products(lines: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known products with most revenue (ties by product id), ranked 1..k."""
    per_product = (lines.where(F.col("product_sk") != F.lit(UNKNOWN_KEY)).groupBy("product_sk")
                   .agg(F.sum(line_revenue()).cast(MONEY).alias("revenue"),
                        F.sum("quantity").cast("long").alias("units")))
    named = per_product.join(dim_product.select("product_sk", "product_id", "product_name", "category"),
                             "product_sk", "inner")
    top = named.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    order = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "product_id", "product_name",
                      "category", "revenue", "units")


def revenue_period_comparison(lines: DataFrame) -> DataFrame:
    """Monthly revenue from the first to the last month with revenue, gaps filled with 0.00,
    next to the previous month and the same month a year before."""
    dated = lines.where(F.col("order_date_sk").isNotNull()).withColumn(
        "month", F.trunc(F.to_date(F.col("order_date_sk").cast("string"), "yyyyMMdd"), "month"))
    monthly = dated.groupBy("month").agg(F.sum(line_revenue()).cast(MONEY).alias("revenue"))
    bounds = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = bounds.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    filled = months.join(monthly, "month", "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)))
    order = Window.orderBy("month")
    prev_m = F.lag("revenue", 1).over(order)
    prev_y = F.lag("revenue", 12).over(order)
    out = filled.select("month", "revenue", prev_m.alias("prev_month_revenue"), prev_y.alias("prev_year_revenue"))

    def change(base: str) -> F.Column:
        return F.when(F.col(base).isNull() | (F.col(base) == 0), F.lit(None).cast("double")).otherwise(
            (F.col("revenue") - F.col(base)).cast("double") / F.col(base).cast("double"))
    return out.select("month", "revenue", "prev_month_revenue", "prev_year_revenue",
                      change("prev_month_revenue").alias("mom_change"),
                      change("prev_year_revenue").alias("yoy_change"))


def pending_orders(silver_orders: DataFrame, pending: str = PENDING_STATUS) -> DataFrame:
    """Distinct orders per current status; ``is_pending`` marks the pending status."""
    return (silver_orders.groupBy("status").agg(F.count_distinct("order_id").alias("orders"))
            .select("status", "orders", (F.col("status") == F.lit(pending)).alias("is_pending")))


def delayed_shipments(silver_shipments: DataFrame, as_of: dt.datetime, limit_days: int = 7) -> DataFrame:
    """Shipments in transit longer than ``limit_days``: delivered late, or undelivered at ``as_of``."""
    end = F.coalesce(F.col("delivered_at"), F.lit(as_of))
    limit = F.col("shipped_at") + F.make_dt_interval(F.lit(limit_days))
    hours = (F.unix_micros(end) - F.unix_micros(F.col("shipped_at"))) / F.lit(3_600_000_000.0)
    return (silver_shipments.where(F.col("shipped_at").isNotNull() & (end > limit))
            .select("shipment_id", "order_id", "carrier", "shipped_at", "delivered_at",
                    F.col("delivered_at").isNotNull().alias("delivered"), hours.alias("transit_hours")))


def order_status_lookup(silver_orders: DataFrame, silver_shipments: DataFrame, customer_id: int) -> DataFrame:
    """One customer's orders with status, shipment details and the order's last update."""
    orders = silver_orders.where(F.col("customer_id") == F.lit(customer_id)).select(
        "order_id", "status", "payment_method", "order_date", "updated_at")
    ships = silver_shipments.select("order_id", "shipment_id", "carrier", "shipped_at", "delivered_at")
    return orders.join(ships, "order_id", "left").select(
        "order_id", "status", "payment_method", "order_date", "shipment_id", "carrier", "shipped_at",
        "delivered_at", F.col("shipped_at").isNotNull().alias("is_shipped"), "updated_at")


def customer_country_at_order(silver_orders: DataFrame, history: DataFrame, silver_customers: DataFrame,
                              rows_per_split: int | None = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Each order's customer country at order time next to the customer's current country."""
    orders = silver_orders.select("order_id", "customer_id", "order_date")
    hot = hot_keys(orders, ["customer_id"], rows_per_split)
    at_order = point_in_time_join(orders, history.select("customer_id", "valid_from", "valid_to",
                                                         F.col("country").alias("country_at_order")),
                                  "customer_id", "order_date", ["country_at_order"], spread_by=["order_id"],
                                  hot=hot)
    current = silver_customers.select("customer_id", F.col("country").alias("current_country"))
    joined = split_hot_keys_join(at_order, current, ["customer_id"], "left", spread_by=["order_id"], hot=hot)
    known = F.col("country_at_order").isNotNull() & F.col("current_country").isNotNull()
    return joined.select(
        "order_id", "customer_id", "order_date",
        F.coalesce(F.col("country_at_order"), F.lit(UNKNOWN_TEXT)).alias("country_at_order"),
        "current_country",
        F.when(known, F.col("country_at_order") != F.col("current_country")).otherwise(F.lit(False)).alias("moved"))


TRACKED_ATTRIBUTES = ("city", "country", "email", "first_name", "is_active", "last_name", "signup_date")


def customer_change_history(history: DataFrame, attributes: tuple[str, ...] = TRACKED_ATTRIBUTES) -> DataFrame:
    """For each version after a customer's first: which attributes differ from the previous version."""
    prev = Window.partitionBy("customer_id").orderBy("valid_from")
    lagged = history.select("customer_id", "valid_from",
                            F.lag("valid_from").over(prev).alias("previous_valid_from"),
                            *[F.col(a) for a in attributes],
                            *[F.lag(a).over(prev).alias(f"_prev_{a}") for a in attributes])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(a).eqNullSafe(F.col(f"_prev_{a}")), F.lit(a)) for a in sorted(attributes)]))
    return (lagged.where(F.col("previous_valid_from").isNotNull())
            .select("customer_id", "valid_from", "previous_valid_from", changed.alias("changed_columns")))
