"""Builders for small landing-log rows used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from strata.spec import BRONZE_SCHEMA, QUARANTINE_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    """An instant in January 2026."""
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=UTC)


def iso(t: dt.datetime) -> str:
    return t.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def customer(id_, updated, city="Tromsø", country="Norway", email=None, first_name="Wanjiru", **extra):
    p = {"id": id_, "email": email or f"buyer.{id_}@mail.example", "first_name": first_name, "last_name": "Aaltonen",
         "country": country, "city": city, "is_active": False, "signup_date": "2023-02-28",
         "created_at": iso(ts(1)), "updated_at": iso(updated)}
    p.update(extra)
    return p


def product(id_, updated, price="10.00", name="Lamp", category="Home"):
    return {"id": id_, "sku": f"SKU-{id_}", "name": name, "category": category, "price": price,
            "created_at": iso(ts(1)), "updated_at": iso(updated)}


def order(id_, updated, customer_id=101, status="processing", payment="paypal", placed=None):
    return {"id": id_, "customer_id": customer_id, "status": status, "payment_method": payment,
            "order_date": iso(placed or ts(1, 12)), "created_at": iso(placed or ts(1, 12)),
            "updated_at": iso(updated)}


def item(id_, updated, order_id=1001, product_id=201, quantity=1, unit_price="10.00"):
    return {"id": id_, "order_id": order_id, "product_id": product_id, "quantity": quantity,
            "unit_price": unit_price, "created_at": iso(ts(1)), "updated_at": iso(updated)}


def shipment(id_, updated, order_id=1001, carrier="Parcelwing", shipped=None, delivered=None):
    return {"id": id_, "order_id": order_id, "carrier": carrier,
            "shipped_at": iso(shipped) if shipped else None, "delivered_at": iso(delivered) if delivered else None,
            "created_at": iso(ts(1)), "updated_at": iso(updated)}


def bronze(spark: SparkSession, rows: list[tuple[int, dt.datetime, object]]) -> DataFrame:
    """Landing rows from (ingestion_id, ingested_at, payload dict or raw text)."""
    data = [(i, at, p if isinstance(p, str) else json.dumps(p)) for i, at, p in rows]
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def quarantine(spark: SparkSession, entries: list[tuple[str, int, str]]) -> DataFrame:
    """Quarantine rows from (bronze_table, ingestion_id, status)."""
    data = []
    for n, (table, ingestion_id, status) in enumerate(entries, start=1):
        resolved = None if status == "open" else ts(20)
        data.append((n, "storefront_db_00", table, None, table, ingestion_id,
                     [("id", "invalid_value", "planted")], status, ts(10), resolved))
    return spark.createDataFrame(data, QUARANTINE_SCHEMA)


def empty_quarantine(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], QUARANTINE_SCHEMA)
