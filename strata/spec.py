"""Entity specs: each source entity is declared once.

A spec names the entity's fields, their contract rule and their typed form.
From it the library derives the validation rules (``operators.validate``),
the typed silver projection, the payload encoder and the source schema, so
the three views of an entity cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Rule kinds a field can carry, with the Spark type its typed value takes.
KIND_TYPES = {
    "int": T.IntegerType(),
    "text": T.StringType(),
    "email": T.StringType(),
    "enum": T.StringType(),
    "decimal": T.DecimalType(10, 2),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}

# Source-table types differ only in ids, which the operational tables hold as bigint.
SOURCE_KIND_TYPES = dict(KIND_TYPES, int=T.LongType())


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    nullable: bool = False
    minimum: int | None = None
    choices: tuple[str, ...] = ()
    typed_name: str | None = None

    @property
    def column(self) -> str:
        """Name of the field's typed column in silver and later layers."""
        return self.typed_name or self.name

    @property
    def spark_type(self) -> T.DataType:
        return KIND_TYPES[self.kind]


@dataclass(frozen=True)
class Entity:
    name: str
    fields: tuple[Field, ...]
    key: str
    cadence_minutes: int
    extra: dict = field(default_factory=dict)

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def source_table(self) -> str:
        return f"src_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def typed_columns(self) -> list[str]:
        return [f.column for f in self.fields]

    def field(self, name: str) -> Field:
        return next(f for f in self.fields if f.name == name)

    def silver_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField("bronze_ingestion_id", T.LongType(), False)]
            + [T.StructField(f.column, f.spark_type, True) for f in self.fields])

    def source_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, SOURCE_KIND_TYPES[f.kind], True)
                             for f in self.fields])


# Allowed order statuses and payment methods, case-sensitive.
ORDER_STATUSES = ("processing", "shipped", "delivered", "cancelled", "returned")
PAYMENT_METHODS = ("credit_card", "paypal", "apple_pay", "bank_transfer", "google_pay")

_TIMES = (Field("created_at", "timestamp"), Field("updated_at", "timestamp"))

CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    cadence_minutes=360,
    fields=(
        Field("id", "int", typed_name="customer_id"),
        Field("email", "email"),
        Field("first_name", "text"),
        Field("last_name", "text"),
        Field("country", "text"),
        Field("city", "text", nullable=True),
        Field("is_active", "boolean"),
        Field("signup_date", "date"),
    ) + _TIMES,
)

PRODUCTS = Entity(
    name="products",
    key="product_id",
    cadence_minutes=360,
    fields=(
        Field("id", "int", typed_name="product_id"),
        Field("sku", "text"),
        Field("name", "text", typed_name="product_name"),
        Field("category", "text"),
        Field("price", "decimal", minimum=0),
    ) + _TIMES,
)

ORDERS = Entity(
    name="orders",
    key="order_id",
    cadence_minutes=5,
    fields=(
        Field("id", "int", typed_name="order_id"),
        Field("customer_id", "int"),
        Field("status", "enum", choices=ORDER_STATUSES),
        Field("payment_method", "enum", choices=PAYMENT_METHODS),
        Field("order_date", "timestamp"),
    ) + _TIMES,
)

ORDER_ITEMS = Entity(
    name="order_items",
    key="order_item_id",
    cadence_minutes=5,
    fields=(
        Field("id", "int", typed_name="order_item_id"),
        Field("order_id", "int"),
        Field("product_id", "int"),
        Field("quantity", "int", minimum=0),
        Field("unit_price", "decimal", minimum=0),
    ) + _TIMES,
)

SHIPMENTS = Entity(
    name="shipments",
    key="shipment_id",
    cadence_minutes=15,
    fields=(
        Field("id", "int", typed_name="shipment_id"),
        Field("order_id", "int"),
        Field("carrier", "text"),
        Field("shipped_at", "timestamp", nullable=True),
        Field("delivered_at", "timestamp", nullable=True),
    ) + _TIMES,
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, SHIPMENTS)}

# Fixed position of each entity, used to derive collision-free quarantine ids.
ENTITY_ORDINAL = {name: i for i, name in enumerate(ENTITIES)}

BRONZE_SCHEMA = T.StructType([
    T.StructField("ingestion_id", T.LongType(), False),
    T.StructField("ingested_at", T.TimestampType(), False),
    T.StructField("payload", T.StringType(), False),
])

ERROR_TYPE = T.ArrayType(T.StructType([
    T.StructField("loc", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("msg", T.StringType()),
]))

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("quarantine_id", T.LongType(), False),
    T.StructField("source_system", T.StringType(), False),
    T.StructField("resource", T.StringType(), False),
    T.StructField("resource_pk", T.StringType(), True),
    T.StructField("bronze_table", T.StringType(), False),
    T.StructField("ingestion_id", T.LongType(), False),
    T.StructField("errors", ERROR_TYPE, False),
    T.StructField("status", T.StringType(), False),
    T.StructField("quarantined_at", T.TimestampType(), False),
    T.StructField("resolved_at", T.TimestampType(), True),
])

QUARANTINE_STATUSES = ("open", "revalidated", "superseded", "wont_fix")
RUN_STATUSES = ("running", "success", "failed")

PIPELINE_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("dag_id", T.StringType(), True),
    T.StructField("task_id", T.StringType(), False),
    T.StructField("try_number", T.IntegerType(), False),
    T.StructField("stage", T.StringType(), False),
    T.StructField("source_system", T.StringType(), False),
    T.StructField("resource", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("finished_at", T.TimestampType(), True),
    T.StructField("rows_extracted", T.LongType(), True),
    T.StructField("rows_loaded", T.LongType(), True),
    T.StructField("rows_inspected", T.LongType(), True),
    T.StructField("rows_rejected", T.LongType(), True),
    T.StructField("watermark", T.TimestampType(), True),
    T.StructField("error_message", T.StringType(), True),
])

DEFAULT_SOURCE_SYSTEM = "storefront_db_00"
