"""Source tables against the warehouse: planted differences, landing what was missed, fields that drifted."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators import reconcile
from strata.operators.merge import silver
from strata.plans import jobs as J
from strata.plans.store import WarehouseStore
from strata.spec import PIPELINE_RUNS_SCHEMA, PRODUCTS
from tests.rows import bronze, empty_quarantine, product, ts


def _products(spark, rows):
    """Source rows from (id, updated_at, price, name)."""
    data = [(i, f"SKU-{i}", name, "Home", price, ts(1), at) for i, at, price, name in rows]
    text = "id long, sku string, name string, category string, price string, created_at timestamp, updated_at timestamp"
    return spark.createDataFrame(data, text).withColumn("price", F.col("price").cast("decimal(10,2)"))


SOURCE = [(1, ts(3), "10.00", "Lamp"),     # equal
          (2, ts(3), "10.00", "Lamp"),     # never landed, out of reach
          (3, ts(9), "12.50", "Lamp"),     # changed since the last landing
          (4, ts(4), "10.00", "lamp "),    # landed earlier with another time and name
          (5, ts(3), "11.00", "Lamp"),     # same time, other price
          (6, ts(2), "10.00", "Lamp")]     # silver is ahead
LANDED = [(1, ts(3), "10.00", "Lamp"), (3, ts(3), "10.00", "Lamp"), (4, ts(3), "10.00", "Lamp"), (5, ts(3), "10.00", "Lamp"),
          (6, ts(5), "10.00", "Lamp"), (7, ts(3), "10.00", "Lamp")]


def _log(spark):
    return bronze(spark, [(n, ts(6), product(i, at, price, name)) for n, (i, at, price, name) in enumerate(LANDED, 1)])


def test_each_finding(spark):
    current = silver(_log(spark), empty_quarantine(spark), PRODUCTS)
    found = reconcile.differences(_products(spark, SOURCE), current, PRODUCTS, F.lit(ts(5)))
    assert {r.id: (r.finding, r.differing_columns, r.next_run) for r in found.collect()} == {
        2: ("missing", None, False), 3: ("stale", ["price", "updated_at"], True), 4: ("stale", ["name", "updated_at"], False),
        5: ("changed", ["price"], False), 6: ("ahead", ["updated_at"], False), 7: ("deleted", None, False)}
    assert {r.id for r in reconcile.out_of_reach(found).collect()} == {2, 4, 5}
    nothing_landed = reconcile.differences(_products(spark, SOURCE), current.limit(0), PRODUCTS, F.lit(None).cast("timestamp"))
    assert {(r.finding, r.next_run) for r in nothing_landed.collect()} == {("missing", True)}


def test_backfill_lands_what_was_missed_once(spark, tmp_path):
    seed = str(tmp_path / "seed")
    _products(spark, SOURCE).write.parquet(f"{seed}/src_products.parquet")
    _log(spark).write.parquet(f"{seed}/bronze_products.parquet")
    empty_quarantine(spark).write.parquet(f"{seed}/quarantine.parquet")
    spark.createDataFrame([], PIPELINE_RUNS_SCHEMA).write.parquet(f"{seed}/pipeline_runs.parquet")
    store = WarehouseStore(spark, str(tmp_path / "store"), seed=seed)
    mark = J.landing_state(store, "products", "storefront_db_00")[0]
    run = J.Run("scheduled__1", ts(10))
    for _ in range(2):  # the second time as after a stop
        landed = J.backfill(store, "products", run).collect()
        assert {r.id for r in landed} == {2, 4, 5} and min(r.ingestion_id for r in landed) > len(LANDED)
        assert store.log("products").count() == len(LANDED) + 3
    assert J.landing_state(store, "products", "storefront_db_00")[0] == mark
    current = silver(store.log("products"), store.quarantine(), PRODUCTS)
    left = reconcile.differences(store.source("products"), current, PRODUCTS, F.lit(mark))
    assert {r.id for r in left.collect()} == {3, 6, 7}
    assert J.backfill(store, "products", J.Run("scheduled__2", ts(11))).count() == 0


def test_fields_that_landed(spark):
    drop = {k: v for k, v in product(3, ts(3)).items() if k != "sku"}
    log = bronze(spark, [(1, ts(1), product(1, ts(3)) | {"Sku": [1]}), (2, ts(2), drop | {"price": 3, "name": None}), (3, ts(3), "[1]"),
                         (4, ts(4), "{broken"), (5, ts(5), '{"id": 1, "\\u0069d": {"a": 1}}'), (6, ts(6), "{}")])
    found = {(r.resource, r.field): r for r in reconcile.schema_drift({"products": log, "orders": log.limit(0)}).collect()}
    assert {f for n, f in found if n == "products"} == {f.name for f in PRODUCTS.fields} | {"Sku"}
    row = found["products", "id"]
    assert (row.declared, row.json_types, row.present_rows, row.absent_rows) == (True, ["number", "object"], 3, 1)
    assert (row.first_ingested_at.day, row.last_ingested_at.day) == (1, 5)
    assert found["products", "price"].json_types == ["number", "string"] and found["products", "name"].json_types == ["null", "string"]
    assert (found["products", "Sku"].declared, found["products", "Sku"].json_types, found["products", "Sku"].absent_rows) == (False, ["array"], 3)
    assert (found["products", "sku"].present_rows, found["products", "sku"].absent_rows) == (1, 3)
    empty = found["orders", "status"]
    assert (empty.json_types, empty.present_rows, empty.absent_rows, empty.first_ingested_at) == ([], 0, 0, None)
