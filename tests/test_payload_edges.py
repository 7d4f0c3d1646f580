"""Payloads at the edge of the contract, in a session without the warehouse's own settings."""

from __future__ import annotations

import json

import pytest

from strata.operators.reconcile import schema_drift
from strata.operators.validate import typed_projection, validate
from strata.spec import ENTITIES
from tests.rows import bronze, product, ts

GOOD = json.dumps(product(1, ts(1)))
# invented payloads: an object with something after it, or no object at all
NOT_OBJECTS = [GOOD + " {}", GOOD + " ]", GOOD + " }", GOOD + "," + GOOD, GOOD + ",0] }", GOOD + " tail", "[" + GOOD + "]",
               GOOD.replace('"', "'"), "NaN", "null", "", "7"]


@pytest.fixture()
def plain(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")  # as Spark has it
    return session


def _edge(**fields) -> str:
    return json.dumps(product(1, ts(1)) | fields)


def test_only_one_whole_object_is_an_object(plain):
    log = bronze(plain, [(i, ts(2), p) for i, p in enumerate([GOOD, f"  {GOOD}\n", *NOT_OBJECTS])])
    found = {r.ingestion_id: r.error_fields for r in validate(log, ENTITIES["products"]).collect()}
    assert found == {i: ["payload"] for i in range(2, 2 + len(NOT_OBJECTS))}
    drift = schema_drift({"products": log}).collect()
    assert {(r.present_rows, r.absent_rows) for r in drift} == {(2, 0)}


def test_repeated_keys_prices_and_ids(plain):
    rows = [GOOD[:-1] + ', "name": "Lantern"}', _edge(price="-0.0000000000001"), _edge(price=-1e-13), _edge(price="-0.00"),
            _edge(price="99999999.999"), _edge(price="100000000"), GOOD.replace('"id": 1,', '"id": 1.50,')]
    log = bronze(plain, [(i, ts(2), p) for i, p in enumerate(rows)])
    rejected = {r.ingestion_id: (r.resource_pk, r.error_fields) for r in validate(log, ENTITIES["products"]).collect()}
    assert rejected == {1: ("1", ["price"]), 2: ("1", ["price"]), 5: ("1", ["price"]), 6: ("1.50", ["id"])}
    kept = {r.bronze_ingestion_id: (r.product_name, str(r.price)) for r in typed_projection(log, ENTITIES["products"]).collect()}
    assert kept == {0: ("Lantern", "10.00"), 3: ("Lamp", "0.00"), 4: ("Lamp", "99999999.99")}


def test_rules_are_worked_out_in_compiled_code_and_errors_only_for_payloads_that_have_some(plain):
    # invented payloads: a sound one, one without a name and with a number beyond 32 bits, one that isn't an object
    broken = {k: v for k, v in json.loads(_edge(id=3_000_000_000)).items() if k != "name"}
    log = bronze(plain, [(i, ts(2), p) for i, p in enumerate([GOOD, json.dumps(broken), "7"])])
    rejected = validate(log, ENTITIES["products"])
    assert {r.ingestion_id: r.error_fields for r in rejected.collect()} == {1: ["id", "name"], 2: ["payload"]}
    assert plain.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"  # the JVM interprets larger methods
    generators = [line for line in rejected._jdf.queryExecution().executedPlan().toString().splitlines() if "Generate " in line]
    assert generators and not any("Field required" in line for line in generators)
