"""Contract rules: every rule has a passing and a failing case, on odd inputs."""

from __future__ import annotations

import json

from strata.operators.validate import typed_projection, validate, validate_all
from strata.spec import ENTITIES
from tests.rows import bronze, customer, item, order, product, shipment, ts


def _fields(spark, entity, payloads):
    rows = [(i + 1, ts(2), p) for i, p in enumerate(payloads)]
    out = validate(bronze(spark, rows), ENTITIES[entity]).collect()
    return {r.ingestion_id: r.error_fields for r in out}, {r.ingestion_id: r for r in out}


def test_customer_rules(spark):
    good = customer(1, ts(2))
    cases = [
        good,                                        # 1 passes
        dict(good, city=None),                       # 2 null city is allowed
        dict(good, email="not-an-email"),            # 3
        dict(good, email="two@@mailbox.test"),       # 4
        dict(good, email="a b@post.example"),        # 5
        {k: v for k, v in good.items() if k != "email"},  # 6 missing key
        dict(good, first_name=None),                 # 7 null not allowed
        dict(good, country=351),                     # 8 number where text is due
        dict(good, is_active="maybe"),               # 9
        dict(good, signup_date="31/12/2023"),        # 10
        dict(good, signup_date="2025-02-30"),        # 11 impossible date
        dict(good, id=3000000001),                   # 12 above 32 bits
        dict(good, id="17"),                         # 13 integer string passes
        dict(good, id=1.5),                          # 14 fraction fails
        dict(good, marketing_opt_in=True),           # 15 extra key passes
        dict(good, updated_at="2026-01-02T01:00:00.000000+01:00"),  # 16 offset passes
        dict(good, email="MiXeD.Case@Example.com"),  # 17 capitals pass
        dict(good, first_name=" Aná "),        # 18 blanks and combining accents pass
    ]
    fields, rows = _fields(spark, "customers", cases)
    assert set(fields) == {3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 14}
    assert fields[3] == ["email"] and fields[6] == ["email"] and fields[12] == ["id"]
    types = {r: rows[r].errors[0].type for r in rows}
    assert types[3] == "invalid_email" and types[6] == "missing" and types[7] == "null_not_allowed"
    assert rows[12].resource_pk == "3000000001" and rows[14].resource_pk == "1.5"
    for r in rows.values():
        for e in r.errors:
            assert "maybe" not in e.msg and "not-an-email" not in e.msg


def test_amount_and_enum_rules(spark):
    fields, _ = _fields(spark, "products", [
        product(1, ts(2)), product(2, ts(2), price="-1.00"), product(3, ts(2), price="12345678901.50"),
        product(4, ts(2), price="0"), product(5, ts(2), price=19.5), product(6, ts(2), price="n/a")])
    assert set(fields) == {2, 3, 6}
    fields, _ = _fields(spark, "orders", [
        order(1, ts(2)), order(2, ts(2), status="Shipped"), order(3, ts(2), payment="cash"),
        order(4, ts(2), status="invalid"), order(5, ts(2), payment="bitcoin"),
        dict(order(6, ts(2)), order_date="2025-02-30T10:00:00"), dict(order(7, ts(2)), customer_id=None)])
    assert set(fields) == {2, 3, 4, 5, 6, 7}
    big = '{"id": 8, "order_id": 1, "product_id": 2, "quantity": 1, "unit_price": 19.99e400, ' \
          '"created_at": "2026-01-01T00:00:00Z", "updated_at": "2026-01-01T00:00:00Z"}'
    fields, _ = _fields(spark, "order_items", [
        item(1, ts(2)), item(2, ts(2), quantity=0), item(3, ts(2), quantity=-1), item(4, ts(2), quantity=2.5),
        item(5, ts(2), unit_price="-1.00"), dict(item(6, ts(2)), product_id=None), item(7, ts(2), order_id="1x"),
        big])
    assert set(fields) == {3, 4, 5, 6, 7, 8}


def test_shipment_nulls_and_payload_shape(spark):
    bad_json = "{not json"
    fields, rows = _fields(spark, "shipments", [
        shipment(1, ts(2)), shipment(2, ts(2), shipped=ts(3), delivered=ts(2)),
        dict(shipment(3, ts(2)), shipped_at="not a date"), dict(shipment(4, ts(2)), carrier=42),
        bad_json, json.dumps([1, 2]), '{"id": 1, "id": 2}', {k: v for k, v in shipment(8, ts(2)).items()
                                                            if k != "id"}])
    assert set(fields) == {3, 4, 5, 6, 7, 8}
    assert fields[5] == ["payload"] and rows[5].resource_pk is None
    assert rows[8].resource_pk is None and fields[8] == ["id"]


def test_typed_projection_honours_offsets(spark):
    a = order(1, ts(2, 10))
    b = dict(order(1, ts(2, 10)), updated_at="2026-01-02T11:00:00.000000+01:00")
    typed = typed_projection(bronze(spark, [(1, ts(2), a), (2, ts(2), b)]), ENTITIES["orders"]).collect()
    assert typed[0].updated_at == typed[1].updated_at


def test_validate_all_tags_tables(spark):
    logs = {"orders": bronze(spark, [(1, ts(2), order(1, ts(2), status="on_hold"))]),
            "shipments": bronze(spark, [(1, ts(2), shipment(1, ts(2)))])}
    out = validate_all(logs).collect()
    assert [(r.bronze_table, r.ingestion_id) for r in out] == [("orders", 1)]
