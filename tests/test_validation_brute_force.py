"""Spark's contract validation agrees with a plain-Python statement of the rules on random payloads."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.validate import validate
from strata.spec import ENTITIES, Field
from tests.rows import bronze, ts

MISSING = object()

# Awkward JSON values, each tried in every field (made up for the test).
POOL = [MISSING, None, True, False, 0, 7, -1, 2 ** 31, 2 ** 31 - 1, 1.5, 2.0, "7", "-3", "1x", " 5", "",
        "n/a", "maybe", "12.50", "-1.00", "123456789.00", "99999999.99", "1e3", "abc@example.com",
        "a b@x.com", "two@@x.com", "x@y", "x@y.z", "processing", "Shipped", "paypal", "cash",
        "2026-01-02", "2025-02-30", "31/12/2023", "2026-01-02T03:04:05.123456+00:00",
        "2026-01-02T03:04:05+01:00", "2026-01-02T03:04:05Z", "2026-01-02T03:04:05", "2025-02-30T10:00:00",
        "not a date", [1], {"a": 1}]

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
                 r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?$")
EMAIL = re.compile(r"^[^@\s]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+$")


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _int_value(v):
    if _is_number(v):
        if isinstance(v, float) and (not math.isfinite(v) or v != math.floor(v)):
            return None
        return int(v) if -2 ** 31 <= v <= 2 ** 31 - 1 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -2 ** 31 <= n <= 2 ** 31 - 1 else None
    return None


def _decimal_value(v):
    if _is_number(v):
        if isinstance(v, float) and not math.isfinite(v):
            return None
        d = Decimal(str(v))
    elif isinstance(v, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        try:
            d = Decimal(v)
        except InvalidOperation:
            return None
    else:
        return None
    if abs(d) >= 10 ** 8:
        return None
    rounded = d.quantize(Decimal("0.01"))
    return rounded if abs(rounded) < 10 ** 8 else None


def _timestamp_ok(v) -> bool:
    if not isinstance(v, str) or not ISO.match(v):
        return False
    text = v if re.search(r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$", v) else v + "Z"
    try:
        dt.datetime.fromisoformat(text.replace("z", "Z"))
        return True
    except ValueError:
        return False


def _date_ok(v) -> bool:
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def field_fails(f: Field, payload: dict) -> bool:
    if f.name not in payload:
        return True
    v = payload[f.name]
    if v is None:
        return not f.nullable
    if f.kind == "int":
        n = _int_value(v)
        return n is None or (f.minimum is not None and n < f.minimum)
    if f.kind == "text":
        return not isinstance(v, str)
    if f.kind == "email":
        return not (isinstance(v, str) and EMAIL.match(v))
    if f.kind == "enum":
        return not (isinstance(v, str) and v in f.choices)
    if f.kind == "decimal":
        d = _decimal_value(v)
        return d is None or (f.minimum is not None and d < f.minimum)
    if f.kind == "timestamp":
        return not _timestamp_ok(v)
    if f.kind == "date":
        return not _date_ok(v)
    if f.kind == "boolean":
        return not isinstance(v, bool)
    raise ValueError(f.kind)


def expected_fields(entity, payload: dict) -> list[str]:
    return sorted(f.name for f in entity.fields if field_fails(f, payload))


values = st.sampled_from(POOL)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sampled_from(sorted(ENTITIES)), st.lists(st.lists(values, min_size=10, max_size=10),
                                                   min_size=5, max_size=25))
def test_validation_matches_brute_force(spark, name, draws):
    entity = ENTITIES[name]
    payloads = []
    for draw in draws:
        payloads.append({f.name: v for f, v in zip(entity.fields, draw) if v is not MISSING})
    rows = [(i + 1, ts(2), json.dumps(p)) for i, p in enumerate(payloads)]
    got = {r.ingestion_id: list(r.error_fields) for r in validate(bronze(spark, rows), entity).collect()}
    for i, p in enumerate(payloads, start=1):
        assert got.get(i, []) == expected_fields(entity, p), (name, p)
