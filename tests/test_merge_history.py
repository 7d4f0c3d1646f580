"""Silver merge and customer history: golden cases and laws over random splits."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.history import extend_history, point_in_time_join, snapshot_history
from strata.operators.merge import candidates, merge_increment, silver
from strata.spec import CUSTOMERS, ENTITIES
from tests.rows import bronze, customer, empty_quarantine, order, product, quarantine, shipment, ts


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_quarantined_landings_never_become_current(spark):
    """The newest landing of shipment 52 is quarantined, and the only one of shipment 53."""
    log = bronze(spark, [(20, ts(6), shipment(52, ts(5), carrier="Ostrich Post")), (21, ts(7), shipment(52, ts(6), carrier="Snail")),
                         (22, ts(7), shipment(53, ts(6))), (23, ts(8), shipment(54, ts(2), carrier="Kite"))])
    listed = quarantine(spark, [("shipments", 21, "superseded"), ("shipments", 22, "open"), ("products", 23, "open")])
    assert _rows(silver(log, listed, ENTITIES["shipments"]), "shipment_id", "carrier") == [(52, "Ostrich Post"), (54, "Kite")]


def test_merging_a_batch_with_late_repeated_and_tied_versions(spark):
    """A week of price changes that arrive out of order, some of them twice."""
    entity, none = ENTITIES["products"], empty_quarantine(spark)
    monday = [(3, ts(5), product(8, ts(5), price="12.00")), (4, ts(5), product(9, ts(4), price="7.70"))]
    rest = [(5, ts(6), product(8, ts(2), price="99.00")), (6, ts(6), product(9, ts(6), price="8.10")),
            (7, ts(7), product(9, ts(7), price="8.40")), (8, ts(7), product(9, ts(6), price="8.20")),
            (9, ts(8), product(8, ts(5), price="12.50")), (10, ts(8), product(6, ts(1), price="0.00")),
            (11, ts(9), product(6, ts(1), price="0.00"))]
    merged = silver(bronze(spark, monday), none, entity)
    for log in (bronze(spark, monday + rest), bronze(spark, monday + rest)):
        merged = merge_increment(merged, log, none, entity)
        assert [(k, str(p), i) for k, p, i in _rows(merged, "product_id", "price", "bronze_ingestion_id")] == [
            (6, "0.00", 11), (8, "12.50", 9), (9, "8.40", 7)]


versions = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=14)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions, st.integers(0, 14))
def test_incremental_equals_full_for_any_split(spark, rows, split):
    """Merging the log in two steps, oldest first, gives the full rebuild; so does a replay."""
    log_rows = [(i + 1, ts(i // 3 + 1), order(key, ts(day), status="processing" if v % 2 else "shipped"))
                for i, (key, day, v) in enumerate(rows)]
    e, q = ENTITIES["orders"], empty_quarantine(spark)
    log = bronze(spark, log_rows)
    first = bronze(spark, log_rows[:split]) if split else log.limit(0)
    full = silver(log, q, e)
    step = merge_increment(silver(first, q, e), log, q, e)
    cols = ("order_id", "bronze_ingestion_id", "status")
    assert _rows(step, *cols) == _rows(full, *cols)
    assert _rows(merge_increment(step, log, q, e), *cols) == _rows(full, *cols)


def test_history_of_a_customer_who_moves_away_and_back(spark):
    cities = ["Oulu", "Vaasa", "Oulu"]
    log = bronze(spark, [(i, ts(4 * i + 1), customer(77, ts(4 * i), city=c)) for i, c in enumerate(cities, start=1)])
    history = snapshot_history(candidates(log, empty_quarantine(spark), CUSTOMERS), "customer_id")
    spans = sorted(history.collect(), key=lambda r: r.valid_from)
    assert [r.city for r in spans] == cities
    assert [r.valid_to for r in spans] == [r.valid_from for r in spans[1:]] + [None]


def test_history_ignores_equal_and_older_times_and_unseen_versions(spark):
    log = bronze(spark, [
        (1, ts(2), customer(7, ts(2), city="Porto")),
        (2, ts(3), customer(7, ts(2), city="Lisbon")),    # same time, other city: no new version
        (3, ts(4), customer(7, ts(1), city="Faro")),      # older: nothing
        (4, ts(5), customer(7, ts(4), city="Braga")),     # seen together with the next one
        (5, ts(5), customer(7, ts(5), city="Evora")),     # same landing, later: only this is seen
    ])
    hist = snapshot_history(candidates(log, empty_quarantine(spark), CUSTOMERS), "customer_id")
    assert _rows(hist, "city") == [("Evora",), ("Porto",)]


history_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 8), st.integers(1, 6)), min_size=1, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history_rows, st.integers(1, 6))
def test_extend_history_equals_snapshot_and_versions_never_overlap(spark, rows, cut):
    log_rows = [(i + 1, ts(landing), customer(key, ts(day), city=f"c{i}")) for i, (key, day, landing) in
                enumerate(rows)]
    cands = candidates(bronze(spark, log_rows), empty_quarantine(spark), CUSTOMERS)
    full = snapshot_history(cands, "customer_id")
    early = cands.where(F.col("ingested_at") <= F.lit(ts(cut)))
    late = cands.where(F.col("ingested_at") > F.lit(ts(cut)))
    stepped = extend_history(snapshot_history(early, "customer_id"), late, "customer_id")
    cols = ("customer_id", "valid_from", "valid_to", "city")
    assert _rows(stepped, *cols) == _rows(full, *cols)
    by_key: dict[int, list] = {}
    for r in full.collect():
        by_key.setdefault(r.customer_id, []).append((r.valid_from, r.valid_to))
    for spans in by_key.values():
        assert sum(1 for _, end in spans if end is None) == 1
        spans.sort()
        for (a0, a1), (b0, _) in zip(spans, spans[1:]):
            assert a1 == b0 and a0 < b0


def test_orders_get_the_version_valid_at_their_time(spark):
    """Two customers; the first has a gap between versions. Starts are included, ends are not."""
    versions = spark.createDataFrame(
        [(4, ts(2), ts(5), "bronze"), (4, ts(8), None, "gold"), (6, ts(3, 6), None, "silver")],
        "customer_id int, valid_from timestamp, valid_to timestamp, tier string")
    expected = {1: (4, ts(2), "bronze"), 2: (4, ts(5), None), 3: (4, ts(7, 23), None), 4: (4, ts(30), "gold"),
                5: (6, ts(3, 5), None), 6: (6, ts(3, 6), "silver"), 7: (None, ts(9), None), 8: (5, ts(9), None)}
    orders = spark.createDataFrame([(i, c, at) for i, (c, at, _) in expected.items()], "order_id int, customer_id int, order_date timestamp")
    for rows_per_split in (1, 1000):
        found = point_in_time_join(orders, versions, "customer_id", "order_date", ["tier"], spread_by=["order_id"],
                                   rows_per_split=rows_per_split)
        assert {r.order_id: r.tier for r in found.collect()} == {i: tier for i, (_, _, tier) in expected.items()}


def test_hot_key_split_matches_plain_join(spark):
    """A key carrying most rows is split over tasks without changing the result."""
    from strata.operators.joins import split_hot_keys_join
    facts = spark.range(0, 500).select(F.col("id").alias("line_id"),
                                       F.when(F.col("id") % 10 < 8, F.lit(7)).otherwise(F.col("id") % 13)
                                       .alias("product_id"))
    dim = spark.range(0, 12).select(F.col("id").alias("product_id"), (F.col("id") * 2).alias("weight"))
    plain = split_hot_keys_join(facts, dim, ["product_id"], "left", rows_per_split=None)
    split = split_hot_keys_join(facts, dim, ["product_id"], "left", spread_by=["line_id"], rows_per_split=20)
    assert _rows(split, "line_id", "product_id", "weight") == _rows(plain, "line_id", "product_id", "weight")
    assert split.count() == 500


def test_dates_are_utc_and_zone_independent(spark):
    from strata.functions.keys import instant_date_key
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 23, 30, tzinfo=dt.timezone.utc),),
                                (dt.datetime(1999, 12, 31, 23, 59, tzinfo=dt.timezone.utc),), (None,)], "t timestamp")
    before = [r[0] for r in df.select(instant_date_key(F.col("t"))).collect()]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = [r[0] for r in df.select(instant_date_key(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [20260101, None, None]
