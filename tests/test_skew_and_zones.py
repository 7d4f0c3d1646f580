"""The skew path and the session time zone never change results on the real tables."""

from __future__ import annotations

import os

from strata import catalog
from strata.plans.layers import Layers


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_facts_equal_with_and_without_hot_key_splitting(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plain = Layers(spark, folder, rows_per_split=None)
    split = Layers(spark, folder, rows_per_split=3)
    hot = split.silver("order_items").groupBy("product_id").count().where("count > 3").count()
    assert hot > 0
    assert _rows(split.fct_order_items()) == _rows(plain.fct_order_items())
    assert _rows(split.fct_orders()) == _rows(plain.fct_orders())


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    names = ("daily_revenue", "revenue_period_comparison", "date_key_lookup", "delayed_shipments",
             "surrogate_key", "oldest_quarantine_age", "high_water_marks")
    utc = {n: _rows(getattr(catalog, n)(spark, folder)) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        shifted = {n: _rows(getattr(catalog, n)(spark, folder)) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for n in names:
        assert shifted[n] == utc[n], n
