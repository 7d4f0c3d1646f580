"""Pipeline-health checks and table-quality checks on small planted inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import health as H
from strata.operators import quality as Q
from strata.spec import PIPELINE_RUNS_SCHEMA, QUARANTINE_SCHEMA

UTC = dt.timezone.utc
AS_OF = dt.datetime(2027, 1, 1, tzinfo=UTC)


def _runs(spark, rows):
    """Attempts from (run_id, stage, resource, status, finished_minutes_before, extracted, inspected, rejected)."""
    data = []
    for run_id, stage, resource, status, ago, extracted, inspected, rejected in rows:
        finished = AS_OF - dt.timedelta(minutes=ago) if ago is not None else None
        started = (finished or AS_OF) - dt.timedelta(minutes=1)
        data.append((run_id, "dag", f"{stage}_{resource}", 1, stage, "db", resource, status, started, finished,
                     extracted, extracted, inspected, rejected, None, None))
    return spark.createDataFrame(data, PIPELINE_RUNS_SCHEMA)


def test_zero_row_streak(spark):
    runs = _runs(spark, [
        ("r1", "ingestion", "a", "success", 30, 5, None, None),
        ("r2", "ingestion", "a", "success", 20, 0, None, None),
        ("r3", "ingestion", "a", "failed", 15, None, None, None),   # failed attempts are ignored
        ("r4", "ingestion", "a", "success", 10, 0, None, None),
        ("r1", "ingestion", "b", "success", 30, 0, None, None),
        ("r2", "ingestion", "b", "success", 20, 0, None, None),
        ("r3", "ingestion", "b", "success", 10, 0, None, None),
    ])
    got = {r.resource: (r.streak, r.fired) for r in H.zero_row_streak(runs).collect()}
    assert got == {"a": (2, False), "b": (3, True)}


def test_rejection_rate_uses_latest_validation_only(spark):
    runs = _runs(spark, [
        ("r1", "validation", "a", "success", 30, None, 10, 1),
        ("r2", "validation", "a", "success", 20, None, 25, 3),
        ("r1", "validation", "b", "success", 20, None, 100, 9),
        ("r1", "validation", "c", "success", 20, None, 0, 0),
        ("r2", "validation", "c", "failed", 10, None, None, None),
    ])
    got = {r.resource: (r.rows_inspected, r.rows_rejected, r.rate, r.fired) for r in H.rejection_rate(runs).collect()}
    assert got["a"] == (25, 3, 12.0, True)
    assert got["b"] == (100, 9, 9.0, True)
    assert got["c"] == (0, 0, None, False)


def _quarantine(spark, ages_hours, statuses):
    rows = []
    for n, (age, status) in enumerate(zip(ages_hours, statuses), start=1):
        at = AS_OF - dt.timedelta(hours=age)
        rows.append((n, "db", "orders", str(n), "orders", n, [("id", "missing", "Field required")], status, at,
                     None if status == "open" else AS_OF))
    return spark.createDataFrame(rows, QUARANTINE_SCHEMA)


def test_quarantine_checks(spark):
    q = _quarantine(spark, [10, 2, 500], ["open", "open", "superseded"])
    assert H.open_quarantine_count(q).first().asDict() == {"open_count": 2, "fired": False}
    age = H.oldest_quarantine_age(q, AS_OF).first()
    assert abs(age.age_hours - 10.0) < 1e-9 and not age.fired
    empty = spark.createDataFrame([], QUARANTINE_SCHEMA)
    assert H.oldest_quarantine_age(empty, AS_OF).first().asDict() == {"age_hours": 0.0, "fired": False}
    hundred = _quarantine(spark, [1] * 100, ["open"] * 100)
    assert H.open_quarantine_count(hundred).first().fired


def test_stuck_runs_and_alert_message(spark):
    runs = _runs(spark, [("r1", "ingestion", "a", "running", None, None, None, None)])
    old = runs.withColumn("started_at", F.lit(AS_OF - dt.timedelta(hours=2)))
    fresh = runs.withColumn("run_id", F.lit("r2")).withColumn("started_at", F.lit(AS_OF - dt.timedelta(minutes=5)))
    both = old.unionByName(fresh)
    assert H.stuck_runs(both, AS_OF).first().asDict() == {"stuck_count": 1, "fired": True}
    streak_runs = _runs(spark, [(f"r{i}", "ingestion", "a", "success", 10 * i, 0, None, None) for i in range(1, 4)])
    rate_runs = _runs(spark, [("r9", "validation", "b", "success", 5, None, 8, 1)])
    alerts = H.source_alerts(streak_runs.unionByName(rate_runs)).unionByName(
        H.global_alert_rows(_quarantine(spark, [1], ["open"]), both, AS_OF))
    summary = H.alert_summary(alerts).first()
    assert summary.alert_count == 3
    assert summary.message == ("Pipeline checks triggered: consecutive_zero_row_runs for a from db: observed=3, "
                               "threshold=3; rejection_rate_percentage for b from db: observed=12.5, threshold=5; "
                               "stuck_runs: observed=1, threshold=15")
    assert H.alert_summary(alerts.limit(0)).count() == 0


def test_run_log_folds_attempts(spark):
    first = _runs(spark, [("r1", "ingestion", "a", "failed", 20, None, None, None)]).withColumn(
        "error_message", F.lit("timeout"))
    second = _runs(spark, [("r1", "ingestion", "a", "success", 10, 4, None, None)]).withColumn(
        "try_number", F.lit(2))
    row = H.run_log(first.unionByName(second)).first()
    assert (row.attempts, row.final_status, row.rows_extracted, row.error_message) == (2, "success", 4, None)
    assert row.started_at == first.first().started_at


def test_quality_checks_catch_planted_faults(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "b", 5), (2, None, 7), (None, "x", 1)], "k int, s string, n int")
    nn = {r.column_name: r.failures for r in Q.not_null_counts(df, "t", ["k", "s", "n"]).collect()}
    assert nn == {"k": 1, "s": 1, "n": 1}
    assert Q.unique_violations(df, "t", ["k"]).first().failures == 1
    assert Q.unique_violations(df.where("k = 2"), "t", ["k"]).first().failures == 0
    parent = spark.createDataFrame([(1,)], "k int")
    assert Q.orphans(df, "t", "k", parent, "p", "k").first().failures == 1
    rules = {"n_positive": F.col("n") > 0, "n_small": F.col("n") < 6}
    got = {r.check_name: r.failures for r in Q.constraint_failures(df, "t", rules).collect()}
    assert got == {"n_positive": 0, "n_small": 1}


def test_quarantine_append_and_resolve(spark):
    from strata.operators import quarantine as QO
    q = _quarantine(spark, [10, 2], ["open", "wont_fix"])
    rejects = spark.createDataFrame([(1, "1", [("id", "missing", "Field required")]),
                                     (77, None, [("payload", "not_an_object", "Payload is not a JSON object")])],
                                    "ingestion_id long, resource_pk string, "
                                    "errors array<struct<loc:string,type:string,msg:string>>")
    once = QO.append(q, {"orders": rejects}, AS_OF, "db")
    twice = QO.append(once, {"orders": rejects}, AS_OF, "db")
    assert once.count() == 3 and twice.count() == 3
    new = once.where("ingestion_id = 77").first()
    assert new.status == "open" and new.resolved_at is None and new.quarantine_id > 2
    resolutions = spark.createDataFrame([(1, "revalidated"), (2, "superseded"), (3, "open")],
                                        "quarantine_id long, status string")
    done = {r.quarantine_id: (r.status, r.resolved_at is not None) for r in QO.resolve(once, resolutions, AS_OF)
            .collect()}
    assert done[1] == ("revalidated", True)
    assert done[2] == ("wont_fix", True)
    assert done[new.quarantine_id] == ("open", False)
