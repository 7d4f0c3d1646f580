"""Pipeline health: the run log folded per task run, and the alerting checks.

Every check covers all sources in one pass, grouping by
``(source_system, resource)``, and takes the evaluation instant ``as_of`` as
a parameter instead of reading the clock. "Latest run" questions are
answered with aggregates (the maximum of a struct ordered by finish time and
run id) rather than windows, so a source with a long history is reduced
map-side and never lands in one task whole.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE = ["source_system", "resource"]

ZERO_ROW_RUNS = "consecutive_zero_row_runs"
REJECTION_RATE = "rejection_rate_percentage"
OPEN_QUARANTINE = "open_quarantine_count"
OLDEST_QUARANTINE = "oldest_open_quarantine_age_hours"
STUCK_RUNS = "stuck_runs"

# Default thresholds of the five checks.
THRESHOLDS = {ZERO_ROW_RUNS: 3, REJECTION_RATE: 5, OPEN_QUARANTINE: 100, OLDEST_QUARANTINE: 168, STUCK_RUNS: 15}

# How each check prints its observed value: whole counts or decimal measures.
INTEGER_CHECKS = (ZERO_ROW_RUNS, OPEN_QUARANTINE, STUCK_RUNS)

ALERT_SCHEMA = "check_name string, source_system string, resource string, observed_value double, threshold double"

MICROS_PER_HOUR = 3_600_000_000.0


def run_log(runs: DataFrame) -> DataFrame:
    """One row per (run_id, task_id): attempts, the final attempt's outcome and counts, first start."""
    final = F.max(F.struct("try_number", "status", "finished_at", "rows_extracted", "rows_loaded",
                           "rows_inspected", "rows_rejected", "error_message")).alias("_final")
    folded = runs.groupBy("run_id", "task_id").agg(
        F.first("dag_id", ignorenulls=True).alias("dag_id"),
        F.first("stage", ignorenulls=True).alias("stage"),
        F.first("source_system", ignorenulls=True).alias("source_system"),
        F.first("resource", ignorenulls=True).alias("resource"),
        F.count_distinct("try_number").cast("int").alias("attempts"),
        F.min("started_at").alias("started_at"),
        final)
    return folded.select("run_id", "task_id", "dag_id", "stage", "source_system", "resource", "attempts",
                         F.col("_final.status").alias("final_status"), "started_at",
                         F.col("_final.finished_at").alias("finished_at"),
                         *[F.col(f"_final.{c}").cast("long").alias(c)
                           for c in ("rows_extracted", "rows_loaded", "rows_inspected", "rows_rejected")],
                         F.col("_final.error_message").alias("error_message"))


def _recency() -> Column:
    return F.struct("finished_at", "run_id", "try_number")


def zero_row_streak(runs: DataFrame, threshold: int = THRESHOLDS[ZERO_ROW_RUNS]) -> DataFrame:
    """Per source: successful ingestions in a row, newest first, that extracted nothing.

    Failed and running attempts neither break nor extend a streak. The streak
    is the number of zero-row successes newer than the newest success that
    extracted rows (all of them when none did).
    """
    ok = runs.where((F.col("stage") == "ingestion") & (F.col("status") == "success"))
    last_rows = ok.groupBy(*SOURCE).agg(
        F.max(F.when(F.coalesce(F.col("rows_extracted"), F.lit(1)) != 0, _recency())).alias("_last_rows"))
    streak = (ok.join(last_rows, SOURCE, "inner")
              .groupBy(*SOURCE)
              .agg(F.count_if((F.col("rows_extracted") == 0) &
                              (F.col("_last_rows").isNull() | (_recency() > F.col("_last_rows"))))
                   .cast("long").alias("streak")))
    return streak.select(*SOURCE, "streak", (F.col("streak") >= threshold).alias("fired"))


def rejection_rate(runs: DataFrame, threshold: float = THRESHOLDS[REJECTION_RATE]) -> DataFrame:
    """Per source: the latest successful validation's rejected share in percent."""
    ok = runs.where((F.col("stage") == "validation") & (F.col("status") == "success"))
    latest = ok.groupBy(*SOURCE).agg(
        F.max(F.struct(_recency().alias("r"), F.col("rows_inspected").alias("i"),
                       F.col("rows_rejected").alias("j"))).alias("_l"))
    inspected = F.col("_l.i").cast("long")
    rejected = F.col("_l.j").cast("long")
    rate = F.when(inspected > 0, rejected.cast("double") / inspected.cast("double") * F.lit(100.0))
    out = latest.select(*SOURCE, inspected.alias("rows_inspected"), rejected.alias("rows_rejected"),
                        rate.alias("rate"))
    return out.withColumn("fired", F.coalesce(F.col("rate") >= F.lit(float(threshold)), F.lit(False)))


def open_quarantine_count(quarantine: DataFrame, threshold: int = THRESHOLDS[OPEN_QUARANTINE]) -> DataFrame:
    counted = quarantine.agg(F.count_if(F.col("status") == "open").cast("long").alias("open_count"))
    return counted.withColumn("fired", F.col("open_count") >= threshold)


def oldest_quarantine_age(quarantine: DataFrame, as_of: dt.datetime,
                          threshold: float = THRESHOLDS[OLDEST_QUARANTINE]) -> DataFrame:
    """Fractional hours since the oldest open entry (0.0 when none is open)."""
    oldest = F.min(F.when(F.col("status") == "open", F.col("quarantined_at")))
    age = F.coalesce((F.unix_micros(F.lit(as_of)) - F.unix_micros(oldest)) / F.lit(MICROS_PER_HOUR),
                     F.lit(0.0))
    return quarantine.agg(age.cast("double").alias("age_hours")).withColumn(
        "fired", F.col("age_hours") >= F.lit(float(threshold)))


def stuck_runs(runs: DataFrame, as_of: dt.datetime, max_age_minutes: int = THRESHOLDS[STUCK_RUNS]) -> DataFrame:
    """Attempts still unfinished more than ``max_age_minutes`` after they started."""
    cutoff = F.lit(as_of) - F.make_dt_interval(mins=F.lit(max_age_minutes))
    counted = runs.agg(F.count_if(F.col("finished_at").isNull() & (F.col("started_at") < cutoff))
                       .cast("long").alias("stuck_count"))
    return counted.withColumn("fired", F.col("stuck_count") > 0)


def _alert(check: str, observed: Column, threshold: float, source: tuple[Column, Column] | None = None):
    src = source or (F.lit(None).cast("string"), F.lit(None).cast("string"))
    return [F.lit(check).alias("check_name"), src[0].alias("source_system"), src[1].alias("resource"),
            observed.cast("double").alias("observed_value"), F.lit(float(threshold)).alias("threshold")]


def source_alerts(runs: DataFrame, zero_row_threshold: int = THRESHOLDS[ZERO_ROW_RUNS],
                  rate_threshold: float = THRESHOLDS[REJECTION_RATE]) -> DataFrame:
    """Fired per-source checks: zero-row streak and rejection rate."""
    src = (F.col("source_system"), F.col("resource"))
    streaks = zero_row_streak(runs, zero_row_threshold).where("fired").select(
        *_alert(ZERO_ROW_RUNS, F.col("streak"), zero_row_threshold, src))
    rates = rejection_rate(runs, rate_threshold).where("fired").select(
        *_alert(REJECTION_RATE, F.col("rate"), rate_threshold, src))
    return streaks.unionByName(rates)


def global_alert_rows(quarantine: DataFrame, runs: DataFrame, as_of: dt.datetime,
                      checks: tuple[str, ...] = (OPEN_QUARANTINE, OLDEST_QUARANTINE, STUCK_RUNS),
                      thresholds: dict | None = None) -> DataFrame:
    """Fired cross-source checks, one row each, source columns null."""
    t = dict(THRESHOLDS, **(thresholds or {}))
    parts = []
    if OPEN_QUARANTINE in checks:
        parts.append(open_quarantine_count(quarantine, t[OPEN_QUARANTINE]).where("fired").select(
            *_alert(OPEN_QUARANTINE, F.col("open_count"), t[OPEN_QUARANTINE])))
    if OLDEST_QUARANTINE in checks:
        parts.append(oldest_quarantine_age(quarantine, as_of, t[OLDEST_QUARANTINE]).where("fired").select(
            *_alert(OLDEST_QUARANTINE, F.col("age_hours"), t[OLDEST_QUARANTINE])))
    if STUCK_RUNS in checks:
        parts.append(stuck_runs(runs, as_of, t[STUCK_RUNS]).where("fired").select(
            *_alert(STUCK_RUNS, F.col("stuck_count"), t[STUCK_RUNS])))
    return reduce(DataFrame.unionByName, parts)


def _number_text(check: Column, value: Column) -> Column:
    """Counts print as integers; rates and ages as the shortest text that reads back as the double."""
    as_int = value.cast("long").cast("string")
    return F.when(check.isin(*INTEGER_CHECKS), as_int).otherwise(value.cast("string"))


def alert_entry() -> Column:
    """``<check> for <resource> from <source>: observed=<o>, threshold=<t>`` for one alert row."""
    check = F.col("check_name")
    where = F.when(F.col("source_system").isNotNull() | F.col("resource").isNotNull(),
                   F.concat(F.lit(" for "), F.col("resource"), F.lit(" from "), F.col("source_system"))
                   ).otherwise(F.lit(""))
    return F.concat(check, where, F.lit(": observed="), _number_text(check, F.col("observed_value")),
                    F.lit(", threshold="), F.col("threshold").cast("long").cast("string"))


MESSAGE_PREFIX = "Pipeline checks triggered: "


def message_of(entries: Column) -> Column:
    return F.concat(F.lit(MESSAGE_PREFIX), F.array_join(F.array_sort(entries), "; "))


def alert_summary(alerts: DataFrame) -> DataFrame:
    """One row naming every fired check, or no row when nothing fired."""
    summary = alerts.agg(F.count(F.lit(1)).alias("alert_count"),
                         F.collect_list(alert_entry()).alias("_entries"))
    return summary.where(F.col("alert_count") > 0).select(
        F.col("alert_count").cast("long"), message_of(F.col("_entries")).alias("message"))


def source_gate(runs: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per source present in the run log: ready when none of its checks fired, else the message."""
    sources = runs.select(*SOURCE).distinct()
    per_source = alerts.groupBy(*SOURCE).agg(F.collect_list(alert_entry()).alias("_entries"))
    joined = sources.join(per_source, SOURCE, "left")
    ready = F.col("_entries").isNull()
    return joined.select(*SOURCE, ready.alias("ready"),
                         F.when(~ready, message_of(F.col("_entries"))).alias("message"))


def single_check_report(alerts: DataFrame) -> DataFrame:
    """A scheduled check's output: its alert row with the message for that alert alone."""
    return alerts.select("check_name", "observed_value", "threshold",
                         message_of(F.array(alert_entry())).alias("message"))


def quarantine_backlog(quarantine: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per landing log with open entries: how many, the oldest one's age, and the field most of them name.

    An entry counts once for each field. Of fields named equally often the first by
    code point is given; without any, top_field is null.
    """
    waiting = quarantine.where(F.col("status") == "open")
    totals = waiting.groupBy("bronze_table").agg(F.count("*").alias("open_count"), F.min("quarantined_at").alias("_oldest"))
    fields = (waiting.select("bronze_table", F.explode(F.array_distinct(F.transform("errors", lambda e: e["loc"]))).alias("field"))
              .where("field is not null").groupBy("bronze_table", "field").agg(F.count("*").alias("n")))
    top = fields.groupBy("bronze_table").agg(F.min(F.struct((-F.col("n")).alias("n"), "field")).alias("_top"))
    age = (F.unix_micros(F.lit(as_of)) - F.unix_micros("_oldest")) / F.lit(MICROS_PER_HOUR)
    return totals.join(top, "bronze_table", "left").select(
        "bronze_table", "open_count", age.cast("double").alias("oldest_age_hours"), F.col("_top.field").alias("top_field"),
        F.coalesce(-F.col("_top.n"), F.lit(0)).cast("long").alias("top_field_count"))


def run_performance(runs: DataFrame) -> DataFrame:
    """Runs, failures, retries, rows and durations per source, stage and UTC date of the start.

    Rows and durations come from successful runs. median_seconds and p95_seconds are
    durations that occurred: the smallest that half, or 95%, of the runs didn't exceed.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("started_at") / 86_400_000_000).cast("int"))
    good = F.col("final_status") == "success"
    handled = F.when(F.col("stage") == "ingestion", F.col("rows_extracted")).when(F.col("stage") == "validation", F.col("rows_inspected"))
    rows = run_log(runs).select(
        "*", day.alias("run_date"), F.when(good, handled).alias("_handled"),
        F.when(good, (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6).alias("_seconds"))
    return rows.groupBy(*SOURCE, "stage", "run_date").agg(
        F.count("*").alias("runs"), F.count_if(F.col("final_status") == "failed").alias("failed_runs"),
        F.count_if(F.col("finished_at").isNull()).alias("unfinished_runs"), F.count_if(F.col("attempts") > 1).alias("retried_runs"),
        F.coalesce(F.sum("_handled"), F.lit(0)).cast("long").alias("rows_handled"),
        *(F.expr(f"percentile_disc({p}) within group (order by _seconds)").alias(name) for p, name in ((0.5, "median_seconds"), (0.95, "p95_seconds"))))


def landing_freshness(logs: dict[str, DataFrame], cadence_minutes: dict[str, int], as_of: dt.datetime) -> DataFrame:
    """Per landing log: its newest landing, minutes since it at ``as_of``, and whether a landing was missed.

    A log is late when more than its cadence has passed since its newest
    landing. An empty log has no landing and counts as late.
    """
    parts = [log.agg(F.max("ingested_at").alias("last_landed_at")).select(
        F.lit(name).alias("resource"), F.lit(cadence_minutes[name]).alias("cadence_minutes"), "last_landed_at")
        for name, log in logs.items()]
    newest = reduce(DataFrame.unionByName, parts)
    lag = (F.unix_micros(F.lit(as_of)) - F.unix_micros(F.col("last_landed_at"))) / F.lit(60_000_000.0)
    return newest.select("resource", "cadence_minutes", "last_landed_at", lag.alias("lag_minutes"),
                         F.coalesce(lag > F.col("cadence_minutes"), F.lit(True)).alias("late"))
