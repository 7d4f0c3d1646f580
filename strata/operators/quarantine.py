"""The quarantine: rejected landings, their status and resolution.

An entry points at one landed row, ``(bronze_table, ingestion_id)``, which
identifies it; adding a reject that is already listed changes nothing. New
entries are ``open`` with no resolution time. Resolving sets ``revalidated``,
``superseded`` or ``wont_fix`` and stamps ``resolved_at``; only open entries
can be resolved, so a resolved entry is never reopened and ``open`` always
goes with a null ``resolved_at``.

Ids are derived, not counted: ``base + (ingestion_id - floor) * entities +
entity ordinal``, where ``base`` is one above the largest existing id and
``floor`` is below every id of the batch. They are unique across tables,
above every existing id, and the same when a batch is retried.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.validate import passing_ids
from strata.spec import ENTITIES, ENTITY_ORDINAL, QUARANTINE_SCHEMA

RESOLVED_STATUSES = ("revalidated", "superseded", "wont_fix")


def next_id(quarantine: DataFrame) -> int:
    """One above the largest quarantine id (1 when empty); a single scalar."""
    row = quarantine.agg(F.max("quarantine_id").alias("m")).first()
    return (row["m"] or 0) + 1


def not_listed(rejects: DataFrame, quarantine: DataFrame, table: str, floor: int = 0) -> DataFrame:
    """Rejects of ``table`` whose ingestion id the quarantine does not list yet.

    ``floor`` bounds the ids being checked, so only recent entries are read.
    """
    listed = (quarantine.where((F.col("bronze_table") == table) & (F.col("ingestion_id") > F.lit(floor)))
              .select("ingestion_id"))
    return rejects.join(listed, "ingestion_id", "left_anti")


def entries(rejects: DataFrame, table: str, base_id: int, floor: int, now: dt.datetime,
            source_system: str) -> DataFrame:
    """Open quarantine entries for rejects (ingestion_id, resource_pk, errors) of ``table``."""
    n = len(ENTITY_ORDINAL)
    qid = (F.lit(base_id) + (F.col("ingestion_id") - F.lit(floor)) * F.lit(n)
           + F.lit(ENTITY_ORDINAL[table])).cast("long")
    return rejects.select(qid.alias("quarantine_id"), F.lit(source_system).alias("source_system"),
                          F.lit(table).alias("resource"), "resource_pk", F.lit(table).alias("bronze_table"),
                          "ingestion_id", "errors", F.lit("open").alias("status"),
                          F.lit(now).cast("timestamp").alias("quarantined_at"),
                          F.lit(None).cast("timestamp").alias("resolved_at"))


def append(quarantine: DataFrame, rejects_by_table: dict[str, DataFrame], now: dt.datetime,
           source_system: str) -> DataFrame:
    """The whole quarantine after adding every not-yet-listed reject as open."""
    base = next_id(quarantine)
    added = [entries(not_listed(r, quarantine, t), t, base, 0, now, source_system)
             for t, r in rejects_by_table.items()]
    return reduce(DataFrame.unionByName, [quarantine.select(*QUARANTINE_SCHEMA.fieldNames())] + added)


def resolve(quarantine: DataFrame, resolutions: DataFrame, now: dt.datetime) -> DataFrame:
    """Apply ``resolutions`` (quarantine_id, status) to open entries; stamp ``resolved_at = now``.

    Statuses other than the three resolved ones, and resolutions of entries
    that are not open, are ignored: nothing is ever reopened.
    """
    valid = (resolutions.where(F.col("status").isin(*RESOLVED_STATUSES))
             .groupBy("quarantine_id").agg(F.max("status").alias("_new")))
    joined = quarantine.join(valid, "quarantine_id", "left")
    apply = (F.col("status") == "open") & F.col("_new").isNotNull()
    return joined.select(
        *[F.when(apply, F.col("_new")).otherwise(F.col("status")).alias("status") if c == "status" else
          F.when(apply, F.lit(now).cast("timestamp")).otherwise(F.col("resolved_at")).alias("resolved_at")
          if c == "resolved_at" else F.col(c) for c in QUARANTINE_SCHEMA.fieldNames()])


def superseded(quarantine: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """Resolutions for open entries whose record later landed again in a valid form.

    Per log, the largest valid landing id per payload id is aggregated first
    (map-side), then equi-joined to the open entries on (table, id text).
    """
    later = [passing_ids(log, ENTITIES[name]).groupBy("resource_pk")
             .agg(F.max("ingestion_id").alias("_latest_valid"))
             .select(F.lit(name).alias("bronze_table"), "resource_pk", "_latest_valid")
             for name, log in logs.items()]
    valid = reduce(DataFrame.unionByName, later)
    open_rows = quarantine.where((F.col("status") == "open") & F.col("resource_pk").isNotNull())
    return (open_rows.join(valid, ["bronze_table", "resource_pk"], "inner")
            .where(F.col("_latest_valid") > F.col("ingestion_id"))
            .select("quarantine_id", F.lit("superseded").alias("status")))
