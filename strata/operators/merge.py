"""Silver: the latest valid, unquarantined version of every business key.

A landed row becomes a *candidate* when it passes its contract and the
quarantine does not list it (whatever the entry's status). The current state
keeps, per key, the candidate with the greatest ``(updated_at, ingestion id)``.
The incremental form reads only landings above the target's largest absorbed
id, keeps the candidates that beat the target's row, and merges them in by
key; merging any split of the log, oldest first, gives the same table.

Latest-per-key is an aggregate (max of a struct ordered by the version), so
Spark combines versions map-side before the shuffle: a key with many
repeated landings never sends them all to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.validate import typed_projection
from strata.spec import Entity

VERSION = ("updated_at", "bronze_ingestion_id")


def exclude_quarantined(bronze: DataFrame, quarantine: DataFrame, table: str,
                        id_col: str = "ingestion_id") -> DataFrame:
    """Drop landed rows the quarantine lists for ``table``, whatever the entry's status."""
    listed = (quarantine.where(F.col("bronze_table") == F.lit(table))
              .select(F.col("ingestion_id").alias(id_col)))
    return bronze.join(listed, id_col, "left_anti").select(*bronze.columns)


def candidates(bronze: DataFrame, quarantine: DataFrame, entity: Entity) -> DataFrame:
    """Typed, valid, unquarantined versions, with their landing time ``ingested_at``."""
    kept = exclude_quarantined(bronze, quarantine, entity.name)
    return typed_projection(kept, entity)


def latest_per_key(df: DataFrame, key: str, version: tuple[str, ...] = VERSION) -> DataFrame:
    """One row per ``key``: the one with the greatest ``version`` tuple; columns unchanged."""
    rest = [c for c in df.columns if c != key and c not in version]
    best = F.max(F.struct(*[F.col(c) for c in version], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(key).agg(best).select(key, "_best.*").select(*df.columns)


def silver(bronze: DataFrame, quarantine: DataFrame, entity: Entity) -> DataFrame:
    """The entity's current state over the whole log: ``bronze_ingestion_id`` then typed columns."""
    current = latest_per_key(candidates(bronze, quarantine, entity), entity.key)
    return current.select("bronze_ingestion_id", *entity.typed_columns)


def absorbed_through(target: DataFrame) -> DataFrame:
    """One-row frame: the greatest ``bronze_ingestion_id`` in the target, or 0 when empty."""
    return target.select(F.coalesce(F.max("bronze_ingestion_id"), F.lit(0).cast("long")).alias("boundary"))


def silver_increment(bronze: DataFrame, target: DataFrame) -> DataFrame:
    """Landed rows the target has not absorbed: ids strictly above its largest absorbed id.

    The boundary is an uncorrelated scalar subquery, so it stays in the plan
    (and in the Parquet scan's filter) instead of travelling through the driver.
    """
    boundary = absorbed_through(target).scalar()
    return bronze.where(F.col("ingestion_id") > boundary)


def newer_than_target(incoming: DataFrame, target: DataFrame, key: str,
                      version: tuple[str, ...] = VERSION) -> DataFrame:
    """Incoming rows that beat the target's row: a new key, a later time, or a tie with a higher id."""
    current = target.select(F.col(key), F.struct(*[F.col(c) for c in version]).alias("_target_version"))
    incoming_version = F.struct(*[F.col(c) for c in version])
    joined = incoming.join(current, key, "left")
    return (joined.where(F.col("_target_version").isNull() | (incoming_version > F.col("_target_version")))
            .select(*incoming.columns))


def merge_upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Insert new keys, replace matched rows, never delete."""
    kept = target.join(changes.select(key), key, "left_anti").select(*target.columns)
    return kept.unionByName(changes.select(*target.columns))


def merge_increment(target: DataFrame, bronze: DataFrame, quarantine: DataFrame,
                    entity: Entity) -> DataFrame:
    """The target after absorbing every landing above its boundary.

    Reads only the unabsorbed tail of the log, keeps its latest candidate per
    key, drops those that do not beat the target, and merges the rest.
    """
    tail = silver_increment(bronze, target)
    incoming = silver(tail, quarantine, entity)
    changes = newer_than_target(incoming, target, entity.key)
    return merge_upsert(target, changes, entity.key)
