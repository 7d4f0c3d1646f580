"""Type-2 history: versions with half-open validity, and point-in-time joins.

A snapshot runs after every landing (every distinct landing time). At each,
the key's state is its silver row computed from candidates landed so far.
The first state opens a version; a later state with a greater ``updated_at``
closes the open version at that instant and opens the next. Equal or older
times change nothing, whatever the other attributes say; versions that come
and go between two snapshots are never seen; keys are never closed for
disappearing.

Batch form: per (key, landing) keep the best candidate (an aggregate, so
repeated landings combine map-side), then walk each key's landings in order
with a running maximum of ``updated_at``; a landing opens a version exactly
when its best ``updated_at`` beats every earlier one. ``valid_to`` is the
next version's ``valid_from``. The walk is a window per key over that key's
distinct landings only.

Incremental form: the open versions of the stored history seed the running
maximum, new landings are walked the same way, and the result only appends
versions and closes open ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from strata.operators.joins import DEFAULT_ROWS_PER_SPLIT, split_hot_keys_join, within

VERSION = ("updated_at", "bronze_ingestion_id")


def _per_landing_best(cands: DataFrame, key: str, landed: str) -> DataFrame:
    rest = [c for c in cands.columns if c not in (key, landed) and c not in VERSION]
    best = F.max(F.struct(*[F.col(c) for c in VERSION], *[F.col(c) for c in rest])).alias("_best")
    return cands.groupBy(key, landed).agg(best).select(key, landed, "_best.*")


def _walk(landings: DataFrame, key: str, landed: str, seed_time: str | None = None) -> DataFrame:
    """Keep the landings that open a version; ``seed_time`` is a prior maximum per row, if any."""
    earlier = Window.partitionBy(key).orderBy(landed).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("updated_at").over(earlier)
    if seed_time is not None:
        prior = F.greatest(prior, F.col(seed_time))
    return landings.withColumn("_prior", prior).where(
        F.col("_prior").isNull() | (F.col("updated_at") > F.col("_prior"))).drop("_prior")


def _close(versions: DataFrame, key: str) -> DataFrame:
    nxt = Window.partitionBy(key).orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(nxt))


def snapshot_history(cands: DataFrame, key: str, landed: str = "ingested_at") -> DataFrame:
    """Every version seen by per-landing snapshots, over the whole candidate set.

    ``cands``: typed candidates with ``bronze_ingestion_id``, ``updated_at`` and
    the landing time column. Output: the state's columns without the bronze id,
    then ``valid_from`` (= its ``updated_at``) and ``valid_to`` (null while open).
    """
    state_cols = [c for c in cands.columns if c not in ("bronze_ingestion_id", landed)]
    opened = _walk(_per_landing_best(cands, key, landed), key, landed)
    versions = opened.select(*state_cols, F.col("updated_at").alias("valid_from"))
    return _close(versions, key)


def extend_history(history: DataFrame, new_cands: DataFrame, key: str,
                   landed: str = "ingested_at") -> DataFrame:
    """The stored history after snapshots of landings newer than it.

    Closed versions are kept as they are; an open version is closed by the
    first new version of its key; new versions are appended. Only keys with
    new landings are touched, and only their open row can change.
    """
    state_cols = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    open_rows = history.where(F.col("valid_to").isNull())
    seed = open_rows.select(key, F.col("updated_at").alias("_seed_time"))
    landings = _per_landing_best(new_cands, key, landed).join(seed, key, "left")
    opened = _walk(landings, key, landed, seed_time="_seed_time")
    new_versions = opened.select(*state_cols, F.col("updated_at").alias("valid_from"))
    first_new = new_versions.groupBy(key).agg(F.min("valid_from").alias("_close_at"))
    reopened = (open_rows.join(first_new, key, "left")
                .withColumn("valid_to", F.col("_close_at")).drop("_close_at"))
    closed = history.where(F.col("valid_to").isNotNull())
    return closed.unionByName(reopened).unionByName(_close(new_versions, key))


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str, at: str,
                       take: list[str], spread_by: list[str] | None = None,
                       rows_per_split: int | None = DEFAULT_ROWS_PER_SPLIT,
                       hot: list[Row] | None = None) -> DataFrame:
    """Attach to each fact the ``take`` columns of the version valid at its time ``at``.

    The version matches when ``valid_from <= at < valid_to`` (a null
    ``valid_to`` is unbounded). Facts without a match keep null columns.
    Versions of a key never overlap, so at most one matches.
    """
    dim = versions.select(key, "valid_from", "valid_to", *[c for c in take if c not in ("valid_from", "valid_to")])
    joined = split_hot_keys_join(facts, dim, [key], "left", spread_by=spread_by,
                                 condition=within(at, "valid_from", "valid_to"),
                                 rows_per_split=rows_per_split, hot=hot)
    keep = list(facts.columns) + [c for c in take if c not in facts.columns]
    return joined.select(*keep)
