"""Joins that stay balanced when a few keys carry a large share of the rows.

Facts join dimensions on keys that can be very uneven: one busy account may
place a large share of all orders, one product may sit on a tenth of all
order lines. A plain shuffle join sends every row of such a key to one task.

``split_hot_keys_join`` counts the facts' keys first, in a job of its own that
reads only the key column. Without hot keys it is an ordinary join. Otherwise it
splits each hot key's fact rows over several tasks by a deterministic salt, and
copies only the matching dimension rows to each of those tasks. Every hot key has
more than ``rows_per_split`` fact rows, so there are at most ``rows(facts) /
rows_per_split`` of them, however the keys are distributed; the list is broadcast
up to ``BROADCAST_KEYS``. Facts should be a stored table: counting over a join
would run that join twice. Two joins of the same facts can share one count.

The salt is a hash of the fact row's own identity, so a task recomputed after an
executor loss puts every row in the same place again.

Adaptive execution stays on underneath: when the dimension turns out small
it becomes a broadcast join and no shuffle happens at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ROWS_PER_SPLIT = 2_000_000
BROADCAST_KEYS = 500_000


def hot_keys(facts: DataFrame, keys: list[str], rows_per_split: int | None) -> list[Row]:
    """Keys with more than ``rows_per_split`` rows and the number of splits each needs; none for None."""
    if rows_per_split is None:
        return []
    counts = facts.groupBy(*keys).count()
    return (counts.where(F.col("count") > rows_per_split)
            .select(*keys, F.ceil(F.col("count") / F.lit(rows_per_split)).cast("int").alias("_splits")).collect())


def split_hot_keys_join(facts: DataFrame, dim: DataFrame, keys: list[str], how: str = "left",
                        spread_by: list[str] | None = None, condition=None,
                        rows_per_split: int | None = DEFAULT_ROWS_PER_SPLIT,
                        hot: list[Row] | None = None) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``keys`` (plus an optional extra ``condition``).

    ``condition`` is a function of (facts columns, dim columns) returning a
    Column, used for range conditions such as validity intervals.
    ``spread_by`` names fact columns that identify a row (for the salt).
    ``rows_per_split=None`` turns hot-key splitting off. ``hot`` takes keys that
    ``hot_keys`` has found already.
    Output: all fact columns, then the dimension's non-key columns.
    """
    f = facts.alias("_f")
    dim_cols = [c for c in dim.columns if c not in keys]

    if hot is None:
        hot = hot_keys(facts, keys, rows_per_split)
    if not hot:
        d = dim.alias("_d")
        on = [F.col(f"_f.{k}") == F.col(f"_d.{k}") for k in keys]
        if condition is not None:
            on.append(condition(lambda c: F.col(f"_f.{c}"), lambda c: F.col(f"_d.{c}")))
        return f.join(d, on, how).select(*[F.col(f"_f.{c}") for c in facts.columns],
                                          *[F.col(f"_d.{c}") for c in dim_cols])

    schema = T.StructType([facts.schema[k] for k in keys] + [T.StructField("_splits", T.IntegerType())])
    splits = facts.sparkSession.createDataFrame(hot, schema)
    if len(hot) <= BROADCAST_KEYS:
        splits = F.broadcast(splits)
    spread = [F.col(c) for c in (spread_by or facts.columns)]
    salted_facts = (facts.join(splits, keys, "left")
                    .withColumn("_salt", F.pmod(F.xxhash64(*spread), F.coalesce(F.col("_splits"), F.lit(1))))
                    .drop("_splits").alias("_f"))
    copied_dim = (dim.join(splits, keys, "left")
                  .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1)))
                  .drop("_splits").alias("_d"))
    on = [F.col(f"_f.{k}") == F.col(f"_d.{k}") for k in keys] + [F.col("_f._salt") == F.col("_d._salt")]
    if condition is not None:
        on.append(condition(lambda c: F.col(f"_f.{c}"), lambda c: F.col(f"_d.{c}")))
    joined = salted_facts.join(copied_dim, on, how)
    return joined.select(*[F.col(f"_f.{c}") for c in facts.columns], *[F.col(f"_d.{c}") for c in dim_cols])


def within(at: str, start: str, end: str):
    """Condition builder: fact time ``at`` in ``[start, end)``; a null end is unbounded."""
    def build(fc, dc) -> Column:
        return (fc(at) >= dc(start)) & (dc(end).isNull() | (fc(at) < dc(end)))
    return build
