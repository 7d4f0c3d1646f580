"""Table-level data-quality checks: not null, unique, relationships, row rules.

Each check is one aggregate per table, so a table is scanned once per check
kind however many columns it covers. Relationship checks count child keys
first and anti-join the counts to the parent's keys: a hot key arrives at the
join as one pre-aggregated row instead of all its fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, failures): null count per column, 0 rows still give a row."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])
    return counts.select(F.lit(table).alias("table_name"), F.inline(pairs))


def unique_violations(df: DataFrame, table: str, columns: list[str], where: Column | None = None) -> DataFrame:
    """(table_name, column_names, failures): distinct non-null values (or tuples) seen more than once."""
    rows = df if where is None else df.where(where)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    repeated = rows.where(present).groupBy(*columns).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("column_names"), "failures")


def orphans(child: DataFrame, child_table: str, child_column: str,
            parent: DataFrame, parent_table: str, parent_column: str) -> DataFrame:
    """(child, parent, failures): child rows whose non-null key matches no parent row."""
    keys = (child.where(F.col(child_column).isNotNull()).groupBy(F.col(child_column).alias("_k"))
            .agg(F.count(F.lit(1)).alias("_n")))
    parents = parent.select(F.col(parent_column).alias("_k"))
    missing = keys.join(parents, "_k", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("failures")).select(
        F.lit(f"{child_table}.{child_column}").alias("child"),
        F.lit(f"{parent_table}.{parent_column}").alias("parent"), "failures")


def constraint_failures(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """(table_name, check_name, failures): rows whose rule is false; a null result passes."""
    counts = df.agg(*[F.count_if(F.coalesce(~rule, F.lit(False))).cast("long").alias(name)
                      for name, rule in rules.items()])
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failures")) for n in rules])
    return counts.select(F.lit(table).alias("table_name"), F.inline(pairs))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
