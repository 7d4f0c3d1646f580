"""Comparing the operational tables with what the warehouse holds of them.

``differences`` names the rows that are missing, deleted, outdated or different,
and tells whether the next ingest will mend them. ``schema_drift`` compares the
fields that landed with the declared ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.json_rules import accept_repeated_keys, is_object, parse_payload
from strata.operators.merge import latest_per_key
from strata.spec import ENTITIES, SOURCE_KIND_TYPES, Entity

MISSING, DELETED, STALE, AHEAD, CHANGED = "missing", "deleted", "stale", "ahead", "changed"


def current_source(source: DataFrame) -> DataFrame:
    """One row per id: the latest, should the source repeat one. Rows without an id are left out."""
    return latest_per_key(source.where("id is not null"), "id", ("updated_at",))


def differences(source: DataFrame, current: DataFrame, entity: Entity, landed_through: Column) -> DataFrame:
    """One row for each id whose source row and silver row differ, by value.

    Columns: id, finding, source_updated_at, silver_updated_at, differing_columns (sorted
    source names; null where a side is absent) and next_run: the source row is later than
    ``landed_through``, or nothing has landed, so the next ingest takes it along.
    """
    types = {f.name: SOURCE_KIND_TYPES[f.kind] for f in entity.fields}
    ours = current.select(F.col(entity.key).cast("long").alias("id"),
                          F.struct(*[F.col(f.column).cast(types[f.name]).alias(f.name) for f in entity.fields]).alias("ours"))
    theirs = current_source(source).select("id", F.struct(*types).alias("theirs"))
    both = theirs.join(ours, "id", "full")
    differing = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(f"theirs.{c}").eqNullSafe(F.col(f"ours.{c}")), F.lit(c)) for c in types])))
    later, earlier = F.col("theirs.updated_at"), F.col("ours.updated_at")
    finding = (F.when(F.col("ours").isNull(), MISSING).when(F.col("theirs").isNull(), DELETED)
               .when(later > earlier, STALE).when(later < earlier, AHEAD).otherwise(CHANGED))
    return (both.select("id", finding.alias("finding"), later.alias("source_updated_at"), earlier.alias("silver_updated_at"),
                        differing.alias("differing_columns"),
                        (F.col("theirs").isNotNull() & F.coalesce(later > landed_through, landed_through.isNull())).alias("next_run"))
            .where(F.size("differing_columns") > 0)
            .withColumn("differing_columns", F.when(~F.col("finding").isin(MISSING, DELETED), F.col("differing_columns"))))


def out_of_reach(found: DataFrame) -> DataFrame:
    """The ids of ``differences`` that are behind the source and that no later ingest extracts."""
    return found.where(F.col("finding").isin(MISSING, STALE, CHANGED) & ~F.col("next_run")).select("id")


def _json_type(variant: Column) -> Column:
    kind = F.schema_of_variant(variant)
    return (F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number"))


def schema_drift(logs: dict[str, DataFrame]) -> DataFrame:
    """Per landing log, every top-level key of its payloads and every declared field.

    Columns: resource, field, declared, json_types, present_rows, absent_rows,
    first_ingested_at, last_ingested_at. Payloads that are no JSON objects are skipped;
    of a key that a payload repeats, the last value counts.
    """
    def keys(name: str, log: DataFrame) -> DataFrame:
        entries = F.map_entries(F.from_json("payload", "map<string,variant>"))
        accept_repeated_keys(log.sparkSession)
        objects = log.where(is_object(F.col("payload"), parse_payload(F.col("payload"))))
        parsed = objects.select("ingested_at", F.transform(entries, lambda e: F.struct(
            e["key"].alias("field"), _json_type(e["value"]).alias("json_type"))).alias("found")).where("found is not null")
        names = F.transform("found", lambda e: e["field"])
        last = F.filter("found", lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["field"]))
        row = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
        return parsed.select(F.lit(name).alias("resource"), "ingested_at", F.inline(F.concat(row, last)))  # no field: the row itself

    found = reduce(DataFrame.unionByName, [keys(n, log) for n, log in logs.items()]).groupBy("resource", "field").agg(
        F.count("*").alias("n"), F.array_sort(F.collect_set("json_type")).alias("json_types"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))
    spark = next(iter(logs.values())).sparkSession
    declared = spark.createDataFrame([(n, f.name, True) for n in logs for f in ENTITIES[n].fields], "resource string, field string, declared boolean")
    present, rows = F.coalesce("n", F.lit(0)).cast("long"), F.expr("max(case when field is null then n end) over (partition by resource)")
    return (found.join(declared, ["resource", "field"], "full").withColumn("rows", F.coalesce(rows, F.lit(0)))
            .where("field is not null")
            .select("resource", "field", F.coalesce("declared", F.lit(False)).alias("declared"),
                    F.coalesce("json_types", F.array().cast("array<string>")).alias("json_types"),
                    present.alias("present_rows"), (F.col("rows") - present).alias("absent_rows"), "first_ingested_at", "last_ingested_at"))
