"""Contract validation of landed payloads.

One projection parses each payload once and yields, side by side, the list of
field errors and the typed values. Validation keeps the rows with errors;
the typed projection keeps the rest. Neither shuffles, so both scale with the
number of scan tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import json_rules as R
from strata.spec import ENTITIES, Entity


def parse_landings(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Landed rows with ``resource_pk``, ``errors`` and one typed column per field.

    Columns: ingestion_id, ingested_at, payload, resource_pk, errors, then the
    entity's typed columns (null where the row is invalid). The rule is worked
    out in stages (raw value, JSON shape, typed value, outcome) so that each
    intermediate is computed once per row.
    """
    R.accept_repeated_keys(bronze.sparkSession)
    R.compile_wide_rows(bronze.sparkSession)
    base = ["ingestion_id", "ingested_at", "payload"]
    fields = entity.fields
    parsed = bronze.select(*base, R.parse_payload(F.col("payload")).alias("_v"))
    raw = parsed.select(*base,
                        R.is_object(F.col("payload"), F.col("_v")).alias("_obj"),
                        R.id_text(F.col("payload"), F.col("_v")).alias("_id_text"),
                        *R.stage_raw(F.col("_v"), fields))
    shaped = raw.select("*", *R.stage_shape(fields))
    typed = shaped.select("*", *R.stage_wide(fields)).select("*", *R.stage_typed(fields))
    checked = typed.select("*", *R.stage_valid(fields)).select("*", R.errors_of(F.col("_obj"), fields).alias("_errors"))
    row = F.struct(*[F.col(c) for c in base],
                   F.when(F.col("_obj"), F.col("_id_text")).alias("resource_pk"),
                   F.col("_errors").alias("errors"),
                   *[R.field_value(f) for f in fields])
    # Emit the finished row from a generator: Spark would otherwise push later
    # filters (on errors or on typed columns) through the staged projections by
    # substituting their expressions, re-parsing the payload once per reference.
    return checked.select(F.inline(F.array(row)))


def validate(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Rows that break the entity's contract, each with every field error.

    Columns: ingestion_id, resource_pk, error_fields (sorted failing fields),
    errors (loc, type, msg). Payloads are not changed; passing rows give nothing.
    """
    return (parse_landings(bronze, entity)
            .where(F.size("errors") > 0)
            .select("ingestion_id", "resource_pk",
                    F.array_sort(F.transform("errors", lambda e: e["loc"])).alias("error_fields"),
                    "errors"))


def validate_all(logs: dict[str, DataFrame]) -> DataFrame:
    """All logs' rejects in one union, tagged with ``bronze_table`` (the entity name)."""
    parts = [validate(df, ENTITIES[name]).select(F.lit(name).alias("bronze_table"), "*")
             for name, df in logs.items()]
    return reduce(DataFrame.unionByName, parts)


def typed_projection(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Valid landed rows cast to the entity's typed columns, keyed by ``bronze_ingestion_id``.

    Extra payload keys are ignored; offsets are honoured, so ``+01:00`` text and
    its UTC form give the same instant. Failing rows produce nothing.
    """
    return (parse_landings(bronze, entity)
            .where(F.size("errors") == 0)
            .select(F.col("ingestion_id").alias("bronze_ingestion_id"), "ingested_at",
                    *entity.typed_columns))


def passing_ids(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Valid rows reduced to (ingestion_id, id as text): what a later valid landing looks like."""
    return (parse_landings(bronze, entity)
            .where((F.size("errors") == 0) & F.col("resource_pk").isNotNull())
            .select("ingestion_id", "resource_pk"))
