"""Contract rules over JSON payloads, as Spark column expressions.

A payload is parsed once into a VARIANT. For each declared field we read the
raw JSON value, its JSON type, and decide whether it satisfies the field's
rule; the same pass yields the typed value used by silver. Everything stays
inside whole-stage code generation: no Python runs per row.

Rules (shared by all entities):
  * the key must be present; JSON null only where the field is nullable;
  * int: a JSON integer (or an integral number) or a string of one, within 32 bits;
  * text: a JSON string; email: a string with one ``@``, a local part without
    white space and a domain of two or more dot-separated labels;
  * enum: a string from the allowed set, case-sensitive;
  * decimal: a finite number or numeric string with at most 8 integer digits;
  * timestamp: an ISO-8601 string naming a real instant (no offset means UTC);
  * date: a real ``YYYY-MM-DD``; boolean: JSON ``true`` or ``false``;
  * a ``minimum`` bound is inclusive.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from strata.spec import Field

# Error codes and messages. Messages never quote the offending value.
MISSING = ("missing", "Field required")
NULL_NOT_ALLOWED = ("null_not_allowed", "Input should not be null")
INVALID_VALUE = ("invalid_value", "Input has the wrong type or is out of range")
INVALID_EMAIL = ("invalid_email", "value is not a valid email address")
NOT_AN_OBJECT = ("not_an_object", "Payload is not a JSON object")

INT_STRING = r"\A[+-]?[0-9]+\z"
NUMERIC_STRING = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_INSTANT = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
               r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?\z")
HAS_OFFSET = r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
EMAIL = r"\A[^@\p{IsWhite_Space}]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+\z"
OBJECT_TEXT = r"^\s*\{"

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1
DECIMAL_LIMIT = 10 ** 8
LARGEST_AMOUNT = Decimal("99999999.99")
ID_NUMBER = r'"id"\s*:\s*(-?[0-9][0-9.eE+-]*)'
BELOW_ZERO = r"\A-[0.]*[1-9]"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let payloads repeat a key, of which the last value counts; Spark by default refuses them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def compile_wide_rows(spark: SparkSession) -> None:
    """Let Spark divide the generated code of rows with many rules.

    The JVM leaves a method of over 8000 bytes interpreted, which makes payloads several times slower to check.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def parse_payload(payload: Column) -> Column:
    """The payload as the first element of a VARIANT array, its own hash being the second.

    The parser stops after one value. Whatever follows a payload's value keeps the
    hash from being second, so such a payload can be told. Null when it isn't JSON.
    """
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), F.xxhash64(payload).cast("string"), F.lit("]")))


def is_object(payload: Column, variant: Column) -> Column:
    """True when the payload text is one JSON object and nothing else."""
    whole = F.try_variant_get(variant, "$[1]", "long") == F.xxhash64(payload)
    return F.coalesce(whole & payload.rlike(OBJECT_TEXT), F.lit(False))


def instant_from_text(text: Column) -> Column:
    """ISO-8601 text to an instant; text without an offset is read as UTC."""
    with_zone = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), with_zone.try_cast("timestamp"))


def _error(code: tuple[str, str], loc: str) -> Column:
    return F.struct(F.lit(loc).alias("loc"), F.lit(code[0]).alias("type"), F.lit(code[1]).alias("msg"))


def _raw(f: Field) -> str:
    return f"_raw_{f.name}"


def _jtype(f: Field) -> str:
    return f"_type_{f.name}"


def _text(f: Field) -> str:
    return f"_text_{f.name}"


def _wide(f: Field) -> str:
    return f"_wide_{f.name}"


def _typed(f: Field) -> str:
    return f"_typed_{f.name}"


def _valid(f: Field) -> str:
    return f"_valid_{f.name}"


def stage_raw(variant: Column, fields) -> list[Column]:
    """Stage 1: each field's raw JSON value (SQL null when the key is absent)."""
    return [F.try_variant_get(variant, f"$[0].{f.name}", "variant").alias(_raw(f)) for f in fields]


def stage_shape(fields) -> list[Column]:
    """Stage 2: each field's JSON type name and its value as text, of a number only where a rule reads that."""
    cols = []
    for f in fields:
        raw = F.col(_raw(f))
        jtype, text = F.schema_of_variant(raw), F.try_variant_get(raw, "$", "string")
        cols.append(jtype.alias(_jtype(f)))
        cols.append((text if f.kind == "decimal" else F.when(jtype == "STRING", text)).alias(_text(f)))
    return cols


def _is_number(jtype: Column) -> Column:
    return jtype.isin(*INTEGER_TYPES) | jtype.startswith("DECIMAL") | (jtype == "DOUBLE")


def stage_wide(fields) -> list[Column]:
    """Stage 3: each decimal field's number before it is bounded and rounded."""
    cols = []
    for f in fields:
        if f.kind == "decimal":
            jtype, text = F.col(_jtype(f)), F.col(_text(f))
            cols.append(F.when((jtype == "STRING") & text.rlike(NUMERIC_STRING), text.try_cast("decimal(38,12)"))
                        .when(_is_number(jtype), F.try_variant_get(_raw(f), "$", "decimal(38,12)")).alias(_wide(f)))
    return cols


def _typed_value(f: Field) -> Column:
    raw, jtype, text = F.col(_raw(f)), F.col(_jtype(f)), F.col(_text(f))
    if f.kind == "int":
        as_double = F.try_variant_get(raw, "$", "double")
        integral = _is_number(jtype) & (as_double == F.floor(as_double)) & as_double.between(INT32_MIN, INT32_MAX)
        as_int = F.try_variant_get(raw, "$", "int")  # null beyond 32 bits
        return (F.when(jtype.isin(*INTEGER_TYPES), as_int).when(integral, as_int)
                .when((jtype == "STRING") & text.rlike(INT_STRING), text.try_cast("int")))
    if f.kind in ("text", "email", "enum"):
        return F.when(jtype == "STRING", text)
    if f.kind == "decimal":
        wide = F.col(_wide(f))
        fits = F.abs(wide) < F.lit(DECIMAL_LIMIT)
        if f.minimum is not None:  # before rounding, which may take a small number's sign away
            fits = fits & (wide >= F.lit(f.minimum)) & ~((wide == 0) & text.rlike(BELOW_ZERO))
        # eight integer digits stay eight: 99999999.999 becomes the largest amount there is
        return F.when(fits, F.least(F.greatest(wide, -F.lit(LARGEST_AMOUNT)), F.lit(LARGEST_AMOUNT)).try_cast("decimal(10,2)"))
    if f.kind == "timestamp":
        return F.when(jtype == "STRING", instant_from_text(text))
    if f.kind == "date":
        return F.when((jtype == "STRING") & text.rlike(ISO_DATE), text.try_cast("date"))
    if f.kind == "boolean":
        return F.when(jtype == "BOOLEAN", F.try_variant_get(raw, "$", "boolean"))
    raise ValueError(f"unknown rule kind {f.kind!r}")


def stage_typed(fields) -> list[Column]:
    """Stage 4: each field's typed value, null when the JSON value cannot be read as the kind."""
    return [_typed_value(f).cast(f.spark_type).alias(_typed(f)) for f in fields]


def stage_valid(fields) -> list[Column]:
    """Stage 5: whether each present, non-null value satisfies its rule."""
    cols = []
    for f in fields:
        typed = F.col(_typed(f))
        valid = typed.isNotNull()
        if f.kind == "email":
            valid = valid & typed.rlike(EMAIL)
        elif f.kind == "enum":
            valid = valid & typed.isin(*f.choices)
        if f.minimum is not None:
            valid = valid & (typed >= F.lit(f.minimum))
        cols.append(F.coalesce(valid, F.lit(False)).alias(_valid(f)))
    return cols


def field_error(f: Field) -> Column:
    """Stage 6: the field's error struct, or null when it passes."""
    raw, valid = F.col(_raw(f)), F.col(_valid(f))
    code = INVALID_EMAIL if (f.kind == "email") else INVALID_VALUE
    if f.kind == "email":
        wrong = F.when(F.col(_jtype(f)) == "STRING", _error(INVALID_EMAIL, f.name)).otherwise(
            _error(INVALID_VALUE, f.name))
    else:
        wrong = _error(code, f.name)
    null_case = F.lit(None) if f.nullable else _error(NULL_NOT_ALLOWED, f.name)
    return (F.when(raw.isNull(), _error(MISSING, f.name))
            .when(F.is_variant_null(raw), null_case)
            .when(~valid, wrong))


def field_passes(f: Field) -> Column:
    """Whether the field has no error; costs less than the error itself."""
    return (F.col(_valid(f)) | F.coalesce(F.is_variant_null(F.col(_raw(f))), F.lit(False))) if f.nullable else F.col(_valid(f))


def errors_of(is_object: Column, fields) -> Column:
    """Stage 6: a payload's errors. They are only put together for payloads that have any."""
    found = F.array_compact(F.array(*[field_error(f) for f in fields]))
    clean = reduce(Column.__and__, [field_passes(f) for f in fields], is_object)
    return F.when(clean, F.array().cast("array<struct<loc:string,type:string,msg:string>>")).when(is_object, found).otherwise(F.array(payload_error()))


def field_value(f: Field) -> Column:
    """Stage 7: the field's typed value where it passes."""
    return F.when(F.col(_valid(f)), F.col(_typed(f))).alias(f.column)


def payload_error(loc: str = "payload") -> Column:
    return _error(NOT_AN_OBJECT, loc)


def id_text(payload: Column, variant: Column) -> Column:
    """The payload ``id`` as written, unquoted; null when absent or JSON null."""
    raw = F.try_variant_get(variant, "$[0].id", "variant")
    kind = F.schema_of_variant(raw)
    text, kind = F.try_variant_get(raw, "$", "string"), F.schema_of_variant(raw)
    # a VARIANT doesn't keep how a fraction was written, so 1.50 is looked up in the payload by its value
    written = F.filter(F.regexp_extract_all(payload, F.lit(ID_NUMBER), 1), lambda n: n.cast("double") == F.try_variant_get(raw, "$", "double"))
    fraction = kind.startswith("DECIMAL") | (kind == "DOUBLE")
    return F.when(raw.isNotNull() & ~F.is_variant_null(raw),
                  F.when(fraction, F.coalesce(F.try_element_at(written, F.lit(-1)), text)).otherwise(text))
