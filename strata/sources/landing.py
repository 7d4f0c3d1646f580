"""Extraction from operational tables and landing into append-only logs.

* ``extract`` reads source rows changed strictly after a mark (all rows when
  there is none); the filter is a plain comparison, so Parquet and JDBC
  sources receive it as a pushed-down predicate.
* ``encode_payload`` turns typed rows into JSON text that round-trips: ISO
  instants with microseconds and an offset, ``YYYY-MM-DD`` dates, decimals
  as strings, JSON nulls kept.
* ``land`` assigns landing ids and one landing time. Ids are the batch base
  (one above the log's largest id) plus the source key, so they are unique,
  rise across batches and are the same when a failed batch is retried; no
  global row numbering is needed.
* ``high_water_marks`` recovers each log's progress from the log itself: the
  newest ``updated_at`` landed, the largest id, the row count.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.json_rules import instant_from_text

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_TEXT, "dateFormat": "yyyy-MM-dd"}


def extract(source: DataFrame, mark: dt.datetime | Column | None, column: str = "updated_at") -> DataFrame:
    """Rows whose ``column`` is strictly later than ``mark``; every row when ``mark`` is None."""
    if mark is None:
        return source
    mark_col = mark if isinstance(mark, Column) else F.lit(mark)
    return source.where(F.col(column) > mark_col)


def _json_ready(col: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DecimalType):
        return F.col(col).cast("string").alias(col)
    return F.col(col)


def encode_payload(rows: DataFrame) -> Column:
    """JSON object text of every column of ``rows``, exact and with nulls kept."""
    fields = [_json_ready(f.name, f.dataType) for f in rows.schema.fields]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def payload_updated_at(payload: Column) -> Column:
    """The ``updated_at`` instant written in a payload (offsets honoured); null when unparsable."""
    text = F.get_json_object(payload, "$.updated_at")
    return instant_from_text(text)


def log_state(log: DataFrame) -> DataFrame:
    """One row: landed_through (newest parsable updated_at), last_ingestion_id, landed_rows."""
    return log.agg(F.max(payload_updated_at(F.col("payload"))).alias("landed_through"),
                   F.max("ingestion_id").alias("last_ingestion_id"),
                   F.count(F.lit(1)).alias("landed_rows"))


def high_water_marks(logs: dict[str, DataFrame]) -> DataFrame:
    """Per landing log: its progress marks. An empty log gives null marks and 0 rows."""
    parts = [log_state(df).select(F.lit(name).alias("resource"), "*") for name, df in logs.items()]
    return reduce(DataFrame.unionByName, parts)


def land(encoded: DataFrame, base_id: int, landed_at: dt.datetime, key: str = "id") -> DataFrame:
    """Landing rows for an encoded batch: ingestion_id = base_id + key, one ingested_at.

    ``encoded`` needs the source key ``key`` (unique, non-negative) and ``payload``.
    """
    return encoded.select("*", (F.lit(base_id).cast("long") + F.col(key).cast("long")).alias("ingestion_id"),
                          F.lit(landed_at).cast("timestamp").alias("ingested_at"))


def next_base_id(log: DataFrame) -> int:
    """One above the log's largest landing id (1 for an empty log); a single scalar."""
    row = log.agg(F.max("ingestion_id").alias("m")).first()
    return (row["m"] or 0) + 1
