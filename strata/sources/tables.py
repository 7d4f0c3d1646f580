"""Readers for the warehouse's stored tables.

A warehouse folder holds one Parquet dataset per table, named as in the
operational model: ``src_<entity>`` (current source rows), ``bronze_<entity>``
(landing logs), ``quarantine`` and ``pipeline_runs``. A dataset is either a
single ``<name>.parquet`` file or a ``<name>`` directory of files; both read
the same way. Readers project to the declared schema so later steps never
depend on how a writer happened to type a column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.spec import (BRONZE_SCHEMA, ENTITIES, PIPELINE_RUNS_SCHEMA, QUARANTINE_SCHEMA,
                         Entity)


def hadoop_path(spark: SparkSession, path: str):
    """A path with the file system it lies in, whichever Spark can read."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Location of a table inside a warehouse folder: its file form if there is one, else its directory."""
    single = os.path.join(folder, f"{name}.parquet")
    path, fs = hadoop_path(spark, single)
    return single if fs.exists(path) else os.path.join(folder, name)


def _project(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_bronze(spark: SparkSession, folder: str, entity: Entity | str) -> DataFrame:
    """A landing log: ingestion_id, ingested_at, payload."""
    name = entity if isinstance(entity, str) else entity.name
    return _project(spark.read.parquet(table_path(spark, folder, f"bronze_{name}")), BRONZE_SCHEMA)


def read_all_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_bronze(spark, folder, name) for name in ENTITIES}


def read_source(spark: SparkSession, folder: str, entity: Entity | str) -> DataFrame:
    """An operational table with its declared column types."""
    e = ENTITIES[entity] if isinstance(entity, str) else entity
    return _project(spark.read.parquet(table_path(spark, folder, e.source_table)), e.source_schema())


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _project(spark.read.parquet(table_path(spark, folder, "quarantine")), QUARANTINE_SCHEMA)


def read_pipeline_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Task attempts, row counts widened to bigint."""
    return _project(spark.read.parquet(table_path(spark, folder, "pipeline_runs")), PIPELINE_RUNS_SCHEMA)
