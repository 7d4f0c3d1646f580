"""Reading operational tables straight from the source database over JDBC.

The read is split into ``num_partitions`` id ranges so every executor pulls
its own slice; the bounds come from one small aggregate query the database
answers from its primary-key index. A mark filter applied to the result
(``landing.extract``) is a simple comparison, which Spark pushes into each
slice's ``WHERE`` clause, so only changed rows cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.spec import ENTITIES, Entity


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict, key: str = "id") -> tuple[int, int]:
    """(min, max) of the key column, computed by the database."""
    row = (spark.read.format("jdbc").option("url", url)
           .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
           .options(**properties).load().first())
    return row[0] or 0, row[1] or 0


def read_source_jdbc(spark: SparkSession, url: str, entity: Entity | str, properties: dict,
                     num_partitions: int = 64, table: str | None = None) -> DataFrame:
    """An operational table read in parallel id ranges and projected to its declared types."""
    e = ENTITIES[entity] if isinstance(entity, str) else entity
    name = table or e.name
    lo, hi = id_bounds(spark, url, name, properties)
    df = spark.read.jdbc(url, name, column="id", lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, num_partitions), properties=properties)
    lowered = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lowered[f.name.lower()]).cast(t.dataType).alias(f.name)
                       for f, t in zip(e.fields, e.source_schema().fields)])
