"""Shared steps: reading a corpus table and writing intermediate tables."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_run_dir
from strata.sources.tables import hadoop_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


#: For each ``temporary_tables`` that has begun, outermost first, the tables that ``staged`` has written for it.
_temporary: ContextVar[tuple[list[str], ...]] = ContextVar("temporary", default=())


def staged(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from a stored table: they neither repeat the work
    before it nor lose it with an executor. With ``keep`` the table outlasts the
    innermost ``temporary_tables``.
    """
    path, blocks = new_run_dir(df.sparkSession, label), _temporary.get()
    df.write.option("compression", "zstd").parquet(path)
    if len(blocks) > keep:
        blocks[-1 - keep].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside once the block ends; only kept ones may be read afterwards.

    Shuffle files go as well: Spark removes them when the driver's JVM collects the plans that
    wrote them, which it may otherwise put off until the executors' disks are full.
    """
    mine: list[str] = []
    before = _temporary.set((*_temporary.get(), mine))
    try:
        yield
    finally:
        _temporary.reset(before)
        for path in mine:
            place, files = hadoop_path(spark, path)
            files.delete(place, True)
        gc.collect()  # Python's handles keep the JVM's plans alive
        spark.sparkContext._jvm.System.gc()


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` marked so that joins shuffle it and never send it to every task.

    Spark judges a stored table by its compressed size, and one row made into many
    by the size before. Either can be a hundredth of the memory it takes.
    """
    return df.hint("merge")


def joined_if_small(df: DataFrame, rows: int, bytes_per_row: int, limit: int = 32 << 20) -> DataFrame:
    """``df`` marked for broadcast when its counted size is below ``limit``, else to be shuffled.

    The join is right either way.
    """
    return F.broadcast(df) if rows * bytes_per_row <= limit else shuffled(df)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores added as it takes for ``df`` to have no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
