"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each stage's result is written as Parquet in the
shared folder that ``spark.checkpoint.dir`` names and read again by the next, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import pipeline
from strata.llm.tables import read, staged

STAGES = [
    ("language identification", pipeline.keep_known_languages),
    ("line deduplication", pipeline.drop_repeated_lines),
    ("near-duplicate removal", pipeline.drop_near_duplicates),
    ("benchmark decontamination", pipeline.drop_benchmark_passages),
    ("packing", pipeline.pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage over the folder's documents; returns the packed sequences."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
