"""The steps of the corpus pipeline, each from documents to documents.

A step takes the session, the documents its predecessor kept and the folder that
holds further tables, and returns rows with the columns of the documents. The
last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import contamination, language, lines, packing, simhash
from strata.llm.queries import vocabulary
from strata.llm.tables import read


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: those without text or without a letter."""
    model = language.train(docs)
    if not model.languages:  # no document is labelled
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c != "text"}  # no name is taken
    found = language.identify(docs.withColumnsRenamed(own), model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that repeat an earlier line, up to one edit or one in 40 characters; every document stays."""
    return lines.without_repeated_lines(docs, min_chars=20, edits=1).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs, words_per_shingle=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    return contamination.without_benchmark(docs, read(spark, folder, "benchmark"), window=13, one_in=20)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, vocabulary(), length=2048)
