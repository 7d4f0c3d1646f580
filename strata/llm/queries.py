"""The corpus operators over a folder of tables, with the parameters used in production.

Each function takes the session and a folder with ``documents.parquet`` and, where
it says so, further tables, and judges every row.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (contamination, filter_audit, language, packing, quality, repeated_text, shards, simhash, spelling, syncmers,
                        toxicity, url_rules)
from strata.llm.tables import read

URL_RULES = [url_rules.Rule("block", "net", "/"), url_rules.Rule("allow", "example.net", "/en/"),
             url_rules.Rule("block", "example.com", "/de/"), url_rules.Rule("allow", "org", "/fr/")]


def fold(doc_id: Column, folds: int) -> Column:
    """A document's part of the data, the same in every run."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def vocabulary() -> bytes:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), words_per_shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Anchors and fingerprint of each document, the fingerprint of an edited copy, and how alike they and the next document are."""
    rows = syncmers.edited(syncmers.with_next(read(spark, folder, "documents")))
    printed = rows.withColumn("edited_print", syncmers.fingerprint(F.col("edited_text")))
    return printed.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        syncmers.as_text(F.col("print")).alias("fingerprint"), syncmers.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        syncmers.likeness(F.col("print"), F.col("next_print")).alias("near_next"), syncmers.placed_anchors(F.col("text")).alias("anchors"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from two thirds of ``labels``."""
    docs, held_out = read(spark, folder, "documents"), fold(F.col("doc_id"), 3) == 1
    model = quality.train(docs, read(spark, folder, "labels").where(~held_out))
    return (quality.with_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                    (F.col("quality_score") >= 0.5).cast("int").alias("predicted")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = packing.pack(read(spark, folder, "documents"), vocabulary(), length=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def documents_without_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes or more that occur again anywhere."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    left = repeated_text.without_repeated_text(docs, length=200)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return left.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of them."""
    docs, held_out = read(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 0
    model = language.train(docs.where(~held_out))
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in ``benchmark`` word for word, and in which items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = contamination.judged(contamination.find_passages(docs, read(spark, folder, "benchmark"), window=13), one_in=20)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 24 shards of near equal bytes."""
    placed = shards.histogram_shards(read(spark, folder, "documents").select("doc_id", "text"), shards=24)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each URL of ``pages`` is allowed or blocked, and by which rule."""
    return (url_rules.judge(read(spark, folder, "pages").select("page_id", "url"), URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from four fifths of ``labels``."""
    docs, held_out = read(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, read(spark, folder, "labels").where(~held_out))
    return (toxicity.with_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity_score").alias("score"),
                    (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted")))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each word of the documents with the more common form it is a variant of; one word in 97 loses a letter first."""
    return spelling.variants(spelling.word_counts(read(spark, folder, "documents"), typo_in=97))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes at each step of every order, by language."""
    return filter_audit.audit(filter_audit.failures(read(spark, folder, "documents"), read(spark, folder, "labels")))
