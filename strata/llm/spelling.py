"""Grouping spelling variants: rare words that are one edit away from a far more common one.

Words meet by asymmetric q-chunks. One word is cut into two disjoint chunks; one edit
leaves one of them as it was, so a near word has that chunk among its own sequences of
this length, at the same place or shifted by one. Where many words share a chunk, such
as a common prefix, what is left of them is cut into chunks again, until at most two
characters may differ: only so many words can agree in all the others as the alphabet
allows. Words that meet are compared by edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import joined_if_small, shuffled, staged

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Words that may share a chunk before more of their letters have to agree.
CROWD = 100
#: Different words that a task counts before it hands them on.
WORDS_AT_ONCE = 1 << 19


def misspelt(doc_id: int | None, word: str, one_in: int) -> str:
    """The word, or without one letter if a checksum of document and word is a multiple of ``one_in``."""
    h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    return word if h % one_in else word[:h % len(word)] + word[h % len(word) + 1:]


def word_counts(docs: DataFrame, typo_in: int | None = None, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): how often each word of ``min_chars`` characters or more stands in the texts, if ``min_count`` times or more.

    Words are runs of Latin letters; only A to Z are lower-cased. With ``typo_in`` about one in so
    many words of each document loses a letter first, the same one in every run. A null text has no words.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

        total: dict[str, int] = {}
        for part in parts:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                for word, n in Counter(LETTERS.findall(text.decode(errors="replace").translate(LOWER))).items():
                    if typo_in:
                        word = misspelt(doc_id, word, typo_in)
                    if len(word) >= min_chars:
                        total[word] = total.get(word, 0) + n
                if len(total) >= WORDS_AT_ONCE:
                    yield counted()
                    total = {}
        yield counted()

    return (docs.where("text is not null").select("doc_id", F.col("text").cast("binary")).mapInArrow(batches, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _partners(word: Column, keys) -> Column:
    """``keys(length, more)`` for a word as the one that is cut (own) and for its partners of one letter less, as many and one more."""
    n = F.length(word)
    return F.concat(keys(n, 0, True), *(keys(n - more, more, False) for more in (-1, 0, 1)))


def _key(kind: int, length: Column, place: Column, *letters: Column) -> Column:
    return F.xxhash64(F.lit(kind), length, place, *letters)


def chunk_keys(word: Column) -> Column:
    """(key, own) for the two chunks of a word, and for its sequences that may be a chunk of a near word.

    If the edit lies in the second chunk or after it, the first is found at its own place;
    otherwise the second is, shifted by the difference in length.
    """
    def keys(length: Column, more: int, own: bool) -> Column:
        size = F.floor(length / 2).cast("int")
        return F.array(F.struct(_key(0, length, F.lit(0), F.substring(word, F.lit(1), size)).alias("key"), F.lit(own).alias("own")),
                       F.struct(_key(0, length, size, F.substring(word, size + more + 1, length)).alias("key"), F.lit(own).alias("own")))

    return _partners(word, keys)


def narrow_keys(word: Column) -> Column:
    """As ``chunk_keys``, for chunks cut again until two letters are left: all but these are in the key."""
    def keys(length: Column, more: int, own: bool) -> Column:
        return F.transform(F.sequence(F.lit(0), length - 1, F.lit(2)), lambda at: F.struct(
            _key(1, length, at, F.substring(word, F.lit(1), at), F.substring(word, at + 3 + more, length)).alias("key"), F.lit(own).alias("own")))

    return _partners(word, keys)


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(a, b): every pair of distinct ``words`` (word, at least two letters) with exactly one edit between them, both ways round.

    ``crowd`` changes the work, not the result.
    """
    def keyed(rows: DataFrame, keys: Column) -> DataFrame:
        return rows.select("word", F.inline(keys))

    def pairs(rows: DataFrame) -> DataFrame:
        cut = rows.where("own").select("key", F.col("word").alias("a"))
        return (cut.join(shuffled(rows.where("not own").select("key", F.col("word").alias("b"))), "key")
                .where("a != b").where(F.levenshtein("a", "b", 1) == 1).select("a", "b"))

    keys = keyed(words, chunk_keys(F.col("word")))
    crowded = staged(keys.groupBy("key").count().where(F.col("count") > crowd).select("key"), "crowded-chunks")
    crowded = joined_if_small(crowded, crowded.count(), 64)
    sharing = keys.join(crowded, "key", "left_semi").select("word").distinct()
    met = pairs(keys.join(crowded, "key", "left_anti")).unionByName(pairs(keyed(sharing, narrow_keys(F.col("word")))))
    return met.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct()


def variants(words: DataFrame, times: int = 2, crowd: int = CROWD) -> DataFrame:
    """The form that each of ``words`` (word, n) is a variant of.

    Columns: word, form, root, n, n_near, form_n. The form is the most common near word (of equals
    the first in code-point order) if it is at least ``times`` as common as the word, else null. The
    root is where the forms of forms end: the word itself if it has none.
    """
    words = staged(words.select("word", "n"), "words")
    near = near_words(words.select("word"), crowd).join(shuffled(words.select(F.col("word").alias("b"), F.col("n").alias("near_n"))), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "b")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    found = staged(words.join(shuffled(best), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.b")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    roots = staged(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:  # every pass doubles how far a word sees; forms get more common at each step, so chains are short
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(shuffled(further), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(shuffled(roots), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
