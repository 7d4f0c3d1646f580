"""Document fingerprints from closed syncmers.

A text's words are read in runs of five. A run is an anchor if the smallest of
its two-word hashes is the first or the last of them. Whether a run is an
anchor depends on the run alone, so an edit changes only the anchors it touches
and the same passage has the same anchors in any document. A fingerprint keeps
the smallest anchor hashes, from which the overlap of two documents' anchors
can be estimated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import let

#: Words are divided by white space; scripts written without spaces are read by character.
WORD_END = r"\s+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"
ANCHORS = 64
ROWS_PER_RANGE, MAX_RANGES = 1000, 10_000


def placed_anchors(text: Column) -> Column:
    """A text's anchors in order, each with its first word's number from 0 and its hash.

    A text of one to four words, or of more without an anchor among them, is a single anchor.
    """

    def placed(at: Column, hash_: Column) -> Column:
        return F.struct(at.cast("int").alias("word"), hash_.alias("hash"))

    def edges(pairs: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            second, third, last = (F.get(pairs, i + k) for k in (1, 2, 3))
            return F.when(last.isNotNull() & (F.least(second, third) >= F.least(first, last)), placed(i, F.xxhash64(first, third, last)))

        return F.filter(F.transform(pairs, anchor), lambda a: a.isNotNull())

    def of(words: Column) -> Column:
        pairs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
        whole = F.array(placed(F.lit(0), F.xxhash64(words)))
        return (F.when(F.size(words) == 0, F.array().cast("array<struct<word:int,hash:bigint>>"))
                .when(F.size(words) < 5, whole)
                .otherwise(let(let(F.slice(pairs, 1, F.size(words) - 1), edges), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))))

    return let(F.filter(F.split(text, WORD_END), lambda w: w != ""), of)


def anchors(text: Column) -> Column:
    """Hashes of a text's anchors."""
    return placed_anchors(text)["hash"]


def fingerprint(text: Column) -> Column:
    """The smallest ``ANCHORS`` anchor hashes, in order, as numbers of 32 bits."""
    short = F.transform(anchors(text), lambda a: a.bitwiseAND(F.lit(0xFFFFFFFF)))
    return F.slice(F.sort_array(F.array_distinct(short)), 1, ANCHORS)


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each anchor."""
    return F.array_join(F.transform(print_, lambda a: F.lower(F.lpad(F.hex(a), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of anchors that two texts have in common, from 0 to 1; 1 for two without anchors."""
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, ANCHORS)
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(let(both, lambda u: F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, print, next_text, next_print): each document beside the next by descending doc_id.

    The last document is followed by the first, and a single one by itself. Rows
    without a doc_id come last. A null text is empty. Extra columns are ignored.

    The ids are divided into ranges, and the largest document of each also goes to
    the range above it, so no range needs to see another.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    count, top = own.agg(F.count("doc_id"), F.max("doc_id")).first()
    ranges = min(MAX_RANGES, count // ROWS_PER_RANGE + 1)
    cuts = own.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] if ranges > 1 else []
    ends = sorted({*cuts, top}) if count else []
    bounds = F.split(F.lit(",".join(map(str, ends))), ",").cast("array<bigint>")
    below = F.size(F.filter(bounds, lambda b: b < F.col("doc_id"))) if ends else F.lit(0)
    above = F.when(F.array_contains(bounds, F.col("doc_id")), F.pmod(F.col("_range") + 1, F.lit(len(ends)))) if ends else F.lit(None).cast("int")
    sent = (own.withColumn("_range", below)
            .withColumn("_at", F.explode(F.filter(F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")),
                                                          F.struct(above.alias("range"), F.lit(True).alias("guest"))),
                                                  lambda x: x["range"].isNotNull())))
            .select("doc_id", "text", "_at.range", "_at.guest"))
    printed = sent.repartition("range").withColumn("print", fingerprint(F.col("text")))
    over = "over (partition by range order by guest, doc_id desc nulls last, text)"
    return (printed.withColumns({"next_text": F.expr(f"lead(text) {over}"), "next_print": F.expr(f"lead(print) {over}")})
            .where(~F.col("guest"))
            .select("doc_id", "text", "print", F.coalesce("next_text", "text").alias("next_text"),
                    F.coalesce("next_print", "print").alias("next_print")))


def edited(docs: DataFrame) -> DataFrame:
    """``with_next``'s rows with edited_text: the text's last third replaced by the next document's beginning."""
    third = F.floor(F.length("text") / 3).cast("int")
    return docs.withColumn("edited_text", F.concat(F.substring("text", F.lit(1), F.length("text") - third),
                                                   F.substring("next_text", F.lit(1), third)))
