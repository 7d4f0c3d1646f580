"""How document filters overlap, in every order in which they could run.

The filters applied so far are a state; applying one more is an edge to the next
state, so all orders are paths through the lattice of subsets. An edge removes the
same documents whichever way its state was reached. So it is enough to count, once,
the documents that each edge removes: a step of an order reads its edge, and a
filter's removals over all orders are its edges' removals, each times the number of
orders that pass through the edge. That number is the count of paths that reach the
edge's state from the start times the count of those that lead on from its end.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import let

FILTERS = "ABCDE"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Orders grow with the factorial of the filters: 7 have 5040.
MOST_FILTERS = 7


def text_failures(text: Column, min_words: int = 200, min_distinct: int = 50, max_capitals: int = 3, signs: str = "#$%&*|") -> Column:
    """The first four filters that a text fails, as bits.

    A: under ``min_words`` words; B: under ``min_distinct`` per cent of them distinct;
    C: over ``max_capitals`` per cent of the characters are capitals; D: any of ``signs``.
    Words are runs of characters between ASCII white space.
    """
    chars = F.length(text)
    capitals, unsigned = (chars - F.length(F.translate(text, CAPITALS, ""))), F.translate(text, signs, "")
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    by_words = let(words, lambda w: let(F.size(w), lambda n: (n < min_words).cast("int")
                                        + 2 * (100 * F.size(F.array_distinct(w)) < min_distinct * n).cast("int")))
    return by_words + 4 * (100 * capitals > max_capitals * chars).cast("int") + 8 * (F.length(unsigned) < chars).cast("int")


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, n, good, toxic): documents by language and by the set of filters they fail.

    ``fails`` has bit i set for the i-th of ``FILTERS``: those of ``text_failures`` and E,
    which a document fails if a row with a smaller doc_id has the same text. Rows without
    a doc_id neither fail E nor make others fail it. A null text counts as an empty one, a
    null lang as "". A document is good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("same_text"),
                         text_failures(text).alias("fails"))
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = judged.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    # one text may have any number of copies: they are counted by kind before they meet
    kind = ["same_text", "part", "fails", "good", "toxic"]
    counted = rows.groupBy(*kind, "doc_id").count().groupBy(*kind).agg(
        F.sum("count").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("count")).otherwise(0)).alias("without_id"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "count"))).alias("first"))
    counted = counted.withColumn("least", F.expr("min(first.doc_id) over (partition by same_text)"))
    passing = F.col("without_id") + F.when(F.col("first.doc_id") == F.col("least"), F.col("first.count")).otherwise(0)
    repeated = F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - passing).alias("k"))
    return (counted.select("part", "good", "toxic", F.inline(F.array(F.struct("fails", passing.alias("k")), repeated)))
            .groupBy("part", "fails").agg(F.sum("k").alias("n"), *(F.sum(F.when(F.col(c), F.col("k")).otherwise(0)).alias(c) for c in ("good", "toxic"))))


def edge_orders(filters: int) -> dict[tuple[int, int], int]:
    """For each (state, filter): how many orders apply that filter just when the state's filters have run."""
    every = (1 << filters) - 1

    @cache
    def reaching(state: int) -> int:
        return sum(reaching(state ^ 1 << f) for f in range(filters) if state >> f & 1) if state else 1

    @cache
    def leaving(state: int) -> int:
        return sum(leaving(state | 1 << f) for f in range(filters) if not state >> f & 1) if state != every else 1

    return {(s, f): reaching(s) * leaving(s | 1 << f) for s in range(every) for f in range(filters) if not s >> f & 1}


def audit(counts: DataFrame, names: str = FILTERS) -> DataFrame:
    """One row for each part, order of the filters and step, from counts such as ``failures`` gives.

    ``names`` has one letter for each bit of ``fails``. Columns: part, filter_order, step
    (from 1), kept (after the step), removed, redundant (fail the filter but were removed
    before), unique_fails (fail no other filter), good_lost, toxic_lost and shapley: what
    the filter removes, summed over all orders. Without documents there is no part.
    """
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited")
    edges = F.array(*(F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"), F.lit(1 << f).alias("bit"), F.lit(w).cast("long").alias("orders"))
                      for (s, f), w in edge_orders(len(names)).items()))
    fails, reached = F.col("fails").bitwiseAND(F.col("bit")) != 0, F.col("fails").bitwiseAND(F.col("state")) == 0

    def total(when: Column, what: str = "n") -> Column:
        return F.sum(F.when(when, F.col(what)).otherwise(0))

    by_edge = counts.select("*", F.inline(edges)).groupBy("part", "state", "filter", "orders").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"), total(~reached & fails).alias("redundant"),
        total(F.col("fails") == F.col("bit")).alias("unique_fails"), total(reached & fails, "good").alias("good_lost"),
        total(reached & fails, "toxic").alias("toxic_lost")).withColumn("shapley", F.expr("sum(orders * removed) over (partition by part, filter)"))
    steps = [("".join(names[f] for f in order), i + 1, sum(1 << f for f in order[:i]), order[i])
             for order in permutations(range(len(names))) for i in range(len(names))]
    orders = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return (by_edge.join(F.broadcast(orders), ["state", "filter"])  # as large as the number of filters makes it, whatever the data
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
