"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import staged


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them.

    ``links`` has (a, b) with a > b. With ``larger_only`` every node hands its
    smallest neighbour to its larger ones, otherwise to its smaller ones and
    itself. Neither step changes what is connected.
    """
    if larger_only:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    moved = near.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
    else:
        moved = (moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; root is the smallest node reachable.

    ``links`` has two columns of one ordered type, in any order and with
    repeats; links with a null and links to oneself say nothing. Each round
    stores its links, and the number of rounds grows with the logarithm of
    the longest path, not with its length.
    """
    x, y = links.columns
    current = staged(links.where(F.col(x) != F.col(y))
                     .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "links")
    state = None
    while True:
        totals = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if totals == state or totals[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = totals
        current = staged(_to_smallest(_to_smallest(current, True), False), "links")
