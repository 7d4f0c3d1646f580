"""Shards of near equal size by histogram sort.

Documents are ordered by a hash of their text, so that equal texts lie side by
side. Exact byte counts below candidate boundaries, taken over all partitions,
show where each shard has to end; a range between two candidates that holds too
much is counted again with finer candidates inside it. Once all ranges are small
enough, every document knows its range, and one exchange brings them together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of the sort key that each count looks at: the text's hash takes 16, the document's the rest.
DEPTHS = (4, 8, 18, 22, 32)
#: Bytes that each document takes besides its text.
OVERHEAD = 8


def _hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def histogram_shards(docs: DataFrame, shards: int, tolerance: float = 0.01) -> DataFrame:
    """``docs`` with size, shard and slot in place of columns of those names.

    size is the text's UTF-8 bytes (none for null) and ``OVERHEAD``; shard runs
    from 0 to ``shards`` - 1, and slot numbers a shard's documents from 0 without
    gaps. No range that is kept whole has more than ``tolerance`` of a shard's
    equal part, unless it is a single document or a row repeated in full, so shards differ
    by about that much. Equal texts share a shard except where it ends among them. An
    empty table stays empty.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + OVERHEAD
    key = F.concat(_hex(F.xxhash64("text")), _hex(F.xxhash64(F.lit(1), "doc_id")))
    keyed = docs.select("*", size.alias("_size"), key.alias("_key"))
    own = F.substring("_key", 1, DEPTHS[0])
    ranges: dict[str, tuple[int, int]] = {}  # by the start of the key: bytes, documents
    rows, total = keyed, 0
    for depth, deeper in zip(DEPTHS, (*DEPTHS[1:], None)):
        start = F.substring("_key", 1, depth)
        found = {r[0]: (r[1], r[2]) for r in rows.groupBy(start).agg(F.sum("_size"), F.count("*")).collect()}
        total = total or sum(b for b, _ in found.values())
        wide = [k for k, (b, n) in found.items() if n > 1 and b > tolerance * total / shards and deeper]
        ranges |= {k: x for k, x in found.items() if k not in set(wide)}
        if not wide:
            break
        rows = keyed.where(start.isin(wide))
        own = F.when(start.isin(wide), F.substring("_key", 1, deeper)).otherwise(own)
    places, below = [], 0
    slots = [0] * shards
    for k in sorted(ranges):
        b, n = ranges[k]
        shard = min(shards - 1, (2 * below + b) * shards // (2 * total))
        places.append((k, shard, slots[shard]))
        below, slots[shard] = below + b, slots[shard] + n
    table = docs.sparkSession.createDataFrame(places, "_range string, _shard int, _first long")
    placed = keyed.withColumn("_range", own).join(F.broadcast(table), "_range")
    nth = F.expr("row_number() over (partition by _range order by _key, doc_id)")
    return (placed.withColumn("_nth", nth)
            .select(*(F.col(c) for c in docs.columns if c not in ("size", "shard", "slot")), F.col("_size").alias("size"),
                    F.col("_shard").alias("shard"), (F.col("_first") + F.col("_nth") - 1).alias("slot")))
