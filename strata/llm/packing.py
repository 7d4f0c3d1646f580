"""Packing tokenised documents into sequences of fixed length.

Only lengths matter for packing, and a length is at most that of a sequence.
So the plan is made from the number of pieces of each length: for the longest
piece, look up one, two or three lengths that fill its gap exactly, and repeat
that combination as often as all its parts are available. What no exact
combination takes goes where it fits best. The plan's size doesn't depend on
the number of documents; each piece finds its place from its length and its
rank among the pieces of that length.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import joined_if_small, staged

#: The vocabulary's rule for dividing a text before merging bytes, and the part of it that
#: only matters where white space follows white space and that makes matching slow.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOKAHEAD = r"|\s+(?!\S)"
END = b"\0\0\0\0"


class Tokenizer:
    """Token ids of texts as little-endian 32-bit numbers."""

    _wide_space = re.compile(r"\s\s")

    def __init__(self, ranks: bytes):
        """``ranks``: lines of a base64 token and its id."""
        table = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}
        self.whole, self.simple = (tiktoken.Encoding("vocabulary", pat_str=p, mergeable_ranks=table, special_tokens={})
                                   for p in (SPLIT, SPLIT.replace(LOOKAHEAD, "")))

    def __call__(self, text: str) -> bytes:
        encoding = self.whole if self._wide_space.search(text) else self.simple
        return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


_tokenizers: dict[int, Tokenizer] = {}


def _tokenizer(ranks: bytes) -> Tokenizer:
    """One for each Python worker and vocabulary."""
    return _tokenizers.setdefault(key := hash(ranks), _tokenizers.get(key) or Tokenizer(ranks))


def pieces(docs: DataFrame, ranks: bytes, length: int = 2048) -> DataFrame:
    """(doc_id, piece, start, length, tokens, lane, nth) of every row of ``docs``.

    tokens holds little-endian 32-bit ids; a document ends with id 0, and a null text
    is an empty one. A document longer than ``length`` is cut so that only its first piece may be
    shorter. lane and nth number the pieces of one length: nth runs from 0 within each lane.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, lane, nth = _tokenizer(sent.value), TaskContext.get().partitionId(), [0] * (length + 1)
        for batch in rows:
            out: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text or "") + END
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % length + 1, total + 1, length)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    out.append((doc_id, piece, a, b - a, ids[4 * a:4 * b], lane, nth[b - a]))
                    nth[b - a] += 1
                held += len(ids)
                if held > 16 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), schema.types)], schema=schema)
                    out, held = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), schema.types)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("tokens", pa.binary()), ("lane", pa.int32()), ("nth", pa.int64())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, piece int, start long, length long, tokens binary, lane int, nth long")


class Lengths:
    """How many pieces of each length are left, with an index of the sums they can make."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.counts = [counts.get(i, 0) for i in range(capacity + 1)]
        self.there = sum(1 << i for i, n in enumerate(self.counts) if n)  # bit i: length i is left
        self.mirrored = sum(1 << (capacity - i) for i, n in enumerate(self.counts) if n)

    def take(self, length: int, times: int) -> None:
        self.counts[length] -= times
        if not self.counts[length]:
            self.there &= ~(1 << length)
            self.mirrored &= ~(1 << (self.capacity - length))
        elif self.counts[length] == -times:
            self.there |= 1 << length
            self.mirrored |= 1 << (self.capacity - length)

    def pair(self, total: int) -> tuple[int, int] | None:
        """Two lengths left that add up to ``total``, as unequal as possible."""
        fitting = self.there & (self.mirrored >> (self.capacity - total))
        while fitting:
            a = fitting.bit_length() - 1
            if a != total - a or self.counts[a] > 1:
                return a, total - a
            fitting &= ~(1 << a)
        return None

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths left that add up to ``gap``."""
        if self.counts[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        rest = self.there & ((1 << gap) - 1)
        while rest:
            a = rest.bit_length() - 1
            if 3 * a < gap:
                break
            self.take(a, 1)
            found = self.pair(gap - a)
            self.take(a, -1)
            if found:
                return a, *found
            rest &= ~(1 << a)
        return None


def plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths with how often to use each, which take every piece once."""
    left, out, rest = Lengths(counts, capacity), [], {}
    for length in range(capacity, 0, -1):
        while n := left.counts[length]:
            left.take(length, 1)
            others = left.filling(capacity - length) if length < capacity else ()
            left.take(length, -1)
            if others is None:
                rest[length] = n
                left.take(length, n)
                continue
            parts = (length, *others)
            times = min(left.counts[p] // parts.count(p) for p in parts)
            for p in parts:
                left.take(p, times)
            out.append((parts, times))
    open_gaps: list[tuple[int, tuple[int, ...], int]] = []  # sorted: room left, parts, how many
    for length, n in sorted(rest.items(), reverse=True):
        while n:
            at = bisect_left(open_gaps, (length,))
            if at == len(open_gaps):
                each = min(capacity // length, n)
                room, parts, there = capacity, (), n // each
            else:
                each, (room, parts, there) = 1, open_gaps.pop(at)
            times = min(there, n // each)
            if parts and times < there:
                insort(open_gaps, (room, parts, there - times))
            insort(open_gaps, (room - each * length, (*parts, *[length] * each), times))
            n -= times * each
    return out + [(parts, times) for _, parts, times in open_gaps]


def _places(steps: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length: rows of (first rank, first sequence, offset)."""
    ranks: dict[int, int] = {}
    places: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for parts, times in steps:
        offset = 0
        for p in parts:
            places.setdefault(p, []).append((ranks.get(p, 0), sequence, offset))
            ranks[p] = ranks.get(p, 0) + times
            offset += p
        sequence += times
    return {p: np.array(rows, np.int64) for p, rows in places.items()}


def pack(docs: DataFrame, ranks: bytes, length: int = 2048) -> DataFrame:
    """(doc_id, piece, start, length, tokens, sequence_id, offset) for every piece of every document.

    ``pieces`` tells how documents are cut. A sequence's pieces follow each other from
    offset 0 without gaps. Extra columns of ``docs`` are ignored; rows that repeat a
    document are packed like any others. An empty table gives no sequences.
    """
    cut = staged(pieces(docs, ranks, length), "pieces")
    lanes = staged(cut.groupBy("lane", "length").agg(F.count("*").alias("n")), "lengths")
    counts = dict(lanes.groupBy("length").agg(F.sum("n")).collect())  # a row for each length
    sent = docs.sparkSession.sparkContext.broadcast(_places(plan(counts, length)))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        sizes, numbers = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        for size in np.unique(sizes):
            own, rows = np.flatnonzero(sizes == size), sent.value[int(size)]
            step = rows[np.searchsorted(rows[:, 0], numbers[own], "right") - 1]
            sequence[own], offset[own] = step[:, 1] + numbers[own] - step[:, 0], step[:, 2]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    before = lanes.selectExpr("lane", "length", "sum(n) over (partition by length order by lane) - n as before")
    ranked = cut.join(joined_if_small(before, lanes.count(), 24), ["lane", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    return (ranked.withColumn("at", place("length", "rank"))
            .select("doc_id", "piece", "start", "length", "tokens", "at.sequence_id", "at.offset"))
