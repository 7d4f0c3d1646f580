"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint holds, bit by bit, the majority over the
hashes of its word shingles, so documents that share most shingles differ in
few bits. Fingerprints within a few bits are found by the general pigeonhole
principle: the bits are divided into groups, each with its own threshold, and
two fingerprints within ``max_bits`` agree up to the threshold in at least one
group if the thresholds add up to ``max_bits`` - groups + 1.

Bits that vary together share a group, which leaves the groups as independent
of each other as they can be. The thresholds come from a dynamic program over
the candidates that each is expected to bring.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.tables import staged

HASH_SEED = 42
BITS = 64
SHINGLES_AT_ONCE = 1 << 16
#: Seconds, roughly, to shuffle one probe and to compare one pair; only their ratio matters.
PROBE_COST, PAIR_COST = 2e-6, 1e-8
#: From this many rows on, a bucket's rows are linked by search instead of pair by pair.
LARGE_BUCKET = 256


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """SimHash of UTF-8 text: ASCII lower case, words between white space, repeats counted."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[min(words_per_shingle, len(words)) - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(last), SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[i:], last[i:i + SHINGLES_AT_ONCE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(last), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """(doc_id, fingerprint) for every row; a null text has no words, so fingerprint 0."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [fingerprint(t or b"", words_per_shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        batches, "doc_id long, fingerprint long")


def bit_moments(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits how many have both set."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in rows:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total, both = total + len(values), both + bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, BITS * BITS), pa.int32()),
                                          pa.array([float(total), *both.ravel()])], ["cell", "n"])

    sums = dict(prints.select("fingerprint").mapInArrow(batches, "cell int, n double")
                .groupBy("cell").agg(F.sum("n")).collect())
    return int(sums.get(-1, 0)), np.array([sums.get(i, 0.0) for i in range(BITS * BITS)]).reshape(BITS, BITS)


def correlated_groups(total: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Divide the bits into groups of equal size, each grown by the bit most correlated with it."""
    mean = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    related = np.abs(both / max(total, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    free, out = list(range(BITS)), []
    for left in range(groups, 0, -1):
        size = len(free) // left
        group = [free.pop(0)]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(related[np.ix_(free, group)].sum(1)))))
        out.append(sorted(group))
    return out


def pigeonhole(total: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, at the least expected cost.

    Two fingerprints taken at random differ in a bit as often as its share of
    ones says; from that follows how many pairs a threshold lets through.
    A group of threshold -1 is not looked at.
    """
    ones = np.diag(both) / max(total, 1)
    differ = 2 * ones * (1 - ones)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for count in range(1, max_bits + 2):
        groups = correlated_groups(total, both, count)
        # plans[s]: least cost of the groups so far with thresholds (each plus one) adding up to s
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            odds = np.array([1.0])
            for p in differ[group]:
                odds = np.convolve(odds, [1 - p, p])
            through = np.cumsum(odds)
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in plans.items():
                for t in range(-1, min(max_bits - spent, 2) + 1):
                    probes = sum(len(list(combinations(group, k))) for k in range(t + 1)) if t >= 0 else 0
                    more = total * probes * PROBE_COST + (total ** 2 / 2 * through[min(t, len(group))] * PAIR_COST if t >= 0 else 0)
                    if cost + more < step.get(spent + t + 1, (np.inf,))[0]:
                        step[spent + t + 1] = (cost + more, [*chosen, t])
            plans = step
        # thresholds adding up to max_bits - count + 1 are max_bits + 1 with one added to each
        cost, chosen = plans.get(max_bits + 1, (np.inf, []))
        if cost < best[0]:
            best = (cost, list(zip(groups, chosen)))
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _search(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all of ``prints`` that are connected, one for each print at most."""
    left = prints
    while len(left) > 1:
        edge, left = [left[0]], left[1:]
        while edge and len(left):
            here = edge.pop()
            near = np.bitwise_count(left ^ here) <= max_bits
            if near.any():
                found = left[near]
                yield here, found
                edge.extend(found)
                left = left[~near]


def _linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows of equal key; ``keys`` is sorted. Large buckets give no more links than rows."""
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(first, len(keys)))
    a, b = [], []
    for i in np.flatnonzero(sizes >= LARGE_BUCKET):
        for here, found in _search(np.unique(prints[first[i]:first[i] + sizes[i]]), max_bits):
            a.append(np.full(len(found), here, np.uint64))
            b.append(found)
    rest = np.where(sizes >= LARGE_BUCKET, 0, sizes)
    after = np.repeat(first + rest, sizes) - np.arange(len(keys)) - 1  # rows of the same bucket that follow
    rows = np.flatnonzero(after > 0)
    step = 1
    while len(rows):
        near = np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits
        a.append(prints[rows[near]])
        b.append(prints[rows[near] + step])
        step += 1
        rows = rows[after[rows] >= step]
    if not a:
        return prints[:0], prints[:0]
    return np.concatenate(a), np.concatenate(b)


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of different fingerprints that connect all within ``max_bits`` of each other.

    ``prints`` has each fingerprint once. A fingerprint is sent to its own value
    in each group of bits and to the values within the group's threshold; those
    that meet are compared whole. Where very many meet, only as many links leave
    as it takes to keep them connected.
    """
    plan = pigeonhole(*bit_moments(prints), max_bits)
    probes = [(i, _signed(group), _signed(flipped)) for i, (group, t) in enumerate(plan)
              for k in range(t + 1) for flipped in combinations(group, k)]
    if not probes:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    probe = F.explode(F.from_json(F.lit(str([{"g": g, "m": m, "f": f} for g, m, f in probes]).replace("'", '"')),
                                  "array<struct<g:int,m:long,f:long>>")).alias("p")
    met = (prints.select("fingerprint", probe)
           .select(F.xxhash64("p.g", F.col("fingerprint").bitwiseAND(F.col("p.m")).bitwiseXOR(F.col("p.f"))).alias("key"),
                   "fingerprint"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(keys, values):
            a, b = (x.view(np.int64) for x in _linked(keys, values.view(np.uint64), max_bits))  # signs don't count as bits
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in rows:
            k, v = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if len(k) and waiting and k[-1] == waiting[0][0][-1]:  # the open bucket goes on
                waiting.append((k, v))
                continue
            waiting.append((k, v))
            keys, values = (np.concatenate(x) for x in zip(*waiting))
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on
            yield out(keys[:cut], values[:cut])
            waiting = [(keys[cut:], values[cut:])] if cut < len(keys) else []
        if waiting:
            yield out(*(np.concatenate(x) for x in zip(*waiting)))

    return (met.repartition("key").sortWithinPartitions("key").mapInArrow(batches, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits at
    most; component_id is the smallest doc_id that links reach, the document's own
    included. Texts that are null, empty or white space have fingerprint 0. A row
    with a null doc_id gets its component like any other. Extra columns are ignored.
    """
    prints = staged(fingerprints(docs, words_per_shingle), "fingerprints")
    first = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(links(first.select("fingerprint"), max_bits))
    rooted = (first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their near-duplicate group.

    Of rows that repeat a doc_id one stays. Rows without a doc_id can't be told
    apart and stay. All columns are kept.
    """
    found = staged(near_duplicates(docs, words_per_shingle, max_bits), "near-duplicates")
    keep = (found.where("doc_id is not null").groupBy(F.col("doc_id").alias("_kept_id"))
            .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("_kept"), F.count("*").alias("_copies"))
            .where("_kept"))
    single, repeated = keep.where("_copies = 1"), keep.where("_copies > 1")
    same = F.col("doc_id") == F.col("_kept_id")
    kept = docs.join(single, same, "left_semi").unionByName(docs.where("doc_id is null"))
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))
