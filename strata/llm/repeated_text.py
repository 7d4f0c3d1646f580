"""Removing passages that occur more than once, byte for byte.

A byte goes if any string of ``length`` bytes around it also starts elsewhere in
the corpus. Suffix arrays find such strings, and to need no array of the whole
corpus, the text is first cut where equal strings are sure to meet: every string
of ``length`` bytes is assigned to its anchor, the 16 bytes inside it with the
smallest hash. Equal strings have equal anchors at the same distance from their
start. That distance tells on which side of the anchor a string has half its length
or more, and those bytes become part of its anchor. So only text around long
anchors that occur repeatedly is looked at, and all text around one goes to one shard.
Where an anchor is too common for that, its strings must agree in ever more bytes
around it to share a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.suffix_array import repeated_prefixes
from strata.llm.tables import joined_if_small, staged, temporary_tables

ANCHOR_BYTES = 16
FACTOR = 0x9E3779B97F4A7C15
#: Bytes of text that anchors are sought in, and that a suffix array is built for, at a time.
TEXT_AT_ONCE, SHARD_BYTES = 1 << 19, 1 << 21
#: Pieces of text that may share a shard before more of their bytes have to agree.
CROWD = 20_000
#: Bits that tell which anchors may be shared, in 8 MB.
FILTER_BITS = 1 << 26
#: Never part of UTF-8 text.
SEPARATOR = b"\xff"


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes from each place on."""
    h, size, factor = data.astype(np.uint64), 1, FACTOR
    while size < ANCHOR_BYTES:
        h = h[:-size] * np.uint64(factor) + h[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(32)


def _runs(there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], there.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _extended(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(anchor, first, last, place) with the bytes added to each anchor that all its strings have after it, or before it.

    Strings that start close before the anchor go on after it, the others have
    their bytes before it; where an anchor has both kinds, they are separated.
    """
    half = (length - ANCHOR_BYTES + 1) // 2
    found = []
    for begin, size, a, b in ((0, length - half + 1, np.maximum(first, place - half + 1), last),
                              (-half, half + ANCHOR_BYTES, first, np.minimum(last, place - half))):
        there = a <= b
        steps = np.array([*range(0, size - ANCHOR_BYTES, ANCHOR_BYTES), size - ANCHOR_BYTES])
        factors = np.cumprod(np.full(len(steps), FACTOR, np.uint64))
        anchor = (hashes[place[there, None] + begin + steps] * factors).sum(1, dtype=np.uint64)
        found.append((anchor.view(np.int64), a[there], b[there], place[there]))
    return tuple(map(np.concatenate, zip(*found)))


def anchored(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(anchor, first, last, place) of strings of ``length`` bytes by common anchor, which stands at
    place, and the starts of strings found to be repeated within a few bytes.

    Strings of a periodic text that equal an earlier one less than ``length`` bytes before
    are left out: the earlier one stands for them.
    """
    count = len(data) - length + 1
    hashes = _anchor_hashes(data)
    # smallest hash in each string, the leftmost of equals: the low bits hold the place
    low = np.uint64((1 << 20) - 1)
    least, size, width = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, length - ANCHOR_BYTES + 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    place = (least & low).astype(np.int64)
    near, later = np.zeros(count, bool), np.zeros(count, bool)
    chosen = place[np.concatenate(([True], place[1:] != place[:-1]))]
    gaps = np.diff(chosen)
    for gap in np.unique(gaps[(hashes[chosen[1:]] == hashes[chosen[:-1]]) & (gaps < length)]):
        for a, b in zip(*_runs(data[gap:] == data[:-gap])):
            if b - a >= length:
                near[a:b - length + 1] = True
                near[a + gap:b - length + 1 + gap] = later[a + gap:b - length + 1 + gap] = True
    breaks = np.concatenate(([True], (place[1:] != place[:-1]) | (later[1:] != later[:-1])))
    first = np.flatnonzero(breaks)
    last = np.append(first[1:], count) - 1
    keep = ~later[first]
    return *_extended(hashes, first[keep], last[keep], place[first[keep]], length), np.flatnonzero(near)


def _covered(starts: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of bytes inside strings of ``length`` from ``starts`` on."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return _runs(np.cumsum(steps)[:size] > 0)


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """(text_key, anchor, a, b, place): strings starting at a to b have the anchor at place; without one, bytes a to b are repeated."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out: list[list[np.ndarray]] = [[], [], [], [], []]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                whole = np.frombuffer(text, np.uint8)
                for at in range(0, len(whole) - length + 1, TEXT_AT_ONCE):
                    data = whole[at:at + TEXT_AT_ONCE + length - 1]
                    anchor, first, last, place, near = anchored(data, length)
                    a, b = _covered(near, length, len(data)) if len(near) else (near, near)
                    for column, x in zip(out, (np.full(len(anchor) + len(a), key), np.append(anchor, np.zeros(len(a), np.int64)),
                                               np.append(first, a) + at, np.append(last, b) + at, np.append(place, a) + at)):
                        column.append(x)
                    out.append(np.arange(len(anchor) + len(a)) < len(anchor))
            if len(out) > 5:
                key, anchor, a, b, place = (np.concatenate(x) for x in out[:5])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(anchor, mask=~np.concatenate(out[5:])), *map(pa.array, (a, b, place))],
                                                 ["text_key", "anchor", "a", "b", "place"])

    return texts.select("text_key", F.col("text").cast("binary")).mapInArrow(
        batches, "text_key long, anchor long, a long, b long, place long")


def _cut(texts: DataFrame) -> DataFrame:
    """(anchor, text_key, a, part, lead): the bytes of each of a text's ``spans``, and how many precede the anchor."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = [(s["anchor"], key, s["a"], text[s["a"]:s["end"]], s["place"] - s["a"])
                   for key, text, spans in zip(*(batch.column(i).to_pylist() for i in range(3))) for s in spans]
            for i in range(0, len(out), 20_000):
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out[i:i + 20_000]), kinds)], ["anchor", "text_key", "a", "part", "lead"])

    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32())
    return texts.select("text_key", F.col("text").cast("binary"), "spans").mapInArrow(batches, "anchor long, text_key long, a long, part binary, lead int")


def _repeats(parts: DataFrame, length: int) -> DataFrame:
    """(text_key, a, b): repeated bytes, from suffix arrays over the parts that share anchors."""

    def search(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        kinds: dict[tuple[int, bytes], dict[tuple[int, int], None]] = {}  # equal parts are sorted once
        for anchor, key, a, part in rows:
            kinds.setdefault((anchor, part), {})[key, a] = None
        data = np.frombuffer(SEPARATOR.join(part for _, part in kinds), np.uint8)
        sizes = np.array([len(part) for _, part in kinds])
        begins = np.cumsum([0, *(sizes[:-1] + 1)])
        steps = np.zeros(len(data) + 1, np.int8)
        steps[begins], steps[begins + sizes - length + 1] = 1, -1
        starts = np.flatnonzero(np.cumsum(steps)[:-1])
        a, b = _covered(starts[repeated_prefixes(data, starts, length)], length, len(data))
        owner = np.searchsorted(begins, a, "right") - 1
        once = np.array([len(places) == 1 for places in kinds.values()])
        a, b, owner = (x[once[owner]] for x in (a, b, owner))
        first = np.array([next(iter(places)) for places in kinds.values()], np.int64)[owner]
        again = np.array([(key, at, at + len(part)) for (_, part), places in kinds.items() if len(places) > 1 for key, at in places],
                         np.int64).reshape(-1, 3)
        found = np.concatenate([np.stack([first[:, 0], a - begins[owner] + first[:, 1], b - begins[owner] + first[:, 1]], 1), again])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.ascontiguousarray(found.T)], ["text_key", "a", "b"])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        size = 0
        for batch in rows:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if size >= SHARD_BYTES and row[0] != held[-1][0]:
                    yield search(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield search(held)

    return (parts.select("anchor", "text_key", "a", "part").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(batches, "text_key long, a long, b long"))


def _halved(parts: DataFrame, length: int, width: int) -> DataFrame:
    """Divide the strings of each part in two by the distance from their start to the anchor.

    ``parts`` has low, the least such distance in it; the halves span ``width`` distances each.
    Strings of one half have bytes in common, which become part of their anchor. Equal strings
    are equally far from equal anchors, so they stay together.
    """
    def half(low: Column) -> Column:
        first = F.greatest(F.col("lead") - low - width + 1, F.lit(0))
        last = F.least(F.col("lead") - low, F.octet_length("part") - length)
        common = F.substring("part", F.col("lead") - low + 1, F.lit(length - width + 1))
        return F.when(first <= last, F.struct(
            F.xxhash64("anchor", low, common).alias("anchor"), "text_key", (F.col("a") + first).alias("a"),
            F.substring("part", first + 1, last - first + length).alias("part"), (F.col("lead") - first).alias("lead"), low.alias("low")))

    halves = F.filter(F.array(half(F.col("low")), half(F.col("low") + width)), lambda h: h.isNotNull())
    return parts.select(F.explode(halves).alias("h")).select("h.*").withColumn("same", F.xxhash64("part"))


def _thinned(parts: DataFrame, length: int, crowd: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Repeated bytes (text_key, a, b) among parts with very common anchors, and the parts left to search.

    Parts that are equal as a whole are repeated, and one of them stands for all from there on.
    What still crowds around an anchor is halved again, at the latest until each part is one string.
    """
    repeated, left = [], []
    width = 1 << (length - 1).bit_length()
    rows = parts.dropDuplicates(["text_key", "a"]).withColumn("low", F.lit(0))  # equal texts are cut once
    while width > 1:
        width //= 2
        halves = staged(_halved(rows, length, width), "halved-parts")
        kinds = staged(halves.groupBy("anchor", "low", "lead", "same").agg(
            F.count("*").alias("n"), F.min(F.struct("text_key", "a", "part")).alias("one")), "different-parts")
        twins = kinds.where("n > 1").select("anchor", "lead", "same")
        repeated.append(halves.join(joined_if_small(twins, twins.count(), 24), ["anchor", "lead", "same"], "left_semi")
                        .select("text_key", "a", (F.col("a") + F.octet_length("part")).alias("b")))
        met = staged(kinds.groupBy("anchor").agg(F.count("*").alias("met")).where("met > 1"), "common-anchors")
        rows = kinds.join(joined_if_small(met, met.count(), 16), "anchor").select("anchor", "one.*", "lead", "low", "met")
        left.append(rows.where(F.col("met") <= crowd))
        rows = rows.where(F.col("met") > crowd)
        if rows.isEmpty():
            break
    return repeated, left


def _maybe_among(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """``rows`` without most of those whose anchor isn't among ``anchors``, found without a shuffle of ``rows``."""
    slot = F.pmod("anchor", F.lit(FILTER_BITS))
    bits = anchors.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    place = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    there = byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), place.bitwiseAND(F.lit(7)))) != 0
    return rows.join(F.broadcast(bits), F.bitmap_bucket_number(slot) == F.col("_bucket")).where(there).select(*rows.columns)


def _shared_anchors(keyed: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """(text_key, spans) around anchors that occur in two places at least, and the bytes (text_key, a, b) repeated close by."""
    found = staged(_anchors(keyed, length), "anchors")
    place = F.xxhash64("text_key", "a")  # copies of a text have the same places
    with temporary_tables(keyed.sparkSession):
        shared = staged(found.where("anchor is not null").groupBy("anchor").agg(F.min(place).alias("k"), F.max(place).alias("l"))
                        .where("k != l").select("anchor"), "shared-anchors", keep=True)
    spans = (_maybe_among(found, shared).join(joined_if_small(shared, shared.count(), 64), "anchor").distinct().groupBy("text_key")
             .agg(F.collect_list(F.struct("anchor", "a", (F.col("b") + length).alias("end"), "place")).alias("spans")))
    return (staged(spans, "repeated-anchors", keep=True),
            staged(found.where("anchor is null").select("text_key", "a", "b").distinct(), "repeated-close-by", keep=True))


def _parts(keyed: DataFrame, texts: DataFrame, spans: DataFrame) -> DataFrame:
    """The bytes of all ``spans``, cut from one row of each text."""
    rows, places = spans.agg(F.count("*"), F.sum(F.size("spans"))).first()
    wanted = spans.join(texts.select("text_key", "first_id"), "text_key")
    # most texts have no spans, and needn't be shuffled to those of the others
    searched = keyed.join(joined_if_small(spans.select("text_key"), rows, 80), "text_key", "left_semi")
    one_each = (searched.join(joined_if_small(wanted, rows + (places or 0), 32), "text_key").where(F.col("doc_id").eqNullSafe(F.col("first_id"))))
    return staged(_cut(one_each), "parts", keep=True)


def repeated_spans(docs: DataFrame, length: int = 200, crowd: int = CROWD) -> DataFrame:
    """(text_key, copies, spans) for each text with repeated bytes; spans are sorted runs (a, b) of them.

    text_key is xxhash64 of the text. A text that several rows have is repeated whole,
    if it has ``length`` bytes; it is searched for once. ``crowd`` changes the work, not
    the result: see ``_thinned``.
    """
    spark = docs.sparkSession
    keyed = docs.where(F.octet_length("text") >= length).select(F.xxhash64("text").alias("text_key"), "doc_id", "text")
    texts = staged(keyed.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("size")), "texts")
    with temporary_tables(spark):
        spans, close_by = _shared_anchors(keyed, length)
    with temporary_tables(spark):  # the shuffled texts go before their parts are shuffled
        parts = _parts(keyed, texts, spans)
    crowded = staged(spans.select(F.explode("spans.anchor").alias("anchor")).groupBy("anchor").agg(F.count("*").alias("n"))
                     .where(F.col("n") > crowd).select("anchor"), "crowded-anchors")
    known: list[DataFrame] = []
    if n := crowded.count():
        crowded = joined_if_small(crowded, n, 8)
        known, left = _thinned(parts.join(crowded, "anchor", "left_semi"), length, crowd)
        parts = reduce(DataFrame.unionByName, [x.select("anchor", "text_key", "a", "part") for x in left],
                       parts.join(crowded, "anchor", "left_anti").select("anchor", "text_key", "a", "part"))
    covered = (reduce(DataFrame.unionByName, known, _repeats(parts, length))
               .unionByName(close_by)
               .unionByName(texts.where("copies > 1").select("text_key", F.lit(0).cast("long").alias("a"), F.col("size").cast("long").alias("b"))))
    joined = F.aggregate(
        F.array_sort(F.collect_set(F.struct("a", "b"))), F.array().cast("array<struct<a:long,b:long>>"),
        lambda done, x: F.when(F.size(done) == 0, F.array(x)).when(
            x["a"] > F.element_at(done, -1)["b"], F.concat(done, F.array(x))).otherwise(
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["a"].alias("a"), F.greatest(F.element_at(done, -1)["b"], x["b"]).alias("b"))))))
    return covered.groupBy("text_key").agg(joined.alias("spans"))


def without_repeated_text(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with removed, the runs of bytes (a, b) taken out, and kept, the bytes left, in place of such columns.

    Every row stays. A null text has no bytes. Cuts may divide a character, so kept is binary.
    """
    with temporary_tables(docs.sparkSession):
        spans = staged(repeated_spans(docs, length), "repeated-text", keep=True)
    rows, runs = spans.agg(F.count("*"), F.sum(F.size("spans"))).first()
    found = joined_if_small(spans.select(F.col("text_key").alias("_key"), F.col("spans").alias("removed")), rows + (runs or 0), 24)
    data = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(data)
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("removed", lambda x: x["b"]))
    starts = F.concat(F.transform("removed", lambda x: x["a"]), F.array(size.cast("long")))
    kept = F.concat(F.lit(b""), F.aggregate(F.arrays_zip(ends.alias("from"), starts.alias("to")), F.lit(b""), lambda done, x: F.concat(
        done, F.substring(data, (x["from"] + 1).cast("int"), (x["to"] - x["from"]).cast("int")))))
    return (docs.drop("removed", "kept").join(found, F.xxhash64("text") == F.col("_key"), "left").drop("_key")
            .withColumn("removed", F.coalesce("removed", F.array().cast("array<struct<a:long,b:long>>")))
            .withColumn("kept", F.when(F.size("removed") == 0, data).otherwise(kept)))
