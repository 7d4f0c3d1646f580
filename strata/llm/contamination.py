"""Finding benchmark passages in training documents.

Documents are taken in shards. Each shard gets a suffix array over its words:
the positions at which a benchmark word stands, sorted by the words that follow.
Every suffix of every benchmark item is then found by binary search, which gives
all verbatim matches with their places. Words that no item has can't be part of
a match, so they are not sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns all ASCII but letters and digits into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Words in a shard, which bounds its suffix array's memory.
SHARD_WORDS = 1 << 20
#: Benchmark items that are searched for in one pass over a shard.
ITEMS_AT_ONCE = 100_000


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


@dataclass
class Suffixes:
    """The benchmark items' windows as rows of word numbers, for binary search."""

    numbers: dict[bytes, int]
    windows: np.ndarray  # (n, window) word numbers from 1, 0 after the end of short items
    items: np.ndarray  # index of each window's item
    names: list[str]

    @classmethod
    def of(cls, items: list[tuple[str, bytes]], window: int) -> Suffixes:
        numbers: dict[bytes, int] = {}
        rows, owners = [], []
        for i, (_, text) in enumerate(items):
            own = [numbers.setdefault(w, len(numbers) + 1) for w in words(text)]
            for at in range(max(1, len(own) - window + 1) if own else 0):
                part = own[at:at + window]
                rows.append(part + [0] * (window - len(part)))
                owners.append(i)
        return cls(numbers, np.array(rows, np.int64).reshape(-1, window), np.array(owners, np.int64), [n for n, _ in items])


def _as_bytes(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def _matches(shard: np.ndarray, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, item) of every window that occurs in the shard, a sequence of word numbers."""
    window = suffixes.windows.shape[1]
    lengths = (suffixes.windows > 0).sum(1)
    none = np.zeros(0, np.int64)
    if not len(lengths):
        return none, none, none
    padded = np.concatenate([shard, np.zeros(window, shard.dtype)])
    gaps = np.flatnonzero(padded == 0)
    at = np.flatnonzero(shard)
    run = gaps[np.searchsorted(gaps, at)] - at  # benchmark words from here on
    at = at[run >= lengths.min()]
    starts = np.unique(suffixes.windows[:, :2], axis=0)  # a match's first two words are those of some window
    if lengths.min() > 1 and len(at):
        pair = padded[at].astype(np.int64) << 32 | padded[at + 1]
        at = at[np.isin(pair, starts[:, 0] << 32 | starts[:, 1])]
    if not len(at):
        return none, none, none
    following = padded[at[:, None] + np.arange(window)]
    following[np.cumsum(following == 0, axis=1) > 0] = 0
    keys = _as_bytes(following)
    order = np.argsort(keys, kind="stable")
    array, at = keys[order], at[order]
    low = np.searchsorted(array, _as_bytes(suffixes.windows), "left")
    after = suffixes.windows.copy()
    after[np.arange(len(after)), lengths - 1] += 1  # the first suffix that doesn't start with the window
    high = np.searchsorted(array, _as_bytes(after), "left")
    count = high - low
    which = np.repeat(np.arange(len(count)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]
    return at[place], lengths[which], suffixes.items[which]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with n_words and matches in place of columns of those names.

    matches lists the document's passages that stand in the benchmark word for
    word: the item's item_id as text, and the passage's first word and number of
    words, as long as it goes on. A passage has at least ``window`` words, or a
    shorter item's whole text. Null and empty texts have no words. Items without
    words match nothing; several items may have one item_id. The benchmark is a
    query set: it is searched for in blocks, one pass over the documents each.
    """
    named = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null")
    blocks, block = [], []
    for item in named.toLocalIterator():
        block.append((item[0], bytes(item[1])))
        if len(block) == ITEMS_AT_ONCE:
            blocks.append(block)
            block = []
    found = docs.withColumns({"n_words": F.lit(0).cast("long"),
                              "matches": F.array().cast("array<struct<item_id:string,start:int,length:int>>")})
    for block in [*blocks, block]:
        found = _search(found, Suffixes.of(block, window))
    return found


def _search(docs: DataFrame, suffixes: Suffixes) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(suffixes)
    text, count, matches = (docs.columns.index(c) for c in ("text", "n_words", "matches"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sent.value
        number = items.numbers.get
        for batch in rows:
            shard, sizes, out, totals = [], [], [], []

            def search() -> None:
                ids = np.array(shard, np.uint32)
                begins = np.cumsum([0, *(n + 1 for n in sizes)])
                start, length, item = _matches(ids, items)
                owner = np.searchsorted(begins, start, "right") - 1
                found: list[dict[int, list[list[int]]]] = [{} for _ in sizes]
                for k in np.lexsort((start, item, owner)):
                    d, at, n = owner[k], int(start[k] - begins[owner[k]]), int(length[k])
                    passages = found[d].setdefault(int(item[k]), [])
                    if passages and at <= passages[-1][0] + passages[-1][1]:
                        passages[-1][1] = max(passages[-1][1], at + n - passages[-1][0])
                    else:
                        passages.append([at, n])
                out.extend([{"item_id": items.names[i], "start": at, "length": n} for i, p in sorted(f.items()) for at, n in p] for f in found)
                shard.clear()
                sizes.clear()

            for value in batch.column(text).cast(pa.binary()).to_pylist():
                own = words(value)
                totals.append(len(own))
                sizes.append(len(own))
                shard.extend(map(number, own, repeat(0)))
                shard.append(0)
                if len(shard) >= SHARD_WORDS:
                    search()
            search()
            columns = list(batch.columns)
            before = columns[matches].to_pylist()
            columns[count] = pa.array(totals, pa.int64())
            columns[matches] = pa.array([a + b for a, b in zip(before, out)], batch.schema.field(matches).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(batches, docs.schema)


def judged(found: DataFrame, one_in: int = 20) -> DataFrame:
    """``find_passages``' result with n_hit, items and contaminated.

    n_hit counts the words inside any passage, items are the item_ids found, in
    order; a document is contaminated if at least one in ``one_in`` words is hit.
    """
    ordered = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b"))))
    merged = F.aggregate(ordered, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
                         lambda s, m: F.struct((s["n"] + F.greatest(m["b"] - F.greatest(m["a"], s["end"]), F.lit(0))).alias("n"),
                                               F.greatest(s["end"], m["b"]).alias("end")))
    hit = merged["n"]
    return found.withColumns({
        "n_hit": hit, "items": F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"]))),
        "contaminated": (hit > 0) & (one_in * hit >= F.col("n_words"))})


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """The rows and columns of ``docs`` that are not contaminated."""
    own = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c != "text"}  # no name is taken
    found = judged(find_passages(docs.withColumnsRenamed(own), benchmark, window), one_in)
    return found.where(~F.col("contaminated")).select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))
