from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from strata.llm import simhash
from strata.llm.components import components


def _simhash(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= bits) for i in prints}
        if new == group:
            return group
        group = new


def test_documents_are_grouped_as_by_comparing_all(docs, odd_rows):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {r[0]: _simhash(r[1]) for r in odd_rows}
    assert {i: r.fingerprint % 2 ** 64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == _groups(prints, 4)


def test_links_keep_dense_and_sparse_groups_connected(spark):
    """Hundreds of fingerprints around a few centres, so that buckets are large."""
    rng = np.random.default_rng(3)
    values = {0, -1}
    for centre in rng.integers(-2 ** 63, 2 ** 63, 3).tolist():
        for _ in range(300):
            flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False))
            values.add((centre ^ flips) - (1 << 64) if (centre ^ flips) >= 1 << 63 else centre ^ flips)
    values = sorted(v for v in values if -2 ** 63 <= v < 2 ** 63)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.links(prints, 4).collect()
    assert all(((a ^ b) % 2 ** 64).bit_count() <= 4 for a, b in links)
    group = {v: v for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for a, b in links:
        group[max(top(a), top(b))] = min(top(a), top(b))
    expected = _groups({v: v % 2 ** 64 for v in values}, 4)
    assert {v: top(v) for v in values} == expected


def test_components_of_a_long_path_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (None, 3)]
    found = dict(components(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 40)}


def test_one_document_of_each_group_stays_with_its_columns(docs, odd_rows):
    clashing = docs.withColumn("component_id", F.lit("own"))
    kept = simhash.one_of_each(clashing).collect()
    groups = _groups({r[0]: _simhash(r[1]) for r in odd_rows}, 4)
    assert sorted(r.doc_id for r in kept) == sorted(set(groups.values()))
    assert {r.component_id for r in kept} == {"own"}


def test_no_documents(empty):
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.one_of_each(empty).columns == empty.columns
