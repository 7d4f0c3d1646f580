"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from strata.llm import spelling

from tests.llm.conftest import SCHEMA, row


def _near(a: str, b: str) -> bool:
    """Exactly one letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    forms, near = {}, {w: [x for x in counts if _near(w, x)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    roots = {}
    for w in counts:
        roots[w] = w
        while forms[roots[w]]:
            roots[w] = forms[roots[w]]
    return {(w, forms[w], roots[w], counts[w], len(near[w]), counts[forms[w]] if forms[w] else None) for w in counts}


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 9))) for _ in range(900)} | {"prefix" + a + b for a in "abcdefghij" for b in "klmnop"}
    counts = {w: int(3 * 2 ** rng.uniform(0, 8)) for w in words}
    table = spark.createDataFrame(sorted(counts.items()), "word string, n long")
    for crowd in (1, 30, 10_000):
        got = spelling.variants(table, crowd=crowd).select("word", "form", "root", "n", "n_near", "form_n").collect()
        assert len(got) == len(counts) and {tuple(r) for r in got} == _expected(counts)


def test_chain_of_forms_ends_at_its_last_word(spark):
    counts = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48, "bbbbb": 96, "lonely": 7}
    got = {r["word"]: r["root"] for r in spelling.variants(spark.createDataFrame(sorted(counts.items()), "word string, n long")).collect()}
    assert got == {w: "lonely" if w == "lonely" else "bbbbb" for w in counts}


def test_words_are_counted_over_whole_texts(spark, docs, odd_rows):
    expected: Counter = Counter()
    for doc_id, text, *_ in odd_rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{doc_id}:{run}".encode())
            run = run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]
            expected[run] += len(run) >= 5
    got = spelling.word_counts(docs.withColumnRenamed("source", "word"), typo_in=97).collect()
    assert {r["word"]: r["n"] for r in got} == {w: n for w, n in expected.items() if n >= 3}


def test_texts_without_words(spark, empty):
    none = spark.createDataFrame([row(1, None), row(None, ""), row(3, "12 34 東京")], SCHEMA)
    for rows in (none, empty):
        assert spelling.variants(spelling.word_counts(rows)).count() == 0


def test_words_are_never_sent_to_every_task(spark, tmp_path):
    spark.createDataFrame([(f"word{i}", 3) for i in range(300)], "word string, n long").write.parquet(str(tmp_path / "words"))
    words = spark.read.parquet(str(tmp_path / "words"))
    for found in (spelling.near_words(words.select("word")), spelling.variants(words)):
        joins = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in x]
        assert any("SortMergeJoin" in x for x in joins)
        assert not [x for x in joins if "BroadcastHashJoin" in x and "LeftSemi" not in x and "LeftAnti" not in x]
