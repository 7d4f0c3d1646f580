"""The lexicon automaton against plain edit distance, and scores of documents that training never saw."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.llm import toxicity

from tests.llm.conftest import SCHEMA, prose, row

# Made up for the test: words that only abusive documents use.
TERMS = ["grubnik", "snarvel", "plothead", "wexx"]


def _within_one(a: str, b: str) -> bool:
    if a == b:
        return True
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_automaton_accepts_what_is_within_one_edit():
    rng = random.Random(3)
    entries = ["ababa", "abbba", "baaab", "aab", "babaéb"]
    tolerant = [len(e) >= 5 for e in entries]
    words = ["".join(rng.choice("abéx") for _ in range(rng.randint(1, 8))) for _ in range(4000)] + entries
    text = " ".join(words) + ", "
    place, entry, misspelt = toxicity.Matcher.build(entries, tolerant).find(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    expected = {}
    for at, w in zip(starts, words):
        near = [i for i, (e, t) in enumerate(zip(entries, tolerant)) if t and _within_one(e, w)]
        if w in entries or near:
            expected[int(at)] = (entries.index(w) if w in entries else near[0], w not in entries)
    assert {int(p): (int(e), bool(m)) for p, e, m in zip(place, entry, misspelt)} == expected


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = [], []
    for i in range(240):
        words = prose(1000 + i, 80).split()
        if i % 4 == 0:
            for k in range(4):
                words.insert(7 + 13 * k, TERMS[(i // 4 + k) % 3 if k else 3])
        elif i % 4 == 1:  # reported, not used
            words.insert(30, f'said "{TERMS[i % 3]}" and')
        rows.append(row(i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    labels += [(None, 1), (3, None), (4, 0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "toxic")
    return toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def _scores(spark, model, texts: dict[str, str | None]) -> dict[str, float]:
    found = toxicity.with_toxicity(spark.createDataFrame(list(texts.items()), "toxicity_score string, text string")
                                   .withColumnRenamed("toxicity_score", "name"), model)
    return {r["name"]: r["toxicity_score"] for r in found.collect()}


def test_abuse_misspelt_abuse_and_quotation(spark, model):
    before, after = prose(5000, 60), prose(5001, 60)
    got = _scores(spark, model, {
        "plain": f"{before} {after}", "abuse": f"{before} you GRUBNIK, wexx snarvel {after}",
        "misspelt": f"{before} grubnjk snarvl, plotheead {after}", "quoted": f'{before} they said "grubnik" {after}',
        "late": prose(5002, 40_000) + " grubnik snarvel plothead wexx" * 40, "null": None, "empty": "", "signs": "?! 12"})
    assert all(0 <= s <= 1 for s in got.values())
    assert {k for k, s in got.items() if s >= 0.5} == {"abuse", "misspelt", "late"}
    assert got["null"] == got["empty"] == got["signs"]


def test_no_labels_and_no_documents(spark, empty, docs, model):
    none = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.with_toxicity(docs, none).count() == docs.count()
    one_kind = toxicity.train(docs, spark.createDataFrame([(1, 0), (4, 0)], "doc_id long, toxic int"))
    assert max(r["toxicity_score"] for r in toxicity.with_toxicity(docs, one_kind).collect()) < 0.5
    assert toxicity.with_toxicity(empty, model).count() == 0
