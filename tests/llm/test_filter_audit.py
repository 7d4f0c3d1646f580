"""The filter audit against filters that really run in every order."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from strata.llm import filter_audit

from tests.llm.conftest import SCHEMA, prose, row


def _fails(doc_id, text, docs) -> set[str]:
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    return {k for k, v in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, *_ in docs)}.items() if v}


def _expected(docs, labels) -> set[tuple]:
    good, toxic = ({i for i, *values in labels if values[k] == 1} for k in (0, 1))
    found = set()
    for part in {lang or "" for _, _, lang, *_ in docs}:
        rows = [(i, _fails(i, text or "", docs)) for i, text, lang, *_ in docs if (lang or "") == part]
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                total[f] += len(gone)
                steps.append(("".join(order), step, len(left), len(gone), sum(f in x for _, x in rows) - len(gone), sum(x == {f} for _, x in rows),
                              sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)))
        found |= {(part, *s, total[s[0][s[1] - 1]]) for s in steps}
    return found


def test_every_step_of_every_order(spark, odd_rows):
    clean, shouted = prose(50, 260), prose(51, 300).upper()
    more = [row(20, clean), row(21, clean, "de"), row(22, clean), row(None, clean), row(None, clean), row(23, shouted), row(24, shouted + " #", None),
            row(25, "a | b"), row(26, clean + " $ 5", ""), row(27, None, "fr"), row(28, "", "fr"), row(29, "x y z " * 90, "de")]
    rows = odd_rows + more
    labels = [(1, 1, 0), (2, 0, 1), (2, 1, 0), (4, 1, 1), (20, 1, None), (22, None, 1), (25, 0, 0), (None, 1, 1), (999, 1, 1)]
    counts = filter_audit.failures(spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "least"),
                                   spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = [tuple(r) for r in filter_audit.audit(counts).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, labels)


def test_no_documents_give_no_rows(spark, empty):
    assert filter_audit.audit(filter_audit.failures(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0


def test_paths_through_the_lattice():
    assert sum(w for (_, f), w in filter_audit.edge_orders(5).items() if f == 2) == 120
    assert filter_audit.edge_orders(3)[0b101, 1] == 2


def test_too_many_filters_are_refused(spark):
    with pytest.raises(ValueError):
        filter_audit.audit(spark.createDataFrame([], "part string, fails int, n long, good long, toxic long"), "ABCDEFGH")
