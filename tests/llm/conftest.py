"""Small documents made up for the tests, with the odd cases every operator has to bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ro", "mi", "ten", "la", "su", "é"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def row(doc_id: int | None, text: str | None, lang: str | None = "en") -> tuple:
    return doc_id, text, lang, "made up", None if text is None else len(text)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null, empty and blank texts, copies, near copies, a repeated row, one word over and over, a very long text."""
    a, b = prose(1, 300), prose(2, 120)
    return [row(1, a), row(2, a), row(3, a.replace(a.split()[150], "changed", 1)), row(4, b), row(4, b), row(5, None), row(6, ""),
            row(7, " \n\t "), row(8, "word " * 700), row(9, prose(3, 30_000)), row(10, "one"), row(11, "a" * 900, None),
            row(12, "Über Straße 東京 \U0001f600 " * 40), row(13, b + "\n" + prose(4, 60) + "\n" + a[:500]), row(14, "12 34 !")]


@pytest.fixture(scope="session")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
