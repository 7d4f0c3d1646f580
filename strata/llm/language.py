"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts of the bytes that
followed. A byte costs as many bits as the longest known context says; a byte
new to that context costs an escape and is then coded by the next shorter one,
down to an even distribution. The statistics are frozen after training, so the
cost of every byte after every context can be worked out beforehand, and a
text's code length is a sum of table entries. The language with the shortest
code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Letters in lower case and all bytes above ASCII count as they are, all else as one symbol.
SYMBOLS = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else b - 101 if b >= 128 else 0
                    for b in range(256)], np.int64)
ALPHABET = int(SYMBOLS.max()) + 1
BYTES_AT_ONCE = 1 << 18


def _contexts(text: bytes, symbols: np.ndarray, alphabet: int) -> Iterator[np.ndarray]:
    """Numbers of all three-symbol sequences, in pieces; the text stands between spaces."""
    padded = np.frombuffer(b"  " + text + b" ", np.uint8)
    for i in range(0, len(padded) - 2, BYTES_AT_ONCE):
        s = symbols[padded[i:i + BYTES_AT_ONCE + 2]]
        yield (s[:-2] * alphabet + s[1:-1]) * alphabet + s[2:]


def _costs(counts: np.ndarray) -> np.ndarray:
    """Bits for each symbol after each context of two, from counts of three-symbol sequences."""
    alphabet = len(counts)
    cost = np.full(alphabet, np.log2(ALPHABET))
    for order in range(3):
        seen = counts.reshape(-1, *[alphabet] * (order + 1)).sum(0)
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            known, escape = -np.log2(seen / (total + kinds)), -np.log2(kinds / (total + kinds))
        cost = np.where(seen > 0, known, cost + np.where(total > 0, escape, 0.0))
    return cost.ravel()


@dataclass
class LanguageModel:
    languages: list[str]
    symbols: np.ndarray  # each byte's symbol; bytes that training never met share the last one
    costs: np.ndarray  # bits of each three-symbol sequence's last symbol, by language

    def code_lengths(self, text: bytes) -> np.ndarray:
        return sum((self.costs[s].sum(0, dtype=np.float64) 
                    for s in _contexts(text, self.symbols, round(len(self.costs) ** (1 / 3)))), np.zeros(len(self.languages)))

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """Language and its probability if all languages are equally common."""
        if not text or not self.languages or not _has_letter(text):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _has_letter(text: bytes) -> bool:
    return len(text) > len(text.translate(None, LETTERS)) or any(map(str.isalpha, text.decode(errors="replace")))


LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


def train(labelled: DataFrame, documents_per_language: int = 3000) -> LanguageModel:
    """Model from the rows of ``labelled`` (text, lang) in which neither is null.

    Copies of a text count once. Of a language with more than about
    ``documents_per_language`` different texts only so many are read, chosen by a hash
    of the text. Without rows the model knows no language.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = dict(rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect())
    if not sizes:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0)))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, documents_per_language / n))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    sample = chosen.dropDuplicates(["lang", "text"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            counts: dict[str, np.ndarray] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = counts.setdefault(lang, np.zeros(ALPHABET ** 3, np.int32))
                for s in _contexts(text, SYMBOLS, ALPHABET):
                    np.add.at(own, s, 1)
            for lang, own in counts.items():
                seen = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(own[seen].astype(np.int64))],
                                                 ["lang", "symbols", "n"])

    counted = (sample.select(F.col("text").cast("binary"), "lang").mapInArrow(batches, "lang string, symbols long, n long")
               .groupBy("lang", "symbols").agg(F.sum("n").alias("n")).toPandas())
    languages, sequences = sorted(sizes), counted["symbols"].to_numpy(np.int64)
    met = np.unique(np.concatenate([[0], *(sequences // ALPHABET ** k % ALPHABET for k in range(3))])).astype(np.int64)
    number = np.full(ALPHABET, len(met))
    number[met] = np.arange(len(met))
    costs = np.empty(((len(met) + 1) ** 3, len(languages)), np.float32)
    for i, lang in enumerate(languages):
        own, counts = counted[counted["lang"] == lang], np.zeros([len(met) + 1] * 3)
        s = own["symbols"].to_numpy(np.int64)
        counts[tuple(number[s // ALPHABET ** k % ALPHABET] for k in (2, 1, 0))] = own["n"]
        costs[:, i] = _costs(counts)
    symbols = number[SYMBOLS]
    return LanguageModel(languages, symbols, costs)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and lang_score in place of columns of those names.

    A null text and one without any letter are ``und`` with score 0, as is every
    text for a model without languages. Equal code lengths go to the first language
    in the alphabet.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [sent.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                                          ["lang", "score"])

    return (docs.withColumn("_found", predict(F.col("text").cast("binary")))
            .withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")}).drop("_found"))
