"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Every
passage is encoded from its make-up of characters and its repetitions; a gated
attention network learns which passages tell a document's label, and the
document's score comes from its passages' encodings weighted by that attention.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_PER_PASSAGE = 100
#: Lower case, upper case, digits, bytes above ASCII and white space are one class each; every sign has its own.
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
CLASSES = np.array([0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b >= 128
                    else 5 + _SIGNS.index(b) if b in _SIGNS else 4 for b in range(256)], np.int64)
KINDS = int(CLASSES.max()) + 1
FEATURES = KINDS + 3
HIDDEN = 16


def passages(text: bytes | None) -> np.ndarray:
    """(passages, FEATURES) of a text: shares of the character classes, shares of distinct and of
    immediately repeated words, and the words' mean length. No words: one row of zeros."""
    words = (text or b"").split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    count = -(-len(words) // WORDS_PER_PASSAGE)
    joined = np.frombuffer(b" ".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    begins = np.arange(0, len(words), WORDS_PER_PASSAGE)
    sizes = np.add.reduceat(lengths, begins)
    owner = np.repeat(np.arange(count) * KINDS, sizes)[:len(joined)]
    shares = np.bincount(owner + CLASSES[joined], minlength=count * KINDS).reshape(count, KINDS) / sizes[:, None]
    n = np.diff(np.append(begins, len(words)))
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    order = np.lexsort((hashes, np.arange(len(words)) // WORDS_PER_PASSAGE))
    new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
    new[begins] = True
    again = np.concatenate(([False], hashes[1:] == hashes[:-1]))
    more = np.stack([np.add.reduceat(new.astype(float), begins) / n, np.add.reduceat(again.astype(float), begins) / n, sizes / n / 10], 1)
    return np.hstack([np.sqrt(shares), more]).astype(np.float32)


@dataclass
class QualityModel:
    """Weights: encoder, the attention's value and gate, its scores, and the classifier."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
        """For bags of passages that begin at ``begins``, with all that training needs."""
        w, bag = self.weights, np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(x))))
        code = np.tanh(x @ w["encode"] + w["encode_0"])
        value, gate = np.tanh(code @ w["value"]), 1 / (1 + np.exp(-code @ w["gate"]))
        energy = (value * gate) @ w["attend"]
        share = np.exp(energy - np.maximum.reduceat(energy, begins)[bag])
        share /= np.add.reduceat(share, begins)[bag]
        whole = np.add.reduceat(share[:, None] * code, begins)
        return {"bag": bag, "code": code, "value": value, "gate": gate, "share": share, "whole": whole,
                "score": 1 / (1 + np.exp(-np.clip(whole @ w["out"] + w["out_0"], -30, 30)))}

    def slopes(self, x: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w, f = self.weights, self.forward(x, begins)
        bag, code, value, gate, share = (f[k] for k in ("bag", "code", "value", "gate", "share"))
        error = (f["score"] - labels) / len(labels)
        to_whole = error[:, None] * w["out"]
        pull = (to_whole[bag] * code).sum(1)
        energy = share * (pull - np.add.reduceat(share * pull, begins)[bag])
        to_value = energy[:, None] * w["attend"] * gate * (1 - value ** 2)
        to_gate = energy[:, None] * w["attend"] * value * gate * (1 - gate)
        to_code = (share[:, None] * to_whole[bag] + to_value @ w["value"].T + to_gate @ w["gate"].T) * (1 - code ** 2)
        return {"encode": x.T @ to_code, "encode_0": to_code.sum(0), "value": code.T @ to_value, "gate": code.T @ to_gate,
                "attend": (value * gate).T @ energy, "out": f["whole"].T @ error, "out_0": error.sum(keepdims=True)}

    def score(self, text: bytes | None) -> float:
        return float(self.forward(passages(text), np.zeros(1, np.int64))["score"][0])


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 1500, bags_per_step: int = 256, rate: float = 0.01) -> QualityModel:
    """Train on encoded documents by Adam; the same input gives the same model."""
    random = np.random.default_rng(0)
    shapes = {"encode": (FEATURES, HIDDEN), "value": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "out": (HIDDEN,)}
    model = QualityModel({k: random.normal(0, shape[0] ** -0.5, shape) for k, shape in shapes.items()}
                         | {"encode_0": np.zeros(HIDDEN), "out_0": np.zeros(1)})
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1 if bags else 1):
        chosen = random.integers(0, len(bags), bags_per_step)
        sizes = [len(bags[i]) for i in chosen]
        slopes = model.slopes(np.concatenate([bags[i] for i in chosen]), np.cumsum([0, *sizes[:-1]]), labels[chosen])
        for k, g in slopes.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            model.weights[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_passages: int = 64) -> QualityModel:
    """Model from documents (doc_id, text) and labels (doc_id, quality 0 or 1).

    At most about ``max_documents`` labelled documents are read, chosen by a hash of
    doc_id, and of each at most ``max_passages`` evenly spaced passages. Rows with a null
    doc_id or label are left out. Without labels every score is about one half.
    """
    usable = labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").alias("_id"), "quality").distinct()
    share = min(1.0, max_documents / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [passages(t) for t in batch.column(0).to_pylist()]
            found = [x[np.linspace(0, len(x) - 1, min(len(x), max_passages)).astype(int)] for x in found]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary()), batch.column(1), batch.column(2)],
                                             ["bag", "id", "quality"])

    rows = (docs.join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))  # max_documents rows of two numbers
            .select(F.col("text").cast("binary"), "_id", F.col("quality").cast("double"))
            .mapInArrow(batches, "bag binary, id long, quality double").collect())
    rows.sort(key=lambda r: (r["id"], r["quality"], r["bag"]))
    return fit([np.frombuffer(r["bag"], np.float32).reshape(-1, FEATURES) for r in rows], np.array([r["quality"] for r in rows]))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with quality_score (0 to 1, higher is better) in place of a column of that name.

    Every passage of a text counts. Null and empty texts are scored as a document without words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(t) for t in texts.to_pylist()], pa.float64())

    return docs.withColumn("quality_score", score(F.col("text").cast("binary")))
