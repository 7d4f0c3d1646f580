"""Toxic documents, by a lexicon that tolerates misspellings and by what surrounds its terms.

The lexicon is learned from labelled documents and kept as a trie. Its intersection
with a Levenshtein automaton accepts every word within one edit of a term; worked out
beforehand as one table of states, it reads all words of many texts at once, letter by
letter. Each term found is weighed by its context window: a term in quotation marks, or
next to words such as "said" that report or mention it, counts apart from one that
stands on its own. A logistic regression turns both sums into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import staged

#: Words that report or mention a term instead of using it.
MENTIONS = ("said", "says", "called", "wrote", "word", "words", "term", "quote", "sagte", "nannte", "wort", "begriff",
            "dit", "appelé", "mot", "terme", "dijo", "llamó", "palabra", "término")
QUOTES = "\"“”„«»"
#: Characters around a term in which quotation marks and mentioning words count.
WINDOW = 60
#: Shorter terms have to be spelt right: one edit turns them into too many other words.
LONG_ENOUGH = 5
LONGEST = 40
PLAIN, MENTION = -1, -2
CHARS_AT_ONCE = 1 << 20


@cache
def _word_characters() -> np.ndarray:
    """Whether each code point belongs to words."""
    return np.frombuffer(bytes(chr(i).isalnum() for i in range(0x110000)), bool)


@dataclass
class Matcher:
    """A table of states that accepts the words within one edit of a trie's entries."""

    symbols: np.ndarray  # each code point's column in ``moves``: 0 ends a word, 1 is any other letter
    moves: np.ndarray  # next state by state and column; state 0 is a dead end, state 1 the beginning
    exact: np.ndarray  # by state: the entry spelt so far, or -1
    near: np.ndarray  # by state: the first entry one edit away, or -1

    @classmethod
    def build(cls, entries: list[str], tolerant: list[bool]) -> Matcher:
        """For ``entries`` in order of importance; only those that are ``tolerant`` may be misspelt."""
        children: list[dict[str, int]] = [{}]
        ends, bends = {}, {0}
        for i, (entry, bent) in enumerate(zip(entries, tolerant)):
            node = 0
            for c in entry:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
                bends |= {node} if bent else set()
            ends.setdefault(node, i)
        letters = {c: k for k, c in enumerate(sorted({c for e in entries for c in e}), 2)}

        def edited(node: int) -> set[int]:
            """Nodes one edit after ``node``, if that edit doesn't read a letter: one is missing."""
            return {x for x in children[node].values() if x in bends}

        def step(state: tuple[frozenset, frozenset], c: str | None) -> tuple[frozenset, frozenset]:
            right, bent = ({children[n][c] for n in part if c in children[n]} for part in state)
            for n in state[0] & bends:
                bent |= {n} | edited(n)  # a letter too many, or another one
                bent |= {children[x][c] for x in edited(n) if c in children[x]}  # one is missing
            return frozenset(right), frozenset(n for n in bent if n in bends)

        dead, start = (frozenset(), frozenset()), (frozenset({0}), frozenset())
        numbers, queue, rows, exact, near = {dead: 0, start: 1}, [dead, start], [], [], []
        for state in queue:
            row = np.zeros(len(letters) + 2, np.int32)
            nodes = state[0] | state[1]
            ahead = {c for n in nodes for c in children[n]} | {c for n in state[0] & bends for x in edited(n) for c in children[x]}
            for c in (None, *sorted(ahead)):
                to = step(state, c)
                if to not in numbers:
                    numbers[to] = len(queue)
                    queue.append(to)
                if c is None:
                    row[1:] = numbers[to]
                else:
                    row[letters[c]] = numbers[to]
            rows.append(row)
            exact.append(min((ends[n] for n in state[0] if n in ends), default=-1))
            close = state[1] | {x for n in state[0] & bends for x in edited(n)}
            near.append(min((ends[n] for n in close if n in ends and tolerant[ends[n]]), default=-1))
        symbols = np.where(_word_characters(), 1, 0).astype(np.int32)
        for c, k in letters.items():
            symbols[ord(c)] = k
        return cls(symbols, np.array(rows), np.array(exact), np.array(near))

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, entry, misspelt) of the words that match, in order; ``codes`` ends with a separator."""
        symbols = self.symbols[codes]
        inside = symbols > 0
        at = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        begin, state, found = at, np.ones(len(at), np.int64), []
        for _ in range(LONGEST + 2):
            symbol = symbols[at]
            over = symbol == 0
            if over.any():
                found.append((begin[over], state[over]))
            state = self.moves[state, symbol]
            alive = (state > 0) & ~over
            begin, at, state = begin[alive], at[alive] + 1, state[alive]
            if not len(at):
                break
        begin, state = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), ())))
        entry = np.where(self.exact[state] >= 0, self.exact[state], self.near[state])
        hit = np.flatnonzero(entry >= 0)
        hit = hit[np.argsort(begin[hit], kind="stable")]
        return begin[hit], entry[hit], self.exact[state[hit]] < 0


@dataclass
class ToxicityModel:
    """``values`` holds each entry's weight, or that it is an ordinary or a mentioning word."""

    matcher: Matcher
    values: np.ndarray
    weights: np.ndarray

    def evidence(self, texts: list[str]) -> np.ndarray:
        """For each text: the terms' weight, that of misspelt ones alone, that of quoted or mentioned ones, and the weight among 100 words.

        The first and last leave out quoted and mentioned terms. A misspelt term counts as much as
        another until training learns otherwise from the second.
        """
        texts = [t.lower() for t in texts]
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), "<u4")
        ends = np.cumsum([len(t) + 1 for t in texts])
        place, entry, misspelt = self.matcher.find(codes)
        value = self.values[entry]
        mentions, terms = place[value == MENTION], value > 0
        place, value, misspelt = place[terms], value[terms], misspelt[terms]
        marks = np.flatnonzero(np.isin(codes, [ord(c) for c in QUOTES]))
        lines = np.flatnonzero(codes == 10)
        line = np.searchsorted(lines, place)  # the break that ends the term's line
        before = np.searchsorted(marks, place)
        since = before - np.searchsorted(marks, np.concatenate(([-1], lines))[line])
        close = np.append(marks, len(codes) + WINDOW)[before]
        quoted = (since % 2 == 1) & (close < lines[line]) & (close - place <= WINDOW)
        mentioned = np.searchsorted(mentions, place + WINDOW) > np.searchsorted(mentions, place - WINDOW)
        owner, apart = np.searchsorted(ends, place, "right"), quoted | mentioned
        kinds = [~apart, ~apart & misspelt, apart]
        sums = np.stack([np.bincount(owner[k], value[k], len(texts)) for k in kinds], 1)
        spaces = np.add.reduceat(codes == 32, np.concatenate(([0], ends[:-1]))) + 1.0 if texts else np.ones(0)
        return np.hstack([np.log1p(sums), np.log1p(100 * sums[:, :1] / spaces[:, None])])

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def in_portions(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in order, a null one as an empty one, in lists of a bounded number of characters or of one text."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text or "") > CHARS_AT_ONCE:
            yield held
            held, size = [], 0
        held.append(text or "")
        size += len(text or "")
    if held:
        yield held


def _fit(x: np.ndarray, y: np.ndarray, of: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, the last weight being the constant; ``of`` weighs the rows."""
    x, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(x.shape[1] + 1)
    held = np.diag([ridge] * (len(w) - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        move = np.linalg.solve((x * (of * p * (1 - p))[:, None]).T @ x + held, x.T @ (of * (p - y)) + held @ w)
        w -= move
        if np.abs(move).max() < 1e-8:
            break
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, max_documents: int) -> DataFrame:
    """(toxic, text) of at most about ``max_documents`` toxic and as many other documents, chosen by a hash of doc_id.

    Copies, exact ones or with small changes, count about once: of texts whose three-word
    sequences have the same smallest hash, one is taken.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max((F.col("toxic") == 1).cast("int")).alias("is_toxic"))
    sizes = dict(known.groupBy("is_toxic").count().collect())
    share = F.when(F.col("is_toxic") == 1, max_documents / sizes.get(1, 1)).otherwise(max_documents / sizes.get(0, 1))
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000)
    words = F.split(F.lower("text"), r"\s+")
    first = F.expr("array_min(transform(sequence(1, greatest(size(words) - 2, 1)), i -> xxhash64(slice(words, i, 3))))")
    return (docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))  # two numbers for each of twice max_documents rows
            .select(F.col("is_toxic").alias("toxic"), F.coalesce("text", F.lit("")).alias("text"), words.alias("words")).withColumn("first", first)
            .groupBy("toxic", "first").agg(F.min("text").alias("text")).select("toxic", "text"))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000, max_terms: int = 300, surprise: float = 14.0) -> ToxicityModel:
    """Model from documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

    At most about ``max_documents`` documents of each label are read. The lexicon has the
    ``max_terms`` words that tell toxic documents best, each with a log-likelihood ratio of at least
    ``surprise`` against chance. Rows with a null doc_id or label are left out, and a
    document with both labels is toxic. Without toxic labels every score is near 0.
    """
    sample = staged(labelled_sample(docs, labels, max_documents), "labelled-texts")
    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    counted = staged(sample.select("toxic", F.explode(words).alias("word")).where(f"length(word) between 3 and {LONGEST}")
                     .groupBy("word").agg(F.sum("toxic").cast("double").alias("t"), F.sum(1 - F.col("toxic")).cast("double").alias("c")), "labelled-words")
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    expected = (F.col("t") + F.col("c")) * toxic / max(1, toxic + clean)
    ratio = 2 * (F.col("t") * F.log(F.greatest("t", F.lit(1e-9)) / expected)
                 + F.col("c") * F.log(F.greatest("c", F.lit(1e-9)) / (F.col("t") + F.col("c") - expected)))
    telling = counted.where(F.lit(toxic > 0 and clean > 0)).select("word", odds.alias("odds"), ratio.alias("ratio")).where(f"odds > 1 and ratio >= {surprise}")
    terms = telling.orderBy(F.desc("ratio"), "word").limit(max_terms).collect()
    lexicon = [r["word"] for r in terms]
    tolerant = [len(w) >= LONG_ENOUGH for w in lexicon]
    # a word that several clean documents have is no misspelling of a term; rarer ones show how often chance looks like one
    rough = counted.sparkSession.sparkContext.broadcast(Matcher.build(lexicon, tolerant))

    @F.arrow_udf("boolean")
    def resembles(found: pa.Array) -> pa.Array:
        texts = found.to_pylist()
        places = np.cumsum([0] + [len(t) + 1 for t in texts])
        hit = rough.value.find(np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4"))[0]
        return pa.array(np.isin(places[:-1], hit))

    ordinary = [r["word"] for r in counted.where("c > 1").where(resembles("word")).orderBy(F.desc("c"), "word").limit(20 * max_terms).collect()] if terms else []
    ordinary = sorted({*ordinary} - {*lexicon, *MENTIONS})
    entries = [*lexicon, *MENTIONS, *ordinary]
    values = np.array([r["odds"] for r in terms] + [MENTION] * len(MENTIONS) + [PLAIN] * len(ordinary))
    model = ToxicityModel(Matcher.build(entries, tolerant + [False] * (len(entries) - len(lexicon))), values, np.zeros(5))
    sent = counted.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            x = np.concatenate([sent.value.evidence(p) for p in in_portions(part.column(1).to_pylist())]) if part.num_rows else np.zeros((0, 4))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(x), pa.list_(pa.float64()))], ["toxic", "evidence"])

    rows = sorted(sample.mapInArrow(batches, "toxic int, evidence array<double>").collect())
    if not rows:
        return model
    actual = labels.where("doc_id is not null and toxic is not null").agg(F.mean((F.col("toxic") == 1).cast("double"))).first()[0]
    y = np.array([r["toxic"] for r in rows], float)
    of = np.where(y == 1, actual / max(y.mean(), 1e-9), (1 - actual) / max(1 - y.mean(), 1e-9))  # the sample holds more toxic ones
    model.weights = _fit(np.array([r["evidence"] for r in rows]), y, of)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with toxicity_score (0 to 1, higher is more toxic) in place of a column of that name.

    Whole texts are read. Null and empty texts are scored as texts without any term.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(sent.value.score(p) for p in in_portions(texts.to_pylist()))]))

    return docs.withColumn("toxicity_score", score("text"))
