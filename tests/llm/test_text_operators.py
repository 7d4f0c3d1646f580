from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import contamination, language, packing, quality, repeated_text, shards, syncmers, url_rules
from strata.llm.suffix_array import suffix_array
from tests.llm.conftest import SCHEMA, prose, row


def test_fingerprints_follow_texts(docs, odd_rows):
    found = syncmers.edited(syncmers.with_next(docs)).select(
        "doc_id", "text", "next_text", "edited_text", "print", syncmers.likeness(F.col("print"), syncmers.fingerprint(F.col("edited_text"))).alias("near")).collect()
    assert len(found) == len(odd_rows)
    texts = {r[0]: r[1] or "" for r in odd_rows}
    for r in found:
        after = max((i for i in texts if i < r.doc_id), default=max(texts))
        assert r.next_text in (texts[after], texts[r.doc_id])  # a repeated row follows itself
        third = len(r.text) // 3
        assert r.edited_text == r.text[:len(r.text) - third] + r.next_text[:third]
    by_text = {}
    for r in found:
        assert by_text.setdefault(r.text, r.print) == r.print
        assert 0 <= r.near <= 1
    assert next(r.near for r in found if r.doc_id == 9) > 0.3


def test_next_document_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(syncmers, "ROWS_PER_RANGE", 3)
    ids = random.Random(5).sample(range(10 ** 12), 40)
    found = syncmers.with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")).collect()
    order = sorted(ids, reverse=True)
    assert {r.doc_id: r.next_text for r in found} == {a: str(b) for a, b in zip(order, order[1:] + order[:1])}


def test_syncmers_by_definition(spark):
    """An anchor's smallest pair of words stands at an edge; an inserted word moves no other anchor."""
    text = prose(8, 200)
    plain, longer = spark.createDataFrame([(text,), ("new " + text,)], "text string").select(syncmers.anchors(F.col("text"))).collect()
    assert len(plain[0]) > 40 and set(plain[0]) <= set(longer[0]) and len(longer[0]) <= len(plain[0]) + 1


def test_different_short_texts_are_not_alike(spark):
    texts = [prose(i, 5 + i % 2) for i in range(40)]
    rows = spark.createDataFrame([(a, b) for a, b in zip(texts, texts[1:])], "a string, b string")
    a, b = (syncmers.fingerprint(F.col(c)) for c in "ab")
    assert all(r.n > 0 and r.near == 0 for r in rows.select(F.size(a).alias("n"), syncmers.likeness(a, b).alias("near")).collect())


def test_a_shared_passage_has_its_anchors_at_its_place(spark):
    passage = prose(20, 400)
    rows = spark.createDataFrame([(passage,), (prose(21, 900) + " " + passage,)], "text string")
    alone, within = (r[0] for r in rows.select(syncmers.placed_anchors(F.col("text"))).collect())
    assert len(alone) > syncmers.ANCHORS and {(a.word + 900, a.hash) for a in alone} <= {(a.word, a.hash) for a in within}


def test_quality_is_learned_from_document_labels(spark):
    """Made-up junk: the same prose with signs glued to its words."""
    rows = [row(i, prose(i, 150) if i % 2 else re.sub(" ", "### ", prose(i, 150))) for i in range(120)] + [row(500, None), row(501, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (90, None)], "doc_id long, quality int")
    found = {r.doc_id: r.quality_score for r in quality.with_quality(docs, quality.train(docs, labels)).collect()}
    assert all((found[i] >= 0.5) == bool(i % 2) for i in range(120)) and found[500] == found[501] and 0 <= found[500] <= 1


def test_quality_slopes_match_differences():
    rng = np.random.default_rng(0)
    model = quality.fit([rng.random((3, quality.FEATURES))] * 4, np.array([0, 1, 1, 0.0]), steps=3)
    x, begins, labels = rng.random((9, quality.FEATURES)), np.array([0, 2, 3]), np.array([1, 0, 1.0])

    def loss():
        p = model.forward(x, begins)["score"]
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, slope in model.slopes(x, begins, labels).items():
        weight = model.weights[name].reshape(-1)
        weight[0] += 1e-5
        above = loss()
        weight[0] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(slope.reshape(-1)[0], abs=1e-6)
        weight[0] += 1e-5


def test_languages(spark, empty, docs):
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["ção", "ões", "lh"]}
    rng = random.Random(1)
    texts = [(lang, " ".join("".join(rng.choices(s, k=3)) for _ in range(40))) for lang, s in syllables.items() for _ in range(30)]
    frame = spark.createDataFrame([row(i, t, lang) for i, (lang, t) in enumerate(texts)], SCHEMA)
    model = language.train(frame.where("doc_id % 5 != 0"))
    assert all(r.lang_pred == r.lang and r.lang_score > 0.9 for r in language.identify(frame, model).collect())
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert {i for i, x in odd.items() if x == "und"} == {5, 6, 7, 14}
    assert {r.lang_pred for r in language.identify(docs, language.train(empty)).collect()} == {"und"}


def test_copies_do_not_crowd_out_a_languages_texts(spark):
    texts = [("aa", "ka to mi " * 9)] * 400 + [("bb", f"schung ver {prose(i, 5)}") for i in range(40)]
    model = language.train(spark.createDataFrame([row(i, t, lang) for i, (lang, t) in enumerate(texts)], SCHEMA), documents_per_language=4)
    assert model.predict(b"to mi ka to mi")[0] == "aa"
    once = language.train(spark.createDataFrame([row(1, texts[0][1], "aa")], SCHEMA))
    copied = language.train(spark.createDataFrame([row(i, texts[0][1], "aa") for i in range(50)], SCHEMA))
    assert (once.costs == copied.costs).all()


def test_code_lengths_are_those_of_the_context_tree():
    """Every context's costs leave no more than one unit of probability."""
    counts = np.zeros((4, 4, 4))
    counts[1, 2, 3], counts[1, 2, 1], counts[2, 3, 1] = 3, 1, 2
    cost = language._costs(counts).reshape(4, 4, 4)
    assert cost[1, 2, 3] == pytest.approx(-np.log2(3 / 6)) and cost[1, 2, 1] == pytest.approx(-np.log2(1 / 6))
    assert (np.exp2(-cost).sum(-1) <= 1 + 1e-9).all()


def test_packing(docs, odd_rows, empty):
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack(docs, ranks, 256).collect()
    expected = Counter((r[0], tuple(reference.encode(r[1] or "", add_special_tokens=False).ids) + (0,)) for r in odd_rows)
    pieces: dict = {}
    for r in found:
        pieces.setdefault(r.doc_id, {}).setdefault(r.piece, []).append(tuple(np.frombuffer(r.tokens, "<u4").tolist()))
    for (doc_id, ids), times in expected.items():
        assert all(len(p) == times for p in pieces[doc_id].values())
        assert sum((pieces[doc_id][i][0] for i in range(len(pieces[doc_id]))), ()) == ids
        assert all(len(pieces[doc_id][i][0]) == 256 for i in range(1, len(pieces[doc_id])))
    ends: Counter = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    assert packing.pack(empty, ranks).count() == 0


def test_tokenizer_on_white_space():
    tokenizer = packing.Tokenizer(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read())
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choices([" ", " ", "\n", "\t", " ", "a", "be", "'s", "7", ",", "é", "東", "<|endoftext|>"], k=rng.randint(0, 30)))
        assert np.frombuffer(tokenizer(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_plan_uses_each_piece_once_and_wastes_little():
    rng = random.Random(4)
    for _ in range(30):
        counts = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(rng.randint(0, 40))}
        used: Counter = Counter()
        for parts, times in packing.plan(counts, 100):
            assert sum(parts) <= 100 and times > 0
            for p in parts:
                used[p] += times
        assert used == counts
    many = {length: 100 for length in range(1, 101)}
    assert sum(times for _, times in packing.plan(many, 100)) <= 1.01 * sum(k * n for k, n in many.items()) / 100


def test_suffix_array_equals_sorted_suffixes():
    rng = np.random.default_rng(1)
    for i in range(200):
        data = rng.integers(0, rng.integers(1, 6), rng.integers(1, 120)).astype(np.uint8)
        data = np.tile(data[:5], 20) if i % 4 == 0 else data
        assert suffix_array(data, 10 ** 6).tolist() == sorted(range(len(data)), key=lambda k: data.tobytes()[k:])


def test_repeated_text_goes_byte_for_byte(docs, odd_rows, empty):
    texts = [(r[0], (r[1] or "").encode()) for r in odd_rows]
    counts = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, t in texts:
        gone = set()
        for i in range(len(t) - 199):
            if counts[t[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        expected[doc_id, bytes(b for i, b in enumerate(t) if i not in gone)] += 1
    found = repeated_text.without_repeated_text(docs.withColumn("removed", F.lit("own")), 200).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == expected
    assert repeated_text.without_repeated_text(empty).count() == 0


def test_a_short_phrase_in_common_is_not_searched(spark):
    phrase = "a phrase of some thirty characters "
    texts = [(i, i, prose(300 + i, 60) + phrase + prose(400 + i, 60)) for i in range(40)]
    keyed = spark.createDataFrame([*texts, (40, 40, texts[0][2][100:350])], "text_key long, doc_id long, text string")
    spans, _ = repeated_text._shared_anchors(keyed, 200)
    assert {r.text_key for r in spans.collect()} == {0, 40}


def test_anchors_are_filtered_without_losing_any(spark):
    rows = spark.range(-3000, 3000).select((F.col("id") * 1_000_003).alias("anchor"), "id")
    wanted = rows.where("id % 10 = 0")
    left = {r.id for r in repeated_text._maybe_among(rows, wanted.select("anchor")).collect()}
    assert left >= set(range(-3000, 3000, 10)) and len(left) < 700


def test_a_passage_that_most_documents_share_changes_nothing(spark):
    rng, shared = random.Random(8), prose(50, 120)
    texts = [prose(100 + i, rng.randint(1, 30)) + shared[rng.choice([0, 0, 7, 90]):rng.choice([420, 500, 500])] + prose(rng.randrange(200, 204), 40)
             for i in range(60)]
    data = [t.encode() for t in texts]
    counts = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    expected = {i: {k for at in range(len(t) - 199) if counts[t[at:at + 200]] > 1 for k in range(at, at + 200)} for i, t in enumerate(data)}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    keys = {r.k: r.doc_id for r in docs.select("doc_id", F.xxhash64("text").alias("k")).collect()}
    for crowd in (5, 1000):
        found = {keys[r.text_key]: {k for s in r.spans for k in range(s.a, s.b)} for r in repeated_text.repeated_spans(docs, 200, crowd).collect()}
        assert found == {i: gone for i, gone in expected.items() if gone}


def _one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k:] == b[k + 1:] or a[k + 1:] == b[k:]



def _distance(a: str, b: str) -> int:
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row_ = [i]
        for j, y in enumerate(b, 1):
            row_.append(min(before[j] + 1, row_[-1] + 1, before[j - 1] + (x != y)))
        before = row_
    return before[-1]


def test_benchmark_passages(spark, docs, odd_rows, empty):
    items = [("a", prose(1, 40)), ("b", "ONE"), ("b", prose(2, 15)), ("c", None), ("d", " ! "), ("e", prose(99, 20))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))

    windows = {(tuple(w[i:i + 13]), k) for k, t in items if (w := words(t)) for i in range(max(1, len(w) - 12))}
    expected = Counter()
    for doc_id, text, *_ in odd_rows:
        own, hit, names = words(text), set(), set()
        for window, name in windows:
            for i in range(len(own) - len(window) + 1):
                if own[i] == window[0] and tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names.add(name)
        expected[doc_id, len(own), len(hit), tuple(sorted(names)), bool(hit) and 20 * len(hit) >= len(own)] += 1
    found = contamination.judged(contamination.find_passages(docs, benchmark)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found) == expected
    clean = contamination.without_benchmark(docs.withColumn("matches", F.lit(1)), benchmark)
    assert clean.columns == [*docs.columns, "matches"]
    assert Counter(r.doc_id for r in clean.collect()) == Counter(k[0] for k, n in expected.items() if not k[4] for _ in range(n))
    assert contamination.find_passages(docs, benchmark.limit(0)).count() == docs.count()
    assert contamination.find_passages(empty, benchmark).count() == 0


def test_shards_are_even_and_gapless(spark, empty):
    rows = [row(i, "copy " * 20 if i % 3 == 0 else prose(i, 20)) for i in range(900)] + [row(5000, None), row(5000, None)]
    found = shards.histogram_shards(spark.createDataFrame(rows, SCHEMA), 6).collect()
    by_shard: dict = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r)
    sizes = [sum(r.size for r in x) for x in by_shard.values()]
    assert len(found) == len(rows) and len(sizes) == 6 and max(sizes) < 1.03 * min(sizes)
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by_shard.values())
    assert shards.histogram_shards(empty, 6).count() == 0


def test_url_rules(spark):
    rules = [url_rules.Rule("block", "net", "/"), url_rules.Rule("allow", "fine.net", "/en/"), url_rules.Rule("block", "x.org", "/a")]
    rng = random.Random(9)
    urls = [None, "", "no scheme", "http://", "http://net", "http://NET/", "ftp://a.b.net?x/", "://x.org/abc", "http://evilnet/"] + [
        "https://" + ".".join(rng.choices(["www", "fine", "x", "y"], k=rng.randint(1, 3))) + rng.choice([".net", ".org"]) + rng.choice(["/en/1", "/a", "/b#c", "", "?q"])
        for _ in range(300)]
    found = url_rules.judge(spark.createDataFrame([(u, "own") for u in urls], "url string, rule string"), rules).collect()
    assert len(found) == len(urls)
    for r in found:
        host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", r.url or "").groups("")
        fits = [(len(x.key), x.key, x.verdict) for x in rules if f".{host.lower()}".endswith(f".{x.host}") and path.startswith(x.path)]
        assert (r.host, r.path, r.rule, r.verdict) == (host.lower(), path, *(max(fits)[1:] if fits else (None, "allow")))


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(20_000).selectExpr("cast(id as string) as key")
    cascade = url_rules.build_cascade(universe.where("key % 7 = 0"), universe)
    assert len(cascade.levels) > 1
    assert universe.where(cascade.holds(F.col("key")) != F.expr("key % 7 = 0")).count() == 0


def test_pipeline_steps_keep_clean_documents(spark, docs, tmp_path):
    from strata.llm import pipeline

    spark.createDataFrame([("a", prose(3, 30_000))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    known = pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert {r.doc_id for r in known.collect()} == {1, 2, 3, 4, 8, 9, 10, 11, 12, 13}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in pipeline.keep_known_languages(spark, unlabelled, "").collect()) == sorted(r.doc_id for r in known.collect())
    left = pipeline.drop_benchmark_passages(spark, pipeline.drop_near_duplicates(spark, pipeline.drop_repeated_lines(spark, known, ""), ""), str(tmp_path))
    assert left.columns == docs.columns
    assert {1, 4, 8, 10, 12} <= {r.doc_id for r in left.collect()} and 9 not in {r.doc_id for r in left.collect()}
    assert pipeline.pack_sequences(spark, left, "").count() > 0
