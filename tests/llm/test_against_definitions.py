"""Learned and fuzzy text operators against direct restatements of their formulas."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from monsoon.llm import benchmark_leaks, byte_language, importance, license_notices
from monsoon.session import run_dir


def best_alignment(item, text):
    """Smith-Waterman score: 2 for a match, -1 for any edit."""
    last, best = [0] * (len(text) + 1), 0
    for a in item:
        now = [0]
        for j, b in enumerate(text, 1):
            now.append(max(0, last[j - 1] + (2 if a == b else -1), last[j] - 1, now[j - 1] - 1))
        best, last = max(best, *now), now
    return best


def edited(words, rng, rate):
    out = []
    for w in words:
        kind = rng.random() / rate
        out += [w] if kind > 1 else [] if kind < 0.33 else ["other"] if kind < 0.67 else [w, "extra"]
    return out


def test_benchmark_copies_match_aligning_everything(spark):
    # made-up words; items stand in the texts with few to many edits
    rng = random.Random(3)
    items = {i: [f"w{rng.randrange(300)}" for _ in range(rng.randint(12, 40))] for i in range(12)}
    texts = {}
    for i in range(120):
        copy = edited(items[i % 12], rng, 0.05 + 0.3 * rng.random())
        texts[i] = [f"w{rng.randrange(300)}" for _ in range(30)] + copy + [f"w{rng.randrange(300)}" for _ in range(30)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    score = {(i, j): best_alignment(item, text) / (2 * len(item)) for i, text in texts.items() for j, item in items.items()}
    got = {(r.id, r.item_id): r.score for r in benchmark_leaks.benchmark_copies(docs, rows).collect()}
    assert got == pytest.approx({k: s for k, s in score.items() if s >= 0.6})
    assert 30 < len(got) < 120


def test_importance_weights_match_their_formula(spark):
    rng = random.Random(8)
    texts = {i: "".join(rng.choice("abcd é") for _ in range(rng.randint(0, 60))) for i in range(40)}
    texts[40] = None
    good = {i: i % 3 == 0 for i in range(20)}

    def grams(text):
        data = (text or "").encode()
        for a in range(len(data) - 3):
            code = 0
            for b in data[a : a + 4]:
                code = (code * 257 + b) % 2**32
            yield (code * 2654435761) % 2**32 >> 16

    raw, target = np.ones(1 << 16), np.ones(1 << 16)
    for i, text in texts.items():
        for g in grams(text):
            raw[g] += 1
            target[g] += good.get(i, False)
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum())
    expected = {i: 1000 * float(np.mean([ratio[g] for g in grams(t)] or [0])) for i, t in texts.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("log_weight", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(g)) for i, g in good.items()], "doc_id long, quality int")
    got = {r.id: r for r in importance.select_by_importance(docs, labels).collect()}
    assert {i: r.log_weight for i, r in got.items()} == pytest.approx(expected, abs=1e-6)
    noisy = sorted((r.noisy_weight for r in got.values()), reverse=True)
    drawn = sum(r.kept for r in got.values())
    assert {i for i, r in got.items() if r.kept} == {i for i, r in got.items() if r.noisy_weight >= noisy[drawn - 1]}


def test_language_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    network = byte_language.ByteNetwork.start(["a", "b", "c"], rng)
    windows, target = rng.integers(97, 103, (7, 5)), np.array([0, 1, 2, 1, 0])

    def loss():
        chances = network.positions(windows)
        return -np.log(chances[:, target, np.arange(5)].astype(float)).mean()

    for weight, slope in zip(network.weights, network.gradients(windows, target)):
        places = np.argsort(-np.abs(slope), axis=None)[:5]
        for at in zip(*np.unravel_index(places, slope.shape)):
            kept, sides = weight[at], []
            for step in (0.01, -0.01):
                weight[at] = kept + np.float32(step)
                sides.append(loss())
            weight[at] = kept
            assert (sides[0] - sides[1]) / 0.02 == pytest.approx(slope[at], rel=0.02, abs=2e-5)


def distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(last[j - 1] + (x != y), last[j] + 1, now[-1] + 1))
        last = now
    return last[-1]


def test_notices_are_found_exactly_when_few_letters_differ():
    # made-up misspellings of a notice
    rng, notice, errors = random.Random(6), "mozilla public license", 2
    found = 0
    for _ in range(150):
        letters = list(notice)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(letters))
            letters[at] = rng.choice(["", "x", letters[at] + "y"])
        text = f"under the {''.join(letters)} and more"
        edges = [m.start() for m in re.finditer(r"\b", text)]
        near = min(distance(notice, text[a:b]) for a in edges for b in edges if a < b)
        spans = license_notices.fuzzy_spans(text.encode(), notice, errors)
        assert bool(spans) == (near <= errors), text
        for start, end, n in spans:
            assert distance(notice, text[start:end]) <= n <= errors
        found += bool(spans)
    assert 30 < found < 150


def test_own_notices_can_be_searched_for(spark):
    docs = spark.createDataFrame([(1, "House Rules aply here"), (2, "MIT license")], "doc_id long, text string")
    docs = docs.withColumn("notices", F.lit("clash")).withColumn("id", F.lit("clash"))
    got = {r.id: [tuple(n) for n in r.notices] for r in license_notices.license_notices(docs, [("house rules apply", "house", 2)]).collect()}
    assert got == {1: [("house", 0, 16, 1)], 2: []}


def test_pipeline_stages_take_odd_documents(spark, sf_tiny):
    """Invented rows: no text, empty, blank, one word, a long text, and a whole row twice."""
    columns = spark.read.parquet(f"{sf_tiny}/documents.parquet").schema
    text = " ".join(f"word{i * i % 997}" for i in range(300))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, text), (5, text), (6, text), (7, "é" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.select(*[F.col(f.name) if f.name in docs.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in columns])
    for _, stage in corpus_pipeline.STAGES[1:]:
        path = run_dir(spark, "test-stage")
        stage(spark, docs, sf_tiny).write.parquet(path)
        docs = spark.read.parquet(path)
        assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == [1, 2, 3, 4, 5, 5, 7]
    for _, stage in corpus_pipeline.STAGES:
        none = spark.createDataFrame([], columns)
        assert stage(spark, none, sf_tiny).count() == 0
