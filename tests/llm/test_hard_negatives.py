"""Hard negatives against a comparison of all pairs, on invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from monsoon.llm import hard_negatives as hn
from monsoon.sources.tables import read_table

SCHEMA = "id long, label int, vector array<long>"


def brute_force(rows, anchors, low=50, high=95):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[2]]
    out = set()
    for i, label, q in (r for r in rows if r[0] in anchors):
        scored = sorted((-sum(a * b for a, b in zip(q, v)), j, other) for j, other, v in rows if j != i and len(v) == len(q))
        for place, (p, j, _) in enumerate([s for s in scored if s[2] == label][:5], 1):
            fit = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:3]
            out |= {(i, j, rank, k, -p, -n, place) for rank, (n, k, _) in enumerate(fit, 1)}
    return out


def vectors_of(kind):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((400, 8))
    x /= np.sqrt((x**2).sum(axis=1))[:, None]
    if kind == "clusters":
        x = x[rng.integers(0, 12, 400)] + 0.05 * x
    if kind == "lengths":
        x *= np.exp(rng.standard_normal(400))[:, None]
    if kind == "large":
        x *= 2.0**22
    return [(i * 3 % 400, int(rng.integers(0, 4)), [int(v) for v in np.floor(256 * row)]) for i, row in enumerate(x)]


@pytest.mark.parametrize("kind", ["equal", "clusters", "lengths", "large"])
def test_matches_comparison_of_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(hn, "BLOCK", 150)
    monkeypatch.setattr(hn, "BUCKET", 32)
    monkeypatch.setattr(hn, "ANCHORS", 7)
    rows = vectors_of(kind)
    vectors = spark.createDataFrame(rows, SCHEMA).select("*", F.lit("x").alias("size"), F.lit(1).alias("rank"))
    found = hn.hard_negatives(vectors, vectors.where("id % 10 = 0")).collect()
    want = brute_force(rows, set(range(0, 400, 10)))
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_pruned_buckets_lose_nothing():
    rows = vectors_of("clusters")
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([r[2] for r in rows], dtype=float)
    lengths = np.sqrt((vectors**2).sum(axis=1))
    bucket = hn.Bucket.of(ids, labels, vectors, lengths)
    exact = vectors @ vectors.T
    for percent in (30, 90, 99.5):
        limits = np.percentile(exact, percent, axis=1)
        found = bucket.scores(vectors, lengths, limits)
        assert (found[exact >= limits[:, None]] == exact[exact >= limits[:, None]]).all()
        assert percent < 99 or (found == hn.NONE).mean() > 0.3


def test_odd_vectors(spark):
    rows = [
        (0, 1, [3, 4]), (1, 1, [3, 4]), (2, 2, [2, 3]), (3, 2, [2, 3]), (4, 1, [0, 0]), (5, 2, [0, 0]), (6, 1, [-3, -4]),
        (7, None, [3, 4]), (8, 2, None), (9, 2, [3, None]), (10, 2, [2, 3, 9]), (11, 2, []), (12, 2, [-2, -3]),
    ]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(r) for r in hn.hard_negatives(vectors, vectors.where("id < 12").union(vectors.where("id = 0"))).collect()}
    assert found == brute_force(rows, set(range(12)))
    empty = vectors.where("false")
    assert hn.hard_negatives(empty, empty).count() == hn.hard_negatives(vectors, empty).count() == 0


def test_landed_embeddings(spark, odd_dir):
    found = hn.run_hard_negatives(spark, odd_dir)
    rows = []
    for r in read_table(spark, odd_dir, "embeddings").collect():
        sound = r.embedding is not None and r.label is not None and all(x is not None and np.isfinite(x) for x in r.embedding)
        if sound:
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            rows.append((r.vec_id, label, [int(np.floor(256 * float(x))) for x in r.embedding]))
    assert {tuple(r) for r in found.collect()} == brute_force(rows, {r[0] for r in rows if r[0] % 50 == 0})
