"""Recall of the vector search against a comparison of all pairs, for vectors of all kinds of lengths."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from monsoon.llm import collision_search as cs


def made_up_vectors(kind):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((20_000, 64))
    if kind != "normal":
        x /= np.sqrt((x**2).sum(axis=1))[:, None]
    if kind == "log-normal lengths":
        x *= np.exp(0.5 * rng.standard_normal(len(x)))[:, None]
    if kind.startswith("one longer"):
        x[7] *= float(kind.split()[-1])
    return x


@pytest.mark.parametrize("kind", ["equal", "normal", "log-normal lengths", "one longer by 10", "one longer by 100"])
def test_recall(kind):
    vectors = made_up_vectors(kind)
    ids = np.arange(len(vectors))
    indexes = cs.indexes_by_length(ids, vectors, cs.COMPARED)
    hits = 0
    for own in range(0, 20_000, 500):
        scores = vectors @ vectors[own]
        scores[own] = -np.inf
        want = np.argsort(-scores, kind="stable")[:20]
        hits += len(np.intersect1d(cs.nearest(indexes, vectors[own], own, 20)[0], want))
    assert hits / (40 * 20) >= 0.9


def test_comparing_all_is_exact_and_odd_tables_are_handled(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(v) for v in rng.standard_normal(6)]) for i in range(900)] + [(5000, None), (5001, [0.0] * 6), (5002, [float("nan")] * 6)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").select("*", F.lit(1).alias("size"), F.lit("x").alias("data_block"))
    held = np.array([v for _, v in rows[:900]])
    found = cs.nearest_vectors(vectors, vectors.where("id < 30"), k=5, compared=1.0).collect()
    want = {own: [i for i in np.argsort(-(held @ held[own]), kind="stable") if i != own][:5] for own in range(30)}
    assert {own: [r.id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == own] for own in want} == want
    empty = vectors.where("false")
    assert cs.nearest_vectors(empty, empty).count() == cs.nearest_vectors(vectors, empty).count() == 0
