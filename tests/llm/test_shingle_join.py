"""The exact shingle join against a comparison of all pairs, on invented texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from monsoon.llm import groups, shingle_join
from monsoon.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size=5, percent=80):
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_texts():
    """Families of edited copies of all lengths, texts that share a passage, copies, and odd ones."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    passage = " ".join(word() for _ in range(30))
    rows = []
    for length in (3, 6, 9, 30, 70, 130, 260, 1200):
        base = [word() for _ in range(length)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + length // 25)):
                copy[rng.randrange(length)] = word()
            rows.append(" ".join(copy + [word() for _ in range(rng.randrange(1 + length // 8))]))
    rows += [passage + " " + " ".join(word() for _ in range(rng.randrange(40))) for _ in range(60)]
    rows += rows[5:15] + [None, "", " \t", "one", "ONE", "é ñ", "x" * 9000, "a b c d e " * 3000, "a b c d e " * 2000]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return list(zip(order, rows))


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.createDataFrame(made_up_texts(), "doc_id long, text string")
    return rows.select("*", *[F.lit("x").alias(c) for c in ("id", "key", "keys", "map", "group", "block", "place")])


def found(docs, *args):
    return {r.id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs, *args).collect()}


def test_matches_comparison_of_all_pairs(texts):
    assert found(texts) == brute_force(made_up_texts())


def test_large_groups_are_split_without_loss(texts, monkeypatch):
    monkeypatch.setattr(shingle_join, "TREE_DOCS", 4)
    monkeypatch.setattr(shingle_join, "BLOCK_DOCS", 3)
    monkeypatch.setattr(shingle_join, "PAIRS", 200)
    assert found(texts, 2, 60) == brute_force(made_up_texts(), 2, 60)


def test_trees_connect_every_similar_pair():
    rng = np.random.default_rng(3)
    for percent in (50, 80, 95):
        base = [rng.integers(0, 2**63, rng.integers(1, 400)).astype(np.uint64) for _ in range(20)]
        sets = [np.unique(b[rng.random(len(b)) < rng.choice([0.8, 0.97, 1])]) for b in base for _ in range(20)]
        sets = [s for s in sets if len(s)]
        limits = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        data, ends = shingle_join.bitmaps(np.concatenate(sets), limits)
        maps = pa.array([data[x:y].tobytes() for x, y in zip(ends, ends[1:])], pa.binary())
        group = np.sort(rng.integers(0, 4, len(sets)))
        a, b = shingle_join.similar_leaves(group, np.diff(limits), maps, percent)
        root = list(range(len(sets)))
        for _ in sets:
            for x, y in zip(a, b):
                root[x] = root[y] = min(root[x], root[y])
        for x in range(len(sets)):
            for y in range(x):
                shared = len(np.intersect1d(sets[x], sets[y]))
                if group[x] == group[y] and 100 * shared >= percent * (len(sets[x]) + len(sets[y]) - shared):
                    assert root[x] == root[y]
        assert len(set(root)) >= 15


def test_filter_keeps_every_row_asked_for(spark):
    rows = spark.range(20000).select("id", F.lit("x").alias("text"))
    place, keep = groups.id_filter(rows.where("id % 50 = 0").select("id"))
    kept = {r.id for r in rows.withColumn("place", place).mapInArrow(lambda batches: map(keep, batches), rows.schema).collect()}
    assert set(range(0, 20000, 50)) <= kept and len(kept) < 1000


def test_empty_repeated_and_nameless_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(3, text), (3, text), (2, text + " x"), (None, text)], "doc_id long, text string")
    got = sorted((r.id or 0, r.component_id) for r in shingle_join.similar_documents(docs).collect())
    assert got == [(0, None), (2, 2), (3, 2), (3, 2)]
    assert shingle_join.similar_documents(docs.where("false")).count() == 0


def test_landed_documents(spark, odd_dir):
    rows = [(r.doc_id, r.text) for r in read_table(spark, odd_dir, "documents").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.run_shingle_join(spark, odd_dir).collect()}
    assert got == brute_force(rows)
