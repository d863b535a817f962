"""Approximate nearest neighbours by collision counting over single projections.

Every vector is projected on a number of random lines, and each line keeps its projections sorted.
A query opens a window around its own projection on every line; a vector that falls into enough
windows at once has collided often and is compared exactly. The windows widen step by step (virtual
rehashing), so one index serves every search radius, until enough vectors have been compared.

The nearest vectors are those with the largest inner product. One more coordinate gives all
vectors of an index the same length, which turns that into a search for the smallest distance. As that
coordinate must not outweigh the others, vectors of unlike lengths are indexed apart, the longest first; an
index whose longest vector cannot reach a query's present results is passed over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.sources.tables import read_table

#: Vectors or queries in one block.
BLOCK = 20_000
LINES = 65
#: Lines on which a vector must collide to be compared.
COLLISIONS = 45
#: An index holds vectors up to this much shorter than its longest.
SHORTER = 0.85
#: At least so many vectors are compared: this share of an index, and so many for each one wanted.
COMPARED = 0.12
COMPARED_EACH = 20
#: Each round widens the windows by this factor.
WIDEN = 1.05
#: Half the width of the first windows, as a share of the longest vector.
FIRST_HALF = 1.3


def spread_lines(dimensions: int, seed: int) -> np.ndarray:
    """``LINES`` random directions. As many as there are dimensions stand at right angles to each
    other, so that no two of them tell the same."""
    rng = np.random.default_rng(seed)
    turns = [np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0] for _ in range(-(-LINES // dimensions))]
    return np.concatenate(turns)[:LINES] * np.sqrt(dimensions)


class CollisionIndex:
    """Sorted projections of vectors of similar length; ``compared`` is the share that is compared at least."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, compared: float, lines: np.ndarray):
        self.ids, self.vectors, self.compared = ids, vectors, compared
        norms = np.sqrt((vectors**2).sum(axis=1))
        self.longest = float(norms.max())
        rest = np.sqrt(np.maximum(self.longest**2 - norms**2, 0))
        self.lines = lines
        places = self.lines @ np.column_stack([vectors, rest]).T
        self.order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, self.order, axis=1)

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Vectors that collide with ``query`` on enough lines, at least as many as wanted."""
        n = len(self.vectors)
        enough = COMPARED_EACH * wanted + int(self.compared * n)
        if enough >= n:
            return np.arange(n)
        centre = self.lines[:, :-1] @ (query * (self.longest / np.sqrt((query**2).sum())))
        half = self.longest * FIRST_HALF
        low = np.array([np.searchsorted(p, c - half) for p, c in zip(self.places, centre)])
        high = np.array([np.searchsorted(p, c + half, side="right") for p, c in zip(self.places, centre)])
        # most vectors lie in most of the first windows, so those outside are counted
        outside = [x for order, a, b in zip(self.order, low, high) for x in (order[:a], order[b:])]
        counts = LINES - np.bincount(np.concatenate(outside), minlength=n)
        while True:
            found = np.flatnonzero(counts >= COLLISIONS)
            if len(found) >= enough:
                return found
            half *= WIDEN
            new = []
            for i, (places, order, c) in enumerate(zip(self.places, self.order, centre)):
                a, b = np.searchsorted(places, c - half), np.searchsorted(places, c + half, side="right")
                new += [order[a : low[i]], order[high[i] : b]]
                low[i], high[i] = a, b
            counts += np.bincount(np.concatenate(new), minlength=n)


def indexes_by_length(ids: np.ndarray, vectors: np.ndarray, compared: float, seed: int = 8) -> list[CollisionIndex]:
    """Indexes of vectors of similar length, from the longest to the shortest."""
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    lines = spread_lines(vectors.shape[1] + 1, seed)
    out, start = [], 0
    while start < len(order):
        end = int(np.searchsorted(-lengths[order], -SHORTER * lengths[order[start]], side="right"))
        out.append(CollisionIndex(ids[order[start:end]], vectors[order[start:end]], compared, lines))
        start = end
    return out


def nearest(indexes: list[CollisionIndex], query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` nearest vectors found, without the query's own."""
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    length = np.sqrt((query**2).sum())
    for index in indexes:
        if len(scores) == k and length * index.longest * (1 + 1e-9) < scores[-1]:
            break
        found = index.candidates(query, k + 1)
        found = found[index.ids[found] != own]
        ids = np.concatenate([ids, index.ids[found]])
        scores = np.concatenate([scores, (index.vectors[found] * query).sum(axis=1)])
        best = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[best], scores[best]
    return ids, scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _search(k: int, compared: float):
    def run(data: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if len(data) and len(queries):
            indexes = indexes_by_length(data["id"].to_numpy(), _matrix(data["vector"]), compared)
            for own, query in zip(queries["id"].to_numpy(), _matrix(queries["vector"])):
                near, scores = nearest(indexes, query, own, k)
                for x, y in zip(out, (np.full(len(near), own), near, scores)):
                    x.append(y)
        kinds = (np.int64, np.int64, np.float64)
        return pa.table([pa.array(np.concatenate(x) if x else np.zeros(0, t)) for x, t in zip(out, kinds)], ["query_id", "id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, compared: float = COMPARED) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both tables have ``id`` (bigint) and ``vector`` (array of numbers). A query is not its own
    neighbour. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score`` (the inner product in
    double precision), ties by the smaller id. At least the share ``compared`` of each index is compared
    exactly; with 1 no nearer vector is missed.

    Vectors that are null, empty, all zero, or that hold a null or a value that is not finite, take
    no part. Vectors are compared with those of as many dimensions only. Rows that repeat an id are vectors of their
    own. Other columns are ignored, and an empty table gives an empty result.
    """
    spoilt = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.size("vector").cast("int") > 0
    usable = sound & ~spoilt & F.exists("vector", lambda x: x != 0)
    vectors, queries = (
        x.select("id", F.col("vector").cast("array<double>").alias("vector")).where(usable & F.col("id").isNotNull())
        for x in (vectors, queries)
    )
    data_blocks, query_blocks = (max(1, -(-x.count() // BLOCK)) for x in (vectors, queries))

    def dealt(x: DataFrame, mine: str, blocks: int, other: str, others: int) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return x.select("*", F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(mine), each.alias(other))

    keys = ["size", "data_block", "query_block"]
    left = dealt(vectors, "data_block", data_blocks, "query_block", query_blocks).groupBy(*keys)
    right = dealt(queries, "query_block", query_blocks, "data_block", data_blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(_search(k, compared), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)


def run_collision_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("id % 20 = 0"), k=20).withColumnRenamed("id", "vec_id")
