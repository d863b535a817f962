"""Hard negatives for contrastive training, by coordinate pruning in buckets of equal length.

An anchor's positives are the nearest vectors of its own label, its hard negatives the nearest ones of
other labels that still lie a margin below a positive. Both are searches for large inner products.

The vectors of a block are sorted by length and cut into buckets. No vector of a bucket can score more
than the anchor's length times the longest length, which ends the search early. Within a bucket, a
product above the anchor's present limit needs a small angle, and so a value near the anchor's own on
every coordinate. The bucket keeps each coordinate sorted: the feasible range on the anchor's largest
(focus) coordinates selects vectors, and only those in all ranges are compared exactly. Where the
ranges select most of a bucket, comparing all of it costs less. Nothing is approximate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.sources.tables import read_table

#: Vectors, and anchors, that one task compares.
BLOCK = 20_000
BUCKET = 2048
#: Anchors compared with a bucket at once.
ANCHORS = 512
FOCUS = 5
#: If a range selects at most this share of a bucket, candidates are looked up instead of all compared.
SELECTIVE = 0.1
#: Stands for "not found"; no inner product is as low.
NONE = np.iinfo(np.int64).min
#: Up to here products of whole numbers are exact in double precision.
EXACT = 2.0**53


@dataclass
class Bucket:
    """Vectors of similar length, by id, with their coordinates sorted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    longest: float
    units: np.ndarray  # one row for each coordinate, of vectors scaled to length 1
    order: np.ndarray
    places: np.ndarray  # units in that order

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> Bucket:
        units = np.ascontiguousarray((vectors / np.maximum(lengths, 1)[:, None]).T)
        order = np.argsort(units, axis=1)
        return cls(ids, labels, vectors, float(lengths.max()), units, order, np.take_along_axis(units, order, axis=1))

    def scores(self, anchors: np.ndarray, lengths: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Inner products with each anchor, or ``NONE`` where they are surely below the anchor's limit."""
        out = np.full((len(anchors), len(self.ids)), NONE, dtype=np.int64)
        reach = lengths * self.longest * (1 + 1e-9)
        open_rows = np.flatnonzero((limits <= reach) & (limits < np.inf))
        if not len(open_rows):
            return out
        anchors, lengths, limits, reach = anchors[open_rows], lengths[open_rows], limits[open_rows], reach[open_rows]
        focus = np.argsort(-np.abs(anchors), axis=1)[:, :FOCUS]
        near = np.arccos(np.clip(limits / np.maximum(reach, 1), 0, 1)) + 1e-6
        near[limits <= 0] = np.pi  # any angle will do
        angle = np.arccos(np.clip(np.take_along_axis(anchors, focus, axis=1) / np.maximum(lengths, 1)[:, None], -1, 1))
        low, high = np.cos(np.minimum(angle + near[:, None], np.pi)), np.cos(np.maximum(angle - near[:, None], 0))
        first, last = np.zeros(focus.shape, np.int64), np.full(focus.shape, len(self.ids))
        for c in np.unique(focus):
            at = focus == c
            first[at] = np.searchsorted(self.places[c], low[at] - 1e-9)
            last[at] = np.searchsorted(self.places[c], high[at] + 1e-9, side="right")
        best = np.argmin(last - first, axis=1) if focus.shape[1] else np.zeros(len(anchors), np.int64)
        few = (last - first).min(axis=1, initial=len(self.ids)) <= SELECTIVE * len(self.ids)
        every = np.flatnonzero(~few)
        out[open_rows[every]] = products(anchors[every], self.vectors)
        for i in np.flatnonzero(few):
            found = self.order[focus[i, best[i]], first[i, best[i]] : last[i, best[i]]]
            for c, a, b in zip(focus[i], low[i], high[i]):
                found = found[(self.units[c, found] >= a - 1e-9) & (self.units[c, found] <= b + 1e-9)]
            out[open_rows[i], found] = products(anchors[i : i + 1], self.vectors[found])[0]
        return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of whole-number rows, exactly."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), dtype=np.int64)
    if a.shape[1] * np.abs(a).max() * np.abs(b).max() < EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def buckets_of(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """Buckets from the longest vectors to the shortest."""
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    parts = [order[i : i + BUCKET] for i in range(0, len(order), BUCKET)]
    parts = [p[np.argsort(ids[p], kind="stable")] for p in parts]
    return [Bucket.of(ids[p], labels[p], vectors[p], lengths[p]) for p in parts]


def merge_best(scores: np.ndarray, ids: np.ndarray, best: np.ndarray, best_ids: np.ndarray) -> None:
    """Put the highest of ``scores`` into ``best`` (a row for each anchor), ties by the smaller id.

    ``ids`` rise, so the first of equal scores is the one to take. ``scores`` is used up.
    """
    k, rows = best.shape[1], np.arange(len(scores))
    new, new_ids = np.full(best.shape, NONE), np.zeros(best.shape, np.int64)
    for i in range(min(k, scores.shape[1])):
        top = scores.argmax(axis=1)
        new[:, i], new_ids[:, i] = scores[rows, top], ids[top]
        scores[rows, top] = NONE
    both, both_ids = np.hstack([best, new]), np.hstack([best_ids, new_ids])
    order = np.lexsort((both_ids, ~both))[:, :k]
    best[:], best_ids[:] = np.take_along_axis(both, order, axis=1), np.take_along_axis(both_ids, order, axis=1)


def positives(buckets: list[Bucket], ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best other vectors for each anchor, ``NONE`` where there are fewer."""
    best, best_ids = np.full((len(ids), k), NONE), np.zeros((len(ids), k), np.int64)
    lengths = np.sqrt((vectors**2).sum(axis=1))
    for bucket in buckets:
        limits = np.where(best[:, -1] > NONE, best[:, -1], -np.inf)
        scores = bucket.scores(vectors, lengths, limits)
        scores[ids[:, None] == bucket.ids] = NONE
        merge_best(scores, bucket.ids, best, best_ids)
    return best, best_ids


def negatives(
    buckets: list[Bucket], labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and each of its score ranges ``low`` to ``high``, scores and ids of the ``k`` best
    vectors of other labels in the range. A range whose end lies below its start is empty."""
    n, ranges = low.shape
    best, best_ids = np.full((ranges, n, k), NONE), np.zeros((ranges, n, k), np.int64)
    lengths = np.sqrt((vectors**2).sum(axis=1))
    for bucket in buckets:
        wanted = np.where(low <= high, np.maximum(low, best[:, :, -1].T), np.inf)
        scores = bucket.scores(vectors, lengths, wanted.min(axis=1))
        scores[labels[:, None] == bucket.labels] = NONE
        for i in range(ranges):
            inside = (scores >= low[:, i, None]) & (scores <= high[:, i, None])
            rows = np.flatnonzero(inside.any(axis=1))
            if len(rows):
                held, held_ids = best[i, rows], best_ids[i, rows]
                merge_best(np.where(inside[rows], scores[rows], NONE), bucket.ids, held, held_ids)
                best[i, rows], best_ids[i, rows] = held, held_ids
    return best, best_ids


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    flat = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    return table["id"].to_numpy(), table["label"].to_numpy(), flat


def _find_positives(k: int):
    def run(data: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] for _ in range(3)]
        if len(data) and len(anchors):
            buckets, (ids, _, vectors) = buckets_of(*_columns(data)), _columns(anchors)
            for i in range(0, len(ids), ANCHORS):
                own = ids[i : i + ANCHORS]
                best, best_ids = positives(buckets, own, vectors[i : i + ANCHORS], k)
                found = best > NONE
                for x, y in zip(out, (np.broadcast_to(own[:, None], best.shape), best_ids, best)):
                    x.append(y[found])
        return pa.table([np.concatenate(x) for x in out], ["anchor_id", "positive_id", "positive_score"])

    return run


def _find_negatives(most: int, k: int, low: int, high: int):
    names = ["anchor_id", "positive_rank", "negative_id", "negative_score"]

    def run(data: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] for _ in names]
        if len(data) and len(anchors):
            buckets, (ids, labels, vectors) = buckets_of(*_columns(data)), _columns(anchors)
            starts, ends = np.ones((len(ids), most), np.int64), np.zeros((len(ids), most), np.int64)
            for i, scores in enumerate(anchors["scores"].to_pylist()):
                starts[i, : len(scores)] = [-(-low * s // 100) for s in scores]
                ends[i, : len(scores)] = [high * s // 100 for s in scores]
            for i in range(0, len(ids), ANCHORS):
                part = slice(i, i + ANCHORS)
                best, best_ids = negatives(buckets, labels[part], vectors[part], starts[part], ends[part], k)
                rank, row, place = np.nonzero(best > NONE)
                for x, y in zip(out, (ids[part][row], rank + 1, best_ids[rank, row, place], best[rank, row, place])):
                    x.append(y)
        return pa.table([np.concatenate(x) for x in out], names)

    return run


def _meet(data: DataFrame, anchors: DataFrame, keys: list[str]):
    """Every anchor with every vector that agrees in ``keys``, in blocks of bounded size."""
    data_blocks, anchor_blocks = (max(1, -(-x.count() // BLOCK)) for x in (data, anchors))

    def dealt(x: DataFrame, mine: str, blocks: int, other: str, others: int):
        each = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        share = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        return x.select("*", F.size("vector").alias("size"), share.alias(mine), each.alias(other)).groupBy(*keys, "size", "data_block", "anchor_block")

    return dealt(data, "data_block", data_blocks, "anchor_block", anchor_blocks).cogroup(
        dealt(anchors, "anchor_block", anchor_blocks, "data_block", data_blocks)
    )


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """The hard negatives of each anchor for each of its positives.

    Both tables have ``id`` and ``label`` (whole numbers) and ``vector`` (array of whole numbers). The score of
    a vector is its inner product with the anchor; higher ones come first, ties by the smaller id. Positives are the
    first ``n_positives`` other vectors of the anchor's label. Negatives are the first ``n_negatives`` of other labels
    that score from ``low`` to ``high`` percent of the positive; below a negative score there are none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``
    and ``positive_rank``. Rows with a null id, label, vector or component take no part. Vectors are compared with
    those of the same number of dimensions. Vectors of the anchor's own id are never its positives; one row counts of
    anchors that share an id, and each row of other vectors. Other columns are ignored, an empty table gives an empty
    result. Scores must fit a bigint.
    """
    sound = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    vectors, anchors = (
        x.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector")).where(sound)
        for x in (vectors, anchors)
    )
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    near = _meet(vectors, anchors, ["label"]).applyInArrow(
        _find_positives(n_positives), "anchor_id long, positive_id long, positive_score long"
    )
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("positive_rank", place).where(F.col("positive_rank") <= n_positives)
    listed = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_rank", "positive_id", "positive_score"))).alias("positives")
    )
    # Written down, as both the search and the result need them.
    listed = anchors.join(listed, "id").checkpoint()
    searching = listed.select("id", "label", "vector", F.col("positives.positive_score").alias("scores"))
    far = _meet(vectors, searching, []).applyInArrow(
        _find_negatives(n_positives, n_negatives, low, high),
        "anchor_id long, positive_rank long, negative_id long, negative_score long",
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("negative_score"), "negative_id"))
    far = far.withColumn("rank", rank).where(F.col("rank") <= n_negatives)
    positive = F.col("positives")[F.col("positive_rank").cast("int") - 1]
    return far.join(listed.select(F.col("id").alias("anchor_id"), "positives"), "anchor_id").select(
        "anchor_id",
        positive["positive_id"].alias("positive_id"),
        "rank",
        "negative_id",
        positive["positive_score"].alias("positive_score"),
        "negative_score",
        F.col("positive_rank").cast("int").alias("positive_rank"),
    )


def run_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth vector of ``embeddings``.

    Components are scaled to whole numbers. Every seventh vector gets the next label, so that some labels are wrong, as
    in real training data.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = read_table(spark, data_dir, "embeddings").where(finite)
    vectors = vectors.select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector"))
    return hard_negatives(vectors, vectors.where("id % 50 = 0"))
