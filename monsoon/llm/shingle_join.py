"""Exact similarity join on word shingles with signature trees.

Two documents that share most of their shingles also share one among the rarest few of each (prefix
filter). Documents are therefore filed under those shingles, and only documents filed together are compared.

The documents of a file form a signature tree. A leaf is one document: its number of shingles and a
bitmap of their hashes. A node above holds the bitmaps of its leaves combined by OR, and the range of their
sizes. Two trees, or two parts of one, are traversed together: the bits that both nodes have set, and
the shingles that share a bit with another, bound the overlap of any two documents below them. A pair of nodes
that cannot reach the overlap asked for is dropped with all that lies below. The few pairs of leaves
that are left are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm import textbytes as tb
from monsoon.operators.components import connected_components
from monsoon.llm.groups import links_within, whole_groups
from monsoon.llm.shingles import confirmed_links, shingle_sets
from monsoon.session import run_dir
from monsoon.sources.tables import read_table

#: Shingles are counted in so many buckets to tell rare from common ones.
BUCKETS = 1 << 18
#: Children of a node.
FAN = 8
#: Pairs of nodes that are looked at together.
PAIRS = 1 << 16
#: Documents in one tree, and in one block of full sets; larger groups are split.
TREE_DOCS = 4000
BLOCK_DOCS = 1000


def _count_shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in tb.text_slices(batch["text"]):
                hashes, _ = shingle_sets(part, size)
                counts += np.bincount((hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    return run


def commonness(texts: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each bucket are over all texts: twice the logarithm of their number."""
    counts = texts.select("text").mapInArrow(_count_shingles(size), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, dtype=np.uint8)
    out[counts["bucket"].to_numpy()] = 2 * np.log2(1 + counts["n"].to_numpy())
    return out


def rarest(hashes: np.ndarray, limits: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each row, as many as it takes to share one with every similar row.

    Returns them with the limits of each row. All rows use the same order, whatever the counts say.
    """
    counts = np.diff(limits)
    rows = np.repeat(np.arange(len(counts)), counts)
    level = common[(hashes % np.uint64(BUCKETS)).astype(np.int64)].astype(np.uint64)
    order = np.lexsort((level << np.uint64(56) | tb.mix(hashes) >> np.uint64(8), rows))
    needed = np.where(counts > 0, counts + (-percent * counts) // 100 + 1, 0)
    first = (np.arange(len(hashes)) - limits[:-1][rows]) < needed[rows]
    return hashes[order][first], np.concatenate([[0], np.cumsum(needed)])


def map_bits(counts: np.ndarray) -> np.ndarray:
    """Bits in the map of a set: the power of two that is at least twice its size, and 64 at least."""
    return np.int64(1) << np.maximum(np.ceil(np.log2(np.maximum(2 * counts, 1))), 6).astype(np.int64)


def bitmaps(hashes: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each row's bitmap, one after the other, and their limits."""
    bits = map_bits(np.diff(limits))
    ends = np.concatenate([[0], np.cumsum(bits)])
    rows = np.repeat(np.arange(len(bits)), np.diff(limits))
    held = np.zeros(ends[-1], dtype=bool)
    held[ends[rows] + (tb.mix(~hashes).view(np.int64) & (bits[rows] - 1))] = True
    return np.packbits(held, bitorder="little"), ends // 8


def _file_documents(size: int, percent: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.text_slices(batch["text"]):
                hashes, limits = shingle_sets(part, size)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (tb.mix(hashes), tb.mix(~hashes))]
                keys, key_limits = rarest(hashes, limits, common, percent)
                maps, map_limits = bitmaps(hashes, limits)
                held = [None, pa.py_buffer(map_limits.astype(np.int32)), pa.py_buffer(maps.tobytes())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(part.first, len(part)),
                        pa.array(np.diff(limits)),
                        *[tb.signed(s[limits[1:]] - s[limits[:-1]]) for s in sums],
                        pa.ListArray.from_arrays(pa.array(key_limits.astype(np.int32)), tb.signed(keys)),
                        pa.Array.from_buffers(pa.binary(), len(part), held),
                    ],
                    ["id", "n_shingles", "sum_a", "sum_b", "keys", "map"],
                )

    return run


class SignatureForest:
    """Signature trees of several groups of documents, level by level; level 0 holds the leaves.

    ``groups`` rise. ``root`` names for each leaf the first leaf it is connected with.
    """

    def __init__(self, groups: np.ndarray, sizes: np.ndarray, maps: np.ndarray, percent: int):
        self.percent = percent
        self.root = np.arange(len(groups))
        spare = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, spare)]
        self.children: list[np.ndarray] = []  # limits of each node's children in the level below
        self.leaves = [np.arange(len(groups) + 1)]
        while len(groups) > 1 and (groups[1:] == groups[:-1]).any():
            opens = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
            place = np.arange(len(groups)) - np.repeat(opens, np.diff(np.append(opens, len(groups))))
            starts = np.flatnonzero(place % FAN == 0)
            maps, low, high, spare = self.levels[-1]
            self.levels.append(
                (
                    np.bitwise_or.reduceat(maps, starts),
                    np.minimum.reduceat(low, starts),
                    np.maximum.reduceat(high, starts),
                    np.maximum.reduceat(spare, starts),
                )
            )
            self.children.append(np.append(starts, len(groups)))
            self.leaves.append(self.leaves[-1][self.children[-1]])
            groups = groups[starts]

    def able(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether documents below the nodes ``a`` and ``b`` may be similar."""
        maps, low, high, spare = self.levels[level]
        common = np.bitwise_count(maps[a] & maps[b]).sum(axis=1, dtype=np.int64) + np.minimum(spare[a], spare[b])
        most = np.minimum(common, np.minimum(high[a], high[b]))
        return (100 + self.percent) * most >= self.percent * (low[a] + low[b])

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (root[root] != root).any():
                root[:] = root[root]
        self.low = [np.minimum.reduceat(root, x[:-1]) for x in self.leaves]
        self.high = [np.maximum.reduceat(root, x[:-1]) for x in self.leaves]

    def pairs_below(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of children of the pairs of nodes ``a``, ``b``; each pair once if they are the same node."""
        limits = self.children[level - 1]
        n_a, n_b = limits[a + 1] - limits[a], limits[b + 1] - limits[b]
        which = np.repeat(np.arange(len(a)), n_a * n_b)
        place = np.arange(len(which)) - np.repeat(np.cumsum(n_a * n_b) - n_a * n_b, n_a * n_b)
        x, y = limits[a][which] + place // n_b[which], limits[b][which] + place % n_b[which]
        once = (x < y) | ((x == y) & (level > 1)) | (a != b)[which]
        return x[once], y[once]

    def connect(self) -> np.ndarray:
        """Connect all leaves that may be similar, directly or through others."""
        top = len(self.levels) - 1
        if top == 0:
            return self.root
        first = np.arange(len(self.root) - 1)
        limits = self.leaves[top]
        first = first[np.searchsorted(limits, first, side="right") == np.searchsorted(limits, first + 1, side="right")]
        near = self.able(0, first, first + 1)  # neighbours are often alike, which saves most of the traversal
        self.unite(first[near], first[near] + 1)
        roots = np.arange(len(limits) - 1)
        waiting = [(top, roots[i : i + PAIRS], roots[i : i + PAIRS]) for i in range(0, len(roots), PAIRS)]
        while waiting:
            level, a, b = waiting.pop()
            low, high = self.low[level], self.high[level]
            apart = np.minimum(low[a], low[b]) != np.maximum(high[a], high[b])
            a, b = a[apart], b[apart]
            fit = self.able(level, a, b)
            a, b = a[fit], b[fit]
            if level == 0:
                self.unite(a, b)
                continue
            step = max(1, PAIRS // FAN**2)
            for i in range(0, len(a), step):
                waiting.append((level - 1, *self.pairs_below(level, a[i : i + step], b[i : i + step])))
        return self.root


def similar_leaves(groups: np.ndarray, sizes: np.ndarray, maps: pa.Array, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all rows of a group that may be similar; ``groups`` rise.

    Similar sets have similar sizes, so those with maps of one width are compared, together with
    larger sets that may still match one of them; their maps are folded to that width.
    """
    bits = map_bits(sizes)
    data = np.frombuffer(maps.buffers()[2], dtype=np.uint8)
    starts = np.frombuffer(maps.buffers()[1], dtype=np.int32)[maps.offset :].astype(np.int64)
    a, b = [], []
    for width in np.unique(bits):
        rows = np.flatnonzero((bits == width) | ((bits > width) & (sizes * percent <= 50 * width)))
        own = np.zeros((len(rows), width // 64), dtype=np.uint64)
        for wide in np.unique(bits[rows]):
            at = np.flatnonzero(bits[rows] == wide)
            held = data[starts[rows[at], None] + np.arange(wide // 8)].view(np.uint64)
            own[at] = np.bitwise_or.reduce(held.reshape(len(at), wide // width, width // 64), axis=1)
        word = (own != 0).argmax(axis=1)
        lowest = own[np.arange(len(rows)), word]
        order = np.lexsort((lowest & (~lowest + np.uint64(1)), word, groups[rows]))
        rows, own = rows[order], own[order]
        root = SignatureForest(groups[rows], sizes[rows], own, percent).connect()
        joined = np.flatnonzero(root != np.arange(len(root)))
        a.append(rows[joined])
        b.append(rows[root[joined]])
    return np.concatenate(a), np.concatenate(b)


def _traverse(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            ids = table["id"].to_numpy()
            maps = table["map"].combine_chunks()
            a, b = similar_leaves(table["block"].to_numpy(), table["n_shingles"].to_numpy(), maps, percent)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return run


def similar_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents connected by similar shingle sets, directly or through others, without any missed link.

    Two documents are linked if they share at least ``percent`` of all distinct shingles of the
    two. Returns ``id``, ``n_shingles`` and ``component_id`` (the smallest id it is connected with) for
    each row of ``docs``.

    A null text, or one without words, has no shingles and is linked with nothing. Rows that share
    an id count as one document with the links of each. A row without an id gets no component.
    Other columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    path = f"{run_dir(spark, 'shingle-join')}/documents"
    schema = "id long, n_shingles long, sum_a long, sum_b long, keys array<long>, map binary"
    filed = _file_documents(shingle_words, percent, commonness(texts, shingle_words))
    texts.mapInArrow(filed, schema).write.parquet(path)
    filed = spark.read.schema(schema).parquet(path)

    # Equal sets need no comparison: the smallest id stands for all of them.
    same = ["n_shingles", "sum_a", "sum_b"]
    able = filed.where("id is not null and n_shingles > 0")
    classes = able.groupBy(*same).agg(F.min("id").alias("rep"))
    reps = able.join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
    keys = reps.select("id", F.explode("keys").alias("key")).repartition("key")
    # Shingles that occur in the same documents lead to the same pairs, so one of them is enough.
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("code")).where("n > 1")
    shared = shared.groupBy("n", "code").agg(F.min("key").alias("key")).select("key")
    files = keys.join(shared, "key").select(F.col("key").alias("group"), "id")
    candidates = connected_components(links_within(files, reps.select("id", "n_shingles", "map"), _traverse(percent), TREE_DOCS))

    members = candidates.select("component", "node").union(candidates.select("component", "component").distinct())
    linked = connected_components(confirmed_links(texts, members.toDF("group", "id"), shingle_words, percent, BLOCK_DOCS))
    joined = classes.join(linked.withColumnRenamed("node", "rep"), "rep", "left").select(*same, F.coalesce("component", "rep").alias("linked"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("linked", "id"))
    return filed.select("id", *same).join(joined, same, "left").select("id", "n_shingles", component.alias("component_id"))


def run_shingle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest document that each one is connected with (five-word shingles, 80 % shared)."""
    return similar_documents(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
