"""Sets of word shingles, and the exact comparison of documents by them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from monsoon.llm import textbytes as tb
from monsoon.llm.groups import id_filter, links_within, whole_groups
from monsoon.session import run_dir


def shingle_sets(part: tb.Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, ordered by row and hash, and each row's range of them.

    A shingle is ``size`` consecutive words, A-Z in lower case; a row with fewer words has all its
    words as one shingle.
    """
    words = tb.find_words(tb.Slice(part.first, tb.lower_ascii(part.data), part.offsets), tb.NOT_SPACE)
    first, hashes = tb.sequence_hashes(words, size)
    rows = tb.row_of(words.rows, first)
    counts = np.diff(words.rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = np.concatenate([hashes, tb.range_hashes(words.hashes, words.rows[short], words.rows[short + 1])])
    rows = np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(part) + 1))


def _set_rows(size: int, keep: Callable[[pa.RecordBatch], pa.RecordBatch]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(keep, batches):
            for part in tb.text_slices(batch["text"]):
                hashes, limits = shingle_sets(part, size)
                places = pa.py_buffer((limits * 8).astype(np.int32))
                held = pa.Array.from_buffers(pa.binary(), len(part), [None, places, pa.py_buffer(hashes.tobytes())])
                yield pa.RecordBatch.from_arrays([batch["id"].slice(part.first, len(part)), held], ["id", "shingles"])

    return run


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Union-find over sorted shingle sets: for each set the first set of its component.

    Two sets are linked if 100 * shared shingles >= percent * all their shingles. One set after
    another is compared with all others at once. That goes on until the sets not yet taken lie in
    one component, as then every pair across components has been compared.
    """
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(n), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    group = np.cumsum(np.concatenate([[True], np.diff(values[order].view(np.int64)) != 0])) - 1 if len(values) else order
    where = np.empty(len(values), dtype=np.int64)
    where[order] = group  # which distinct shingle each entry is
    begins = np.searchsorted(group, np.arange(group[-1] + 2)) if len(values) else np.zeros(1, np.int64)
    holders = owner[order]
    limits = np.concatenate([[0], np.cumsum(sizes)])
    root, left = np.arange(n), np.ones(n, dtype=bool)
    while True:
        waiting = np.flatnonzero(left)
        if len(waiting) == 0 or (root[waiting] == root[waiting[0]]).all():
            return root
        commonness = np.bincount(root[waiting], minlength=n)
        i = waiting[np.argmin(commonness[root[waiting]])]
        left[i] = False
        mine = where[limits[i] : limits[i + 1]]
        spans = begins[mine + 1] - begins[mine]
        at = np.repeat(begins[mine] - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
        shared = np.bincount(holders[at], minlength=n)
        near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))
        joined = np.unique(root[near])
        root[np.isin(root, joined)] = joined[0]


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            keys = table["block"].to_numpy()
            ids = table["id"].to_numpy()
            sets = [np.frombuffer(x, dtype=np.uint64) for x in table["shingles"].to_pylist()]
            opens = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            a, b = [], []
            for start, end in zip(opens, [*opens[1:], len(keys)]):
                if end - start > 1:
                    order = start + np.argsort(ids[start:end], kind="stable")
                    root = linked_roots([sets[i] for i in order], percent)
                    a.append(ids[order])
                    b.append(ids[order][root])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def confirmed_links(texts: DataFrame, members: DataFrame, size: int, percent: int, most: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar documents of each candidate group, compared on full sets.

    ``texts`` has ``id`` and ``text``, ``members`` the ``group`` and ``id`` of each candidate. Only texts of
    candidates leave the task that reads them, as sets. ``most`` documents are compared in one block.
    """
    path = f"{run_dir(texts.sparkSession, 'shingle-sets')}/sets"
    schema = "id long, shingles binary"
    place, keep = id_filter(members.select("id"))
    texts.withColumn("place", place).mapInArrow(_set_rows(size, keep), schema).write.parquet(path)
    return links_within(members, texts.sparkSession.read.schema(schema).parquet(path), _links(percent), most)
