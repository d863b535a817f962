"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

A test item that leaked into training text is rarely copied letter by letter. Three-word seeds of
each item find the passages that may hold a copy: rare ones at once, common phrases where enough of
the item's words stand around them. A local alignment by words then scores how much of the item the
passage reproduces, whatever was inserted, dropped or replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm import textbytes as tb
from monsoon.sources.tables import read_table

SEED_WORDS = 3
#: A seed is a common phrase if it occurs this many times as often as the item's median seed.
COMMON = 10
#: Test items are sent to the tasks in blocks of about this many bytes of text.
BLOCK_BYTES = 8 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
#: Alignment cells computed at once.
CELLS = 1 << 20
#: An alignment cell holds the score above these bits and the start of the passage in them.
START_BITS = 32


@dataclass
class Items:
    """Word hashes of one block of test items and the seeds that lead to them."""

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray  # distinct, sorted
    limits: np.ndarray  # seed i leads to entries limits[i] to limits[i + 1]
    item: np.ndarray
    offset: np.ndarray
    common: np.ndarray  # whether the seed is a common phrase rather than a rare one
    maybe: np.ndarray = field(repr=False)  # by the low bits of a hash: could it be a seed

    @classmethod
    def index(cls, ids: np.ndarray, words: list[np.ndarray], seeds: np.ndarray, item: np.ndarray, offset: np.ndarray):
        """Items whose seeds all count as rare."""
        order = np.argsort(seeds, kind="stable")
        distinct, begins = np.unique(seeds[order], return_index=True)
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[distinct & np.uint64(len(maybe) - 1)] = True
        return cls(ids, words, distinct, np.append(begins, len(seeds)), item[order], offset[order], np.zeros(len(seeds), dtype=bool), maybe)

    def with_counts(self, counts: np.ndarray) -> Items:
        """The same items, with the seeds marked that are common among those of their item that
        occur at all. These may be phrases of the language, or what many edited copies share."""
        of_seed = np.repeat(counts, np.diff(self.limits))
        common = np.zeros(len(of_seed), dtype=bool)
        for i in range(len(self.ids)):
            mine = np.flatnonzero((self.item == i) & (of_seed > 0))
            if len(mine):
                common[mine] = of_seed[mine] > COMMON * np.median(of_seed[mine])
        return replace(self, common=common)

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a seed, and which seed."""
        at = np.flatnonzero(self.maybe[hashes & np.uint64(len(self.maybe) - 1)])
        if not len(at) or not len(self.seeds):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        seed = np.minimum(np.searchsorted(self.seeds, hashes[at]), len(self.seeds) - 1)
        real = self.seeds[seed] == hashes[at]
        return at[real], seed[real]


def _lower_slices(column: pa.Array) -> Iterator[tuple[tb.Slice, tb.Words]]:
    """Slices of the texts in lower case, with their runs of letters and digits."""
    for part in tb.text_slices(pc.utf8_lower(column)):
        yield part, tb.find_words(part, tb.LETTERS_DIGITS)


def _seed_hashes(words: tb.Words) -> tuple[np.ndarray, np.ndarray]:
    return tb.sequence_hashes(words, SEED_WORDS)


def read_items(rows: list) -> Items:
    """Test items from collected ``(id, text)`` rows; items of under three words have no seed."""
    ids, words, seeds, item, offset = [], [], [], [], []
    texts = pa.array([r[1] for r in rows], type=pa.string())
    for part, found in _lower_slices(texts):
        first, hashes = _seed_hashes(found)
        row = tb.row_of(found.rows, first)
        seeds.append(hashes)
        item.append(part.first + row)
        offset.append(first - found.rows[row])
        words += [found.hashes[a:b] for a, b in zip(found.rows[:-1], found.rows[1:])]
    ids = np.array([r[0] for r in rows], dtype=np.int64)
    return Items.index(ids, words, *map(np.concatenate, (seeds, item, offset)))


def align(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment score of each row of ``items`` with that of ``texts``, and the text
    positions it starts at and ends before. Rows are word hashes padded with 0 (items) and 1 (texts).

    A row of the score matrix is filled at once: with a linear gap cost, the best way to reach a
    cell from the left is a running maximum. Of equally good passages the middle one is returned,
    so that searching on both sides of it halves the work.
    """
    n, width = texts.shape
    match, mismatch, gap = (x << START_BITS for x in (MATCH, MISMATCH, GAP))
    slope = -gap * np.arange(width)
    fresh = np.arange(1, width + 1)  # score 0: a passage may start at the next word
    last = np.tile(fresh, (n, 1))
    best, start, end = np.zeros((3, n), dtype=np.int64)
    for i in range(items.shape[1]):
        step = np.where(texts == items[:, i : i + 1], match, mismatch)
        step[:, 1:] += last[:, :-1]
        step = np.maximum(np.maximum(step, last + gap), fresh)
        last = np.maximum.accumulate(step + slope, axis=1) - slope
        top = last.max(axis=1) >> START_BITS
        better = np.flatnonzero(top > best)
        if len(better):
            rank = np.cumsum(last[better] >> START_BITS == top[better, None], axis=1)
            at = (2 * rank > rank[:, -1:]).argmax(axis=1)
            best[better], end[better] = top[better], at + 1
            start[better] = last[better, at] & ((1 << START_BITS) - 1)
    return best, start, end


def _padded(parts: list[np.ndarray], fill: int) -> np.ndarray:
    out = np.full((len(parts), max(map(len, parts))), fill, dtype=np.uint64)
    for row, x in zip(out, parts):
        row[: len(x)] = x
    return out


def _batches(words: tb.Words, items: Items, item: np.ndarray, low: np.ndarray, high: np.ndarray):
    """Passages ``low`` to ``high`` of similar width at a time: which, their items and their words."""
    order = np.argsort(high - low, kind="stable")
    while len(order):
        n = max(1, CELLS // max(1, int(high[order[-1]] - low[order[-1]])))
        now, order = order[-n:], order[:-n]
        yield now, _padded([items.words[i] for i in item[now]], 0), _padded([words.hashes[a:b] for a, b in zip(low[now], high[now])], 1)


def _may_hold(words: tb.Words, items: Items, item: np.ndarray, low: np.ndarray, high: np.ndarray, least: float) -> np.ndarray:
    """Whether each passage has so many of the item's words that it could score ``least``."""
    found = np.zeros(len(item), dtype=np.int64)
    for now, sides, texts in _batches(words, items, item, low, high):
        for i in range(sides.shape[1]):
            found[now] += (texts == sides[:, i : i + 1]).any(axis=1)
    lengths = np.array([len(x) for x in items.words])[item]
    return np.minimum(found, high - low) / lengths >= least


def find_copies(words: tb.Words, items: Items, least: float) -> list[np.ndarray]:
    """Row, item, first word, number of words and score of each passage that aligns well."""
    none = [np.zeros(0, np.int64)] * 4 + [np.zeros(0)]
    first, hashes = _seed_hashes(words)
    at, seed = items.hits(hashes)
    if not len(at):
        return none
    spans = items.limits[seed + 1] - items.limits[seed]
    entry = np.repeat(items.limits[seed] - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
    place = np.repeat(first[at], spans)
    item, row, common = items.item[entry], tb.row_of(words.rows, place), items.common[entry]
    begin = place - items.offset[entry]  # where the item would start without edits
    order = np.lexsort((common, begin, item, row))
    row, item, begin, common = row[order], item[order], begin[order], common[order]
    new = np.ones(len(row), dtype=bool)  # of equal places one is enough, a rare seed's if there is one
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (begin[1:] != begin[:-1])
    row, item, begin, common = row[new], item[new], begin[new], common[new]

    # More inserted or dropped words than this would cost a whole copy too much of its score.
    lengths = np.array([len(x) for x in items.words])[item]
    shift = np.ceil(lengths * MATCH * (1 - least) / -GAP).astype(np.int64)
    low = np.maximum(begin - shift, words.rows[row])
    high = np.minimum(begin + lengths + shift, words.rows[row + 1])
    keep = ~common
    keep[common] = _may_hold(words, items, item[common], low[common], high[common], least)
    row, item, low, high = row[keep], item[keep], low[keep], high[keep]
    if not len(row):
        return none
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (low[1:] >= high[:-1])
    opens = np.flatnonzero(new)
    row, item, low, high = row[opens], item[opens], low[opens], high[np.append(opens[1:], len(row)) - 1]

    out: list[list] = [[], [], [], [], []]
    while len(row):
        rest: list[tuple] = []  # on both sides of a copy there may be others
        for now, sides, texts in _batches(words, items, item, low, high):
            score, start, end = align(sides, texts)
            share = score / (MATCH * np.array([len(items.words[i]) for i in item[now]]))
            good = share >= least
            now, start, end = now[good], low[now[good]] + start[good], low[now[good]] + end[good]
            for x, y in zip(out, (row[now], item[now], start - words.rows[row[now]], end - start, share[good])):
                x.append(y)
            rest += [(row[now], item[now], low[now], start), (row[now], item[now], end, high[now])]
        row, item, low, high = map(np.concatenate, zip(*rest))
        keep = _may_hold(words, items, item, low, high, least)
        row, item, low, high = row[keep], item[keep], low[keep], high[keep]
    return [np.concatenate(x) for x in out]


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    texts = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for i in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i).collect()
        if rows:
            yield read_items(sorted(rows))


def _count_seeds(items: Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(items.seeds), dtype=np.int64)
        for batch in batches:
            for _, words in _lower_slices(batch["text"]):
                counts += np.bincount(items.hits(_seed_hashes(words)[1])[1], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["seed", "n"])

    return run


def counted_items(docs: DataFrame, items: DataFrame, text_col: str = "text") -> Iterator[Items]:
    """The test items in blocks, their seeds marked that are common in ``docs``."""
    for block in _item_blocks(items, "item_id", "text"):
        counted = docs.select(F.col(text_col).alias("text")).mapInArrow(_count_seeds(block), "seed long, n long")
        counts = np.zeros(len(block.seeds), dtype=np.int64)
        for r in counted.groupBy("seed").agg(F.sum("n")).collect():  # one row a seed of the block
            counts[r[0]] = r[1]
        yield block.with_counts(counts)


def _copies(items: Items, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in _lower_slices(batch["text"]):
                row, item, start, length, score = find_copies(words, items, least)
                yield pa.RecordBatch.from_arrays(
                    [tb.pick(batch["id"], part.first + row), *map(pa.array, (items.ids[item], start, length, score))],
                    ["id", "item_id", "start_word", "n_words", "score"],
                )

    return run


_COPIES = "id long, item_id long, start_word long, n_words long, score double"


def benchmark_copies(docs: DataFrame, items: DataFrame, least: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``docs`` that copy a test item (``item_id``, ``text``), edited or not.

    ``score`` is the alignment score as a share of a perfect copy's; passages below ``least`` are
    left out. Words are runs of letters and digits in lower case. Returns ``id``,
    ``item_id``, ``start_word``, ``n_words`` and ``score`` for each passage.

    Null or empty texts hold no copies, and items without an id or text, or of under three words,
    are not searched for. Repeated items are reported under each id. Other columns are ignored. An
    empty table on either side gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    out = docs.sparkSession.createDataFrame([], _COPIES)
    for block in counted_items(docs, items, text_col):
        out = out.union(texts.mapInArrow(_copies(block, least), _COPIES))
    return out


def without_benchmark_copies(docs: DataFrame, items: DataFrame, least: float = 0.6, text_col: str = "text") -> DataFrame:
    """``docs``, all columns, without the documents that hold a copy of a test item."""

    def clean(block: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), dtype=bool)
                for part, words in _lower_slices(batch[text_col]):
                    keep[part.first + find_copies(words, block, least)[0]] = False
                yield batch.filter(pa.array(keep))

        return run

    out = docs
    for block in counted_items(docs, items, text_col):
        out = out.mapInArrow(clean(block), docs.schema)
    return out


def run_benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, with the item, the place and the
    alignment score."""
    found = benchmark_copies(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
