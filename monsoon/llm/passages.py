"""Repeated passages: relative Lempel-Ziv parsing of each document against the first uses of all text.

The reference is the corpus without its repeats: for each phrase of ``length`` words, the place in the
document with the smallest id that holds it. Stretches of neighbouring first places form the reference
blocks. The index of their phrases is dealt over the cluster by phrase hash, so every document is parsed
against every block, and no task holds a block as text.

A document is cut greedily into factors: a factor opens at a phrase that the index knows and goes on
for as long as the document and the block agree. As each phrase stands in one place of the reference,
that is the longest match there is. Factors of at least one phrase are repeated passages. A phrase
that reaches over the end of a factor belongs to another block; it opens a factor of its own, which
overlaps the last one, so no repeat is lost where two factors meet.

Most phrases occur once. To keep them out of the index, each phrase is first named by its
anchor, the smallest hash of its ``ANCHOR_WORDS``-word parts: neighbouring phrases share one, and
equal phrases have equal anchors. Only phrases whose anchor occurs in two documents are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm import textbytes as tb
from monsoon.sources.tables import read_table

ANCHOR_WORDS = 4
_NONE = np.iinfo(np.uint64).max
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _phrases(part: tb.Slice, length: int) -> tuple[tb.Words, np.ndarray, np.ndarray]:
    """Words, the first word of each full phrase, and the phrase's anchor."""
    words = tb.find_words(part, tb.NOT_SPACE)
    inner = np.repeat(words.rows[1:], np.diff(words.rows))
    first = np.flatnonzero(np.arange(len(inner)) + length <= inner)
    if not len(first):
        return words, first, np.zeros(0, np.uint64)
    at, hashes = tb.sequence_hashes(words, min(ANCHOR_WORDS, length))
    every = np.full(len(inner), _NONE)
    every[at] = hashes
    return words, first, tb.window_minimum(every, length - min(ANCHOR_WORDS, length) + 1)[first]


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.text_slices(batch["text"]):
                words, first, anchors = _phrases(part, length)
                rows = tb.row_of(words.rows, first)
                new = np.ones(len(first), dtype=bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
                yield pa.RecordBatch.from_arrays(
                    [tb.signed(anchors[new]), tb.pick(batch["id"], part.first + rows[new])], ["anchor", "id"]
                )

    return run


def flat_lists(column: pa.Array, part: tb.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column for the rows of ``part``, with the row of each value."""
    lists = column.slice(part.first, len(part))
    counts = np.asarray(lists.value_lengths().fill_null(0))
    return np.asarray(lists.flatten()), np.repeat(np.arange(len(part)), counts)


def matches_in_row(values: np.ndarray, rows: np.ndarray, among: np.ndarray, among_rows: np.ndarray) -> np.ndarray:
    """For each value, where ``among`` holds it for the same row, else -1."""
    out = np.full(len(values), -1)
    if not len(among):
        return out
    salt = np.uint64(0xD6E8FEB86659FD93)
    known = among.view(np.uint64) + among_rows.astype(np.uint64) * salt
    order = np.argsort(known)
    known = known[order]
    able = np.flatnonzero(np.bincount(among_rows, minlength=int(rows.max(initial=0)) + 1)[rows] > 0)
    wanted = values[able].view(np.uint64) + rows[able].astype(np.uint64) * salt
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    hit = known[at] == wanted
    out[able[hit]] = order[at[hit]]
    return out


def _phrase_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["anchors"].is_valid())
            for part in tb.text_slices(batch["text"]):
                words, first, anchors = _phrases(part, length)
                rows = tb.row_of(words.rows, first)
                kept = matches_in_row(anchors, rows, *flat_lists(batch["anchors"], part)) >= 0
                first, rows = first[kept], rows[kept]
                hashes = tb.range_hashes(words.hashes, first, first + length)
                places = (first - words.rows[rows]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [tb.signed(hashes), tb.pick(batch["id"], part.first + rows), pa.array(places)], ["phrase", "id", "place"]
                )

    return run


_FACTOR = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("reference", pa.int64()), ("place", pa.int32())])
_FACTORS = "array<struct<start:int,length:int,reference:bigint,place:int>>"


@dataclass
class Factors:
    """Copied runs of words: first word and the one after the last, row, and the document and word copied from."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    references: np.ndarray
    places: np.ndarray


def parse(first: np.ndarray, row_starts: np.ndarray, references: np.ndarray, shifts: np.ndarray, length: int) -> Factors:
    """Greedy factors from the phrases that the index knows, in order: the first word of each, the limits of
    the rows, the document that the reference has it from, and how many words later it stands there. A factor
    goes on while document and reference both move by one word."""
    rows = tb.row_of(row_starts, first)
    opens = np.ones(len(first), dtype=bool)
    opens[1:] = (np.diff(first) != 1) | (np.diff(shifts) != 0) | (np.diff(references) != 0) | (np.diff(rows) != 0)
    at = np.flatnonzero(opens)
    last = np.append(at[1:], len(first))[: len(at)] - 1
    places = first[at] - row_starts[rows[at]] + shifts[at]
    return Factors(first[at], first[last] + length, rows[at], references[at], places)


def in_factors(factors: Factors, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a factor."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, factors.starts, 1)
    np.add.at(steps, factors.ends, -1)
    return np.cumsum(steps[:-1]) > 0


def _factor_lists(words: tb.Words, factors: Factors, n: int) -> pa.Array:
    """The factors of each of ``n`` rows, counted in words of the row."""
    values = pa.StructArray.from_arrays(
        [
            pa.array((factors.starts - words.rows[factors.rows]).astype(np.int32)),
            pa.array((factors.ends - factors.starts).astype(np.int32)),
            pa.array(factors.references.astype(np.int64)),
            pa.array(factors.places.astype(np.int32)),
        ],
        fields=list(_FACTOR),
    )
    limits = np.searchsorted(factors.rows, np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), values)


def _apply(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.text_slices(batch["text"]):
                words = tb.find_words(part, tb.NOT_SPACE)
                counts = np.diff(words.rows)
                found, found_rows = flat_lists(batch["uses"], part)
                first, at = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if len(found):
                    first, hashes = tb.sequence_hashes(words, length)
                    rows = tb.row_of(words.rows, first)
                    uses = (hashes & _HIGH) | (first - words.rows[rows]).astype(np.uint64)
                    at = matches_in_row(uses, rows, found, found_rows)
                    first, at = first[at >= 0], at[at >= 0]
                references, shifts = (flat_lists(batch[name], part)[0][at] for name in ("references", "shifts"))
                factors = parse(first, words.rows, references, shifts, length)
                gone = in_factors(factors, len(words.starts))
                edge = np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))
                # a removed run ends with its row, so that cutting bytes never joins two rows
                row_starts = words.rows[1:-1]
                inner = row_starts[(row_starts > 0) & (row_starts < len(gone))]
                split = np.unique(inner[gone[inner] & gone[inner - 1]])
                opens = np.sort(np.concatenate([np.flatnonzero(edge == 1), split]))
                closes = np.sort(np.concatenate([np.flatnonzero(edge == -1), split]))
                steps = np.zeros(len(part.data) + 1, dtype=np.int8)
                steps[words.starts[opens]] += 1
                steps[words.ends[closes - 1]] -= 1
                keep = np.cumsum(steps[:-1], dtype=np.int8) == 0
                left = np.concatenate([[0], np.cumsum(keep)])[part.offsets].astype(np.int32)
                text = pa.Array.from_buffers(
                    pa.string(), len(part), [None, pa.py_buffer(left), pa.py_buffer(part.data[keep].tobytes())]
                )
                removed = np.concatenate([[0], np.cumsum(gone)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(part.first, len(part)),
                        batch["carried"].slice(part.first, len(part)),
                        text,
                        pa.array(counts.astype(np.int64)),
                        pa.array(np.diff(removed[words.rows])),
                        _factor_lists(words, factors, len(part)),
                    ],
                    ["id", "carried", "kept_text", "n_words", "n_removed", "factors"],
                )

    return run


def remove_repeated_passages(
    docs: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Each document without the words that repeat a passage of a document with a smaller id.

    A word goes if it lies in a run of ``length`` words (text between white space, compared as it
    is) that also occurs in a document with a smaller id. Repeats are judged on the given texts,
    so what is removed from one document still counts against later ones.

    Returns one row per input row: ``id``, ``carried`` (a struct of the columns named in ``carry``,
    which saves a join when they are needed along with the text), ``kept_text`` (the text without the removed words; white
    space stays), ``n_words`` and ``n_removed``, and ``factors``: start and length in words of each
    copied run, and the id of the document and the word there that it repeats. Factors may overlap.

    A null or empty text gives an empty ``kept_text`` and no words. Rows without an id repeat
    nothing and are repeated by nothing. Rows that share an id are no repeats of each other.
    Columns of ``docs`` not named are ignored. An empty table gives an empty result.
    """
    carried = F.struct(*carry) if carry else F.lit(None).cast("boolean")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), carried.alias("carried"))
    # dealt once by key, so that counting and joining read the same shuffle
    anchors = (
        texts.select("id", "text")
        .where("id is not null")
        .mapInArrow(_anchor_rows(length), "anchor long, id long")
        .where("anchor is not null and id is not null")
        .repartition("anchor")
    )
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    flags = anchors.join(shared.select("anchor"), "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    phrases = (
        # the same join as at the end but for its right side, so that Spark moves the texts once
        texts.join(flags, "id", "left")
        .mapInArrow(_phrase_rows(length), "phrase long, id long, place int")
        .where("phrase is not null and id is not null")
        .repartition("phrase")
    )
    index = phrases.groupBy("phrase").agg(F.min(F.struct("id", "place")).alias("first"))
    # a use is named by its place and half of the phrase's hash, which tells apart texts that share an id
    use = F.col("phrase").bitwiseAND(F.lit(-1 << 32)).bitwiseOR(F.col("place").cast("long"))
    shift = F.col("first.place") - F.col("place")
    found = (
        # all columns of both sides are used, so that they read the same shuffle
        phrases.join(index, "phrase")
        .where("first.id < id")
        .groupBy("id")
        .agg(F.collect_list(F.struct(use.alias("use"), F.col("first.id").alias("reference"), shift.alias("shift"))).alias("found"))
        .select(
            "id", F.col("found.use").alias("uses"),
            F.col("found.reference").alias("references"), F.col("found.shift").alias("shifts"),
        )
    )
    kind = texts.schema["carried"].dataType.simpleString()
    return texts.join(found, "id", "left").mapInArrow(
        _apply(length), f"id long, carried {kind}, kept_text string, n_words long, n_removed long, factors {_FACTORS}"
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat 13-word passages of earlier documents, and a
    SHA-256 of the words that stay, joined by one space."""
    out = remove_repeated_passages(read_table(spark, data_dir, "documents"), length=13)
    plain = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return out.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_removed",
        F.sha2(plain, 256).alias("kept_sha256"),
        F.size("factors").alias("n_factors"),
    )
