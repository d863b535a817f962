"""Repeated byte strings, found in merged Burrows-Wheeler transforms.

A string of ``length`` bytes is repeated if it starts at two places of the sorted suffixes that share
that long a prefix. Sorting all suffixes of a corpus together is too much for one machine and
for one pass, so suffixes are sorted in small shards, and the transforms of the shards are merged: an
interleaving of the shards, at first one after the other, is refined letter by letter. After n
rounds it orders all suffixes by their first n letters, and the places where a new group opens are
those where the common prefix is shorter than n. No suffix is compared again.

To spread the work, strings meet by their anchor, the smallest hash of their ``ANCHOR_BYTES``-byte
parts. Neighbouring strings share one, and equal strings have equal anchors. A stretch of strings
with one anchor is a context; only contexts whose anchor occurs in two documents are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm import textbytes as tb
from monsoon.llm.groups import whole_groups
from monsoon.llm.passages import flat_lists, matches_in_row
from monsoon.sources.tables import read_table

ANCHOR_BYTES = 20
SHARDS = 2
#: Texts are worked on in pieces of about this many bytes, which stay in a processor's cache.
PIECE_BYTES = 1 << 17
#: Bits of an anchor's hash. Anchors only bring texts together, so a rare collision costs time but
#: changes no result, and shorter numbers take less room in the largest shuffle.
ANCHOR_BITS = np.uint64((1 << 48) - 1)


def _contexts(part: tb.Slice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first string, number of strings and anchor of each context of a slice."""
    n = len(part.data)
    inner = np.repeat(part.offsets[1:], np.diff(part.offsets))
    first = np.flatnonzero(np.arange(n) + length <= inner)
    if not len(first):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    short = min(ANCHOR_BYTES, length)
    at = np.arange(n - short + 1)
    anchors = tb.window_minimum(tb.range_hashes(tb.byte_codes(part.data), at, at + short), length - short + 1)[first] & ANCHOR_BITS
    rows = tb.row_of(part.offsets, first)
    new = np.ones(len(first), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    opens = np.flatnonzero(new)
    return rows[opens], first[opens], np.diff(np.append(opens, len(first))), anchors[opens]


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.text_slices(batch["text"], PIECE_BYTES):
                rows, _, _, anchors = _contexts(part, length)
                yield pa.RecordBatch.from_arrays([tb.signed(anchors), tb.pick(batch["id"], part.first + rows)], ["anchor", "id"])

    return run


def _marks(part: tb.Slice, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of the whole text of each context."""
    return tb.range_hashes(tb.byte_codes(part.data), first, first + sizes)


def _place_rows(length: int):
    """Where each context lies whose anchor is shared, without its text: anchor, id, start and size.

    They are one array, as separate columns would be pruned differently for each use of the table,
    and then no shuffle could be shared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["anchors"].is_valid())
            for part in tb.text_slices(batch["text"], PIECE_BYTES):
                rows, first, count, anchors = _contexts(part, length)
                kept = matches_in_row(anchors, rows, *flat_lists(batch["anchors"], part)) >= 0
                rows, first, sizes = rows[kept], first[kept], count[kept] + length - 1
                ids = np.asarray(tb.pick(batch["id"], part.first + rows))
                place = np.column_stack([anchors[kept].view(np.int64), ids, first - part.offsets[rows], sizes])
                yield pa.RecordBatch.from_arrays(
                    [
                        tb.signed(_marks(part, first, sizes)),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, place.size + 1, 4, dtype=np.int32)), pa.array(place.ravel())),
                    ],
                    ["mark", "place"],
                )

    return run


def _context_rows(length: int):
    """The text of each context named in ``marks``, once for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["marks"].is_valid())
            for part in tb.text_slices(batch["text"], PIECE_BYTES):
                rows, first, count, anchors = _contexts(part, length)
                sizes = count + length - 1
                marks = _marks(part, first, sizes)
                wanted = matches_in_row(marks, rows, *flat_lists(batch["marks"], part))
                kept = np.flatnonzero(wanted >= 0)
                kept = kept[np.unique(wanted[kept], return_index=True)[1]]
                rows, first, sizes = rows[kept], first[kept], sizes[kept]
                at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                limits = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(limits), pa.py_buffer(part.data[at].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [tb.signed(anchors[kept]), tb.signed(marks[kept]), tb.pick(batch["id"], part.first + rows), text],
                    ["anchor", "mark", "low", "context"],
                )

    return run


def sort_suffixes(letters: np.ndarray, longest: int) -> np.ndarray:
    """Suffixes of one shard in order. ``letters`` are 1 to 256, and 0 ends each text; equal rests
    of two texts are ordered as the texts are."""
    n = len(letters)
    ends = np.flatnonzero(letters == 0)
    rest = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)  # letters before the end
    padded = np.concatenate([letters.astype(np.uint64), np.zeros(8, np.uint64)])
    key = np.zeros(n, dtype=np.uint64)
    for i in range(7):
        key = key * np.uint64(257) + np.where(i < rest, padded[i : i + n], 0)
    depth = 7
    while True:
        order = np.argsort(key)
        held = key[order]
        new = np.concatenate([[False], held[1:] != held[:-1]])
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.cumsum(new)
        if depth >= longest or new[1:].all():
            return np.argsort(rank * np.uint64(n) + np.arange(n, dtype=np.uint64))
        after = np.minimum(np.arange(n) + depth, n - 1)
        key = rank * np.uint64(n + 1) + np.where(rest > depth, rank[after] + np.uint64(1), np.uint64(0))
        depth *= 2


def merge_transforms(transforms: list[np.ndarray], texts: list[int], length: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes, as places in the joined shards, ordered by their first ``length`` letters, and a
    number for each group of suffixes that share these letters.

    ``transforms`` hold the letter before each suffix of a shard in order (0 before a whole text) and
    ``texts`` how many texts each shard has.
    """
    opens = np.concatenate([[0], np.cumsum([len(x) for x in transforms])])
    letters, n = np.concatenate(transforms), sum(texts)
    kind = np.int64 if len(letters) >> 31 else np.int32
    longer = np.empty(len(letters), dtype=kind)  # the suffix that is one letter longer
    for start, transform in zip(opens, transforms):
        longer[start + np.argsort(transform, kind="stable")] = start + np.arange(len(transform))
    ends = np.concatenate([start + np.arange(k) for start, k in zip(opens, texts)])
    place, group = np.arange(len(letters), dtype=kind), np.zeros(len(letters), dtype=kind)
    for _ in range(length):
        letter = letters[place]
        order = np.argsort(letter, kind="stable")
        before = group[order]
        new = np.ones(len(order), dtype=bool)
        np.not_equal(before[1:], before[:-1], out=new[1:])
        new[:n] = True
        first = np.cumsum(np.bincount(letter))  # where the next letter starts
        new[first[first < len(new)]] = True
        place = longer[place[order]]
        place[:n] = ends
        np.cumsum(new, dtype=kind, out=group)
    return place, group


def held_earlier(contexts: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``length`` bytes that a context with a smaller id holds too: the context,
    the first string, and the one after the last."""
    sizes = np.array([len(x) + 1 for x in contexts])
    letters = np.frombuffer(b"\0".join(contexts) + b"\0", dtype=np.uint8).astype(np.uint16) + 1
    limits = np.concatenate([[0], np.cumsum(sizes)])
    letters[limits[1:] - 1] = 0
    if letters.max() < 256:  # always in valid UTF-8, and faster to sort
        letters = letters.astype(np.uint8)
    cuts = np.unique(np.linspace(0, len(contexts), SHARDS + 1).astype(int))
    orders, transforms = [], []
    for a, b in zip(cuts, cuts[1:]):
        mine = letters[limits[a] : limits[b]]
        order = sort_suffixes(mine, int(sizes[a:b].max()))
        transforms.append(np.where(order > 0, mine[order - 1], 0).astype(letters.dtype))
        orders.append(limits[a] + order)
    place, group = merge_transforms(transforms, list(np.diff(cuts)), length)
    at, owner = np.concatenate(orders)[place], np.repeat(ids, sizes)
    opens = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    least = np.repeat(np.minimum.reduceat(owner[at], opens), np.diff(np.append(opens, len(group))))
    earlier = np.zeros(len(letters) + 1, dtype=bool)
    earlier[at] = least < owner[at]
    for i in range(length):  # no string of this length starts so near the end
        earlier[limits[1:] - 1 - i] = False
    edge = np.diff(earlier.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    rows = tb.row_of(limits, starts)
    return rows, starts - limits[rows], ends - limits[rows]


def may_repeat(contexts: list[bytes], anchors: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """Which contexts can share a string of ``length`` bytes with a context of another id.

    Such a string holds the anchor, and at least half of its other bytes lie on one side of it. So
    two contexts that share it agree on the anchor with that many bytes before or after it.
    """
    limits = np.concatenate([[0], np.cumsum([len(x) for x in contexts])])
    codes = tb.byte_codes(np.frombuffer(b"".join(contexts), dtype=np.uint8))
    row = np.repeat(np.arange(len(contexts)), np.diff(limits))
    short = min(ANCHOR_BYTES, length)
    side = (length - short + 1) // 2
    at = np.arange(len(codes) - short + 1)
    at = at[tb.range_hashes(codes, at, at + short) & ANCHOR_BITS == anchors[row[at]]]
    before = at[at - side >= limits[row[at]]]
    after = at[at + short + side <= limits[row[at] + 1]]
    before = before[before + short <= limits[row[before] + 1]]
    keys = np.concatenate([tb.range_hashes(codes, before - side, before + short), tb.range_hashes(codes, after, after + short + side)])
    rows = np.concatenate([row[before], row[after]])
    order = np.argsort(keys)
    keys, rows = keys[order], rows[order]
    out = np.zeros(len(contexts), dtype=bool)
    if len(keys):
        opens = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        several = np.minimum.reduceat(ids[rows], opens) < np.maximum.reduceat(ids[rows], opens)
        out[rows[np.repeat(several, np.diff(np.append(opens, len(keys))))]] = True
    return out


def _pieces(table: pa.Table) -> Iterator[pa.Table]:
    """``table``, sorted by anchor, cut between anchors into pieces of about ``PIECE_BYTES``."""
    anchors = table["anchor"].to_numpy()
    opens = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])[: len(anchors)])
    sizes = pc.binary_length(table["context"]).to_numpy().astype(np.int64)
    cuts = opens[np.unique((np.cumsum(sizes) - sizes)[opens] // PIECE_BYTES, return_index=True)[1]]
    for a, b in zip(cuts, [*cuts[1:], len(anchors)]):
        yield table.slice(a, b - a)


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def _resolve(length: int):
    """For each distinct context, which of its bytes a document before its first holder has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            anchors = table["anchor"].to_numpy().view(np.uint64)
            table = table.filter(pa.array(may_repeat(table["context"].to_pylist(), anchors, table["low"].to_numpy(), length)))
            for piece in _pieces(table):
                rows, starts, ends = held_earlier(piece["context"].to_pylist(), piece["low"].to_numpy(), length)
                spans = pa.StructArray.from_arrays(
                    [pa.array(starts.astype(np.int32)), pa.array((ends + length - 1).astype(np.int32))], fields=list(_SPAN)
                )
                found, first = np.unique(rows, return_index=True)
                limits = pa.array(np.append(first, len(rows)).astype(np.int32))
                marks = tb.pick(piece["mark"].combine_chunks(), found)
                yield pa.RecordBatch.from_arrays([marks, pa.ListArray.from_arrays(limits, spans)], ["mark", "earlier"])

    return run


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tb.text_slices(batch["text"]):
            steps = np.zeros(len(part.data) + 1, dtype=np.int64)
            starts, rows = flat_lists(batch["starts"], part)
            ends, _ = flat_lists(batch["ends"], part)
            np.add.at(steps, part.offsets[rows] + starts, 1)
            np.add.at(steps, part.offsets[rows] + ends, -1)
            gone = np.cumsum(steps[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = part.offsets[:-1][np.diff(part.offsets) > 0]
            opens[heads] = gone[heads]
            total = [np.concatenate([[0], np.cumsum(x)])[part.offsets] for x in (gone, opens, ~gone)]
            left = part.data[~gone].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].slice(part.first, len(part)),
                    pa.array(np.diff(part.offsets)),
                    pa.array(np.diff(total[0])),
                    pa.array(np.diff(total[1])),
                    pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(total[2].astype(np.int32)), pa.py_buffer(left)]),
                ],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_repeated_bytes(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the bytes that lie in a string of ``length`` bytes which also occurs
    in a document with a smaller id.

    Texts are taken as UTF-8, and repeats are judged on the given texts. Returns ``id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (binary, as a cut may
    split a character) for each row.

    A null text is empty. Rows without an id repeat nothing and are repeated by nothing. Ids are
    expected to be unique. Other columns are ignored; an empty table gives an empty result.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Of equal texts only the first is searched: what the others share with it goes anyway, and what they
    # share with later documents, it does too.
    firsts = given.where("id is not null").groupBy(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")).agg(F.min("id").alias("id"))
    # each table is dealt once by its key, so that counting and joining read the same shuffle
    dealt = given.repartition("id").join(firsts.select("id", F.lit(True).alias("first")), "id", "left")
    # (a text is blanked, not filtered out, as a filter would move below the shuffle and make it another one)
    texts = dealt.select("id", F.when(F.col("first"), F.col("text")).alias("text"))
    anchors = (
        texts.mapInArrow(_anchor_rows(length), "anchor long, id long")
        .where("anchor is not null and id is not null")
        .repartition("anchor")
    )
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    flags = anchors.join(shared.select("anchor"), "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    places = (
        texts.join(flags, "id", "left")
        .mapInArrow(_place_rows(length), "mark long, place array<long>")
        .where("mark is not null and get(place, 1) is not null")
        .repartition("mark")
    )

    # Equal contexts repeat their first holder as a whole. Only where an anchor has contexts with
    # different first holders can a part of one repeat another, and only then are their texts sorted.
    heads = places.groupBy("mark").agg(F.min(F.get("place", 0)).alias("anchor"), F.min(F.get("place", 1)).alias("low"))
    by_anchor = heads.where("anchor is not null and low is not null").select("anchor", F.array("mark", "low").alias("head")).repartition("anchor")
    low = F.get("head", 1)
    several = by_anchor.groupBy("anchor").agg(F.min(low).alias("first"), F.max(low).alias("last")).where("first < last")
    wanted = by_anchor.join(several.select("anchor"), "anchor").groupBy(low.alias("id")).agg(F.collect_list(F.get("head", 0)).alias("marks"))
    resolved = (
        texts.join(wanted, "id", "left")
        .mapInArrow(_context_rows(length), "anchor long, mark long, low long, context binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_resolve(length), "mark long, earlier array<struct<start:int,end:int>>")
    )
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))
    parts = [F.get("place", i + 1).cast(kind).alias(name) for i, (name, kind) in enumerate([("id", "long"), ("start", "int"), ("size", "int")])]
    spans = (
        places.select("mark", *parts).join(heads.select("mark", "low"), "mark")
        .join(resolved, "mark", "left")
        .select("id", "start", F.explode(F.when(F.col("id") > F.col("low"), whole).otherwise(F.col("earlier"))).alias("span"))
        .groupBy("id")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("span.start")).alias("a"), (F.col("start") + F.col("span.end")).alias("b"))).alias("spans"))
        .select("id", F.col("spans.a").alias("starts"), F.col("spans.b").alias("ends"))
    )
    copy = F.col("first").isNull() & F.col("id").isNotNull() & (F.octet_length("text") >= length)
    starts = F.when(copy, F.array(F.lit(0))).otherwise(F.col("starts")).alias("starts")
    ends = F.when(copy, F.array(F.octet_length("text"))).otherwise(F.col("ends")).alias("ends")
    return dealt.join(spans, "id", "left").select("id", "text", starts, ends).mapInArrow(_apply, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 50-byte strings of earlier ones, and a SHA-256 of the rest."""
    out = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return out.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
