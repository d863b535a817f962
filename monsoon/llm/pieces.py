"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the pieces of a vocabulary so that the sum of their log scores is largest. Pieces
are found in a double-array trie, and the best cut by the Viterbi algorithm, for many words at
once. A space is written as the marker ``▁`` in front of the word it precedes, and characters
outside the vocabulary as one piece for each of their bytes, so every text can be decoded again.

No piece holds a marker after other characters. The best cut of a text is therefore the best cut of
each word with the spaces before it, and each distinct word of a slice is cut only once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm import textbytes as tb
from monsoon.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
#: A character outside the vocabulary scores this much less than the worst piece.
UNKNOWN_COST = 10.0
SLICE_BYTES = 1 << 20
#: Score cells that one round of the Viterbi algorithm holds.
CELLS = 1 << 19


@dataclass
class Trie:
    """A double-array trie: the child of ``node`` by byte ``c`` is ``base[node] + c`` if ``check``
    there names ``node``; ``piece`` is the id of the piece that ends at a node, or -1."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @classmethod
    def build(cls, pieces: dict[bytes, int]) -> Trie:
        nodes: list[dict[int, int]] = [{}]
        ends = [-1]
        for text, number in pieces.items():
            node = 0
            for c in text:
                if c not in nodes[node]:
                    nodes[node][c] = len(nodes)
                    nodes.append({})
                    ends.append(-1)
                node = nodes[node][c]
            ends[node] = number
        size = len(nodes) + 512
        used = bytearray(size * 2)
        used[0] = 1
        base, check, piece = (np.full(size * 2, x, dtype=np.int32) for x in (0, -1, -1))
        place, free, open_end = {0: 0}, 1, 1
        for node, children in enumerate(nodes):  # parents come before their children
            if not children:
                continue
            low = min(children)
            if len(children) == 1:  # only children fill the gaps that families leave
                while used[free] or free < low:
                    free += 1
                start = free - low
            else:
                start = tried = max(open_end - low, 0)
                while any(used[start + c] for c in children):
                    start += 1
                if start - tried > 8:
                    open_end = start + low
            base[place[node]] = start
            for c, child in children.items():
                used[start + c] = 1
                place[child] = start + c
                check[start + c] = place[node]
                piece[start + c] = ends[child]
            if start + 1024 > len(used):
                used.extend(bytes(size))
                base, check, piece = (np.append(a, np.full(size, x, np.int32)) for a, x in ((base, 0), (check, -1), (piece, -1)))
        return cls(base, check, piece)


@dataclass
class Pieces:
    """A vocabulary: its trie, log scores, the id of each byte piece and the bytes of each piece."""

    trie: Trie
    scores: np.ndarray
    byte_ids: np.ndarray
    text: np.ndarray
    limits: np.ndarray

    @classmethod
    def of(cls, pieces: list[str], scores: list[float], kinds: list[str]) -> Pieces:
        """``kinds`` are normal, byte (``<0x41>``) or control; the latter stand for no text."""
        normal, held, byte_ids = {}, [], np.zeros(256, dtype=np.int32)
        for i, (piece, kind) in enumerate(zip(pieces, kinds)):
            raw = b""
            if kind == "byte":
                raw = bytes([int(piece[3:5], 16)])
                byte_ids[raw[0]] = i
            elif kind == "normal":
                if MARKER in piece.lstrip(MARKER):
                    raise ValueError(f"piece {piece!r} holds a space after other characters")
                raw = piece.replace(MARKER, " ").encode()
                normal[raw] = i
            held.append(raw)
        limits = np.concatenate([[0], np.cumsum([len(x) for x in held])])
        return cls(Trie.build(normal), np.array(scores, dtype=np.float32), byte_ids, np.frombuffer(b"".join(held), np.uint8), limits)

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a SentencePiece model file with byte fallback.

        Some models hold merge ranks instead of log probabilities. They are scored by Zipf's law,
        as if the n-th piece were n times as rare as the first.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        kinds = ["byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i) else "normal" for i in every]
        scores = np.array([model.get_score(i) for i in every])
        mine = np.array([k == "normal" for k in kinds])
        if np.median(scores[mine]) < -1000:
            ranks = np.empty(mine.sum())
            ranks[np.argsort(-scores[mine], kind="stable")] = np.arange(1, mine.sum() + 1)
            scores[mine] = -np.log(ranks) - np.log(np.log(len(ranks)) + 0.5772)
        return cls.of([model.id_to_piece(i) for i in every], list(scores), kinds)

    @property
    def unknown(self) -> np.float32:
        return self.scores.min() - np.float32(UNKNOWN_COST)


def _cut_batch(pieces: Pieces, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best cut of each row of ``chars`` (bytes, padded with -1): piece ids in order and how many.

    Rows are sorted by length, longest first.
    """
    n, width = chars.shape
    lengths = (chars >= 0).sum(axis=1)
    trie, unknown = pieces.trie, pieces.unknown
    best = np.full((n, width + 1), -np.inf, dtype=np.float32)
    best[:, 0] = 0
    back = np.zeros((n, width + 1), dtype=np.int32)
    size = np.zeros((n, width + 1), dtype=np.int32)
    lead = np.array([1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10)
    for i in range(width):
        rows = np.flatnonzero((lengths > i) & (best[:, i] > -np.inf))
        if not len(rows):
            continue
        char = lead[chars[rows, i]]
        known = np.zeros(n, dtype=bool)
        node, alive, at = np.zeros(len(rows), dtype=np.int64), rows, i
        while len(alive) and at < width:
            c = chars[alive, at]
            child = trie.base[node] + c
            good = (c >= 0) & (trie.check[child] == node)
            alive, node = alive[good], child[good]
            at += 1
            found = trie.piece[node]
            ends = found >= 0
            who, what = alive[ends], found[ends]
            score = best[who, i] + pieces.scores[what]
            better = score > best[who, at]
            who_better = who[better]
            best[who_better, at] = score[better]
            back[who_better, at] = what[better]
            size[who_better, at] = at - i
            if at - i <= 4:
                known[who[lead[chars[who, i]] == at - i]] = True
        new = ~known[rows]
        rows, end = rows[new], np.minimum(i + char[new], lengths[rows[new]])
        better = best[rows, i] + unknown > best[rows, end]
        rows, end = rows[better], end[better]
        best[rows, end] = best[rows, i] + unknown
        back[rows, end] = -1
        size[rows, end] = end - i
    # walk back from the end; unknown characters become one piece a byte
    out = np.full((n, width), -1, dtype=np.int32)
    at = lengths.copy()
    rows = np.flatnonzero(at > 0)
    while len(rows):
        end = at[rows]
        step, what = size[rows, end], back[rows, end]
        out[rows, end - step] = what
        for k in range(4):
            odd = (what < 0) & (step > k)
            where = (end - step + k)[odd]
            out[rows[odd], where] = pieces.byte_ids[chars[rows[odd], where]]
        at[rows] = end - step
        rows = rows[at[rows] > 0]
    return out[out >= 0], (out >= 0).sum(axis=1)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each of the given runs, one after another."""
    shift = starts - np.concatenate([[0], np.cumsum(counts)[:-1]])
    return np.repeat(shift, counts) + np.arange(counts.sum())


def cut_words(pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of the byte ranges in order, and how many each has."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    parts, counts = [], np.zeros(len(starts), dtype=np.int64)
    done = 0
    while done < len(order):
        width = int(lengths[order[done]])
        now = order[done : done + max(1, CELLS // max(width, 1))]
        chars = np.full((len(now), width), -1, dtype=np.int16)
        inside = np.arange(width) < lengths[now][:, None]
        chars[inside] = data[ragged(starts[now], lengths[now])]
        ids, n = _cut_batch(pieces, chars)
        parts.append(ids)
        counts[now] = n
        done += len(now)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    first = np.empty(len(order), dtype=np.int64)
    first[order] = np.concatenate([[0], np.cumsum(counts[order])[:-1]]) if len(order) else 0
    return flat[ragged(first, counts)], counts


def encode_column(pieces: Pieces, column: pa.Array) -> Iterator[tuple[tb.Slice, pa.Array]]:
    """Slices of a string column with their lists of piece ids."""
    column = pc.replace_substring(pc.fill_null(column, ""), MARKER, " ")
    column = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, ""))
    for part in tb.text_slices(column, SLICE_BYTES):
        space = part.data == 0x20
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[part.offsets[:-1][np.diff(part.offsets) > 0]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(part.data))[: len(starts)]
        _, example, which = np.unique(
            tb.range_hashes(tb.byte_codes(part.data), starts, ends), return_index=True, return_inverse=True
        )
        ids, counts = cut_words(pieces, part.data, starts[example], ends[example])
        first = np.concatenate([[0], np.cumsum(counts)])[:-1]
        tokens = ids[ragged(first[which], counts[which])] if len(which) else ids
        total = np.concatenate([[0], np.cumsum(counts[which])])
        limits = total[np.searchsorted(starts, part.offsets)]
        yield part, pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(tokens))


def decode_column(pieces: Pieces, column: pa.Array) -> pa.Array:
    """Texts of lists of piece ids: bytes put together, markers as spaces, the first one dropped.
    Ids outside the vocabulary stand for no text; bytes that are no UTF-8 become U+FFFD."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    ids = np.asarray(column.flatten().fill_null(-1))
    sizes = np.append(np.diff(pieces.limits), 0)
    ids = np.where((ids >= 0) & (ids < len(sizes) - 1), ids, len(sizes) - 1)
    data = pieces.text[ragged(pieces.limits[ids], sizes[ids])]
    total = np.concatenate([[0], np.cumsum(sizes[ids])])
    offsets = total[np.concatenate([[0], np.cumsum(lengths)])]
    full = np.flatnonzero(np.diff(offsets) > 0)
    keep = np.ones(len(data), dtype=bool)
    keep[offsets[full][data[offsets[full]] == 0x20]] = False
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    raw = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(offsets), pa.py_buffer(data[keep].tobytes())])
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], type=pa.string())


def encode(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``tokens`` (piece ids) of each document.

    A null or empty text has no tokens. A text's own ``▁`` is taken for a space. Other columns are
    ignored, repeated rows are encoded alike, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, tokens in encode_column(pieces, batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["id"].slice(part.first, len(part)), tokens], ["id", "tokens"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "id long, tokens array<int>")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``id``, ``tokens`` and the ``text`` they stand for; null tokens give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["tokens"], decode_column(pieces, batch["tokens"])], ["id", "tokens", "text"]
            )

    return encoded.select("id", "tokens").mapInArrow(run, "id long, tokens array<int>, text string")


def encode_and_decode(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What ``decode`` returns for the result of ``encode``, but with the SHA-256 of the text
    (``decoded_sha256``) in place of the text. One worker does both, which takes less memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, tokens in encode_column(pieces, batch["text"]):
                texts = decode_column(pieces, tokens)
                hashes = pa.array([hashlib.sha256(x.as_py().encode()).hexdigest() for x in texts], type=pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.first, len(part)), tokens, hashes], ["id", "tokens", "decoded_sha256"]
                )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "id long, tokens array<int>, decoded_sha256 string")


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def run_piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and the SHA-256 of the text decoded from them."""
    out = encode_and_decode(read_table(spark, data_dir, "documents"), Pieces.load(default_model()))
    return out.select(F.col("id").alias("doc_id"), F.size("tokens").alias("n_tokens"), "tokens", "decoded_sha256")
