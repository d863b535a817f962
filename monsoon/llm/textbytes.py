"""Words and hashes of many texts at once, on the UTF-8 bytes of an Arrow column.

Splitting text into Python strings costs far more than the work done on the words, so these
helpers find word boundaries and hash words with array operations over the bytes of a slice of
rows. Equal words get equal 64-bit hashes in every task of every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows are worked on in slices of about this many bytes, so that memory stays flat.
SLICE_BYTES = 1 << 20

_ODD_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values lie in the inclusive ``ranges``."""
    out = np.zeros(256, dtype=bool)
    for low, high in ranges:
        out[low : high + 1] = True
    return out


#: Everything but a space and the control characters tab to carriage return.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, lower-case letters and every byte of a character beyond ASCII.
LETTERS_DIGITS = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case; other characters stay."""
    return _LOWER[data]


@dataclass
class Slice:
    """The bytes of rows ``first`` to ``first + n``; row i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """The rows of a string column in order, a null as an empty text, whole texts always."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield Slice(first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


@dataclass
class Words:
    """Words of a slice in order: byte ranges, 64-bit hashes, and each row's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray  # row i holds words rows[i] to rows[i + 1]


_powers = np.ones(1, dtype=np.uint64)
_inverse = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("_powers", _ODD_BASE), ("_inverse", pow(_ODD_BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            globals()[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers, _inverse


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the sequences ``values[start:end]``, by differences of one running sum."""
    powers, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _CODES[data]


def find_words(part: Slice, word_bytes: np.ndarray, hashed: bool = True) -> Words:
    """Maximal runs of ``word_bytes`` within each row."""
    inside = np.zeros(len(part.data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[part.data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < len(part.data))]  # words end with their row
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = range_hashes(byte_codes(part.data), starts, ends) if hashed else np.zeros(0, np.uint64)
    return Words(starts, ends, hashes, np.searchsorted(starts, part.offsets))


def sequence_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``length`` consecutive words that lies in one row."""
    n = len(words.hashes)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inner = np.repeat(words.rows[1:], np.diff(words.rows))  # where the row of each word ends
    starts = np.flatnonzero(np.arange(n) + length <= inner)
    return starts, range_hashes(words.hashes, starts, starts + length)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values (one result for each full window)."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def row_of(rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The row that each position belongs to, for row limits like ``Words.rows``."""
    return np.searchsorted(rows, positions, side="right") - 1


def pick(column: pa.Array, rows: np.ndarray) -> pa.Array:
    return column.take(pa.array(rows, type=pa.int64()))


def signed(hashes: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's bigint."""
    return pa.array(hashes.view(np.int64))
