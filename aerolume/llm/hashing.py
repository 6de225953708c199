"""Words and n-grams of Arrow text columns as 64-bit hashes, computed with numpy.

A batch's texts stay one byte buffer throughout: word boundaries, word hashes
and n-gram hashes are array operations over it, without a Python object per
word.  Hashes depend on the bytes alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd base, so that its powers can be inverted modulo 2^64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Bytes worked on at once; a single longer text is still taken whole.
SLICE_BYTES = 4_000_000

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A strong 64-bit mixing step (splitmix64's)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


# Each byte's value in a word's hash.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def byte_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of consecutive rows, a few megabytes each; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of every row (with a final total)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SEPARATOR[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]  # rows touch, so a word ends with its row
    starts[edge] = inside[edge + 1]
    ends[edge - 1] = inside[edge]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every word's bytes, from differences of one running sum over the buffer."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power = np.full(len(data), BASE, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power, out=running[1:])
    back = np.full(len(data), INVERSE, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix((running[ends] - running[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; all other bytes stay."""
    return _LOWER[data]


def row_windows(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all ``n``-word windows that stay in their row, and each one's row."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    begin = np.cumsum(counts) - counts
    return np.arange(len(rows)) - begin[rows] + first[:-1][rows], rows


def join_hashes(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """One hash for the ``n`` neighbouring hashes that start at each position."""
    out = hashes[at]
    for k in range(1, n):
        out = out * BASE + hashes[at + k]
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct ``n``-word shingles, sorted, and the first one of every row.

    A row with fewer words is one shingle as a whole; without words it has none.
    """
    starts, ends, first = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    at, rows = row_windows(first, n)
    values = join_hashes(hashes, at, n)
    sizes = np.diff(first)
    for width in range(1, n):
        short = np.flatnonzero(sizes == width)
        values = np.concatenate([values, join_hashes(hashes, first[:-1][short], width) ^ np.uint64(width)])
        rows = np.concatenate([rows, short])
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    values, rows = values[new], rows[new]
    return values, np.searchsorted(rows, np.arange(len(sizes) + 1))
