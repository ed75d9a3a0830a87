"""Words and shingles of Arrow text columns, found and hashed with numpy.

A word is a run of bytes other than space and the ASCII controls 9 to 13. Everything works on
the UTF-8 bytes of a whole column at once; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SEGMENT = 1 << 18


class Words(NamedTuple):
    """All words of a text column: row, byte span in ``data`` and 64-bit hash of each."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``limit`` bytes of text each; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    total, first = 0, 0
    for row, size in enumerate(sizes):
        if row > first and total + size > limit:
            yield first, row
            total, first = 0, row
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column end to end, and where each row begins (nulls are empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def spans_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span, from running sums over segments of the text."""
    out = np.empty(len(start), dtype=np.uint64)
    first = 0
    up, down = _powers(_BASE, _SEGMENT), _powers(_INVERSE, _SEGMENT)
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + _SEGMENT, "right")))
        low, high = int(start[first]), int(end[last - 1])
        if high - low > len(up):
            up, down = _powers(_BASE, high - low), _powers(_INVERSE, high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=sums[1:])
        s, e = start[first:last] - low, end[first:last] - low
        out[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mix(out ^ (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def words(column: pa.Array, lower: bool = False) -> Words:
    """Every word of a text column in order; ``lower`` turns A-Z into a-z first."""
    data, bounds = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(bounds, start, "right") - 1
    return Words(data, row, start, end, spans_hash(data, start, end))


def _weights(k: int) -> np.ndarray:
    return mix(np.arange(1, k + 2, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def shingles(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``k`` words; a shorter text is one run of all its words."""
    n = len(found.row)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    weights = _weights(k)
    padded = np.concatenate([found.hash, np.zeros(k, np.uint64)])
    row = np.concatenate([found.row, np.full(k, -1)])
    total = np.zeros(n, dtype=np.uint64)
    length = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        here = row[i : i + n] == found.row
        total += np.where(here, padded[i : i + n] * weights[i], np.uint64(0))
        length += here
    begins = np.ones(n, dtype=bool)
    begins[1:] = found.row[1:] != found.row[:-1]
    keep = (length == k) | begins
    return np.flatnonzero(keep), mix(total[keep] + length[keep] * weights[k])


def in_row(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Make hashes of different rows differ, so that one sort compares within all rows."""
    return mix(values ^ (row.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


def rows_of(row: np.ndarray, n_rows: int) -> np.ndarray:
    """Bounds of each row's entries in an array sorted by row."""
    return np.searchsorted(row, np.arange(n_rows + 1))
