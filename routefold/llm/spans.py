"""Words, shingles and byte-span hashes of Arrow string columns, computed with numpy.

Texts are handled in blocks of about a megabyte, so memory stays flat however long a batch is;
a longer text forms a block of its own. Words are maximal runs of bytes other than space and
0x09-0x0D, which never split a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for the next call unless the text is huge."""
    have = _powers[base]
    if len(have) < n:
        have = np.full(n, base, np.uint64)
        have[0] = 1
        have = np.cumprod(have)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


class SpanHasher:
    """64-bit hashes of any spans of an array of bytes or word hashes, each in constant time."""

    def __init__(self, data: np.ndarray):
        self._n = len(data) + 1
        self._sums = np.zeros(self._n, np.uint64)
        values = _BYTE[data] if data.dtype == np.uint8 else data
        np.cumsum(values * _power(_BASE, self._n)[:-1], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = _power(pow(_BASE, -1, 1 << 64), self._n)
        return mix((self._sums[end] - self._sums[start]) * back[start])


def gather(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of ``count`` elements each, one run after the other."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + count, count)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column (null: empty) into (first row, end row, bytes, text bounds in bytes)."""
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (plus the total).

    ``gap`` tells for each byte value whether it parts words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = ~gap[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = bounds[:-1][bounds[:-1] < len(data)]
    starts[cut] = inside[cut]
    cut = cut[cut > 0]
    ends[cut - 1] = inside[cut - 1]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and the index of each text's first word; ``lower`` folds A-Z first."""
    start, end, first = word_spans(data, bounds)
    return SpanHasher(LOWER[data] if lower else data)(start, end), first


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``size`` consecutive words of one text, and each text's first run.

    A text with fewer words (but at least one) has a single run: all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    place = np.arange(at[-1]) - at[text] + first[text]
    left = np.minimum(counts, size)[text]
    total = np.zeros(len(place), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    factor = _power(_BASE, size + 1)
    short = bool((counts[counts > 0] < size).any())
    for k in range(size):
        part = padded[place + k] * factor[k + 1]
        total += np.where(k < left, part, np.uint64(0)) if short else part
    return mix(total + left.astype(np.uint64)), at
