"""A compressed full-text index over sequences of words: backward search on a wavelet matrix.

Suffixes are sorted only by as many words as the phrases have that the index is made for.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector that counts its ones before any place, in 64-bit words plus running totals."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & mask)


class WordIndex:
    """Index of ``text``, an array of 64-bit word hashes in which 0 separates the sequences.

    It finds phrases of up to ``size`` words.
    """

    def __init__(self, text: np.ndarray, size: int):
        self._size = size
        _, rank = np.unique(text, return_inverse=True)
        self.symbols, n = rank, len(text)
        width = 1
        while width < size:
            follow = np.zeros(n, np.int64)
            follow[:n - width] = rank[width:] + 1
            _, rank = np.unique(rank * np.int64(n + 2) + follow, return_inverse=True)
            width *= 2
        before = self.symbols[np.argsort(rank, kind="stable") - 1]  # the word before each sorted suffix
        self._first = np.concatenate([[0], np.cumsum(np.bincount(self.symbols))])
        self._levels, base = [], np.zeros(len(self._first) - 1, np.int64)
        for bit in reversed(range(max(1, int(self.symbols.max()).bit_length()))):
            ones = before >> bit & 1
            level = bit, _Bits(ones), n - int(ones.sum())
            self._levels.append(level)
            before = np.concatenate([before[ones == 0], before[ones == 1]])
            base = self._descend(level, np.arange(len(base)), base)
        self._base = base

    @staticmethod
    def _descend(level: tuple, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        bit, bits, zeros = level
        ones = bits.ones(at)
        return np.where(symbol >> bit & 1, zeros + ones, at - ones)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases after a word is put before each."""
        for level in self._levels:
            low, high = self._descend(level, symbol, low), self._descend(level, symbol, high)
        shift = self._first[symbol] - self._base[symbol]
        return low + shift, high + shift

    def repeated(self) -> tuple[np.ndarray, np.ndarray]:
        """Places in the text where a phrase of ``size`` words starts that the text holds more than once.

        Returns the places and, for each, a number that equal phrases share. This is the text's
        matching statistic against itself, followed no further than ``size`` words: a phrase is
        dropped as soon as only itself is left in its range.
        """
        size = self._size
        gap = self.symbols[self.symbols.argmin()] if len(self.symbols) else 0
        last = np.arange(size - 1, len(self.symbols))
        symbol = self.symbols[last]
        low, high = self._first[symbol], self._first[symbol + 1]
        for back in range(1, size):
            live = (high - low > 1) & (symbol != gap)
            last, low, high = last[live], low[live], high[live]
            symbol = self.symbols[last - back]
            low, high = self.extend(symbol, low, high)
        live = (high - low > 1) & (symbol != gap)
        return last[live] - size + 1, low[live]
