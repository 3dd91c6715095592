"""FM-index over word numbers: suffix order, wavelet ranks and sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes that start there, by prefix doubling.

    Symbol 0 ends a run. Each 0 counts as different from all others, in order of position,
    so comparisons never go past the end of a run.
    """
    n = len(symbols)
    breaks = np.cumsum(symbols == 0)
    rank = np.where(symbols == 0, breaks, symbols.astype(np.int64) + breaks[-1] if n else symbols)
    width = 1
    while True:
        ahead = np.zeros(n, dtype=np.int64)
        ahead[:n - width] = rank[width:] + 1
        order = np.lexsort((ahead, rank))
        new = np.ones(n, dtype=np.int64)
        new[1:] = (rank[order][1:] != rank[order][:-1]) | (ahead[order][1:] != ahead[order][:-1])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(new) - 1
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        width *= 2


class WaveletRanks:
    """Number of times a symbol occurs before a position, for many questions at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        current = symbols
        for level in reversed(range(bits)):
            bit = (current >> level) & 1
            ones = np.concatenate(([0], np.cumsum(bit))).astype(np.int32)
            zeros = len(current) - int(ones[-1])
            self._levels.append((level, ones, zeros))
            current = np.concatenate((current[bit == 0], current[bit == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        start = np.zeros_like(end)
        for level, ones, zeros in self._levels:
            one = ((symbol >> level) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Searches a sequence of word numbers in which 0 separates runs."""

    def __init__(self, symbols: np.ndarray, vocabulary: int, sample: int = 8):
        symbols = np.concatenate(([0], symbols, [0])).astype(np.int64)
        order = suffix_order(symbols)
        self._last = symbols[order - 1]
        self._ranks = WaveletRanks(self._last, max(1, int(vocabulary).bit_length()))
        self._before = np.concatenate(
            ([0], np.cumsum(np.bincount(symbols, minlength=vocabulary + 2))))
        # Positions at the start of a run are always sampled, so no step crosses a 0.
        self._sampled = (order % sample == 0) | (self._last == 0)
        self._position = np.where(self._sampled, order - 1, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each phrase (rows x words)."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self._last), dtype=np.int64)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[:, column]
            low = self._before[symbol] + self._ranks.rank(symbol, low)
            high = self._before[symbol] + self._ranks.rank(symbol, high)
            if not (low < high).any():
                return low, low
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes in these rows."""
        found = np.full(len(rows), -1, dtype=np.int64)
        left, rows = np.arange(len(rows)), rows.copy()
        steps = 0
        while len(left):
            done = self._sampled[rows]
            found[left[done]] = self._position[rows[done]] + steps
            left, rows = left[~done], rows[~done]
            symbol = self._last[rows]
            rows = self._before[symbol] + self._ranks.rank(symbol, rows)
            steps += 1
        return found
