"""A full-text index over whole numbers: Burrows-Wheeler transform, wavelet ranks and sampled suffix positions."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order, by doubling the compared length."""
    n, width = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        ranked = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if ranked[-1] == n - 1:
            return order
        rank[order] = ranked
        width *= 2


class WaveletRanks:
    """Counts of a symbol before any position, from one bit vector per binary digit."""

    def __init__(self, sequence: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for digit in reversed(range(max(1, int(sequence.max()).bit_length()))):
            bit = (sequence >> digit) & 1
            ones = np.concatenate(([0], np.cumsum(bit))).astype(np.int32)
            self.levels.append((digit, ones, len(sequence) - int(ones[-1])))
            sequence = np.concatenate((sequence[bit == 0], sequence[bit == 1]))

    def rank(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        start = np.zeros_like(before)
        for digit, ones, zeros in self.levels:
            one = (symbols >> digit) & 1 == 1
            before = np.where(one, zeros + ones[before], before - ones[before])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return before - start


class FMIndex:
    """Index of ``text``, whole numbers from 1; 0 is the end mark. Every ``step``-th position is kept."""

    def __init__(self, text: np.ndarray, step: int = 8):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.ranks = WaveletRanks(self.last)
        self.first_row = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.sampled = np.where(order % step == 0, order, -1)

    def _rows_before(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.first_row[symbols] + self.ranks.rank(symbols, rows)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range of each pattern, read from its last symbol to its first; 0 pads short patterns in front."""
        patterns = np.where(patterns < len(self.first_row) - 1, patterns, -1)
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last))
        for symbols in patterns.T[::-1]:
            high[symbols < 0] = low[symbols < 0]
            on = np.flatnonzero((symbols > 0) & (low < high))
            low[on], high[on] = self._rows_before(symbols[on], low[on]), self._rows_before(symbols[on], high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: walk back through the text to a sampled position."""
        at, steps, walking = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(walking):
            found = self.sampled[rows] >= 0
            at[walking[found]] = self.sampled[rows[found]] + steps
            walking, rows, steps = walking[~found], rows[~found], steps + 1
            rows = self._rows_before(self.last[rows], rows)
        return at
