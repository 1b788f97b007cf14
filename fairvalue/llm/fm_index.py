"""FM-index over a sequence of small integers: count and locate patterns.

The index holds the Burrows-Wheeler transform of the sequence as a wavelet
matrix (prefix sums of one bit plane per bit of a symbol) and the positions of
every 16th suffix. Symbol 0 separates stretches and never matches.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Each separator counts as smaller than the next one and than all other symbols.
    """
    n, gaps = len(symbols), symbols == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, symbols + gaps.sum())
    step = 1
    while True:
        keys = rank * (int(rank.max()) + 2)
        keys[:n - step] += rank[step:] + 1
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.concatenate(([0], np.cumsum(keys[1:] != keys[:-1])))
        if new[-1] == n - 1:
            return order
        rank = np.empty_like(rank)
        rank[order] = new
        step *= 2


class FMIndex:
    def __init__(self, symbols: np.ndarray, size: int, every: int = 16):
        """symbols: ints below `size`, the last of them 0."""
        order = suffix_order(symbols)
        before = np.where(order > 0, symbols[order - 1], 0)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=size))))
        # Walks back from a match end at the start of its stretch at the latest.
        self.sampled = (order % every == 0) | (before == 0)
        self.positions = order[self.sampled]
        self.sample_number = np.cumsum(self.sampled) - 1
        self.planes = []
        for bit in reversed(range(max(1, (size - 1).bit_length()))):
            ones = (before >> bit) & 1
            counts = np.concatenate(([0], np.cumsum(ones)))
            self.planes.append((bit, counts, len(before) - counts[-1]))
            before = np.concatenate((before[ones == 0], before[ones == 1]))

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before its row."""
        start = np.zeros_like(rows)
        for bit, counts, zeros in self.planes:
            one = (symbols >> bit) & 1 == 1
            rows = np.where(one, zeros + counts[rows], rows - counts[rows])
            start = np.where(one, zeros + counts[start], start - counts[start])
        return rows - start

    def previous(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one symbol earlier."""
        start, symbols = np.zeros_like(rows), np.zeros_like(rows)
        for _, counts, zeros in self.planes:
            one = counts[rows + 1] > counts[rows]
            rows = np.where(one, zeros + counts[rows], rows - counts[rows])
            start = np.where(one, zeros + counts[start], start - counts[start])
            symbols = 2 * symbols + one
        return self.first[symbols] + rows - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search of all patterns (rows, filled up with 0 on the left) at once.

        Returns the patterns that occur with the bounds of their suffix ranges.
        """
        found = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.first[-1])
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[found, column]
            used = symbols > 0
            low = np.where(used, self.first[symbols] + self.rank(symbols, low), low)
            high = np.where(used, self.first[symbols] + self.rank(symbols, high), high)
            alive = low < high
            found, low, high = found[alive], low[alive], high[alive]
        return found, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes in the given rows."""
        out, steps = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows]
            out[left[done]] = self.positions[self.sample_number[rows[done]]] + steps[left[done]]
            left, rows = left[~done], self.previous(rows[~done])
            steps[left] += 1
        return out
