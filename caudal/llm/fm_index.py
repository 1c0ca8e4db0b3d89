"""A full-text index over word numbers: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order.

    Each 0 differs from every other one, so no comparison goes past it.  Ranks
    by one symbol are refined by the rank at a doubling offset; only suffixes
    that still share a rank take part.
    """
    gaps = symbols == 0
    first = np.where(gaps, np.cumsum(gaps) - 1, symbols.astype(np.int64) + gaps.sum())
    n = len(symbols)
    rank = np.zeros(n, np.int64)
    active, key, offset = np.arange(n), first, 1
    while len(active):
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        at, old = np.arange(len(active)), rank[active]
        starts = np.r_[True, key[1:] != key[:-1]]
        groups = np.r_[True, old[1:] != old[:-1]]
        rank[active] = old + np.maximum.accumulate(at * starts) - np.maximum.accumulate(at * groups)
        tied = ~(starts & np.r_[starts[1:], True])
        active = active[tied]
        key = rank[active] * n + rank[active + offset]
        offset *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class WaveletMatrix:
    """Counts of a symbol in front of a place, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.shifts = range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for shift in self.shifts:
            bits = (symbols >> shift) & 1
            self.ones.append(np.cumsum(np.r_[0, bits], dtype=np.int32))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.r_[symbols[bits == 0], symbols[bits == 1]]
        every = np.arange(alphabet)
        self.begin = np.zeros(alphabet, np.int64)
        self.begin = self.rank(every, np.zeros(alphabet, np.int64))

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        for shift, ones, zeros in zip(self.shifts, self.ones, self.zeros, strict=True):
            before = ones[place]
            place = np.where((symbol >> shift) & 1, zeros + before, place - before)
        return place - self.begin[symbol]


class FMIndex:
    """Index of a sequence of positive word numbers in which 0 ends each run."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]  # the symbol in front of each suffix
        self.matrix = WaveletMatrix(self.last, alphabet)
        self.smaller = np.r_[0, np.cumsum(np.bincount(symbols, minlength=alphabet))]
        # Every 16th start is stored, and those that begin a run, since no search steps over a 0.
        self.stored = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.starts = order[self.stored]
        self.stored_before = np.cumsum(self.stored) - 1
        self.size = len(symbols)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of ``phrases`` and start of every occurrence; all phrases have the same length."""
        phrase = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[phrase, column]
            low = self.smaller[symbol] + self.matrix.rank(symbol, low)
            high = self.smaller[symbol] + self.matrix.rank(symbol, high)
            found = low < high
            phrase, low, high = phrase[found], low[found], high[found]
        count = high - low
        rows = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        return np.repeat(phrase, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Start of the suffix in each row: step back to a stored start and count the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_rows = np.flatnonzero(~self.stored[rows])
        while len(open_rows):
            symbol = self.last[rows[open_rows]]
            rows[open_rows] = self.smaller[symbol] + self.matrix.rank(symbol, rows[open_rows])
            steps[open_rows] += 1
            open_rows = open_rows[~self.stored[rows[open_rows]]]
        return self.starts[self.stored_before[rows]] + steps
