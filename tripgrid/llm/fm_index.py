"""An FM-index over sequences of numbers, searched for many patterns at once.

The index holds the Burrows-Wheeler transform of a shard in a wavelet matrix,
and every 16th suffix position. Patterns are found by backward search, and
their places by walking back to the next sampled position. All steps work on
numpy arrays of patterns.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


class Bits:
    """A bit vector that counts the ones before any place in constant time."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, low = at >> 6, (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletMatrix:
    """Access and rank of symbols in a sequence, one bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.shifts = range(max(1, int(largest).bit_length()) - 1, -1, -1)
        self.levels = []
        for shift in self.shifts:
            bit = (symbols >> shift & 1).astype(bool)
            self.levels.append(Bits(bit))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        start = np.zeros_like(at)
        for shift, level in zip(self.shifts, self.levels):
            one = (symbol >> shift & 1).astype(bool)
            ones, first = level.ones(at), level.ones(start)
            at = np.where(one, level.zeros + ones, at - ones)
            start = np.where(one, level.zeros + first, start - first)
        return at - start

    def access(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for level in self.levels:
            one, ones = level.get(at), level.ones(at)
            symbol = symbol * 2 + one
            at = np.where(one, level.zeros + ones, at - ones)
        return symbol


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in order, by prefix doubling. A zero ends a suffix."""
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + n)
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - step)] = rank[step:] + 1
        order = np.lexsort((after, rank))
        new = np.concatenate([[0], np.cumsum((np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0))])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if n == 0 or new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """``symbols``: runs of numbers from 1 on, each run followed by a zero."""

    def __init__(self, symbols: np.ndarray):
        symbols = symbols.astype(np.int64)
        self.size, self.largest = len(symbols), int(symbols.max(initial=0))
        order = suffix_array(symbols)
        self.matrix = WaveletMatrix(symbols[order - 1], self.largest)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=self.largest + 1))])
        # A run's first place is sampled too, so that no walk leaves its run.
        opens = np.concatenate([[True], symbols[:-1] == 0])[: self.size]
        sampled = (order % SAMPLE == 0) | opens[order]
        self.sampled, self.places = Bits(sampled), order[sampled]

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.matrix.rank(symbol, at)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, place) of every occurrence. ``patterns``: one in each row, all of one length."""
        which = np.flatnonzero((patterns <= self.largest).all(1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size, np.int64)
        for symbol in patterns.T[::-1]:
            low, high = self.step(symbol[which], low), self.step(symbol[which], high)
            which, low, high = (x[low < high] for x in (which, low, high))
        counts = high - low
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(at)

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Places in the sequence of suffixes given by their order."""
        places, walking, steps = np.zeros(len(at), np.int64), np.arange(len(at)), 0
        while len(walking):
            found = self.sampled.get(at)
            places[walking[found]] = self.places[self.sampled.ones(at[found])] + steps
            walking, at = walking[~found], at[~found]
            at = self.step(self.matrix.access(at), at)
            steps += 1
        return places
