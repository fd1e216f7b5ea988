"""A full-text index of one shard of coded words: backward search and location of many phrases at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Ranks of symbols in a sequence: how often a symbol occurs before a position.

    One level per bit of the symbols, highest first; each level keeps the
    running count of ones and sorts the sequence stably by its bit.
    """

    def __init__(self, symbols: np.ndarray):
        self.bits = range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for bit in self.bits:
            one = (symbols >> bit & 1).astype(bool)
            self.ones.append(np.concatenate(([0], np.cumsum(one, dtype=np.int32))))
            self.zeros.append(len(one) - int(self.ones[-1][-1]))
            symbols = np.concatenate((symbols[~one], symbols[one]))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        low, high = np.zeros_like(positions), positions
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros):
            right = (symbols >> bit & 1).astype(bool)
            low = np.where(right, zeros + ones[low], low - ones[low])
            high = np.where(right, zeros + ones[high], high - ones[high])
        return high - low

    def symbols_at(self, positions: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(positions)
        for ones, zeros in zip(self.ones, self.zeros):
            right = ones[positions + 1] > ones[positions]
            symbols = symbols * 2 + right
            positions = np.where(right, zeros + ones[positions], positions - ones[positions])
        return symbols


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; the sequence must end in a break (0).

    Breaks sort first, by position, and no two are equal, so comparisons end
    at a break.  Each round doubles the compared length and only looks at
    suffixes that are still tied.
    """
    breaks = np.flatnonzero(codes == 0)
    key = codes.astype(np.int64) + len(breaks)
    key[breaks] = np.arange(len(breaks))
    order = np.argsort(key, kind="stable")
    rank, tied, length = np.empty(len(codes), dtype=np.int64), np.arange(len(codes)), 0
    while len(tied):
        starts = order[tied]
        if length:
            key = rank[starts] * len(codes) + rank[starts + length]
            by_key = np.argsort(key, kind="stable")
            starts, key = starts[by_key], key[by_key]
            order[tied] = starts
        else:
            key = key[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(first, len(key)))
        rank[starts] = np.repeat(tied[first], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        length = max(1, 2 * length)
    return order


class FMIndex:
    """Finds phrases in a sequence of codes above 0, in which 0 is a break that no phrase crosses."""

    def __init__(self, codes: np.ndarray, sample_every: int = 8):
        codes = np.append(codes, 0) if not len(codes) or codes[-1] else codes
        order = suffix_order(codes)
        self.tree = WaveletTree(codes[order - 1].astype(np.int64))
        self.before = np.concatenate(([0], np.cumsum(np.bincount(codes))))
        # Starts after a break are always sampled, so no walk to a sample crosses one.
        self.sampled = (order % sample_every == 0) | (codes[order - 1] == 0)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each phrase; phrases are right-aligned rows of codes."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.before[-1], dtype=np.int64)
        for back in range(1, phrases.shape[1] + 1):
            at = np.flatnonzero((lengths >= back) & (low < high))
            symbols = phrases[at, -back].astype(np.int64)
            known = symbols < len(self.before) - 1
            high[at[~known]] = low[at[~known]]
            at, symbols = at[known], symbols[known]
            low[at] = self.before[symbols] + self.tree.rank(symbols, low[at])
            high[at] = self.before[symbols] + self.tree.rank(symbols, high[at])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes in these rows start: walks back to the nearest sampled one and adds the steps."""
        found, steps, open_ = np.zeros(len(rows), dtype=np.int64), 0, np.arange(len(rows))
        while len(open_):
            hit = self.sampled[rows]
            found[open_[hit]] = self.samples[self.sample_rank[rows[hit]]] + steps
            open_, rows = open_[~hit], rows[~hit]
            symbols = self.tree.symbols_at(rows)
            rows, steps = self.before[symbols] + self.tree.rank(symbols, rows), steps + 1
        return found
