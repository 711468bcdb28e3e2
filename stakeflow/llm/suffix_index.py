"""A full-text index of word sequences: suffix order, wavelet ranks and sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    ``symbols`` holds sequences that each end in a 0; every 0 counts as a
    symbol of its own, ordered by position, so no two suffixes are equal. The
    compared length doubles in each pass, over the suffixes still tied.
    """
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum())).astype(np.int64)
    order = np.argsort(rank, kind="stable")
    places, members, keys, length = np.arange(n), order, rank[order], 1
    while len(places):
        first = np.r_[True, keys[1:] != keys[:-1]]
        rank[members] = places[np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))]
        tied = ~(first & np.r_[first[1:], True])
        places, members = places[tied], members[tied]
        keys = rank[members] * n + rank[members + length]
        by_key = np.argsort(keys, kind="stable")
        members, keys = members[by_key], keys[by_key]
        order[places] = members
        length *= 2
    return order


class WaveletRanks:
    """Counts of any symbol before any place of a sequence, in one step per bit of the symbols."""

    def __init__(self, sequence: np.ndarray, largest: int):
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        self.shifts = range(max(1, int(largest).bit_length()) - 1, -1, -1)
        for shift in self.shifts:
            bits = (sequence >> shift & 1).astype(bool)
            self.ones.append(np.r_[0, np.cumsum(bits)].astype(np.int32))
            self.zeros.append(len(bits) - int(self.ones[-1][-1]))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])
        self.starts = self._descend(np.arange(largest + 1), np.zeros(largest + 1, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, ones, zeros in zip(self.shifts, self.ones, self.zeros):
            before = ones[at]
            at = np.where(symbols >> shift & 1, zeros + before, at - before)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        return self._descend(symbols, at) - self.starts[symbols]

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place, and how often it stands before that place."""
        symbols = np.zeros(len(at), dtype=np.int64)
        for ones, zeros in zip(self.ones, self.zeros):
            before = ones[at]
            bit = ones[at + 1] - before
            symbols = symbols * 2 + bit
            at = np.where(bit, zeros + before, at - before)
        return symbols, at - self.starts[symbols]


class SuffixIndex:
    """Finds every occurrence of word phrases by backward search.

    ``symbols`` holds sequences of word numbers (1 to ``largest``), each
    closed by a 0. Only the wavelet ranks of the preceding words and every
    eighth position are stored besides the counts.
    """

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        before = symbols[order - 1]
        self.ranks = WaveletRanks(before, largest)
        self.first = np.r_[0, np.cumsum(np.bincount(symbols, minlength=largest + 1))]
        # A walk back ends at a sampled position at the latest where its sequence starts.
        self.sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sample_at = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of phrases of one length (a row each): phrase numbers and start positions."""
        low, high = self.first[phrases[:, -1]], self.first[phrases[:, -1] + 1]
        for symbols in phrases[:, -2::-1].T:
            low, high = (self.first[symbols] + self.ranks.rank(symbols, x) for x in (low, high))
        counts = high - low
        which = np.repeat(np.arange(len(phrases)), counts)
        rows = np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(len(which))
        return which, self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        found = np.zeros(len(rows), dtype=np.int64)
        walking, steps = np.arange(len(rows)), 0
        while len(walking):
            here = self.sampled[rows]
            found[walking[here]] = self.positions[self.sample_at[rows[here]]] + steps
            walking, rows = walking[~here], rows[~here]
            symbols, before = self.ranks.read(rows)
            rows, steps = self.first[symbols] + before, steps + 1
        return found
