"""Equal strings of a fixed length by sorting the suffixes of a text, one block at a time."""

from __future__ import annotations

import numpy as np

# Any two positions have a common distance below 31 to positions that lie here modulo 31.
COVER = np.array([0, 1, 3, 8, 12, 18])
PERIOD = 31
IN_COVER = np.isin(np.arange(PERIOD), COVER)
COVER_PLACE = np.cumsum(IN_COVER) - 1
PREFIX_WORDS = 4
BLOCK = 1 << 20


def eight_bytes(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a number that sorts like them."""
    return np.ndarray(len(text) - 7, dtype=">u8", buffer=text, strides=(1,))[at].astype(np.uint64)


def sorted_groups(text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their first ``length`` bytes, and the number of each one's group of equal strings."""
    fours = np.ndarray(len(text) - 3, dtype=">u4", buffer=text, strides=(1,))
    edge = np.arange(len(at)) == 0
    tied = np.arange(len(at))
    at = at.copy()
    for done in range(0, length, 4):
        unused = np.uint64(8 * max(0, done + 4 - length))
        # The group so far and the next four bytes make one number to sort by.
        keys = np.cumsum(edge)[tied].astype(np.uint64) << np.uint64(32) | fours[at[tied] + done].astype(np.uint64) >> unused
        order = np.argsort(keys)
        at[tied], keys = at[tied][order], keys[order]
        edge[tied[1:]] |= keys[1:] != keys[:-1]
        tied = np.flatnonzero(~(edge & np.r_[edge[1:], True]))
        if not len(tied):
            break
    return at, np.cumsum(edge) - 1


class CoverRanks:
    """Order of the suffixes at the positions of a difference cover, and what neighbours in that order share."""

    def __init__(self, text: np.ndarray, length: int):
        self.text, self.length = text, length
        size = len(text) - length - 8
        at = (np.arange(0, max(size, 0), PERIOD)[:, None] + COVER).ravel()
        at = at[at < size]
        order, _ = sorted_groups(text, at, length)
        self.rank = np.empty(len(at), dtype=np.int32)
        self.rank[self._place(order)] = np.arange(len(at), dtype=np.int32)
        self.shared = np.full(len(at), length, dtype=np.int16)
        self.shared[:1] = 0
        equal = np.arange(1, len(at))
        for word in range(-(-length // 8)):
            apart = eight_bytes(text, order[equal] + 8 * word) ^ eight_bytes(text, order[equal - 1] + 8 * word)
            differ = apart > 0
            # The highest set byte of a number below 2^64 follows from its exponent, read off safely in two halves.
            high = np.where(apart >> np.uint64(32) > 0, apart >> np.uint64(32), apart & np.uint64(0xFFFFFFFF)).astype(np.float64)
            byte = np.where(apart >> np.uint64(32) > 0, 3, 7) - (np.frexp(high)[1] - 1) // 8
            self.shared[equal[differ]] = np.minimum(8 * word + byte[differ], length)
            equal = equal[~differ]

    @staticmethod
    def _place(at: np.ndarray) -> np.ndarray:
        return at // PERIOD * len(COVER) + COVER_PLACE[at % PERIOD]

    def classes(self, at: np.ndarray, length: int) -> np.ndarray:
        """A number for each cover position that is the same just where the next ``length`` bytes are."""
        return np.cumsum(self.shared < length, dtype=np.int32)[self.rank[self._place(at)]]


def first_equal(text: np.ndarray, at: np.ndarray, length: int, block: int = BLOCK) -> np.ndarray:
    """For each position in ``at`` the smallest one there with the same ``length`` bytes, maybe itself.

    ``text`` must go on for ``length + 8 + 31`` bytes after the last position.
    The suffixes are dealt into blocks by their first bytes, and only one block
    is sorted at a time, by 32 bytes. Suffixes still tied are told apart by
    cover positions up to 30 bytes further on, whose order is known already:
    any two tied suffixes have such a position at the same distance.
    """
    first = np.arange(len(text))
    if length < 8 * PREFIX_WORDS:
        _spread(first, *sorted_groups(text, at, length))
        return first[at]
    lead = eight_bytes(text, at)
    bounds = np.unique(np.sort(lead)[block::block])
    blocks = np.searchsorted(bounds, lead, side="right")
    del lead
    cover = CoverRanks(text, length)
    for number in range(len(bounds) + 1):
        ordered, group = sorted_groups(text, at[blocks == number], 8 * PREFIX_WORDS)
        size = np.bincount(group)
        tied = size[group] > 1
        ordered, group = ordered[tied], group[tied]
        for distance in range(PERIOD):
            here = IN_COVER[(ordered + distance) % PERIOD]
            own = ordered[here]
            _spread(first, own, group[here].astype(np.int64) << 32 | cover.classes(own + distance, length - distance))
    return first[at]


def _spread(first: np.ndarray, own: np.ndarray, key: np.ndarray) -> None:
    """Lower ``first`` at the positions ``own`` to the smallest position with the same key."""
    order = np.argsort(key)
    own, key = own[order], key[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    if len(starts):
        smallest = np.repeat(np.minimum.reduceat(own, starts), np.diff(np.r_[starts, len(key)]))
        first[own] = np.minimum(first[own], smallest)
