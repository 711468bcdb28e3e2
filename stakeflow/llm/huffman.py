"""Canonical Huffman codes of limited length for token ids, with decoding from many offsets at once."""

from __future__ import annotations

import numpy as np

CHECKPOINT_EVERY = 512


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Best code length of each symbol with a count, none above ``limit`` (package-merge); 0 where the count is 0."""
    lengths = np.zeros(len(counts), dtype=np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes longer than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = merged = counts[used].astype(np.int64)
    single = [np.ones(len(used), dtype=bool)]
    for _ in range(limit - 1):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        single.append(order < len(used))
    taken = 2 * len(used) - 2
    for is_symbol in reversed(single):
        symbols = int(is_symbol[:taken].sum())
        lengths[used[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


class HuffmanCode:
    """The canonical code that its symbols' lengths alone define."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.width = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        spans = 1 << (self.width - lengths[order])
        # Code and length of a symbol in one number, read together.
        self.coded = np.zeros(len(lengths), dtype=np.int32)
        self.coded[order] = ((np.cumsum(spans) - spans) >> (self.width - lengths[order])) << 5 | lengths[order]
        self.symbols = np.zeros(1 << self.width, dtype=np.int32)
        self.symbols[:spans.sum()] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids as one run of bits, and the bit offset of every 512th id."""
        coded = self.coded[ids]
        sizes = coded & 31
        ends = np.cumsum(sizes, dtype=np.int64)
        starts = ends - sizes
        words = starts >> 5
        shifted = (coded >> 5).astype(np.uint64) << (64 - (starts & 31) - sizes).astype(np.uint64)
        n = (int(ends[-1]) >> 5) + 2 if len(ids) else 2
        # Codes fill separate bits, so adding them up joins them; sums below 2^32 are exact.
        bits = np.bincount(words, weights=(shifted >> np.uint64(32)).astype(np.float64), minlength=n)
        bits += np.bincount(words + 1, weights=(shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), minlength=n)
        return bits.astype(">u4").tobytes(), starts[::CHECKPOINT_EVERY]

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a run of bits, read from all checkpoints side by side."""
        words = np.frombuffer(bits, dtype=">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = np.asarray(checkpoints, dtype=np.int64).copy()
        ids = np.zeros((CHECKPOINT_EVERY, len(at)), dtype=np.int32)
        mask = np.uint64((1 << self.width) - 1)
        for step in range(min(CHECKPOINT_EVERY, count)):
            window = pairs[np.minimum(at >> 5, len(pairs) - 1)] >> (64 - self.width - (at & 31)).astype(np.uint64)
            ids[step] = self.symbols[window & mask]
            at += self.lengths[ids[step]]
        return ids.T.ravel()[:count]
