"""Which 64-bit keys a corpus holds often, as a bitmap whose size doesn't grow with the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.columns import column

MARK_BITS = 26
BUCKET_BYTES = 4 << 20
U64 = np.uint64


def bucket_bits(docs: DataFrame, text: str) -> int:
    """How many leading key bits to deal by, so that a bucket stands for about 4 MB of text."""
    size = docs.agg(F.sum(F.octet_length(column(text)))).first()[0] or 0
    return min(MARK_BITS - 3, (size // BUCKET_BYTES).bit_length())


def bucket_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """The leading ``bits`` of each key."""
    return (keys >> U64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), dtype=np.int64)


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and where it ends."""
    if not len(ordered):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return starts, np.r_[starts[1:], len(ordered)]


class FrequentKeys:
    """Says of keys whether they may be frequent; a frequent one is never missed.

    ``crowded`` lists keys above a second, much higher count by their leading bits.
    """

    def __init__(self, marks: np.ndarray, crowded: np.ndarray, bits: int):
        self.marks, self.crowded, self.shift = marks, np.sort(crowded), U64(32 - bits)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> U64(64 - MARK_BITS)
        return (self.marks[(place >> U64(3)).astype(np.int64)] >> (7 - (place & U64(7)).astype(np.uint8)) & 1).astype(bool)

    def is_crowded(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.crowded):
            return np.zeros(len(keys), dtype=bool)
        lead = keys >> self.shift
        at = np.minimum(np.searchsorted(self.crowded, lead), len(self.crowded) - 1)
        return self.crowded[at] == lead


def frequent_keys(docs: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int, bits: int,
                  crowd: int = 1 << 62) -> FrequentKeys:
    """The keys that occur ``least`` times or more in all rows, and those that occur ``crowd`` times or more.

    ``keys_of`` yields the keys of a batch in parts. Each part is counted where
    it is made and sent to the buckets as packed numbers; a bucket adds up its
    own and returns its stretch of the bitmap.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys in keys_of(batch):
                keys.sort()
                first, last = runs(keys)
                keys, counts = keys[first], (last - first).astype("<u4")
                rest = ((keys << U64(bits)) >> U64(32)).astype("<u4")
                begin, end = runs(bucket_of(keys, bits))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket_of(keys[begin], bits)), pa.array([rest[a:b].tobytes() for a, b in zip(begin, end)], pa.binary()),
                     pa.array([counts[a:b].tobytes() for a, b in zip(begin, end)], pa.binary())], ["bucket", "keys", "counts"])

    def add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for batch in batches:
            keys += [np.frombuffer(k, "<u4") for k in batch.column(1).to_pylist()]
            counts += [np.frombuffer(c, "<u4") for c in batch.column(2).to_pylist()]
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(keys)
        keys = keys[order]
        first, _ = runs(keys)
        totals = np.add.reduceat(counts[order].astype(np.int64), first)
        keys = keys[first]
        marks = np.zeros(1 << (MARK_BITS - bits), dtype=bool)
        marks[keys[totals >= least] >> np.uint32(32 - MARK_BITS + bits)] = True
        crowded = keys[totals >= crowd].astype(np.int64) | key[0].as_py() << 32
        yield pa.RecordBatch.from_arrays([key[0].cast(pa.int64()).as_py() * np.ones(1, dtype=np.int64),
                                          pa.array([np.packbits(marks).tobytes()], pa.binary()),
                                          pa.array([crowded], pa.list_(pa.int64()))], ["bucket", "marks", "crowded"])

    packed = docs.mapInArrow(count, "bucket bigint, keys binary, counts binary")
    found = packed.groupBy("bucket").applyInArrow(add_up, "bucket bigint, marks binary, crowded array<bigint>").collect()
    width = (1 << (MARK_BITS - 3)) >> bits
    marks = np.zeros(1 << (MARK_BITS - 3), dtype=np.uint8)
    for row in found:
        marks[row.bucket * width:(row.bucket + 1) * width] = np.frombuffer(row.marks, np.uint8)
    return FrequentKeys(marks, np.array([c for row in found for c in row.crowded], dtype=U64), bits)
