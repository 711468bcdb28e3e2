"""Removal of every long string that stands somewhere earlier in the corpus, byte by byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.block_suffixes import PERIOD, first_equal
from stakeflow.llm.columns import column, other_columns, slices
from stakeflow.llm.frequent_keys import FrequentKeys, bucket_bits, bucket_of, frequent_keys, runs

ANCHOR_BYTES = 32
CROWD = 100_000
SEEN_PIECES = 1_000_000
CHUNK = 1 << 18
U64 = np.uint64
SPAN = np.dtype([("id", "<i8"), ("mark", "<i8"), ("start", "<i8"), ("end", "<i8")])
PIECE = np.dtype([("key", "<u8"), ("id", "<i8"), ("mark", "<i8"), ("start", "<i4"), ("size", "<i4")])


def _hashes(data: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
    """A well mixed number for the 32 bytes at each position."""
    words = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    mixed = words[:len(words) - 24][at] * U64(0x9E3779B97F4A7C15)
    for offset, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9), (24, 0xD6E8FEB86659FD93)):
        mixed ^= mixed >> U64(32)
        mixed += words[offset:len(words) - 24 + offset][at]
        mixed *= U64(factor)
    return mixed ^ mixed >> U64(31)


def anchored_pieces(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of ``length`` bytes in runs that share an anchor: key, first start and number of starts of each run.

    A string's anchor is the 32 bytes in it with the smallest hash, the
    leftmost of them on a tie. Equal strings have the same anchor at the same
    distance, so only runs with the same key can hold equal strings, and one
    run never holds two. No string crosses the end of a text.
    """
    window = length - ANCHOR_BYTES + 1
    starts = len(data) - length + 1
    anchors = np.empty(max(starts, 0), dtype=np.int32)
    for begin in range(0, starts, CHUNK):
        n = min(CHUNK, starts - begin)
        low = _hashes(data[begin:begin + n + length], slice(0, n + window - 1))
        low = low & ~U64((1 << 20) - 1) | np.arange(len(low), dtype=U64)
        span = 1
        while 2 * span <= window:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if span < window:
            low = np.minimum(low[:n], low[window - span:window - span + n])
        anchors[begin:begin + n] = (low[:n] & U64((1 << 20) - 1)).astype(np.int32) + begin
    sizes = np.diff(ends, prepend=0)
    inside = np.zeros(len(anchors) + 1, dtype=np.int8)
    whole = sizes >= length
    np.add.at(inside, (ends - sizes)[whole], 1)
    np.add.at(inside, (ends - length + 1)[whole], -1)
    valid = np.cumsum(inside[:-1], dtype=np.int8) > 0
    first = np.flatnonzero(valid & np.r_[True, (anchors[1:] != anchors[:-1]) | ~valid[:-1]][:len(valid)])
    last = np.flatnonzero(valid & np.r_[(anchors[1:] != anchors[:-1]) | ~valid[1:], True][-len(valid):]) if len(valid) else first
    keys = _hashes(data, anchors[first])  # small numbers, being the smallest of many, so they are mixed once more
    return (keys ^ keys >> U64(29)) * U64(0x94D049BB133111EB), first, last + 1 - first


def _texts(batch: pa.RecordBatch, at: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """A batch in slices: the rows, their texts' bytes in a row (and some more zeros), and where each text ends."""
    sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
    for rows in slices(batch, sizes, 4 << 20):
        texts = [t or b"" for t in rows.column(at).cast(pa.binary()).to_pylist()]
        yield rows, np.frombuffer(b"".join([*texts, bytes(40)]), np.uint8), np.cumsum([len(t) for t in texts], dtype=np.int64)


def _anchor_keys(length: int):
    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, ends in _texts(batch, batch.num_columns - 1):
            yield anchored_pieces(data[:-8], ends, length)[0]
    return keys_of


class Deal:
    """Deals the pieces of a task's texts to buckets, each text of a piece once unless an earlier place of it turns up."""

    def __init__(self, frequent: FrequentKeys, bits: int, length: int):
        self.frequent, self.bits, self.length = frequent, bits, length
        self.seen: dict[bytes, tuple[int, int, int]] = {}

    def __call__(self, ids: np.ndarray, marks: np.ndarray, data: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        keys, first, counts = anchored_pieces(data[:-8], ends, self.length)
        kept = self.frequent(keys)
        keys, first, counts = keys[kept], first[kept], counts[kept]
        crowded = self.frequent.is_crowded(keys)
        if crowded.any():
            # Too many pieces share these anchors, so each of their strings is dealt by itself.
            size = counts[crowded]
            single = np.repeat(first[crowded] - np.cumsum(size) + size, size) + np.arange(size.sum())
            own = [xxhash.xxh64_intdigest(data[p:p + self.length]) for p in single.tolist()]
            keys, first = np.r_[keys[~crowded], np.array(own, dtype=U64)], np.r_[first[~crowded], single]
            counts = np.r_[counts[~crowded], np.ones(len(single), dtype=np.int64)]
        doc = np.searchsorted(ends, first, side="right")
        pieces = np.empty(len(keys), dtype=PIECE)
        pieces["key"], pieces["id"], pieces["mark"] = keys, ids[doc], marks[doc]
        pieces["start"], pieces["size"] = first - np.r_[0, ends][doc], counts + self.length - 1
        if len(self.seen) > SEEN_PIECES:
            self.seen.clear()
        known, sent, raw = [], [], data.tobytes()
        for i, (at, size, place) in enumerate(zip(first.tolist(), pieces["size"].tolist(), pieces[["id", "mark", "start"]].tolist())):
            digest = xxhash.xxh3_128_digest(raw[at:at + size])
            if place > self.seen.get(digest, place):
                known.append(i)
            else:
                self.seen[digest] = place
                sent.append(i)
        sent = np.array(sent, dtype=np.int64)
        sent = sent[np.argsort(bucket_of(keys[sent], self.bits), kind="stable")]
        begin, end = runs(bucket_of(keys[sent], self.bits))
        spans, codec, rows = merged(spans_of(pieces[known])), pa.Codec("zstd"), []
        for a, b in zip(begin.tolist(), end.tolist()):
            text = b"".join([raw[p:p + n] for p, n in zip(first[sent[a:b]].tolist(), pieces["size"][sent[a:b]].tolist())])
            rows.append((int(bucket_of(keys[sent[a:a + 1]], self.bits)[0]), pieces[sent[a:b]].tobytes(),
                         codec.compress(text, asbytes=True), b""))
        for i, part in enumerate(np.array_split(spans, len(spans) // 10_000 + 1) if len(spans) else []):
            rows.append((int(bucket_of(keys[i:i + 1] * U64(0x9E3779B97F4A7C15), self.bits)[0]), b"", b"", part.tobytes()))
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64(), *3 * [pa.binary()]])],
                                          ["bucket", "pieces", "texts", "known"])


def spans_of(pieces: np.ndarray) -> np.ndarray:
    spans = np.empty(len(pieces), dtype=SPAN)
    spans["id"], spans["mark"], spans["start"], spans["end"] = pieces["id"], pieces["mark"], pieces["start"], pieces["start"] + pieces["size"]
    return spans


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans that follow each other in the same text and touch or overlap, as one."""
    if not len(spans):
        return spans
    before, after = spans[:-1], spans[1:]
    apart = (before["id"] != after["id"]) | (before["mark"] != after["mark"]) | (after["start"] > before["end"]) | (after["start"] < before["start"])
    first, last = np.flatnonzero(np.r_[True, apart]), np.flatnonzero(np.r_[apart, True])
    joined = spans[first]
    joined["end"] = np.maximum.reduceat(spans["end"], first)
    return joined


def repeats_in_bucket(pieces: np.ndarray, texts: list[bytes], length: int) -> np.ndarray:
    """Spans of the pieces' texts covered by strings of ``length`` bytes that start earlier in another place."""
    order = np.argsort(pieces, order=["id", "mark", "start"], kind="stable")
    first: dict[bytes, int] = {}
    again, kept = [], []
    for i in order.tolist():
        (kept if first.setdefault(xxhash.xxh3_128_digest(texts[i]), i) == i else again).append(i)
    found = [spans_of(pieces[again])]
    # Only pieces that share their anchor with a different one can still hold repeats.
    kept = np.array(kept, dtype=np.int64)
    _, inverse, counts = np.unique(pieces["key"][kept], return_inverse=True, return_counts=True)
    kept = kept[counts[inverse] > 1]
    if len(kept):
        own = pieces[kept]
        text = np.frombuffer(b"".join([texts[i] for i in kept.tolist()]) + bytes(length + PERIOD + 8), np.uint8)
        starts = own["size"].astype(np.int64) - length + 1
        piece = np.repeat(np.arange(len(own)), starts)
        begin = np.cumsum(own["size"], dtype=np.int64) - own["size"]
        inner = np.arange(len(piece)) - np.repeat(np.cumsum(starts) - starts, starts)
        at = begin[piece] + inner
        repeated = np.flatnonzero(first_equal(text, at, length) != at)
        a, b = runs(repeated - np.arange(len(repeated)) + piece[repeated] * (1 << 32))
        head, tail = repeated[a], repeated[b - 1]
        spans = spans_of(own[piece[head]])
        spans["start"] += inner[head]
        spans["end"] = own["start"][piece[tail]] + inner[tail] + length
        found.append(spans)
    return np.concatenate(found)


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100, crowd: int = CROWD) -> DataFrame:
    """Spans of bytes (``start``, ``end``) of texts covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a text with a smaller id, or at an earlier start of the
    same text. A text is named by its id and ``mark``, its checksum, so
    that texts with the same id stay apart. Spans may overlap.

    The strings of a text are cut into pieces by their anchors, and pieces with
    the same anchor meet in one bucket. There the suffixes of all pieces
    that differ are sorted block by block. Anchors that occur once in the
    corpus, most of them, are sorted out beforehand by a bitmap of fixed size,
    copies by their first place in each task, and anchors of more than
    ``crowd`` pieces are split up into their single strings.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"length must be at least {2 * ANCHOR_BYTES}")
    bits = bucket_bits(docs, text)
    rows = docs.select(*_name_of(column(doc_id), column(text)), column(text).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_keys(rows.select("text"), _anchor_keys(length), 2, bits, crowd))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Deal(frequent.value, bits, length)
        for batch in batches:
            for own, data, ends in _texts(batch, 2):
                yield parts(own.column(0).to_numpy(), own.column(1).to_numpy(), data, ends)

    def find(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, texts, codec = [], [], pa.Codec("zstd")
        for batch in batches:
            for packed, data, known in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                yield _rows(np.frombuffer(known, SPAN))
                own = np.frombuffer(packed, PIECE)
                if len(own):
                    pieces.append(own)
                    ends = np.cumsum(own["size"], dtype=np.int64).tolist()
                    data = codec.decompress(data, ends[-1], asbytes=True)
                    texts += [data[a:b] for a, b in zip([0, *ends], ends)]
        if pieces:
            yield _rows(repeats_in_bucket(np.concatenate(pieces), texts, length))

    dealt = rows.mapInArrow(deal, "bucket bigint, pieces binary, texts binary, known binary")
    return dealt.groupBy("bucket").applyInArrow(find, "id bigint, mark bigint, start bigint, end bigint")


def _rows(spans: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(spans[n].copy()) for n in SPAN.names], SPAN.names)


def _name_of(doc_id, text) -> list:
    """Id and checksum of a text; a NULL id comes before all others."""
    return [F.coalesce(doc_id.cast("bigint"), F.lit(-(1 << 63))).alias("id"),
            F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("bigint").alias("mark")]


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100, keep_text: bool = True,
                    crowd: int = CROWD) -> DataFrame:
    """``docs`` with ``kept``, the bytes that remain of each text, and ``removed``, the spans of bytes taken out, in order.

    Taken out is every byte covered by a string of ``length`` bytes that also
    starts earlier in the corpus (see :func:`repeated_spans`), judged on the
    texts as they were. ``kept`` is binary, as a cut may fall within a
    character. Ids are whole numbers. A NULL text is empty; rows that are the
    same in id and text are one text and keep the same bytes; existing columns
    named ``kept`` or ``removed`` are replaced.
    """
    spans = (repeated_spans(docs, doc_id, text, length, crowd).groupBy("id", "mark")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    others = [c for c in other_columns(docs, "kept", "removed") if keep_text or c != text]
    named = docs.select(*_name_of(column(doc_id), column(text)), column(text).alias("text"),
                        *[column(c).alias(f"_{i}") for i, c in enumerate(others)])
    joined = named.join(spans, ["id", "mark"], "left").select("text", "spans", *[f"_{i}" for i in range(len(others))])
    fields = ", ".join(["kept binary, removed array<struct<start: bigint, end: bigint>>",
                        *[f"{f.name} {f.dataType.simpleString()}" for f in joined.schema[2:]]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        struct = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
            for rows in slices(batch, sizes):
                kept, removed = [], []
                for data, own in zip(rows.column(0).cast(pa.binary()).to_pylist(), rows.column(1)):
                    data, gone = data or b"", []
                    if own.is_valid:
                        starts, ends = (own.values.field(i).to_numpy() for i in (0, 1))
                        ends = np.maximum.accumulate(ends)
                        apart = starts[1:] > ends[:-1]
                        gone = list(zip(starts[np.r_[True, apart]].tolist(), ends[np.r_[apart, True]].tolist()))
                        data = b"".join([data[a:b] for a, b in zip([0, *(e for _, e in gone)], [*(s for s, _ in gone), len(data)])])
                    kept.append(data)
                    removed.append([{"start": s, "end": e} for s, e in gone])
                yield pa.RecordBatch.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.list_(struct)), *rows.columns[2:]],
                                                 ["kept", "removed", *rows.schema.names[2:]])

    return joined.mapInArrow(cut, fields).select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(others)], "kept", "removed")
