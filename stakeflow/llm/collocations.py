"""Phrases whose words keep together: counted by rolling fingerprints, scored from exact counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.llm.block_suffixes import eight_bytes
from stakeflow.llm.columns import column, slices
from stakeflow.llm.frequent_keys import FrequentKeys, bucket_bits, bucket_of, frequent_keys, runs
from stakeflow.operators.storage import materialize
from stakeflow.session import new_table_path

SLICE_BYTES = 4 << 20
NO_LANG = "und"
# Bytes to lower case, a line feed for every sign that ends a piece of text, a blank for the space between words.
PIECE_BYTES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b in b" \t" else b + 32 if 65 <= b <= 90 else b for b in range(256))
U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


class Words:
    """The words of some texts in one run of bytes with a blank after each, and the fingerprint of any stretch of them.

    ``sums`` holds the prefixes of a polynomial with the bytes as coefficients,
    so the fingerprint of a phrase is a difference of two, moved to its place.
    """

    def __init__(self, texts: list[bytes], seed: int):
        data = np.frombuffer(b"\n".join([*texts, b""]).translate(PIECE_BYTES), np.uint8)
        word = (data != 10) & (data != 32)
        edges = np.flatnonzero(np.diff(np.r_[False, word, False]))
        piece = np.cumsum(data == 10, dtype=np.int32)[edges[::2]]
        word[edges[1::2]] = True  # the byte after each word parts it from the next
        self.data = np.r_[data[word], np.zeros(8, dtype=np.uint8)]
        sizes = edges[1::2] - edges[::2]
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self.data[self.ends] = 32
        self.piece, self.seed = piece, U64(seed)
        powers = np.full(len(self.data), BASE, dtype=U64)
        powers[:1] = 1
        self.sums = np.cumsum(np.r_[U64(0), (self.data.astype(U64) + U64(1)) * np.multiply.accumulate(powers)])
        powers[1:] = BASE_INVERSE
        self.back = np.multiply.accumulate(powers)[self.starts]

    def phrases(self, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, start and end of every phrase of so many words within one piece."""
        n = max(0, len(self.starts) - words + 1)
        at = np.flatnonzero(self.piece[:n] == self.piece[words - 1:])
        starts, ends = self.starts[at], self.ends[at + words - 1]
        keys = (self.sums[ends] - self.sums[starts]) * self.back[at] ^ self.seed
        keys = (keys ^ keys >> U64(32)) * U64(0xD6E8FEB86659FD93)
        return keys ^ keys >> U64(29), starts, ends

    def differ(self, starts: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Which stretches of bytes aren't the same as their counterparts."""
        apart = sizes != other_sizes
        at = np.flatnonzero(~apart)
        for done in range(0, int(sizes.max(initial=0)), 8):
            at = at[sizes[at] > done]
            beyond = (8 * np.maximum(0, done + 8 - sizes[at])).astype(U64)
            apart[at] |= (eight_bytes(self.data, starts[at] + done) ^ eight_bytes(self.data, others[at] + done)) >> beyond > 0
        return apart

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> bytes:
        """The texts of phrases, each with a line feed after it."""
        sizes = ends - starts + 1
        last = np.cumsum(sizes)
        text = self.data[np.repeat(starts - last + sizes, sizes) + np.arange(last[-1] if len(last) else 0)]
        text[last - 1] = 10
        return text.tobytes()


def _words(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The words of a batch of (lang, text), apart by language."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    for rows in slices(batch, sizes, SLICE_BYTES):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(rows.column(0).to_pylist(), rows.column(1).cast(pa.binary()).to_pylist()):
            texts.setdefault(lang, []).append(text or b"")
        for lang, own in texts.items():
            yield lang, Words(own, xxhash.xxh64_intdigest(lang.encode()))


def _counted(words: Words, lengths: range, frequent: FrequentKeys) -> Iterator[tuple[np.ndarray, bytes, np.ndarray]]:
    """Keys, texts and counts of the phrases that may be frequent, each phrase once."""
    for length in lengths:
        keys, starts, ends = words.phrases(length)
        kept = frequent(keys)
        order = np.argsort(keys[kept])
        keys, starts, ends = keys[kept][order], starts[kept][order], ends[kept][order]
        first, last = runs(keys)
        counts = last - first
        pointer = np.repeat(first, counts)
        apart = words.differ(starts, ends - starts, starts[pointer], (ends - starts)[pointer])
        if apart.any():  # different phrases with one fingerprint
            mixed = Counter((int(keys[i]), words.joined(starts[i:i + 1], ends[i:i + 1])) for i in np.flatnonzero(apart).tolist())
            counts = counts - np.add.reduceat(apart.astype(np.int64), first)
            for (key, text), n in mixed.items():
                yield np.array([key], dtype=U64), text, np.array([n])
        yield keys[first], words.joined(starts[first], ends[first]), counts


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 3, least: int = 10) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of up to ``max_words`` words that occurs ``least`` times or more.

    A first pass counts fingerprints only and marks the frequent ones in a
    bitmap of fixed size. A second one takes up the texts of phrases so marked,
    after comparing every occurrence with the one that stands for it, and
    adds up by text. The empty phrase stands for the number of all words.
    """
    rows = docs.select(F.coalesce(column(lang).cast("string"), F.lit(NO_LANG)).alias("lang"), column(text).alias("text"))
    bits, lengths = bucket_bits(docs, text), range(1, max_words + 1)

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, words in _words(batch):
            for length in lengths:
                yield words.phrases(length)[0]

    frequent = docs.sparkSession.sparkContext.broadcast(frequent_keys(rows, keys_of, least, bits))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            for name, words in _words(batch):
                out = [(0, name, codec.compress(b"\n", asbytes=True), 1, np.array([len(words.starts)], "<i8").tobytes())]
                for keys, texts, counts in _counted(words, lengths, frequent.value):
                    ends = np.flatnonzero(np.frombuffer(texts, np.uint8) == 10) + 1
                    starts = np.r_[0, ends]
                    for a, b in zip(*runs(bucket_of(keys, bits))):
                        part = texts[starts[a]:ends[b - 1]]
                        out.append((int(bucket_of(keys[a:a + 1], bits)[0]), name, codec.compress(part, asbytes=True), len(part),
                                    counts[a:b].astype("<i8").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in out], t) for i, t in enumerate([pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.binary()])],
                    ["bucket", "lang", "texts", "size", "counts"])

    def add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[pa.Table]] = {}
        codec = pa.Codec("zstd")
        for batch in batches:
            for name, texts, size, counts in zip(*(batch.column(i).to_pylist() for i in range(1, 5))):
                data = codec.decompress(texts, size)
                ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
                # Arrow's own layout: a phrase ends where the next begins, so each keeps its line feed until the end.
                offsets = np.r_[0, ends + 1].astype(np.int32)
                phrases = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), data])
                found.setdefault(name, []).append(pa.table([phrases, pa.array(np.frombuffer(counts, "<i8"))], ["phrase", "n"]))
        for name, tables in found.items():
            sums = pa.concat_tables(tables).group_by("phrase").aggregate([("n", "sum")])
            sums = sums.filter(pc.greater_equal(sums.column("n_sum"), least)).combine_chunks()
            for part in sums.to_batches(max_chunksize=100_000):
                phrases = pc.binary_slice(part.column("phrase"), 0, -1).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(part)), phrases, part.column("n_sum")], ["lang", "phrase", "n"])

    packed = rows.mapInArrow(gather, "bucket bigint, lang string, texts binary, size bigint, counts binary")
    return packed.groupBy("bucket").applyInArrow(add_up, "lang string, phrase string, n bigint")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 3, least: int = 10,
                 covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words keep together most: the first ``top`` by score.

    Words are parted by blanks and tabs; punctuation and line ends part pieces,
    which no phrase crosses; A to Z are lower-cased. Cutting a phrase in two
    gives the score ``floor(10^6 * a * a / (l * r))`` from its count ``a`` and
    those of its parts, ``l`` and ``r``; the cut with the lowest counts, the
    first on a tie. A phrase is left out where a longer one with
    ``covered_percent`` of its count or more holds it. ``n`` is the number of
    words of the language; a NULL language is ``und`` and a NULL text is empty.
    Each row of a repeated document counts; other columns play no part.
    """
    if max_words < 2:
        raise ValueError("max_words must be at least 2")
    counts = materialize(phrase_counts(docs, text, lang, max_words, least), new_table_path(docs.sparkSession, "phrase-counts"))
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    words = F.size(F.split("phrase", " "))
    found = counts.where("phrase != ''").select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where("words > 1")
    part = counts.where("phrase != ''")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("right"))
    scored = (cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("(1000000 * cast(a as decimal(16,0)) * a) div (cast(l as decimal(19,0)) * r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = found.where("words > 2").select("lang", "a", F.expr("""explode(flatten(transform(sequence(2, words - 1),
        size -> transform(sequence(1, words - size + 1), i -> array_join(slice(split(phrase, ' '), i, size), ' ')))))""").alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # First among a part of the phrases, so that no task sorts all phrases of a language.
    for keys in (["lang", "part"], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return rows.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
