"""Benchmark passages inside training texts: find them, report them, cut them out."""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.columns import column, with_text_columns
from stakeflow.llm.suffix_index import SuffixIndex

# Bytes to lower-cased word bytes (digits, letters, everything beyond ASCII) or a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
PHRASE_BLOCK_BYTES = 8 << 20

OVERLAPS = "array<struct<word: bigint, words: bigint, start: bigint, end: bigint>>"


class Phrases:
    """All windows of a block of test items, as word numbers, with the items that hold each."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                       for w in (text or "").encode().translate(WORD_BYTES).split()]
            for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
                holders.setdefault(tuple(numbers[i:i + window]), set()).add(item)
        by_length: dict[int, list[tuple[int, ...]]] = {}
        for phrase in holders:
            by_length.setdefault(len(phrase), []).append(phrase)
        self.groups = [(np.array(group), [sorted(holders[p] - {None}) for p in group]) for group in by_length.values()]
        self.shortest = min(by_length, default=0)


def _stretches(numbers: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of at least ``shortest`` known words, each closed by a 0, and every symbol's place in ``numbers``.

    A phrase holds known words only, so it lies within one such run.
    """
    edges = np.flatnonzero(np.diff(np.r_[0, numbers > 0, 0]))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= shortest
    starts, sizes = starts[long_enough], (ends - starts)[long_enough] + 1
    offsets = np.r_[0, np.cumsum(sizes)]
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    symbols = numbers[places]
    symbols[offsets[1:] - 1] = 0
    return symbols, places


def _search(texts: list[bytes], phrases: Phrases) -> list[pa.Array]:
    """Index one shard of texts and look up every phrase in it."""
    numbers, known = [], phrases.vocabulary.get
    for text in texts:
        own = text.translate(WORD_BYTES).split()
        own.append(b"")  # no word, so it parts two texts
        numbers.append(np.fromiter(map(known, own, repeat(0)), np.int32, len(own)))
    sizes = np.fromiter(map(len, numbers), np.int64, len(numbers)) - 1
    begins = np.cumsum(sizes + 1) - sizes - 1
    numbers = np.concatenate([*numbers, np.zeros(0, dtype=np.int32)])
    hit = np.zeros(len(numbers) + 1, dtype=np.int64)
    items: dict[int, set[str]] = {}
    symbols, places = _stretches(numbers, phrases.shortest)
    if len(symbols) and phrases.groups:
        index = SuffixIndex(symbols, len(phrases.vocabulary))
        for group, holders in phrases.groups:
            which, at = index.search(group)
            at = places[at]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + group.shape[1], -1)
            rows = np.searchsorted(begins, at, side="right") - 1
            for pair in np.unique(rows * len(group) + which).tolist():
                items.setdefault(pair // len(group), set()).update(holders[pair % len(group)])
    edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(hit) > 0, 0]))
    found: list[list[dict[str, int]]] = [[] for _ in texts]
    spans: dict[int, list[tuple[int, int]]] = {}
    for first, last in edges.reshape(-1, 2).tolist():
        row = int(np.searchsorted(begins, first, side="right")) - 1
        if row not in spans:
            spans = {row: [m.span() for m in WORD.finditer(texts[row].decode())]}
        word, end = first - int(begins[row]), last - int(begins[row])
        found[row].append({"word": word, "words": end - word, "start": spans[row][word][0], "end": spans[row][end - 1][1]})
    struct = pa.struct([(n, pa.int64()) for n in ("word", "words", "start", "end")])
    return [pa.array(sizes), pa.array(found, pa.list_(struct)),
            pa.array([sorted(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string()))]


def _merged(spans: Column) -> Column:
    """Overlapping or adjoining word runs as one, in order."""
    def add(done: Column, x: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["word"].alias("word"),
                          (F.greatest(last["word"] + last["words"], x["word"] + x["words"]) - last["word"]).alias("words"),
                          last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["word"]
                                       + F.try_element_at(done, F.lit(-1))["words"] < x["word"])
        return F.when(apart, F.concat(done, F.array(x))).otherwise(
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined)))
    return F.aggregate(F.array_sort(spans), F.array().cast(OVERLAPS), add)


def find_overlaps(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10, keep_text: bool = True) -> DataFrame:
    """``docs`` with the runs of words that also stand in test items.

    Adds ``word_count``; ``overlaps``, the merged runs covered by any window of
    ``window`` consecutive item words (``word`` and ``words`` count words,
    ``start`` and ``end`` characters); and ``overlap_items``, the ids of the
    items concerned, as sorted strings. An item with fewer words is one window.
    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, without regard to the case of A to Z.

    Each shard of texts gets its own suffix index, in which all phrases are
    searched at once; no row is shuffled. Items come in blocks of a few
    megabytes, one pass over the texts for each, so a test collection of any
    size fits. NULL and empty texts have no words; repeated rows are each
    reported; an item without an id marks words but names no item; existing
    columns with the names of the new ones are replaced.
    """
    items = items.select(column(item_id).cast("string").alias("id"), column(item_text).alias("body"))
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = size // PHRASE_BLOCK_BYTES + 1
    fields = f"word_count bigint, overlaps {OVERLAPS}, overlap_items array<string>"
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "body"), F.lit(blocks)) == block).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in rows], window))
        if block:
            docs = docs.withColumnsRenamed({"overlaps": "_overlaps", "overlap_items": "_overlap_items"})
        last = block == blocks - 1
        docs = with_text_columns(docs, text, fields, lambda p=phrases: lambda texts: _search(texts, p.value),
                                 keep_text=keep_text or not last)
        if block:
            docs = (docs.withColumn("overlaps", _merged(F.concat("_overlaps", "overlaps")))
                    .withColumn("overlap_items", F.array_sort(F.array_union("_overlap_items", "overlap_items")))
                    .drop("_overlaps", "_overlap_items"))
    return docs


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without its character spans (ordered structs of ``start`` and ``end``), each cut leaving a line break."""
    starts = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text).cast("bigint")))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(
        F.zip_with(starts, ends, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))), "\n"))


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with all passages of test items cut out of ``text``; other texts, rows and columns stay as they are."""
    columns = docs.columns
    named = docs.select(*[column(c).alias(f"_{i}") for i, c in enumerate(columns)])
    source = f"_{columns.index(text)}"
    found = find_overlaps(named, items, text=source, **options)
    cut = without_spans(column(source), F.col("overlaps"))
    return found.select(*[(cut if c == text else F.col(f"_{i}")).alias(c) for i, c in enumerate(columns)])
