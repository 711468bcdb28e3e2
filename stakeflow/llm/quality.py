"""Text quality scores from an additive model of lookup tables, learned from labelled documents."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.columns import column, with_text_columns
from stakeflow.operators.context import broadcast_within

# Kinds of bytes: 0 other letters, 1 capitals, 2 digits, 3 blanks, 4 ends of clauses, 5 other signs, 6 line breaks.
KINDS = bytes(6 if b == 10 else 3 if b <= 32 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57
              else 0 if 97 <= b <= 122 or b >= 128 else 4 if b in b".,;:?" else 5 for b in range(256))
LINE_BYTES = 60
FEATURES = ("log_words", "word_bytes", "distinct_words", "repeated_words", "capitals", "digits", "clause_ends", "signs",
            "log_line_bytes", "worst_capitals", "worst_signs")

SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, RATE, DAMPING = 120, 0.1, 5.0


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` per text: its words, its mix of signs, and its worst line in either respect."""
    kinds = np.frombuffer(b"\n".join([*texts, b""]).translate(KINDS), np.uint8)
    breaks = np.flatnonzero(kinds == 6)
    starts = np.r_[0, breaks + 1][:len(breaks)]
    sizes = breaks - starts
    counts = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6)]) if len(texts) else np.zeros((6, 0))
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    first = np.searchsorted(starts, np.r_[0, ends][:-1]) if len(texts) else []
    rows = np.zeros((len(texts), len(FEATURES)))
    if not len(texts):
        return rows
    totals = np.add.reduceat(counts, first, axis=1)
    letters = np.maximum(totals[0] + totals[1], 1)
    visible = np.maximum(totals.sum(axis=0) - totals[3], 1)
    # Short lines hold too few letters to judge.
    judged = np.where(sizes >= LINE_BYTES, 1.0, 0.0)
    rows[:, 4], rows[:, 5], rows[:, 6], rows[:, 7] = totals[1] / letters, totals[2] / visible, totals[4] / visible, totals[5] / visible
    rows[:, 8] = np.log1p(np.diff(np.r_[0, ends]) / np.diff(np.r_[first, len(starts)]))
    rows[:, 9] = np.maximum.reduceat(judged * counts[1] / np.maximum(counts[0] + counts[1], 1), first)
    rows[:, 10] = np.maximum.reduceat(judged * counts[5] / np.maximum(sizes, 1), first)
    for i, words in enumerate(map(bytes.split, texts)):
        n = max(len(words), 1)
        rows[i, :4] = np.log1p(len(words)), len(texts[i]) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n
    return rows


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The cut of a row of bins that explains most, as its gain and the size of the left part."""
    left, left_weight = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = (left ** 2 / (left_weight + DAMPING)
            + (gradient.sum() - left) ** 2 / (weight.sum() - left_weight + DAMPING))
    cut = int(np.argmax(gain))
    return float(gain[cut]), cut + 1


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The value of a shallow tree at each bin of one feature."""
    if not depth or len(gradient) < 2:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + DAMPING))
    cut = _best_cut(gradient, weight)[1]
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts the first feature and then each side by the second: its gain, and its value at each cell."""
    best = (-1.0, 1)
    for cut in range(1, len(gradient)):
        gain = sum(_best_cut(gradient[side].sum(axis=0), weight[side].sum(axis=0))[0] for side in (slice(cut), slice(cut, None)))
        best = max(best, (gain, cut))
    gain, cut = best
    halves = [np.tile(_tree(gradient[side].sum(axis=0), weight[side].sum(axis=0), 1), (len(gradient[side]), 1))
              for side in (slice(cut), slice(cut, None))]
    return gain, np.concatenate(halves)


class AdditiveModel:
    """log odds = intercept + a table per feature + a table per chosen pair of features.

    Boosting visits the features in turn, round after round, and adds a small
    share of a shallow tree on that feature alone to its table; the pairs that
    explain most of what is left then get tables in the same way.
    """

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        n = features.shape[1]
        known = len(labels) > 0
        share = (labels.sum() + 1) / (len(labels) + 2) if known else 0.5
        self.intercept = float(np.log(share / (1 - share)))
        self.edges = [np.unique(np.quantile(features[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if known else np.zeros(0) for i in range(n)]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pair_edges = [np.unique(np.quantile(features[:, i], np.linspace(0, 1, PAIR_BINS + 1)[1:-1])) if known else np.zeros(0)
                           for i in range(n)]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if not known or labels.min() == labels.max():
            return
        bins = [np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)]
        odds = np.full(len(labels), self.intercept)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-odds))
            return labels - chance, chance * (1 - chance)

        for _ in range(ROUNDS):
            for own, table in zip(bins, self.tables):
                gradient, weight = slopes()
                step = RATE * _tree(*(np.bincount(own, x, len(table)) for x in (gradient, weight)))
                table += step
                odds += step[own]
        coarse = [np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.pair_edges)]
        cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(n), 2)}

        def pair_step(cell: np.ndarray) -> tuple[float, np.ndarray]:
            return _pair_tree(*(np.bincount(cell, x, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for x in slopes()))

        chosen = sorted(cells, key=lambda pair: -pair_step(cells[pair])[0])[:PAIRS]
        self.pairs = {pair: np.zeros(PAIR_BINS ** 2) for pair in chosen}
        for _ in range(ROUNDS // 2):
            for pair, table in self.pairs.items():
                step = RATE * pair_step(cells[pair])[1].ravel()
                table += step
                odds += step[cells[pair]]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row, by looking up and adding bins."""
        odds = np.full(len(features), self.intercept)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            odds += table[np.searchsorted(edges, features[:, i], side="right")]
        coarse = [np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.pair_edges)]
        for (i, j), table in self.pairs.items():
            odds += table[coarse[i] * PAIR_BINS + coarse[j]]
        return 1 / (1 + np.exp(-odds))


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Learn from the texts of labelled documents (1 good, 0 bad).

    At most ``sample_rows`` rows are used, chosen evenly by a hash of the id,
    so training costs the same on a corpus of any size. Rows without an id or
    label are passed over; without any rows every text scores one half.
    """
    chosen = (labels.select(column(doc_id).alias("id"), column(label).cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "label").limit(sample_rows))
    texts = docs.select(column(doc_id).alias("id"), column(text).alias("text")).join(broadcast_within(chosen), "id")
    rows = (with_text_columns(texts, "text", "features array<double>", _features, keep_text=False)
            .orderBy(F.xxhash64("id"), "label", "features").limit(sample_rows).collect())
    return AdditiveModel(np.array([r.features for r in rows]).reshape(len(rows), len(FEATURES)), np.array([r.label for r in rows]))


def _features():
    return lambda texts: [pa.array(list(text_features(texts)), pa.list_(pa.float64()))]


def with_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, the chance (0 to 1) that a text is good; a NULL text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def score(texts: list[bytes]) -> Sequence[pa.Array]:
            return [pa.array(shared.value.scores(text_features(texts)))]
        return score
    return with_text_columns(docs, text, "score double", start, keep_text)


def without_poor_texts(docs: DataFrame, model: AdditiveModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all columns as they were."""
    columns = docs.columns
    named = docs.select(*[column(c).alias(f"_{i}") for i, c in enumerate(columns)])
    good = with_quality(named, model, f"_{columns.index(text)}").where(F.col("score") >= least)
    return good.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(columns)])
