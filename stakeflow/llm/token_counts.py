"""Token counts of whole texts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stakeflow.llm.columns import with_text_columns
from stakeflow.llm.tokenizing import PieceNumbers

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CHARACTERS = 1 << 21
REMEMBERED_WORDS = 1_000_000


def ranked_vocabulary(model: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece file with log probabilities that fall with their rank, as Zipf's law has it."""
    from sentencepiece import SentencePieceProcessor
    pieces = SentencePieceProcessor(model_file=model)
    ids = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    return [(pieces.id_to_piece(i), -math.log(rank + 2)) for rank, i in enumerate(ids)]


class PieceMatcher:
    """An Aho-Corasick automaton over the vocabulary that reads many words side by side."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        steps: dict[int, int] = {}
        self.score, self.length, fail = [0.0], [0], [0]
        by_depth: list[list[tuple[int, int, int]]] = []
        for piece, score in vocabulary:
            state = 0
            for depth, character in enumerate(map(ord, piece)):
                key = state * CHARACTERS + character
                if key not in steps:
                    steps[key] = len(fail)
                    for column in (self.score, self.length, fail):
                        column.append(0)
                    if depth == len(by_depth):
                        by_depth.append([])
                    by_depth[depth].append((state, character, steps[key]))
                state = steps[key]
            self.score[state], self.length[state] = score, len(piece)
        shorter = [0] * len(fail)
        for level in by_depth:
            for parent, character, state in level:
                back = fail[parent]
                while parent and back and back * CHARACTERS + character not in steps:
                    back = fail[back]
                fail[state] = steps.get(back * CHARACTERS + character, 0) if parent else 0
                shorter[state] = fail[state] if self.length[fail[state]] else shorter[fail[state]]
        self.keys = np.array(sorted(steps), dtype=np.int64)
        self.targets = np.array([steps[k] for k in self.keys.tolist()], dtype=np.int64)
        self.fail, self.shorter = np.array(fail), np.array(shorter)
        self.score, self.length = np.array(self.score), np.array(self.length)
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The states after one more character each."""
        result, open_ = np.zeros(len(states), dtype=np.int64), np.arange(len(states))
        while len(open_) and len(self.keys):
            keys = states * CHARACTERS + characters[open_]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            result[open_[known]] = self.targets[at[known]]
            retry = ~known & (states > 0)
            open_, states = open_[retry], self.fail[states[retry]]
        return result

    def counts(self, words: Sequence[str]) -> np.ndarray:
        """Number of pieces in the best split of each word.

        At every character the best score and its piece count are carried on;
        of equal scores the one whose last piece is longest stays. A character
        that is no piece counts as unknown, and a run of unknown ones as one.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        slots = np.cumsum(sizes + 1) - sizes - 1
        best, count = np.zeros(int(sizes.sum()) + len(sizes)), np.zeros(int(sizes.sum()) + len(sizes), dtype=np.int64)
        unknown = np.zeros(len(best), dtype=bool)
        states = np.zeros(len(words), dtype=np.int64)
        for t in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -t))  # words longer than t
            states = self.step(states[:n], text[starts[:n] + t])
            score, pieces, single = np.full(n, -np.inf), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=bool)
            node = np.where(self.length[states] > 0, states, self.shorter[states])
            live = np.flatnonzero(node)
            node = node[live]
            while len(live):  # pieces that end here, the longest first
                source = slots[live] + t + 1 - self.length[node]
                candidate = best[source] + self.score[node]
                better = candidate > score[live]
                score[live[better]], pieces[live[better]] = candidate[better], count[source[better]] + 1
                single[live[self.length[node] == 1]] = True
                node = self.shorter[node]
                live, node = live[node > 0], node[node > 0]
            source = slots[:n] + t
            candidate = best[source] + self.unknown
            lost = ~single & (candidate > score)
            best[source + 1] = np.where(lost, candidate, score)
            count[source + 1] = np.where(lost, count[source] + ~unknown[source], pieces)
            unknown[source + 1] = lost
        result = np.zeros(len(words), dtype=np.int64)
        result[order] = count[slots + sizes]
        return result


def with_token_counts(docs: DataFrame, vocabulary: Sequence[tuple[str, float]], text: str = "text",
                      keep_text: bool = True) -> DataFrame:
    """``docs`` with ``token_count``, the number of tokens of the whole text.

    A text is cut at its blanks, each word begins with a word mark, and each
    word takes its likeliest split into pieces; each distinct word is split
    once per worker. NULL and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(vocabulary))

    def start():
        matcher, numbers, counts = PieceMatcher(shared.value), PieceNumbers(), np.zeros(0, dtype=np.int64)

        def count(texts: list[bytes]) -> list[pa.Array]:
            nonlocal numbers, counts
            if len(numbers) > REMEMBERED_WORDS:
                numbers, counts = PieceNumbers(), np.zeros(0, dtype=np.int64)
            # The first word gets a mark of its own unless the text begins with one.
            plain = [t[1:] if t[:1] == b" " else t for t in (t.replace(WORD_START.encode(), b" ") for t in texts)]
            words, sizes = numbers.of_split(pa.array(plain, pa.binary()).cast(pa.string()))
            counts = np.r_[counts, matcher.counts([WORD_START + w for w in numbers.take_new()])]
            totals = np.r_[0, np.cumsum(counts[words])][np.r_[0, np.cumsum(sizes)]]
            return [pa.array(np.where([bool(t) for t in texts], np.diff(totals), 0).astype(np.int64))]
        return count
    return with_text_columns(docs, text, "token_count bigint", start, keep_text)
