"""Fast whole-text encoding with a public tokenizer file, by remembering short pieces of text."""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stakeflow.llm.columns import kept_between_tasks

REMEMBERED_PIECES = 500_000
FREQUENT_PIECES = 150_000
GATHERED_PIECES = 1 << 16
# White space as the tokenizers see it: without the four ASCII separators that Python adds.
PIECE = re.compile("[^\\S\x1c-\x1f]*[\\S\x1c-\x1f]+|[^\\S\x1c-\x1f]+")


class PieceNumbers:
    """Numbers pieces in the order they are first seen, after those known from the start, and lists the new ones."""

    def __init__(self, known: pa.Array | None = None):
        self.known = pa.array([], pa.string()) if known is None else known
        self.new: list[str] = []

    def __len__(self) -> int:
        return len(self.known)

    def of(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece. Arrow finds those known and the distinct ones among the others."""
        found = pc.index_in(pieces, value_set=self.known)
        numbers = pc.fill_null(found, -1).to_numpy(zero_copy_only=False)
        if found.null_count:
            new = pieces.filter(found.is_null()).dictionary_encode()
            numbers = numbers.copy()
            numbers[numbers < 0] = len(self.known) + new.indices.to_numpy()
            self.known = pa.concat_arrays([self.known, new.dictionary])
            self.new += new.dictionary.to_pylist()
        return numbers

    def of_split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The pieces between blanks of all texts in a row, and how many each text has."""
        parts = pc.split_pattern(texts, " ")
        return self.of(parts.flatten()), np.diff(parts.offsets.to_numpy())

    def take_new(self) -> list[str]:
        """Pieces first seen since the last call."""
        new, self.new = self.new, []
        return new


class LetterForms(dict):
    """What a tokenizer's model reads for each letter within a word, as a table for ``str.translate``.

    Each character is tried out once, between two letters. It is a NUL if the
    tokenizer parts a word there, if it is no letter, or if it may merge with
    its neighbours, as the parts of Korean syllables do. A word without a NUL
    reaches the model in one part: the form of its beginning and its letters.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        # An added token of letters alone would be found within words.
        self.whole = self.splitter is not None and not any(t.content.strip().isalpha() for t in tokenizer.get_added_tokens_decoder().values())
        self.first = self._form("aa")[:-2]
        self.after_blank = self._form(" aa")[:-2]

    def _form(self, word: str) -> str:
        if not self.whole:
            return ""
        parts = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word) if self.normalizer else word)
        return parts[0][0] if len(parts) == 1 else ""

    def __missing__(self, code: int) -> str:
        form = self._form(f"a{chr(code)}a") if code < 0x1100 and chr(code).isalpha() else ""
        start = self.first + "a"
        self[code] = form[len(start):-1] if form.startswith(start) and form.endswith("a") else "\0"
        return self[code]


class PieceEncoder:
    """Encodes texts as ``tokenizer.encode(text, add_special_tokens=False)`` does, several times faster.

    Byte-pair tokenizers first split a text where a word, a number or other
    signs begin, and encode each part by itself. So a text can be cut before
    any white space that follows something else, and before a comma or full
    stop that follows a letter or digit, and each distinct piece needs encoding
    only once. A text where such a cut isn't safe is cut at white space only.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.model._resize_cache(0)  # a second memory of the same pieces only costs time
        self.letters = LetterForms(self.tokenizer)
        self.numbers, self.uses = PieceNumbers(), np.zeros(0, dtype=np.int64)
        self.ids = self.sizes = self.starts = np.zeros(0, dtype=np.int32)
        self.loose = self.open = self.mark = np.zeros(0, dtype=bool)

    def _forget(self) -> None:
        """Keep only the pieces used most, since most others never come again."""
        most_used = np.sort(np.argsort(-self.uses, kind="stable")[:FREQUENT_PIECES])
        self.ids, ends = self._ids_of(most_used)
        self.numbers = PieceNumbers(self.numbers.known.take(pa.array(most_used)))
        self.uses = np.zeros(len(most_used), dtype=np.int64)
        self.sizes, self.loose, self.open, self.mark = (x[most_used] for x in (self.sizes, self.loose, self.open, self.mark))
        self.starts = (ends - self.sizes).astype(np.int32)

    def _learn(self) -> None:
        new = self.numbers.take_new()
        if not new:
            return
        # Most new pieces are words of letters alone. The model takes them directly, at a third of the cost.
        tokenize, letters = self.tokenizer.model.tokenize, self.letters
        ids, sizes, plain, others = array("i"), array("i"), [], []
        for i, piece in enumerate(new):
            first = piece[:1] == "\0"
            word = (piece[1:] if first else piece).translate(letters)
            if word and "\0" not in word:
                tokens = tokenize((letters.first if first else letters.after_blank) + word)
                ids.extend([t.id for t in tokens])
                sizes.append(len(tokens))
                plain.append(i)
            else:
                others.append(i)
        rest = [new[i] for i in others]
        for i in range(0, len(rest), 1000):
            # A piece marked with a NUL stands as it is, and so does one that begins with its own separator.
            words = [p[1:] if p[:1] == "\0" else p if p[:1] in ("\n", ",", ".") else " " + p for p in rest[i:i + 1000]]
            found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            ids.extend(found.ids)
            sizes.extend(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(words)).tolist())
        at, sizes = len(self.sizes) + np.array(plain + others), np.array(sizes)
        self.sizes, self.starts, self.uses, self.loose, self.open, self.mark = (
            np.r_[x, np.zeros(len(new), dtype=x.dtype)] for x in (self.sizes, self.starts, self.uses, self.loose, self.open, self.mark))
        self.sizes[at] = sizes
        self.starts[at] = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.r_[self.ids, np.array(ids, dtype=np.int32)]
        # Pieces after which no cut is safe, and those after which none is safe before a comma or full stop.
        at = at[len(plain):]
        self.loose[at] = [p == "" or p[-1].isspace() for p in rest]
        self.open[at] = [p != "\0" and not p[-1:].isalnum() for p in rest]
        self.mark[at] = [p[:1] in (",", ".") for p in rest]

    def _ids_of(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in a row, and where each piece ends."""
        sizes = self.sizes[pieces]
        ends = np.cumsum(sizes, dtype=np.int64)
        starts = ends - sizes
        ids = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.int32)
        for part in range(0, len(pieces), GATHERED_PIECES):  # in parts that fit the processor's cache
            own = slice(part, part + GATHERED_PIECES)
            first, last = int(starts[part]), int(ends[own][-1])
            at = np.repeat(self.starts[pieces[own]] - starts[own], sizes[own])
            at += np.arange(first, last)
            ids[first:last] = self.ids[at]
        return ids, ends

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        if not texts:
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        if len(self.numbers) > REMEMBERED_PIECES:
            self._forget()
        # The NUL marks the first piece of each text, which no blank precedes.
        marked = pc.binary_join_element_wise(pa.scalar("\0"), pa.array(texts, pa.binary()).cast(pa.string()), pa.scalar(""))
        for separator in "\n,.":
            marked = pc.replace_substring(marked, separator, " " + separator)
        pieces, counts = self.numbers.of_split(marked)
        del marked
        self._learn()
        ends = np.cumsum(counts)
        bad = self.loose[pieces[:-1]] | self.open[pieces[:-1]] & self.mark[pieces[1:]]
        bad[ends[:-1] - 1] = False  # where one text ends and the next begins
        unsafe = {*np.searchsorted(ends, np.flatnonzero(bad), side="right").tolist(), *(i for i, t in enumerate(texts) if b"\0" in t)}
        if unsafe:
            parts = np.split(pieces, ends[:-1])
            for i in unsafe:
                parts[i] = self.numbers.of(pa.array(["\0" + p for p in PIECE.findall(texts[i].decode())] or ["\0"]))
            self._learn()
            pieces, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        self.uses += np.bincount(pieces, minlength=len(self.uses))
        ids, token_ends = self._ids_of(pieces)
        return ids, np.diff(np.r_[0, token_ends][ends], prepend=0)


def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker for a tokenizer file; its pieces serve one task after another."""
    return kept_between_tasks(path, lambda: PieceEncoder(path))


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and where each text begins and ends."""
    return np.insert(ids, np.cumsum(counts), end_id), np.r_[0, np.cumsum(counts + 1)]
