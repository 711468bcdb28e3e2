import os
import random
import zlib
from unittest.mock import Mock

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from stakeflow.llm import tokenizing
from stakeflow.llm.huffman import HuffmanCode, code_lengths
from stakeflow.llm.packing import first_fit_decreasing, pack
from stakeflow.llm.token_counts import ranked_vocabulary, with_token_counts
from stakeflow.llm.token_files import read_token_files, write_token_files
from stakeflow.llm.tokenizing import PieceEncoder
from stakeflow.session import new_table_path


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Made-up fragments that meet at every kind of boundary.
FRAGMENTS = [" ", "  ", "\n", "\t", ",", ".", "..", "a", "B", "é", "1", "23", "!", "'s", '"', "\0", "\x1c", "\u3000", "中", "\u0301",
             "<|endoftext|>", "word", "▁", "😀", "Σ"]
ROWS = [(1, "Some words, some more."), (2, None), (3, ""), (3, ""), (None, "no id"), (0, "x y " * 3000), (4, " lead\n\ntrail ")]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encodes_like_the_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 500)
    monkeypatch.setattr(tokenizing, "FREQUENT_PIECES", 50)
    rnd = random.Random(6)
    encoder, plain = PieceEncoder(vocabulary_file(name)), Tokenizer.from_file(vocabulary_file(name))
    for _ in range(5):
        texts = ["".join(rnd.choices(FRAGMENTS, k=rnd.randrange(14))) for _ in range(600)]
        ids, counts = encoder.encode([t.encode() for t in texts])
        expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert counts.tolist() == list(map(len, expected)) and ids.tolist() == [i for own in expected for i in own]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_any_letters(name):
    rnd = random.Random(7)
    letters = [chr(c) for c in range(0x1300) if chr(c).isalpha()]  # Latin to Korean, whose parts merge
    encoder, plain = PieceEncoder(vocabulary_file(name)), Tokenizer.from_file(vocabulary_file(name))
    texts = [" ".join("".join(rnd.choices(letters, k=rnd.randrange(1, 6))) for _ in range(4)) for _ in range(3000)]
    ids, _ = encoder.encode([t.encode() for t in texts])
    assert ids.tolist() == [i for t in texts for i in plain.encode(t, add_special_tokens=False).ids]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_are_read_once_and_never_split(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 2)
    encoder, plain = PieceEncoder(vocabulary_file(name)), Tokenizer.from_file(vocabulary_file(name))
    encoder.tokenizer = Mock(wraps=encoder.tokenizer)
    for _ in range(3):  # each time after the first, the encoder has forgotten its rare pieces
        ids, _ = encoder.encode(["Some größer words".encode()])
        assert ids.tolist() == plain.encode("Some größer words", add_special_tokens=False).ids
    assert encoder.tokenizer.encode.call_count == 0 and encoder.tokenizer.model.tokenize.call_count == 3


def test_code_round_trip_and_length():
    rnd = np.random.default_rng(7)
    ids = np.minimum(rnd.zipf(1.3, 5000), 400)
    counts = np.bincount(ids, minlength=500)
    code = HuffmanCode(code_lengths(counts, 10))
    assert code.lengths.max() <= 10 and sum(2.0 ** -n for n in code.lengths[code.lengths > 0]) == 1
    bits, checkpoints = code.encode(ids)
    assert (code.decode(bits, checkpoints, len(ids)) == ids).all()
    # Known best lengths for these counts, without and with a limit.
    assert code_lengths(np.array([1, 1, 2, 4, 8]), 10).tolist() == [4, 4, 3, 2, 1]
    assert code_lengths(np.array([1, 1, 2, 4, 8]), 3).tolist() == [3, 3, 3, 3, 1]
    assert code_lengths(np.array([0, 7, 0]), 3).tolist() == [0, 1, 0]


def expected_ids(text, name, end):
    return np.array([*Tokenizer.from_file(vocabulary_file(name)).encode(text or "", add_special_tokens=False).ids, end], dtype="<u4")


def test_files_hold_all_ids_in_order(spark):
    docs = spark.createDataFrame(ROWS, "doc_id int, text string")
    for rows, expected in ((docs, ROWS), (docs.limit(0), [])):
        write_token_files(rows, path := new_table_path(spark, "test-token-files"), vocabulary_file("byte_bpe_50k.json"), 2)
        got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
        ids = {(i, expected_ids(t, "byte_bpe_50k.json", 2).tobytes()) for i, t in expected}
        assert len(got) == len(expected) and {(r.doc_id, bytes(r.ids)) for r in got} == ids
        assert [r.start for r in got] == [sum(len(x.ids) // 4 for x in got[:i]) for i in range(len(got))]
        assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    sizes = np.random.default_rng(8).integers(1, 100, 500)
    bins, offsets = first_fit_decreasing(sizes, 100)
    room = []
    for i in np.argsort(-sizes, kind="stable"):
        first = next((b for b, free in enumerate(room) if free >= sizes[i]), len(room))
        if first == len(room):
            room.append(100)
        assert (bins[i], offsets[i]) == (first, 100 - room[first])
        room[first] -= sizes[i]


@pytest.mark.parametrize("keep_ids", [False, True])
def test_every_id_lies_in_one_sequence(spark, keep_ids):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id int, text string, length int")
    got = pack(docs, vocabulary_file("word_bpe_49k.json"), 1, length=64, keep_ids=keep_ids).collect()
    pieces = []
    for i, text in ROWS:
        ids = expected_ids(text, "word_bpe_49k.json", 1)
        pieces += [(i or -1, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes()), len(ids)) for s in range(0, len(ids), 64)]
    assert sorted((r.doc_id or -1, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got) == sorted(pieces)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        assert not keep_ids or zlib.crc32(r.ids) == r.ids_crc32
    assert max(ends.values()) <= 64 and len(ends) <= sum(ends.values()) // 64 + 1
    assert pack(docs.limit(0), vocabulary_file("word_bpe_49k.json"), 1).count() == 0


def test_counts_match_a_unigram_tokenizer(spark):
    vocabulary = ranked_vocabulary(vocabulary_file("piece_bpe_32k.model"))
    # Equal scores make ties between different splits.
    tied = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0), ("aba", -3.0), ("ba", -2.0)]
    rnd = random.Random(9)
    texts = ["".join(rnd.choices(["a", "b", "ab", " ", "é", "中", "the", ",", "\n", "▁", "😀"], k=rnd.randrange(12))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(-1, None)], "doc_id int, text string")
    for pieces in (vocabulary, tied):
        plain = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
        plain.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
        got = {r.doc_id: r.token_count for r in with_token_counts(docs, pieces).collect()}
        assert got == {-1: 0} | {i: len(plain.encode(t).ids) for i, t in enumerate(texts)}
