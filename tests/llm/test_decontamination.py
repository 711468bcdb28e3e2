import random
import re

import numpy as np
import pytest

from stakeflow.llm import decontamination
from stakeflow.llm.decontamination import decontaminate, find_overlaps
from stakeflow.llm.suffix_index import SuffixIndex, suffix_order

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute_force(docs, items, window):
    phrases = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            phrases.setdefault(tuple(own[i:i + window]), set()).add(str(item))
    for _, text in docs:
        own, hit, found = words(text), set(), set()
        for phrase, holders in phrases.items():
            for i in range(len(own) - len(phrase) + 1):
                if tuple(own[i:i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found |= holders
        yield len(own), sorted(hit), sorted(found)


def test_suffix_order_sorts_repeated_sequences():
    rnd = random.Random(1)
    symbols = [s for _ in range(30) for s in [*rnd.choices([1, 2], k=rnd.randrange(9)), 0]] * 2
    ends = iter(range(len(symbols)))
    ranked = [(0, next(ends)) if s == 0 else (1, s) for s in symbols]
    assert suffix_order(np.array(symbols)).tolist() == sorted(range(len(symbols)), key=lambda i: ranked[i:])


def test_index_finds_every_occurrence():
    rnd = random.Random(2)
    symbols = np.array([s for _ in range(40) for s in [*rnd.choices([1, 2, 3], k=rnd.randrange(1, 30)), 0]])
    index = SuffixIndex(symbols, 3)
    for length in (1, 2, 3, 5):
        phrases = np.array([rnd.choices([1, 2, 3], k=length) for _ in range(20)])
        found = sorted(zip(*(x.tolist() for x in index.search(phrases))))
        assert found == [(p, i) for p, phrase in enumerate(phrases) for i in range(len(symbols) - length + 1)
                         if (symbols[i:i + length] == phrase).all()]


@pytest.mark.parametrize("block_bytes", [8 << 20, 60])
def test_overlaps_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "PHRASE_BLOCK_BYTES", block_bytes)  # small blocks take several passes
    rnd = random.Random(3)
    items = [(i, " ".join(rnd.choices("abc", k=rnd.randrange(9)))) for i in range(12)] + [(12, None), (13, "Ä 1x"), (14, "a b c")]
    docs = [(i, "-".join(rnd.choices(["a", "B", "c", "xx", "ä"], k=rnd.randrange(60)))) for i in range(60)]
    docs += [(60, None), (61, ""), (61, ""), (None, "Ä, 1X!"), (62, "a " * 3000)]
    got = find_overlaps(spark.createDataFrame(docs, "doc_id int, text string"),
                        spark.createDataFrame(items, "item_id int, text string"), window=4).collect()
    expected = dict(zip(docs, brute_force(docs, items, 4)))
    assert len(got) == len(docs)
    for row in got:
        count, hit, found = expected[row.doc_id, row.text]
        assert row.word_count == count and row.overlap_items == found
        assert [w for o in row.overlaps for w in range(o.word, o.word + o.words)] == hit
        for o in row.overlaps:
            assert words(row.text[o.start:o.end]) == words(row.text)[o.word:o.word + o.words]


def test_cuts_passages_and_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "keep this. One two three four! And this", "x"), (2, None, "y"), (3, "clean", None)],
                                 "doc_id int, text string, overlaps string")
    items = spark.createDataFrame([("q", "one two three four")], "item_id string, text string")
    got = decontaminate(docs, items)
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=lambda r: r.doc_id) == [
        (1, "keep this. \n! And this", "x"), (2, None, "y"), (3, "clean", None)]
    assert decontaminate(docs, items.limit(0)).count() == 3 and decontaminate(docs.limit(0), items).count() == 0
