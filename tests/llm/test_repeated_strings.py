import numpy as np
import pytest

from stakeflow.llm.block_suffixes import first_equal
from stakeflow.llm.repeated_strings import without_repeats


def cut_by_hand(rows, length):
    """Every string looked up in a dictionary, in order of id and start."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - length + 1):
            if data[start:start + length] in seen:
                gone[start:start + length] = True
            seen.add(data[start:start + length])
        result[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), int(gone.sum()))
    return result


def random_texts(count: int, seed: int):
    """Texts made up of random words, with passages copied between and within them."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("aeinorstué"), rng.integers(1, 8))) for _ in range(300)]
    passages = [" ".join(rng.choice(words, rng.integers(10, 60))) for _ in range(5)]
    texts = []
    for _ in range(count):
        parts = [" ".join(rng.choice(words, rng.integers(0, 80))), str(rng.choice(passages)), " ".join(rng.choice(words, 5))]
        texts.append("".join(rng.permutation(parts)))
    return texts


@pytest.mark.parametrize("crowd", [100_000, 3])
def test_equals_a_search_by_hand(spark, crowd):
    texts = random_texts(60, 1)
    texts += ["word " * 300, "word " * 200, "", None, texts[0], texts[0], "x" * 99, "x" * 100, "x" * 101, "é" * 4000]
    rows = list(enumerate(texts))[::-1] + [(None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = without_repeats(docs, length=100, crowd=crowd).collect()
    expected = cut_by_hand(rows, 100)
    assert len(got) == len(rows)
    for row in got:
        kept, gone = expected[row.doc_id]
        assert (bytes(row.kept), sum(s.end - s.start for s in row.removed)) == (kept, gone), row.doc_id
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_repeated_rows_clashing_columns_and_empty_tables(spark):
    text, other = random_texts(2, 2)
    rows = [(1, text, "a"), (1, text, "b"), (1, other + text, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string").withColumnRenamed("kept", "Removed").withColumn("a.b", docs_note())
    got = without_repeats(docs)
    assert got.columns == ["doc_id", "text", "a.b", "kept", "removed"]
    kept = sorted(len(r.kept) for r in got.collect())
    # The two equal rows are one text; the third has the same id, so which of the two texts comes first is up to the checksum.
    assert len(kept) == 3 and sum(kept) < 2 * len(text.encode()) + len((other + text).encode())
    assert without_repeats(docs.limit(0)).collect() == []


def docs_note():
    from pyspark.sql import functions as F
    return F.lit("note")


def test_blocks_of_suffixes_find_the_first_equal_string():
    rng = np.random.default_rng(3)
    for length in (5, 32, 100):
        text = rng.integers(97, 99, 3000).astype(np.uint8)
        text[2000:2600] = text[100:700]
        at = np.arange(len(text) - length)[::2] if length == 32 else np.arange(len(text) - length)
        first: dict[bytes, int] = {}
        expected = [first.setdefault(text[p:p + length].tobytes(), p) for p in at.tolist()]
        assert first_equal(np.r_[text, np.zeros(length + 40, np.uint8)], at, length, block=500).tolist() == expected
