import re
from collections import Counter

import numpy as np
import pytest

from stakeflow.llm import collocations as module
from stakeflow.llm.collocations import collocations


def by_hand(rows, max_words, least, top):
    """The same phrases from plain dictionaries of counts."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, max_words + 1):
                counts.update((lang or "und", tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    found = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) > 1 and a >= least:
            longer = [c for (other, p), c in counts.items() if other == lang and c >= least and len(p) > len(phrase)
                      and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if not any(100 * c >= 50 * a for c in longer):
                cuts = [(10 ** 6 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, l, r, totals[lang], -s)
                  for lang, own in found.items() for i, (s, a, p, l, r) in enumerate(sorted(own)[:top]))


def random_rows():
    rng = np.random.default_rng(5)
    words = ["Of", "the", "rain", "été", "new", "York", "city", "x", "Ö", "co-op", "z" * 40]
    signs = [" ", " ", "  ", "\t", ", ", ".\n", " !", ";"]
    rows = [(str(rng.choice(["en", "fr"])), "".join(str(rng.choice(words)) + str(rng.choice(signs)) for _ in range(rng.integers(0, 60))))
            for _ in range(80)]
    return rows + [(None, "new york city " * 12), (None, None), ("en", ""), ("en", " ..\t"), ("fr", rows[0][1]), ("fr", rows[0][1])]


@pytest.mark.parametrize(("max_words", "top"), [(3, 2000), (4, 20)])
def test_equals_counting_by_hand(spark, max_words, top):
    rows = random_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").withColumnsRenamed({}).selectExpr("*", "1 as phrase", "2 as `a.b`")
    got = collocations(docs.repartition(4), max_words=max_words, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = by_hand(rows, max_words, 10, top)
    assert len(expected) > 20
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_phrases_with_one_fingerprint_are_told_apart():
    texts = [b"aa bb aa bb cc dd aa bb"]
    words = module.Words(texts, 0)
    real = words.phrases
    words.phrases = lambda n: (np.zeros(len(real(n)[0]), dtype=np.uint64), *real(n)[1:])  # all fingerprints collide
    found = Counter()
    for _, joined, counts in module._counted(words, range(2, 3), lambda keys: np.ones(len(keys), dtype=bool)):
        found.update(dict(zip(joined.decode().split("\n"), counts.tolist())))
    assert found == {"aa bb": 3, "bb aa": 1, "bb cc": 1, "cc dd": 1, "dd aa": 1}


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
