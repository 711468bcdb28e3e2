import random
import re

import numpy as np
import pytest

from stakeflow.llm import inner_products, url_filters
from stakeflow.llm.inner_products import top_inner_products
from stakeflow.llm.quality import AdditiveModel, fit_quality, text_features, with_quality
from stakeflow.llm.repeated_passages import repeated_passages, text_units, without_repeated_passages
from stakeflow.llm.secrets import any_of, find_secrets, redact_secrets
from stakeflow.llm.url_filters import judge_urls


def test_largest_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "HEAD_VECTORS", 20)
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 7)
    rnd = np.random.default_rng(10)
    vectors = [(i, v.tolist()) for i, v in enumerate(rnd.normal(size=(300, 8)) * rnd.exponential(size=(300, 1)))]
    vectors += [(300 + i, vectors[5][1]) for i in range(30)]  # ties
    odd = [(400, None), (401, [1.0, None] * 4), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (None, [9.0] * 8), (404, [5.0, 5.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>")
    got = sorted(map(tuple, top_inner_products(table.where("vec_id % 20 = 0"), table, k=5).collect()))
    whole = {i: np.floor(1024 * np.array((v + [0.0] * 8)[:8])).astype(int) for i, v in [*vectors, odd[-1]]}
    expected = []
    for query in whole:
        if query % 20 == 0:
            best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
            expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert got == sorted(expected)
    assert top_inner_products(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [10, 1])
def test_url_verdicts_match_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(url_filters, "BITS_PER_KEY", bits)  # small filters let many keys through, which takes more levels
    rnd = random.Random(11)
    names = ["a", "b", "com", "net", "x"]
    rules = {(".".join(rnd.choices(names, k=rnd.randrange(1, 4))), rnd.choice(["", "/", "/en", "/en/"])): rnd.choice(["allow", "block"])
             for _ in range(25)}
    urls = [f"{rnd.choice(['http', 'HTTPS'])}://{'.'.join(rnd.choices(names + ['COM'], k=rnd.randrange(1, 5)))}"
            f"{rnd.choice(['', '/', '/en', '/en/a?b://c', '#/en/'])}" for _ in range(300)]
    urls += [None, "", "a.com/en/", "http://", "://com/", urls[0]]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    table = spark.createDataFrame([(v, *r) for r, v in rules.items()], "verdict string, host string, path string")
    for row in judge_urls(pages, table).collect():
        rest = (row.url or "").partition("://")[2].partition("?")[0].partition("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (row.host, row.path) == (host, path)
        assert (row.rule, row.verdict) == (max(fits)[2:] if fits else (None, "allow"))
    assert {r.verdict for r in judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_passages_repeat_once_each(spark):
    passage = "This long sentence stands in many texts. And so does this one, word for word."
    docs = [(3, f"Stock phrase.\nOwn start.\n{passage}\nOwn end."), (1, f"Different here. {passage.upper()}"), (2, "Stock phrase."), (4, None), (5, ""),
            (6, passage), (6, passage), (None, passage)]
    got = repeated_passages(spark.createDataFrame(docs, "doc_id int, text string"), min_words=10).collect()
    assert sorted((r.doc_id or -1, r.first_doc_id) for r in got) == [(-1, 1), (3, 1), (6, 1), (6, 1)]
    for r in got:
        assert dict(docs)[r.doc_id][r.start:r.end] == passage and r.words == 15
    assert repeated_passages(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_repeated_passages_equal_a_search_by_hand(spark):
    rnd = random.Random(14)
    units = ["Yes.", "No way!", "A line of its own\n", "Three more words.", "  été \t là.", "Why? "]
    texts = ["".join(rnd.choice(units) + " " for _ in range(rnd.randrange(12))) + "x" * rnd.randrange(3) for _ in range(40)]
    texts += [None, "", "word " * 30_000, "word " * 30_000, "Two of six words, two of six.", "Two of six words, two of six."]
    docs = spark.createDataFrame([(i, t, 0, "n") for i, t in enumerate(texts)], "doc_id int, text string, removed int, `a.b` string")
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        runs, before = [], False
        for unit in text_units(text or ""):
            again = unit["digest"] in seen
            seen.add(unit["digest"])
            if again:
                runs = [*runs[:-1], (runs[-1][0], unit["end"])] if before else [*runs, (unit["start"], unit["end"])]
            before = again
        expected[i] = runs
    cut = without_repeated_passages(docs.repartition(3))
    assert cut.columns == ["doc_id", "text", "a.b", "removed"]
    for row in cut.collect():
        text, spans = texts[row.doc_id], expected[row.doc_id]
        assert [tuple(s) for s in row.removed] == spans
        assert row.text == (text and "\n".join(text[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(text)])))
    found = sorted((r.doc_id, r.start, r.end) for r in repeated_passages(docs).collect())
    assert found == sorted((i, *span) for i, spans in expected.items() for span in spans)


def test_findings_beside_clashing_and_dotted_columns(spark):
    # A made-up credential for the test.
    docs = spark.createDataFrame([(1, 'token = "a8Xk29dkPqL03mZz71"', "mine", 7, 8)], "doc_id int, text string, before string, score int, `a.b` int")
    found = find_secrets(docs)
    assert found.columns == ["doc_id", "a.b", "ordinal", "candidate", "before", "after", "score", "is_secret"]
    assert found.first()["a.b"] == 8 and found.first().before == 'token = "'
    assert redact_secrets(docs).first().before == "mine"


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials and look-alikes for the test.
    rnd = random.Random(12)
    key = ["".join(rnd.choices("0123456789abcdefXYZ", k=32)) for _ in range(120)]
    rows = [(i, f'words before token = "{key[i]}" and after', 0.0) for i in range(60)]
    rows += [(i, f"see commit {key[i]} and internationalisation there", 0.0) for i in range(60, 120)]
    rows += [(200, None, 1.0), (201, "", 1.0), (202, rows[0][1], 1.0), (None, rows[1][1], 1.0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length double")
    found = find_secrets(docs)
    assert found.columns == ["doc_id", "length", "ordinal", "candidate", "before", "after", "score", "is_secret"]
    assert {(r.candidate in key[:60]) == r.is_secret for r in found.collect()} == {True}
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    for row in clean.collect():
        before = next(t for i, t, _ in rows if i == row.doc_id)
        assert row.text == (before.replace(before.split('"')[1], "[secret]") if before and '"' in before else before)
    reviewed = found.withColumn("label", found.before.contains("commit").cast("double"))
    assert {r.candidate for r in find_secrets(docs, reviewed).where("is_secret").collect()} == set(key[60:])
    assert find_secrets(docs.limit(0)).count() == 0 and redact_secrets(docs.limit(0)).count() == 0


def test_forest_beats_the_naming_rule_on_unseen_formats(spark):
    # Made-up credentials and look-alikes for the test, in formats that the training rows don't have.
    rnd = random.Random(14)
    words = "station window garden letter number market winter summer".split()
    text = " ".join(rnd.choices(words, k=3000))
    random_letters = ["".join(rnd.choices("bcdfghjkmnpqrstvwxzBCDFGHJKMNPQRSTVWXZ", k=28)) for _ in range(30)]
    keys = ["".join(rnd.choices("ABCDEFGHJKLMNPQRSTUVWXYZ234567", k=26)) for _ in range(30)]
    secrets = [f'db_password: "{c}"' for c in random_letters] + [f"client_secret={c}" for c in keys]
    other = [f'api_token = "{"-".join(rnd.choices(words, k=4))}-{i}"' for i in range(30)] + [f"blob {rnd.getrandbits(160):040x}, revision" for _ in range(30)]
    docs = spark.createDataFrame([(i, f"{text} {t} {text}") for i, t in enumerate(secrets + other)], "doc_id int, text string")
    found = find_secrets(docs).collect()
    truth = [r.doc_id < 60 for r in found]
    named = [bool(re.search(r"(password|secret|token)\W*$", r.before) or "secret=" in r.candidate) and bool(re.search("[0-9]", r.candidate)) for r in found]
    right = [sum(a == b for a, b in zip(truth, guess)) / len(truth) for guess in ([r.is_secret for r in found], named)]
    assert len(found) == 120 and right[0] > 0.9 and right[0] > right[1] + 0.1, right


def test_any_of_finds_the_longest_word():
    words = ["in", "inner", "int", "outer", "out", "o"]
    pattern = re.compile(any_of(words))
    text = "innerintinnoutouterox"
    assert pattern.findall(text) == re.findall("|".join(sorted(words, key=len, reverse=True)), text)


def test_secrets_in_very_long_strings_and_texts(spark):
    # A made-up credential for the test.
    docs = spark.createDataFrame([(1, "Qx7" * 200_000), (2, "word " * 200_000 + 'token = "a8Xk29dkPqL03mZz71Tq"'), (3, None), (4, "")], "doc_id int, text string")
    assert {r.doc_id: len(r.candidate) for r in find_secrets(docs).collect()} == {1: 600_000, 2: 20}
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[2].endswith('token = "[secret]"') and clean[3] is None and clean[4] == ""


def test_quality_model_learns_an_interaction():
    rnd = np.random.default_rng(13)
    features = rnd.random((4000, 11))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)  # neither feature tells anything alone
    model = AdditiveModel(features[:3000], labels[:3000])
    assert ((model.scores(features[3000:]) >= 0.5) == labels[3000:]).mean() > 0.9


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("crc32(cast(cast(doc_id as string) as binary)) % 3 != 1"))
    held = with_quality(docs, model).join(labels.where("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1"), "doc_id")
    assert held.selectExpr("avg(cast((score >= 0.5) = (quality = 1) as double))").first()[0] > 0.95


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "\n\n", 5), (None, "x" * 100_000, 5)], "doc_id int, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id int, quality int")
    scored = with_quality(docs, fit_quality(docs, labels))
    assert [r.score for r in scored.collect()] == [0.5] * 4 and set(scored.columns) == set(docs.columns)
    one = fit_quality(docs, spark.createDataFrame([(2, 1)], "doc_id int, quality int"))
    assert all(0.5 < r.score < 1 for r in with_quality(docs, one).collect())
    assert text_features([]).shape == (0, 11) and with_quality(docs.limit(0), one).count() == 0
