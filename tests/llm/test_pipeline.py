"""Each stage of the corpus pipeline on rows made for it, beside columns with names the stages use themselves."""

import os

import pytest

import corpus_pipeline
from stakeflow.operators.storage import materialize
from stakeflow.session import new_table_path

SCHEMA = "doc_id bigint, text string, n_chars bigint, score double, fingerprint string, `a.b` int"


def run(spark, name, texts, location, schema=SCHEMA):
    """What a stage makes of the texts, written and read again as between stages."""
    docs = spark.createDataFrame([(i, t, len(t or ""), 9.0, "own", i) for i, t in enumerate(texts)], schema)
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, location)
    if name != "packing":
        assert out.schema == docs.schema
    return {r.doc_id: r for r in materialize(out, new_table_path(spark, "stage")).collect()}


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("side"))
    item = "the quick brown fox jumps over the lazy dog near the old river bank"
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, item


def test_poor_texts_go_and_columns_stay(spark, side_tables):
    good = [f"This is a plain sentence number {i}. It reads well, and it goes on for a while." for i in range(30)]
    got = run(spark, "quality", good + [f"$$$ {i} ### !!! @@@ ||| ~~~ {i}{i}{i}" for i in range(30)], side_tables[0])
    assert sorted(got) == list(range(30)) and all((r.score, r.fingerprint, r["a.b"]) == (9.0, "own", i) for i, r in got.items())


def test_one_of_each_group_stays(spark, side_tables):
    got = run(spark, "near_duplicates", ["one two three four five six", "One two  three four five six", "something else entirely here now", None, ""], side_tables[0])
    assert sorted(got) == [0, 2, 3] and got[0].fingerprint == "own"


def test_benchmark_passages_are_cut(spark, side_tables):
    folder, item = side_tables
    got = run(spark, "decontamination", [f"Before. {item}! After.", "clean text", None], folder)
    assert (got[0].text, got[0].n_chars, got[1].text, got[2].text) == ("Before. \n! After.", 17, "clean text", None)


def test_credentials_are_redacted(spark, side_tables):
    # Made-up credentials for the test.
    got = run(spark, "secrets", ['password = "a8Xk29dkPqL03mZz71" ok', "the commit 9a8b7c6d5e4f3a2b1c0d is fine", None], side_tables[0])
    assert got[0].text == 'password = "[secret]" ok' and got[0].n_chars == 24 and "9a8b7c6d5e4f3a2b1c0d" in got[1].text


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_packing_keeps_large_ids_beside_a_missing_one(spark):
    from stakeflow.llm.packing import pack

    ids = [(1 << 60) + 1, (1 << 60) + 3, None]
    docs = spark.createDataFrame([(i, "some words") for i in ids], "doc_id bigint, text string")
    for keep_ids in (False, True):
        packed = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1, keep_ids=keep_ids)
        assert {r.doc_id for r in packed.collect()} == set(ids)
