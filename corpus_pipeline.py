"""From raw documents to packed training sequences: rate, de-duplicate, decontaminate, redact, pack.

Each stage takes ``(spark, docs, location)``, where ``location`` holds the side
tables ``labels`` and ``benchmark``, and works on all that the stage before it
kept. ``run`` writes every stage's result and reads it back as the next input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.llm import decontamination, near_duplicates, packing, quality, secrets
from stakeflow.operators.storage import materialize
from stakeflow.session import new_table_path

END_OF_TEXT = 1
SEQUENCE_TOKENS = 2048


def keep_good_texts(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels, rates below one half."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{location}/labels.parquet"))
    return quality.without_poor_texts(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(docs, shingle=4, distance=4)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return _measured(decontamination.decontaminate(docs, spark.read.parquet(f"{location}/benchmark.parquet"), window=10))


def redact_credentials(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return _measured(secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of all texts, laid out in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, tokenizer, END_OF_TEXT, SEQUENCE_TOKENS, keep_ids=True)


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with their character counts brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", cut_benchmark_passages),
    ("secrets", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, location), new_table_path(spark, f"corpus-{name}"))
    return docs
