"""Runnable corpus jobs: each takes a session and the folder that holds ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.llm import (collocations, decontamination, inner_products, near_duplicates, packing, prefix_trie, quality,
                           repeated_passages, repeated_strings, secrets, token_counts, token_files, url_filters)
from stakeflow.session import new_table_path


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlaps(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.find_overlaps(_table(spark, location, "documents").select("doc_id", "text"),
                                          _table(spark, location, "benchmark"), keep_text=False)
    hit = F.aggregate("overlaps", F.lit(0).cast("bigint"), lambda n, x: n + x["words"])
    return found.select("doc_id", F.col("word_count").alias("n_words"), hit.alias("n_hit"),
                        F.size("overlap_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("overlap_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def near_duplicates_by_fingerprint(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, location, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_file_round_trip(spark: SparkSession, location: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents as compact files, read them back, and sum up each document."""
    path = new_table_path(spark, "token-files")
    token_files.write_token_files(_table(spark, location, "documents"), path, tokenizer or _tokenizer("byte_bpe_50k.json"), end_id)
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, location: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    packed = packing.pack(_table(spark, location, "documents"), tokenizer or _tokenizer("word_bpe_49k.json"), end_id)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def secret_findings(spark: SparkSession, location: str) -> DataFrame:
    """Every candidate for a credential in the documents, with the forest's verdict; the string itself only as a digest."""
    found = secrets.find_secrets(_table(spark, location, "documents").select("doc_id", "text"))
    return found.select("doc_id", "ordinal", F.length("candidate").alias("length"), F.sha2(F.col("candidate").cast("binary"), 256).alias("sha256"),
                        "score", "is_secret")


def document_token_counts(spark: SparkSession, location: str, model: str | None = None) -> DataFrame:
    """Number of unigram tokens of every document."""
    vocabulary = token_counts.ranked_vocabulary(model or _tokenizer("piece_bpe_32k.model"))
    return token_counts.with_token_counts(_table(spark, location, "documents").select("doc_id", "text"), vocabulary, keep_text=False)


def top_inner_products(spark: SparkSession, location: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = _table(spark, location, "embeddings")
    return inner_products.top_inner_products(vectors.where(F.col("vec_id") % 100 == 0), vectors)


SITE_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/")]


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Which rule decides on each page's URL, and how."""
    rules = spark.createDataFrame(SITE_RULES, "verdict string, host string, path string")
    return url_filters.judge_urls(_table(spark, location, "pages").select("page_id", "url"), rules).drop("url")


def repeated_passages_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """Passages of 20 words and more that repeat an earlier one."""
    return repeated_passages.repeated_passages(_table(spark, location, "documents"), min_words=20)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs, labels = _table(spark, location, "documents"), _table(spark, location, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = quality.with_quality(docs.select("doc_id", "text"), model, keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """The trie of beginnings that conversations share, each node with a digest of the conversations that end there."""
    trie = prefix_trie.prefix_trie(conversations)
    ends = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return (trie.nodes.join(prefix_trie.digests_of_ends(trie.ends), ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends))


def phrases_that_keep_together(spark: SparkSession, location: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations.collocations(_table(spark, location, "documents"))


def texts_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What remains of each document once every string of 100 bytes that stands earlier is cut out."""
    cut = repeated_strings.without_repeats(_table(spark, location, "documents").select("doc_id", "text"), keep_text=False)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).cast("bigint").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
