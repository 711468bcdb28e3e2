"""Passages that stand in several places of a corpus: keep the first, name the rest."""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.llm.columns import column, other_columns, with_text_columns
from stakeflow.llm.decontamination import without_spans
from stakeflow.operators.context import broadcast_within
from stakeflow.operators.storage import materialize
from stakeflow.session import new_table_path

# A unit is a line, or a sentence within a line.
UNIT = re.compile(r"[^\n.!?]*(?:[.!?]++(?!\s)[^\n.!?]*)*[.!?]*")
UNITS = "array<struct<digest: binary, start: bigint, end: bigint, words: bigint>>"
BROADCAST_UNITS = 100_000
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def text_units(text: str) -> list[dict]:
    """The units of a text: a digest of their words without regard to case and spacing, and where they stand."""
    units = []
    for match in UNIT.finditer(text):
        words = match[0].translate(LOWER).split()
        if words:
            start = match.start() + len(match[0]) - len(match[0].lstrip())
            units.append({"digest": xxhash.xxh3_128_digest(" ".join(words).encode()), "start": start, "end": match.end(), "words": len(words)})
    return units


def repeated_passages(docs: DataFrame, min_words: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every passage that repeats an earlier one, as a character span of its document.

    Returns ``doc_id``, ``start``, ``end`` and ``words`` of each passage to
    remove, and ``first_doc_id``, the document that keeps the first occurrence
    of its first unit. Texts are cut into lines and their sentences; equal
    units are found by a digest over the whole corpus, and the one in the
    smallest document id, furthest to the front, is kept. Neighbouring repeated units
    form one passage. ``min_words`` above 1 lets shorter passages, such as stock
    phrases, stay. Rows with equal or NULL ids count as separate documents, NULL
    ids last. NULL texts have no passages, and other columns play no part.
    """
    rows = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    return _passages(rows, min_words).select("doc_id", "start", "end", "words", "first_doc_id")


def _passages(rows: DataFrame, min_words: int) -> DataFrame:
    """The repeated passages of rows with ``doc_id``, ``text`` and a number ``row``."""
    spark = rows.sparkSession

    def start():
        return lambda texts: [pa.array([text_units(t.decode()) for t in texts], pa.list_(pa.struct(
            [("digest", pa.binary())] + [(n, pa.int64()) for n in ("start", "end", "words")])))]
    units = with_text_columns(rows, "text", f"units {UNITS}", start, keep_text=False)
    units = units.select("doc_id", "row", F.posexplode("units").alias("unit", "u")).select("doc_id", "row", "unit", "u.*")
    # The table gives every row a number that no recomputation can change.
    units = materialize(units, new_table_path(spark, "text-units"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "unit")
    repeated = units.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeated = materialize(repeated, new_table_path(spark, "repeated-units"))
    later = units.join(broadcast_within(repeated, BROADCAST_UNITS), "digest").where(
        (F.col("row") != F.col("first.row")) | (F.col("unit") != F.col("first.unit")))
    run = F.col("unit") - F.row_number().over(Window.partitionBy("row").orderBy("unit"))
    return (later.withColumn("run", run).groupBy("row", "run")
            .agg(F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
                 F.min_by("first.doc_id", "unit").alias("first_doc_id"))
            .where(F.col("words") >= min_words))


def without_repeated_passages(docs: DataFrame, min_words: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the passages that repeat an earlier one, each cut leaving a line break.

    Also adds ``removed``, the cuts as spans of the original text, in order. A
    column of that name is replaced; NULL texts stay NULL.
    """
    spark, columns = docs.sparkSession, other_columns(docs, "removed")
    named = docs.select(*[column(c).alias(f"_{i}") for i, c in enumerate(columns)], F.monotonically_increasing_id().alias("row"))
    # The table gives every row a number that no recomputation can change.
    named = materialize(named, new_table_path(spark, "numbered-texts"))
    key, body = (F.col(f"_{columns.index(c)}") for c in (doc_id, text))
    found = _passages(named.select(key.alias("doc_id"), body.alias("text"), "row"), min_words)
    spans = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    cut = named.join(spans, "row", "left").withColumn("removed", F.coalesce("removed", none))
    return cut.select(*[(without_spans(body, F.col("removed")) if c == text else F.col(f"_{i}")).alias(c) for i, c in enumerate(columns)], "removed")
