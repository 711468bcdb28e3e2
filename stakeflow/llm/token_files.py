"""Token ids of a corpus in compact files: Huffman-coded blocks in document order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.llm.columns import column, slices, with_text_columns
from stakeflow.llm.huffman import HuffmanCode, code_lengths
from stakeflow.llm.tokenizing import encoder, with_end
from stakeflow.operators.context import broadcast_within
from stakeflow.operators.storage import materialize
from stakeflow.session import new_table_path

BLOCK_BYTES = 1 << 20
BLOCK = "part int, first bigint, counts array<int>, bits binary, checkpoints array<bigint>"


def _encoded(docs: DataFrame, doc_id: str, text: str, tokenizer: str, end_id: int, vocabulary: int, kind: np.dtype) -> DataFrame:
    """``doc_id`` and ``ids`` of every text; in some rows also how often each id occurs in a run of texts, each run once."""
    def start():
        encode = encoder(tokenizer).encode

        def ids_of(texts: list[bytes]) -> list[pa.Array]:
            ids, bounds = with_end(*encode(texts), end_id)
            counts, data, others = np.bincount(ids, minlength=vocabulary), ids.astype(kind), [None] * (len(texts) - 1)
            used = np.flatnonzero(counts)
            return [pa.array([data[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    pa.array([used, *others], pa.list_(pa.int64())), pa.array([counts[used], *others], pa.list_(pa.int64()))]
        return ids_of

    rows = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    return with_text_columns(rows, "text", "ids binary, used array<bigint>, uses array<bigint>", start, keep_text=False, keep=tokenizer)


def _id_counts(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs in the whole corpus."""
    counts = np.zeros(vocabulary, dtype=np.int64)
    runs = encoded.select(F.explode(F.arrays_zip("used", "uses")).alias("run"))
    for row in runs.groupBy(F.col("run.used").alias("id")).agg(F.sum("run.uses").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> np.ndarray:
    """Write the token ids of every text, each followed by ``end_id``, and return the code lengths to read them with.

    The folder ``blocks`` under ``path`` holds Parquet files of coded blocks.
    ``part`` and ``first`` (ids before the block in its part) put the blocks
    in ascending order of ``doc_id``; each block carries its documents' ids and
    token counts, its bits, and the bit offset of every 512th token, and is
    read without any other. The folder ``code`` holds each token's code length,
    from the counts of the whole corpus. A NULL text is empty; NULL ids come
    first; repeated ids keep all their rows.
    """
    spark = docs.sparkSession
    vocabulary = max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1)
    kind = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
    # Written once: the counts of all ids must be known before the first is coded. The number tells repeated ids apart,
    # so that they too can be dealt to several parts.
    encoded = _encoded(docs, doc_id, text, tokenizer, end_id, vocabulary, kind).withColumn("number", F.monotonically_increasing_id())
    encoded = materialize(encoded, new_table_path(spark, "token-ids"))
    lengths = code_lengths(_id_counts(encoded, vocabulary), max(12, vocabulary.bit_length() + 2))
    shared = spark.sparkContext.broadcast(lengths)
    order = ["doc_id", "number"]
    ids = (encoded.select(*order, "ids").repartitionByRange(*order).sortWithinPartitions(*order)
           .select(F.spark_partition_id().alias("part"), "doc_id", "ids"))
    id_type = ids.schema["doc_id"].dataType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, first = HuffmanCode(shared.value), 0
        for batch in batches:  # all of one part
            sizes = pa.compute.binary_length(batch.column(2)).to_numpy(zero_copy_only=False)
            for rows in slices(batch, sizes, BLOCK_BYTES):
                part, doc_ids, texts = rows.columns
                data = np.frombuffer(b"".join(texts.to_pylist()), kind)
                bits, checkpoints = coder.encode(data)
                counts = pa.compute.binary_length(texts).to_numpy(zero_copy_only=False) // kind.itemsize
                yield pa.RecordBatch.from_arrays(
                    [part[:1], pa.array([first], pa.int64()), pa.array([counts], pa.list_(pa.int32())), pa.array([bits], pa.binary()),
                     pa.array([checkpoints], pa.list_(pa.int64())), pa.array([doc_ids.to_pylist()], pa.list_(doc_ids.type))],
                    ["part", "first", "counts", "bits", "checkpoints", "doc_ids"])
                first += len(data)

    ids.mapInArrow(code, f"{BLOCK}, doc_ids array<{id_type}>").write.option("compression", "none").parquet(f"{path}/blocks")
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id int, length int").write.parquet(f"{path}/code")
    return lengths


def read_token_files(spark, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit, as binary) of every document."""
    code = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(max((r.id for r in code), default=0) + 1, dtype=np.int64)
    for row in code:
        lengths[row.id] = row.length
    shared = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda n, x: n + x)).alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    names = ["part", "doc_id", "first", "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = HuffmanCode(shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, counts, bits, checkpoints, doc_ids = (c[row] for c in batch.columns)
                bounds = np.r_[0, np.cumsum(counts.values.to_numpy(), dtype=np.int64)]
                ids = coder.decode(bits.as_buffer(), checkpoints.values.to_numpy(), int(bounds[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(doc_ids), part.as_py(), dtype=np.int32)), doc_ids.values, pa.array(first.as_py() + bounds[:-1]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], names)

    rows = (blocks.select("part", "first", "counts", "bits", "checkpoints", "doc_ids")
            .mapInArrow(decode, f"part int, doc_id {id_type}, first bigint, ids binary"))
    return (rows.join(broadcast_within(before), "part")
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "ids"))
