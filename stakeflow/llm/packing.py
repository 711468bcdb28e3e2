"""Documents packed into training sequences of equal length with little padding."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.columns import column, with_text_columns
from stakeflow.llm.tokenizing import encoder, with_end
from stakeflow.operators.storage import materialize
from stakeflow.session import new_table_path

GROUP_PIECES = 16_384


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size: the largest first, each into the first bin with room.

    A tournament tree over the bins keeps the most room on every branch, so
    the first bin with room is found by walking down once.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, doc_id: str = "doc_id",
                 text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every text as token ids with ``end_id`` after them, cut into pieces of ``length`` and a rest.

    Returns a row per piece: ``doc_id``, ``doc_tokens``, ``start`` and ``length``
    of the piece, ``ids_crc32`` of its ids as little-endian 32-bit numbers, and
    those ids themselves as binary when ``keep_ids`` is set.
    """
    fields = "doc_tokens bigint, crcs array<bigint>" + ", pieces array<binary>" * keep_ids

    def start():
        encode = encoder(tokenizer).encode

        def cut(texts: list[bytes]) -> list[pa.Array]:
            ids, bounds = with_end(*encode(texts), end_id)
            data, bounds = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
            pieces = [[data[x:min(x + 4 * length, b)] for x in range(a, b, 4 * length)] for a, b in zip(bounds, bounds[1:])]
            columns = [pa.array(np.diff(bounds) // 4), pa.array([[zlib.crc32(p) for p in own] for own in pieces], pa.list_(pa.int64()))]
            return columns + [pa.array(pieces, pa.list_(pa.binary()))] * keep_ids
        return cut

    rows = with_text_columns(docs.select(column(doc_id).alias("doc_id"), column(text).alias("text")), "text", fields, start,
                             keep_text=False, keep=tokenizer)
    each = F.posexplode(F.arrays_zip("crcs", "pieces") if keep_ids else F.arrays_zip("crcs")).alias("i", "piece")
    begin = (F.col("i") * length).cast("bigint")
    return rows.select("doc_id", "doc_tokens", each).select(
        "doc_id", "doc_tokens", begin.alias("start"), F.least(F.lit(length), F.col("doc_tokens") - begin).alias("length"),
        F.col("piece.crcs").alias("ids_crc32"), *([F.col("piece.pieces").alias("ids")] if keep_ids else []))


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, doc_id: str = "doc_id", text: str = "text",
         keep_ids: bool = False) -> DataFrame:
    """The pieces of all texts with their place: ``sequence_id`` and ``offset`` within it.

    Longer texts are cut into full sequences and a rest. All pieces are dealt
    at random into groups of about 16,000, and each group is packed by itself,
    first fit decreasing, so the work is spread evenly whatever the documents
    are. No piece is dropped and each id lies in exactly one. NULL and empty
    texts are their end id alone; repeated rows and ids are packed like others.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, tokenizer, end_id, length, doc_id, text, keep_ids).withColumn("piece", F.monotonically_increasing_id())
    # The table gives every piece a number that no recomputation can change.
    pieces = materialize(pieces, new_table_path(spark, "token-pieces"))
    groups = pieces.count() // GROUP_PIECES + 1

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(rows.column("length").to_numpy(), length)
        placed = rows.select(carried).append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
        return placed.append_column("offset", pa.array(offsets))

    carried = ["piece"] if keep_ids else [c for c in pieces.columns if c != "piece"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(carried).schema)
    dealt = pieces.select(*dict.fromkeys([*carried, "length"]), F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("group"))
    packed = dealt.groupBy("group").applyInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
    return pieces.join(packed, "piece").drop("piece") if keep_ids else packed
