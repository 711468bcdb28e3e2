"""Near-duplicate texts by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.columns import column, with_text_columns
from stakeflow.operators.context import broadcast_or_merge, broadcast_within
from stakeflow.operators.graph import membership_components
from stakeflow.operators.storage import materialize
from stakeflow.session import new_table_path

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
EXTRA_GROUPS = 3
CELL_LIMIT = 2000
LOW_BITS = 0x5555555555555555


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint(text: bytes, shingle: int) -> int:
    """64 majority bits over the XXH64 values (seed 42) of all word shingles; 0 for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(b + 1 for b in blanks)], [*blanks, len(joined)]
    spans = zip(starts, ends[shingle - 1:]) if len(words) >= shingle else [(0, len(joined))]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return _signed(int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big"))


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash of the whole text, as a signed 64-bit number.

    Words are split at ASCII white space, A to Z lower-cased. A text of fewer
    words than ``shingle`` is one shingle; NULL or no words give 0.
    """
    def start():
        return lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())]
    return with_text_columns(docs, text, "fingerprint bigint", start, keep_text)


def _pair_counts(bits: Column) -> Column:
    """For each of the 32 pairs of neighbouring bits, how many are set, in that pair's place."""
    low, high = bits.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _cells(distance: int) -> list[int]:
    """Masks that each keep the counts of some groups of bit pairs.

    The pairs form ``distance + 3`` groups. Two fingerprints within
    ``distance`` bits have counts within the same Manhattan distance, so at
    least three groups agree in all counts, and the two share that grid cell.
    """
    groups = np.array_split(np.arange(32), distance + EXTRA_GROUPS)
    masks = [sum(3 << int(2 * pair) for pair in group) for group in groups]
    return [_signed(reduce(int.__or__, chosen)) for chosen in combinations(masks, EXTRA_GROUPS)]


def similar_fingerprints(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """Memberships (``node``, ``hub``) whose connected groups are those of fingerprints within ``distance`` bits.

    ``fingerprints`` holds distinct values in a column of that name. Those that
    share a grid cell of counts are compared exactly, each pair once. A cell
    with more than ``CELL_LIMIT`` members isn't compared pair by pair: there
    each member names every value within half the distance, and two members
    are within ``distance`` (an even number) just when they name a common
    value. Both ways find every link.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    spark, masks = fingerprints.sparkSession, _cells(distance)
    counts = _pair_counts(F.col("fingerprint"))
    cells = fingerprints.select("fingerprint", counts.alias("counts")).select(
        "fingerprint", "counts", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "cell"))
    sizes = cells.groupBy("mask", "cell").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > CELL_LIMIT)
    crowded = materialize(sizes.select("mask", "cell"), new_table_path(spark, "crowded-cells"))
    hubs = None
    if not crowded.isEmpty():
        small = broadcast_within(crowded)
        members = cells.join(small, ["mask", "cell"]).select("fingerprint").distinct()
        cells = cells.join(small, ["mask", "cell"], "left_anti")
        flips = [_signed(sum(1 << b for b in bits)) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
        hubs = members.select(F.col("fingerprint").alias("node"),
                              F.explode(F.transform(F.lit(flips), lambda f: f.bitwiseXOR(F.col("fingerprint")))).alias("hub"))
    # Spark judges the cells by the small file of fingerprints they come from, and would gather and broadcast all of them.
    a, b = cells.alias("a"), cells.hint("merge").alias("b")
    apart = F.col("a.counts").bitwiseXOR(F.col("b.counts"))
    first_shared = F.coalesce(*[F.when(apart.bitwiseAND(F.lit(m)) == 0, i) for i, m in enumerate(masks)])
    links = a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.cell") == F.col("b.cell"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance)
                   & (first_shared == F.col("a.mask")))
    pairs = links.select(F.explode(F.array(
        F.struct(F.col("a.fingerprint").alias("node"), F.col("a.fingerprint").alias("hub")),
        F.struct(F.col("b.fingerprint").alias("node"), F.col("a.fingerprint").alias("hub")))).alias("x")).select("x.*")
    return pairs if hubs is None else pairs.union(hubs)


def _labelled(rows: DataFrame, distance: int) -> DataFrame:
    """``rows`` with ``label``, one fingerprint that names the group of each row's fingerprint."""
    distinct = materialize(rows.select("fingerprint").distinct(), new_table_path(rows.sparkSession, "distinct-fingerprints"))
    labels = membership_components(similar_fingerprints(distinct, distance), "node", "hub")
    labels = broadcast_or_merge(labels.where("label != node").withColumnRenamed("node", "fingerprint"))
    return (rows.join(labels, "fingerprint", "left")
            .withColumn("label", F.coalesce("label", "fingerprint")))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                          distance: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id of its group.

    A group holds all documents that a chain of fingerprints, each within
    ``distance`` bits of the next, connects. Equal fingerprints are folded
    before anything is compared, so copies cost nothing. Repeated ids keep
    their rows; NULL ids are passed over unless a group has no other.
    """
    rows = with_fingerprints(docs.select(column(doc_id).alias("doc_id"), column(text).alias("text")), "text", shingle,
                             keep_text=False)
    rows = materialize(rows, new_table_path(docs.sparkSession, "fingerprints"))
    rows = _labelled(rows, distance)
    smallest = rows.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    # There are nearly as many groups as documents, too many to gather on Spark's driver.
    return rows.join(smallest.hint("merge"), "label").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                            distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id, a NULL id last.

    Among rows with equal ids one stays. All columns are returned as they were.
    """
    columns = docs.columns
    named = docs.select(*[column(c).alias(f"_{i}") for i, c in enumerate(columns)], F.monotonically_increasing_id().alias("row"))
    # The table gives every row a number that no recomputation can change.
    rows = materialize(with_fingerprints(named, f"_{columns.index(text)}", shingle), new_table_path(docs.sparkSession, "fingerprints"))
    key = f"_{columns.index(doc_id)}"
    labelled = _labelled(rows.select("row", "fingerprint", key), distance)
    first = labelled.groupBy("label").agg(F.min(F.struct(F.col(key).isNull(), F.col(key), F.col("row"))).alias("first"))
    others = labelled.join(first.select("first.row"), "row", "left_anti").select("row")
    kept = rows.join(broadcast_within(others), "row", "left_anti")
    return kept.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(columns)])
