"""Exact search for the largest inner products, longest vectors first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.llm.columns import column
from stakeflow.operators.storage import materialize
from stakeflow.session import new_table_path

HEAD_VECTORS = 4096
QUERY_BLOCK = 2048
ROWS = 1024
QUERIES = 128


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: the floor of ``scale`` times each component, for vectors of finite numbers only."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    values = column(embedding).cast("array<double>")
    return (vectors.select(column(vec_id).alias("vec_id"), values.alias("values"))
            .where(F.col("vec_id").isNotNull() & F.col("values").isNotNull() & F.forall("values", finite))
            .select("vec_id", F.transform("values", lambda x: F.floor(x * scale)).alias("vector")))


def _matrix(vectors: list | pa.Array, dimensions: int) -> np.ndarray:
    """Rows of equal length; a shorter vector is filled up with zeros."""
    rows = np.zeros((len(vectors), dimensions), dtype=np.int64)
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v.values.to_numpy() if isinstance(v, pa.ListScalar) else v
    return rows


class _Search:
    """The best ``k`` vectors for each query among those seen so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.queries, self.rotation, self.least, self.k = ids, queries, rotation, least.copy(), k
        self.found = np.zeros((0, 3), dtype=np.int64)  # query number, score, vector id
        self.head = max(1, queries.shape[1] // 4)
        self.rotated = queries @ rotation
        self.lengths = np.linalg.norm(self.rotated, axis=1)
        self.rest = np.linalg.norm(self.rotated[:, self.head:], axis=1)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Look at vectors from the longest to the shortest, a block at a time."""
        lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
        order = np.argsort(-lengths, kind="stable")
        for start in range(0, len(ids), ROWS):
            rows = order[start:start + ROWS]
            # |q||v| bounds the product: queries that no vector from here on can serve are left out.
            slack = 1e-9 * self.lengths * lengths[rows[0]] + 1e-6
            open_ = np.flatnonzero(self.lengths * lengths[rows[0]] + slack >= self.least)
            if not len(open_):
                break
            rotated = vectors[rows] @ self.rotation
            rest = np.linalg.norm(rotated[:, self.head:], axis=1)
            for part in range(0, len(open_), QUERIES):
                own = open_[part:part + QUERIES]
                bound = self.rotated[own, :self.head] @ rotated[:, :self.head].T + np.outer(self.rest[own], rest)
                query, row = np.nonzero(bound + slack[own, None] >= self.least[own, None])
                query, row = own[query], rows[row]
                other = ids[row] != self.ids[query]
                query, row = query[other], row[other]
                if len(query):
                    scores = np.einsum("ij,ij->i", self.queries[query], vectors[row])
                    self._keep(np.stack([query, scores, ids[row]], axis=1))

    def _keep(self, new: np.ndarray) -> None:
        new = new[new[:, 1] >= self.least[new[:, 0]]]
        rows = np.concatenate([self.found, new])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.found = rows[place < self.k]
        last = rows[place == self.k - 1]
        self.least[last[:, 0]] = np.maximum(self.least[last[:, 0]], last[:, 1])


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10, vec_id: str = "vec_id",
                       embedding: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, other than the query's own id.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the
    smaller id, and there are fewer ranks only where there are fewer vectors.
    Components are floors of ``scale`` times their value, so scores are exact
    whole numbers; they must fit 64 bits. Vectors that are NULL or hold NULL or
    non-finite components take no part, nor do rows without an id; a shorter
    vector counts as filled up with zeros. A query id that repeats is asked
    once, with its smallest vector.

    The longest vectors give every query a score to beat. Each task then reads
    its vectors from the longest down: a rotation onto their main directions
    puts most of a product into a quarter of the components, the lengths of
    the rest bound what is missing, and only pairs that may still enter the
    result are multiplied out. Queries are taken in blocks of about 2,048.
    """
    spark = vectors.sparkSession
    rows = materialize(whole_vectors(vectors, vec_id, embedding, scale), new_table_path(spark, "whole-vectors"))
    asked = (whole_vectors(queries, vec_id, embedding, scale).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    asked = materialize(asked, new_table_path(spark, "query-vectors"))
    dimensions = max(df.agg(F.max(F.size("vector"))).first()[0] or 1 for df in (rows, asked))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    head = rows.orderBy(length.desc(), "vec_id").limit(HEAD_VECTORS).collect()
    head_ids, longest = np.array([r.vec_id for r in head], dtype=np.int64), _matrix([r.vector for r in head], dimensions)
    rotation = np.linalg.svd(longest.astype(np.float64), full_matrices=False)[2].T if len(head) >= dimensions else np.eye(dimensions)
    blocks = asked.count() // QUERY_BLOCK + 1
    best = []
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        ids, matrix = np.array([r.vec_id for r in chosen], dtype=np.int64), _matrix([r.vector for r in chosen], dimensions)
        search = _Search(ids, matrix, rotation, np.full(len(ids), -np.inf), k)
        search.add(head_ids, longest)
        shared = spark.sparkContext.broadcast((ids, matrix, rotation, search.least, k))

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = _Search(*shared.value)
            for batch in batches:
                own.add(batch.column(0).to_numpy(), _matrix(batch.column(1), dimensions))
            yield pa.RecordBatch.from_arrays([pa.array(own.ids[own.found[:, 0]]), pa.array(own.found[:, 2]), pa.array(own.found[:, 1])],
                                             ["query_id", "vec_id", "score"])

        best.append(rows.select(F.col("vec_id").cast("bigint"), "vector").mapInArrow(find, "query_id bigint, vec_id bigint, score bigint"))
    found = best[0]
    for more in best[1:]:
        found = found.union(more)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
