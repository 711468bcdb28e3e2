"""Row numbering over entity windows, with explicit tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_number_over(partition: Sequence[str | Column], order: Sequence[Column]) -> Column:
    """``row_number()`` as a long, partitioned and ordered as given."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order)).cast("long")


def newest_first(*cols: str) -> list[Column]:
    """Descending order on each column, NULLs first as they sort in PostgreSQL."""
    return [F.col(c).desc_nulls_first() for c in cols]


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in a global order, numbered from 1.

    ``orderBy().limit()`` becomes a per-partition top-k plus one merge of at
    most ``k`` rows per partition; the numbering then runs over those ``k``.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
