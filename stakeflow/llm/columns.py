"""Columns computed from whole texts in Python workers, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20
_KEPT: dict[str, object] = {}


def kept_between_tasks(key: str, make: Callable[[], object]):
    """What ``make`` returns, kept in this Python worker for as long as its tasks ask for the same key."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def column(name: str) -> Column:
    """A column by its exact name, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def other_columns(df: DataFrame, *names: str) -> list[str]:
    """The columns of ``df`` that have none of these names, whatever their case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def slices(batch: pa.RecordBatch, sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``limit`` bytes; a longer row stands alone or ends its run."""
    part = np.cumsum(sizes) // limit
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
    for start, end in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(start, end - start)


def with_text_columns(df: DataFrame, text: str, fields: str,
                      start: Callable[[], Callable[[list[bytes]], Sequence[pa.Array]]],
                      keep_text: bool = True, keep: str | None = None) -> DataFrame:
    """``df`` with columns computed from the whole UTF-8 texts of column ``text``.

    ``fields`` declares the new columns. ``start`` runs once in each task and
    returns the function from a list of texts to their arrays; ``keep`` names
    what it keeps between tasks, and anything else is let go. A NULL text
    counts as empty. A column of ``df`` with the name of a new one is replaced.
    """
    added = StructType.fromDDL(fields)
    kept = other_columns(df, *added.names)
    if not keep_text or text not in kept:
        kept = other_columns(df, text, *added.names)
        source = df.select(*map(column, kept), column(text))
    else:
        source = df.select(*map(column, kept))
    at = source.columns.index(text)
    schema = StructType([source.schema[i] for i in range(len(kept))] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if keep not in _KEPT:
            _KEPT.clear()
        compute = start()
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
            for rows in slices(batch, sizes):
                texts = [t or b"" for t in rows.column(at).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns[:len(kept)], *compute(texts)], schema.names)

    return source.mapInArrow(run, schema)
