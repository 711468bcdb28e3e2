"""Running totals and neighbouring values per key that no single task has to hold, however many rows a key has."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.operators.context import broadcast_within
from stakeflow.operators.storage import materialize
from stakeflow.session import new_table_path

# Rows that a task gets where it works on whole keys. A key with more than a tenth of them is busy and spread over several tasks.
TASK_ROWS = 100_000


def apart_from_busy_keys(rows: DataFrame, keys: Sequence[str], work: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """``work(rows, whole)`` done for all keys that a task can hold whole and, if there are any, once more for busy keys.

    Rows of the first come together by key (``whole`` is true), so all steps
    that stay within a key follow without another shuffle. Only busy keys take
    the longer way over ranges. The rows are stored, as they are counted first.
    """
    spark = rows.sparkSession
    stored = materialize(rows, new_table_path(spark, "keyed-rows"))
    sizes = materialize(stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), new_table_path(spark, "key-sizes"))
    count, largest = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    tasks = 1 + count // TASK_ROWS
    if largest <= TASK_ROWS // 10:
        return work(stored.repartition(tasks, *keys), True)
    busy = broadcast_within(sizes.where(F.col("n") > TASK_ROWS // 10).select(*keys))
    return (work(stored.join(busy, [*keys], "left_anti").repartition(tasks, *keys), True)
            .unionByName(work(stored.join(busy, [*keys], "left_semi"), False)))


def range_parts(rows: DataFrame, order: Sequence[str], parts: int | None = None) -> DataFrame:
    """``rows`` written in the order given, with ``part``, the number of the range each row lies in.

    Ranges split wherever the order allows, also between rows of one key. The
    table fixes the ranges, so a task that runs again can't shift them.
    """
    dealt = rows.repartitionByRange(parts, *order) if parts else rows.repartitionByRange(*order)
    return materialize(dealt.withColumn("part", F.spark_partition_id()), new_table_path(rows.sparkSession, "range-parts"))


def running_total(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, total: str, parts: int | None = None,
                  whole: bool = False) -> DataFrame:
    """``rows`` with ``total``, the sum of ``value`` over the key's rows up to this one, as ``decimal(38,0)``.

    ``order`` must tell the rows of a key apart. The rows are cut into ranges;
    each range adds up its own, and what a key brings along from the ranges
    before is added. Only a key that goes on into a range has such a sum,
    so there are fewer of them than ranges. If tasks can hold every key
    ``whole``, no ranges are needed.
    """
    columns = rows.columns
    if whole:
        so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.select(*[c for c in columns if c != total], F.sum(value).over(so_far).cast("decimal(38,0)").alias(total))
    cut = range_parts(rows, [*keys, *order], parts)
    sums = cut.groupBy(*keys, "part").agg(F.sum(value).alias("own"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*keys, "part", F.sum("own").over(earlier).cast("decimal(38,0)").alias("carried")).where("carried is not null")
    carried = materialize(carried, new_table_path(rows.sparkSession, "carried-sums"))
    within = Window.partitionBy("part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = cut.withColumn(total, F.sum(value).over(within).cast("decimal(38,0)"))
    return (summed.join(broadcast_within(carried), ["part", *keys], "left")
            .select(*[c for c in columns if c != total], (F.col(total) + F.coalesce("carried", F.lit(0))).cast("decimal(38,0)").alias(total)))


def filled_from_neighbours(rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], later: bool = False,
                           parts: int | None = None, whole: bool = False) -> DataFrame:
    """``rows`` with every NULL in ``columns`` replaced by the nearest value before it (after it, if ``later``) among the key's rows.

    ``keys`` may be empty; then all rows form one sequence. As in
    :func:`running_total`, the rows are cut into ranges, and a range takes over
    only the nearest value that the ranges beside it hold; or tasks hold every
    key ``whole``.
    """
    names = rows.columns
    # To look ahead, rows are read backwards: a frame that starts at each row and runs to the end would be read anew for every row.
    towards = [F.col(c).desc() if later else F.col(c).asc() for c in ("part", *order)]
    if whole:
        so_far = Window.partitionBy(*keys).orderBy(*towards[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.select(*[F.last(c, ignorenulls=True).over(so_far).alias(c) if c in columns else F.col(c) for c in names])
    cut = range_parts(rows, [*keys, *order], parts)
    place = F.struct(*order)
    nearest = F.min_by if later else F.max_by
    ends = cut.groupBy(*keys, "part").agg(*[nearest(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in columns])
    beside = Window.partitionBy(*keys).orderBy(towards[0]).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "part", *[F.last(c, ignorenulls=True).over(beside).alias(f"carried_{c}") for c in columns])
    carried = carried.where(" or ".join(f"carried_{c} is not null" for c in columns))
    carried = materialize(carried, new_table_path(rows.sparkSession, "carried-values"))
    within = Window.partitionBy("part", *keys).orderBy(*towards[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = cut.withColumns({c: F.last(c, ignorenulls=True).over(within) for c in columns})
    return (filled.join(broadcast_within(carried), ["part", *keys], "left")
            .select(*[F.coalesce(c, f"carried_{c}").alias(c) if c in columns else F.col(c) for c in names]))
