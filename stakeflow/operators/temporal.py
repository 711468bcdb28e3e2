"""Period spines, run numbering and as-of fills over entity histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def period_spine(starts: DataFrame, periods: DataFrame, key: str, start: str,
                 period: str = "epoch_no") -> DataFrame:
    """Every entity paired with every period present in ``periods`` from its start on.

    Instead of a nested-loop theta join, each entity expands the integer range
    from its start to the last period and an equi-join keeps only periods that
    exist; nothing is invented for gaps. The last period is a scalar subquery,
    computed once and handed to every task as a constant.
    """
    present = periods.select(period).where(F.col(period).isNotNull()).distinct()
    last = present.agg(F.max(period)).scalar()
    ranges = starts.select(key, F.explode(F.sequence(F.col(start), last)).alias(period))
    return ranges.join(present, period).select(key, period)


def running_count(condition: Column, key: Sequence[str], period: str) -> Column:
    """Count of rows where ``condition`` holds, from the entity's start to this period.

    A range frame, so all rows of one period share the number.
    """
    w = (Window.partitionBy(*key).orderBy(period)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return F.count(F.when(condition, F.lit(1))).over(w)


def latest_so_far(spine: DataFrame, events: dict[str, DataFrame], key: str,
                  period: str = "epoch_no") -> DataFrame:
    """As-of fill on several axes in one shuffle.

    ``events`` maps an axis name to a DataFrame of ``key``, ``period`` and a
    struct column ``rec`` whose leading fields give the order of the events.
    For each spine row and axis the result column ``<axis>`` holds the greatest
    ``rec`` with event period at or before the row's period, or NULL. The
    spine rows and events are unioned and a running ``max`` over one window per
    entity finds the latest record, so the whole record is copied, NULLs in it
    included, and no join fans out. ``<axis>_here`` is true when an event of
    the axis falls in the row's own period.
    """
    axes = list(events)
    parts = []
    types = {a: events[a].schema["rec"].dataType for a in axes}
    base = spine.select(key, period, F.lit(True).alias("_spine"),
                        *[F.lit(None).cast(types[a]).alias(a) for a in axes])
    parts.append(base)
    for a in axes:
        parts.append(events[a].select(key, period, F.lit(False).alias("_spine"),
                                      *[(F.col("rec") if b == a else F.lit(None).cast(types[b])).alias(b)
                                        for b in axes]))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    upto = (Window.partitionBy(key).orderBy(period)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    same = Window.partitionBy(key, period)
    out = rows.select(key, period, "_spine",
                      *[F.max(a).over(upto).alias(a) for a in axes],
                      *[F.max(F.col(a).isNotNull()).over(same).alias(f"{a}_here") for a in axes])
    return out.where("_spine").drop("_spine")
