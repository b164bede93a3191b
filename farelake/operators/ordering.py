"""Distributed row numbering under a total order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.sources.store import staged


def global_row_number(df: DataFrame, order: list, name: str = "row_number",
                      total: str | None = None) -> DataFrame:
    """Add a 1-based row number under ``order`` without funnelling rows into one task.

    The frame is range-sorted, each sorted partition numbers its rows
    locally, and a prefix sum over the per-partition counts (one row per
    partition) gives each partition its offset.  The sorted rows are written
    once, because a second sort may part them at other borders.  With ``total``
    the row count of the whole frame is added under that name.
    """
    pid = F.spark_partition_id()
    local = staged(df.orderBy(*order).select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_local"),
    ), "row-order")
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    ).fillna(0, subset=["_off"])
    out = (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_local") + 1).cast("long"))
    )
    out = out.drop("_pid", "_local", "_off")
    return out.withColumnRenamed("_total", total) if total else out.drop("_total")


def preview(df: DataFrame, order: list, n: int = 20, tiebreak: list | None = None) -> DataFrame:
    """The first ``n`` rows under ``order``, ties broken by ``tiebreak`` (default: all other columns).

    A total order makes the preview stable; the limit plans as a per-task
    top-n followed by one merge of at most n rows per task.
    """
    names = [o if isinstance(o, str) else None for o in order]
    rest = tiebreak if tiebreak is not None else [c for c in df.columns if c not in names]
    return df.orderBy(*order, *rest).limit(n)
