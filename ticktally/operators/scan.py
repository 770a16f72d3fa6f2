"""Ordered scans per key that never put a whole key into one task.

Running sums, running maxima and previous/next-row lookups are window
functions ordered within a key.  ``Window.partitionBy(key)`` would send all
rows of a key to one task, and one payload may hold a third of all rows.
Here the order column is cut into slices: the window runs per
``(key, slice)``, so a group holds at most one slice of a key.  A
summary per ``(key, slice)``, which is tiny, carries what crosses slice
edges (the running total so far, the maximum so far, the last row of the
previous slice and the first row of the next one) through a window over
slices, and is joined back on ``(key, slice)``.  The large side keeps its
``(key, slice)`` hash partitioning through the join, so only the summary is
shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_slice"


def keyed_scan(df: DataFrame, keys: Sequence[str], order: str, slice_width: int,
               running_sum: str | None = None, prior_max: str | None = None,
               carry: Sequence[str] = (), keep_slice: bool = False) -> DataFrame:
    """Add per-key ordered aggregates to ``df`` (rows unique per keys and ``order``).

    * ``running``: inclusive running sum of ``running_sum`` in ``order``.
    * ``prior_max``: maximum of ``prior_max`` over the key's earlier rows, NULL if none.
    * ``prev`` / ``next``: structs of the ``carry`` columns of the previous and
      the next row of the key, NULL at the ends.

    ``order`` must be integral; ``slice_width`` is in its units.  With
    ``keep_slice`` the ``_slice`` column stays, and a later scan of the
    output with the same keys and width reuses it together with the
    ``(keys, _slice)`` partitioning, so it shuffles only its small summary.
    """
    keys = list(keys)
    carry = list(carry)
    order_col = F.col(order)
    # Non-nullable, so the join adds no null filter to one side only and both
    # sides keep sharing the exchange below them.
    slice_of = F.coalesce(F.expr(f"(`{order}` - pmod(`{order}`, {int(slice_width)})) div {int(slice_width)}"), F.lit(0))
    # One exchange by (keys, slice) feeds both the window and the per-slice
    # summary; a scan of an earlier scan's output keeps its partitioning.
    base = df if _SLICE in df.columns else df.withColumn(_SLICE, slice_of).repartition(*keys, _SLICE)
    sliced = base

    w = Window.partitionBy(*keys, _SLICE).orderBy(order)
    summary_aggs = []
    carried = F.struct(*[F.col(c) for c in carry]) if carry else None
    if running_sum:
        sliced = sliced.withColumn("_within_sum", F.sum(running_sum).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        summary_aggs.append(F.sum(running_sum).alias("_slice_sum"))
    if prior_max:
        sliced = sliced.withColumn("_within_max", F.max(prior_max).over(w.rowsBetween(Window.unboundedPreceding, -1)))
        summary_aggs.append(F.max(prior_max).alias("_slice_max"))
    if carry:
        sliced = (sliced.withColumn("_lag", F.lag(carried).over(w))
                        .withColumn("_lead", F.lead(carried).over(w)))
        summary_aggs.append(F.min_by(carried, order_col).alias("_first"))
        summary_aggs.append(F.max_by(carried, order_col).alias("_last"))

    ws = Window.partitionBy(*keys).orderBy(_SLICE)
    summary = base.groupBy(*keys, _SLICE).agg(*summary_aggs)
    edge = [*keys, _SLICE]
    if running_sum:
        summary = summary.withColumn("_offset", F.coalesce(F.sum("_slice_sum").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        edge.append("_offset")
    if prior_max:
        summary = summary.withColumn("_carry_max", F.max("_slice_max").over(ws.rowsBetween(Window.unboundedPreceding, -1)))
        edge.append("_carry_max")
    if carry:
        summary = (summary.withColumn("_prev_last", F.lag("_last").over(ws))
                          .withColumn("_next_first", F.lead("_first").over(ws)))
        edge += ["_prev_last", "_next_first"]

    out = sliced.join(summary.select(*edge), on=[*keys, _SLICE], how="inner")
    drop = [] if keep_slice else [_SLICE]
    if running_sum:
        out = out.withColumn("running", F.col("_within_sum") + F.col("_offset"))
        drop += ["_within_sum", "_offset"]
    if prior_max:
        out = out.withColumn("prior_max", F.greatest("_within_max", "_carry_max"))
        drop += ["_within_max", "_carry_max"]
    if carry:
        out = (out.withColumn("prev", F.coalesce("_lag", "_prev_last"))
                  .withColumn("next", F.coalesce("_lead", "_next_first")))
        drop += ["_lag", "_lead", "_prev_last", "_next_first"]
    return out.drop(*drop)
