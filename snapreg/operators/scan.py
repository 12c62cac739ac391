"""Running aggregates along an ordered sequence, split into blocks.

A running sum or maximum over all lines of a file, in line order, needs
every earlier line.  A single window over the whole file would put the
file in one task, so the lines are cut into fixed-size blocks of the order
key: each block is windowed on its own (in parallel), and a small table of
per-block totals supplies the carry from earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapreg.operators.joins import join_small

BLOCK_SIZE = 1 << 16


def _agg(kind: str, c):
    return {"sum": F.sum, "max": F.max}[kind](c)


def running_aggregate(df: DataFrame, part: str, order: str, value: str, kind: str, out: str,
                      block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out``: ``kind`` ('sum' or 'max') of ``value`` over rows of the
    same ``part`` whose ``order`` is at most the row's own (inclusive)."""
    blk = "_blk"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size)))
    totals = d.groupBy(part, blk).agg(_agg(kind, F.col(value)).alias("_bt"))
    before = Window.partitionBy(part).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(part, blk, _agg(kind, F.col("_bt")).over(before).alias("_carry"))
    inside = Window.partitionBy(part, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    running = _agg(kind, F.col(value)).over(inside)
    d = join_small(d, carry, [part, blk], "inner")
    if kind == "sum":
        total = F.coalesce(F.col("_carry"), F.lit(0)) + running
    else:
        total = F.greatest(F.col("_carry"), running)
    return d.withColumn(out, total).drop(blk, "_carry")
