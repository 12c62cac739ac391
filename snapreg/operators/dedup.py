"""Keep one row per key: the row that comes first in a stated order.

``row_number() == 1`` over a key window lets Spark plan a partial
WindowGroupLimit before the shuffle, so every map task already keeps at
most one row per key and a hot key cannot pile up in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column] | None = None) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (default line_no); names sort ascending, nulls last.

    The order must make the choice unique for the result to be deterministic;
    within one landed copy ``line_no`` does.
    """
    order = order or ["line_no"]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order])
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))
