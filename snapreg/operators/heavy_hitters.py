"""Frequent values of many columns without counting every distinct value.

Candidates come from ``DataFrame.stat.freqItems``: the one-pass frequent
items algorithm of Karp, Schenker and Papadimitriou, run JVM-side with at
most 1/s counters per column in each partition and merged across
partitions.  Every value above a share ``s`` of the rows is among the
candidates (false positives are possible, false negatives are not).  Only
the candidates are then counted exactly over all rows, through a
size-checked broadcast semi-join, so near-unique columns never reach a
shuffle, which an exact count of every (column, value) pair would need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapreg.operators.joins import join_small


def unpivot_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every non-null cell of the text columns."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    return df.select(cells.alias("_c")).select("_c.column_name", "_c.value").where(F.col("value").isNotNull())


def candidates(df: DataFrame, columns: list[str], share: float) -> DataFrame:
    """(column_name, value) pairs that may hold more than ``share`` of the rows."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    items = text.stat.freqItems(columns, share)
    exploded = items.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}_freqItems`").alias("vals")) for c in columns]))
        .alias("_c"))
    return (exploded.select("_c.column_name", F.explode("_c.vals").alias("value"))
            .where(F.col("value").isNotNull()).distinct())


def heavy_hitters(df: DataFrame, columns: list[str], share: float = 0.01, per_column: int = 20) -> DataFrame:
    """Values above ``share`` of all rows per column, with exact counts.

    Returns column_name, value, count; at most ``per_column`` per column,
    the most frequent first (ties by value).
    """
    total = df.count()
    counted = (join_small(unpivot_text(df, columns), candidates(df, columns, share),
                          ["column_name", "value"], "left_semi")
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    hot = counted.where(F.col("count") > F.lit(share * total))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return hot.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= per_column).drop("_rank")
