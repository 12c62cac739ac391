"""Column tests and load checks, each returning result rows, never printing.

A not-null test fails once per null row; a unique test fails once per
distinct non-null value that occurs on more than one row.  All not-null
tests of one table share a single aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "model string, column_name string, test string, failures bigint, passed boolean"


def not_null_results(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """One row per column: nulls counted in one pass over ``df``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("failures"))
        for i, c in enumerate(columns)])).alias("r"))
    return stacked.select(F.lit(model).alias("model"), "r.column_name", F.lit("not_null").alias("test"),
                          F.col("r.failures").cast("bigint").alias("failures"),
                          (F.col("r.failures") == 0).alias("passed"))


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` that occur on more than one row."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def unique_result(df: DataFrame, model: str, column: str) -> DataFrame:
    failures = repeated_values(df, column).agg(F.count(F.lit(1)).alias("failures"))
    return failures.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                           F.lit("unique").alias("test"), F.col("failures").cast("bigint"),
                           (F.col("failures") == 0).alias("passed"))


def run_column_tests(models: dict[str, DataFrame], tests: list[tuple[str, str, str]]) -> DataFrame:
    """Run (model, column, test) declarations; not-null tests are batched per model."""
    parts: list[DataFrame] = []
    for model, df in models.items():
        nn = [c for m, c, t in tests if m == model and t == "not_null"]
        if nn:
            parts.append(not_null_results(df, model, nn))
        for m, c, t in tests:
            if m == model and t == "unique":
                parts.append(unique_result(df, model, c))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def verdict(results: DataFrame) -> dict:
    """Passed count, total count and the overall verdict of test result rows."""
    row = results.agg(F.count_if("passed").alias("passed"), F.count(F.lit(1)).alias("total")).first()
    return {"passed": row["passed"], "total": row["total"], "ok": row["passed"] == row["total"]}


def row_count_checks(spark: SparkSession, counts: dict[str, int | None]) -> DataFrame:
    """One row per table: its row count and whether it is above 0.

    A table that could not be loaded is given as None and counts 0.
    """
    rows = [(name, int(n or 0), bool((n or 0) > 0)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, passed boolean")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of several tables as one DataFrame (a union of aggregates)."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("row_count") > 0)
