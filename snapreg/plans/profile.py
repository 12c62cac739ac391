"""Dataset profiles: shape, null profile, key-column top values, heavy hitters.

The three feeds are profiled from their newest snapshot: the facility
dump's earliest copy, the newest services dump, and the history feed's
newest landing (records as parsed, with header names exactly as written).
Each dataset is scanned once for all of its columns: one aggregate holds a
counter per column and is unpivoted afterwards.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreg.functions.numbers import rate_pct
from snapreg.functions.text import is_missing
from snapreg.operators.heavy_hitters import heavy_hitters
from snapreg.operators.quality import table_row_counts
from snapreg.plans.crosswalk import RAW_HISTORY, history_rows
from snapreg.plans.warehouse import RAW_FACILITIES
from snapreg.sources import history_feed as feed
from snapreg.sources.snapshots import latest_names, newest_dump
from snapreg.sources.tables import (CROSSWALK_LINES, FACILITY_LISTING, SERVICE_LISTING,
                                    raw_columns, read_table)

log = logging.getLogger(__name__)

# Profiling key columns, in the order they are looked for.
KEY_COLUMNS = ["FACTYPE", "FAC_TYPE", "COUNTY", "LICENSE_STATUS", "LICENSESTATE", "TYPE_OF_SERVICE"]

DATASETS = ["facility_locations", "facility_services", "across_time"]


def newest_services(services: DataFrame) -> DataFrame | None:
    """Lines of the greatest services file name, or None."""
    name = services.agg(F.max("source_file").alias("f")).first()["f"]
    if name is None:
        return None
    return services.where(F.col("source_file") == F.lit(name))


def history_raw_records(spark: SparkSession, root: str,
                        records: DataFrame | None = None) -> tuple[DataFrame, list[str]] | None:
    """Newest-landing records keyed by header names exactly as written."""
    lines = feed.newest_landing_lines(read_table(spark, root, CROSSWALK_LINES))
    recs = feed.parsed_records(lines) if records is None else records
    heads = feed.file_headers(lines).select("file_name", "header").orderBy("file_name").collect()
    if not heads:
        return None
    names: list[str] = []
    for r in heads:
        for n in r["header"]:
            if n not in names:
                names.append(n)
    good = recs.where(~F.col("is_header") & ~F.col("malformed"))
    by_name = F.map_from_arrays(F.col("header"), F.col("fields"))
    return good.select(*[by_name[F.lit(n)].alias(n) for n in names]), names


def newest_datasets(spark: SparkSession, root: str,
                    records: DataFrame | None = None) -> dict[str, tuple[DataFrame, list[str]]]:
    """dataset -> (rows of its newest snapshot, raw column names); absent ones skipped."""
    out: dict[str, tuple[DataFrame, list[str]]] = {}
    dump = newest_dump(read_table(spark, root, FACILITY_LISTING), required=False)
    if dump is not None:
        out["facility_locations"] = (dump, raw_columns(dump))
    services = newest_services(read_table(spark, root, SERVICE_LISTING))
    if services is not None:
        out["facility_services"] = (services, raw_columns(services))
    hist = history_raw_records(spark, root, records)
    if hist is not None:
        out["across_time"] = hist
    return out


def column_profile(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Type, null count and null percentage of each column, in one pass."""
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                 *[F.count_if(is_missing(F.col(c).cast("string"))).alias(f"_n{i}")
                   for i, c in enumerate(columns)])
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(types.get(c, "string")).alias("data_type"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(columns)]))
    stacked = agg.select("row_count", cells.alias("c")).select(
        F.lit(name).alias("dataset"), "c.column_name", F.col("c.position").cast("int").alias("position"),
        "c.data_type", F.col("row_count").cast("bigint").alias("row_count"),
        F.col("c.null_count").cast("bigint").alias("null_count"))
    return stacked.withColumn("null_pct", rate_pct("null_count", "row_count", 1))


def _union(parts: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_datasets(spark: SparkSession, root: str, records: DataFrame | None = None) -> DataFrame:
    """Null profile of every column of each dataset's newest snapshot."""
    parts = [column_profile(n, df, cols) for n, (df, cols) in newest_datasets(spark, root, records).items()]
    return _union(parts, spark, "dataset string, column_name string, position int, data_type string, "
                                "row_count bigint, null_count bigint, null_pct double")


def present_columns(columns: list[str]) -> list[tuple[str, int]]:
    return [(c, i + 1) for i, c in enumerate(KEY_COLUMNS) if c in columns]


def present_key_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which profiling key columns each dataset's newest snapshot has."""
    rows = [(name, c, i) for name, (_, cols) in newest_datasets(spark, root).items()
            for c, i in present_columns(cols)]
    return spark.createDataFrame(rows, "dataset string, column_name string, candidate_order int")


def top_value_counts(spark: SparkSession, root: str, k: int = 5, records: DataFrame | None = None) -> DataFrame:
    """The k most frequent values of each present key column.

    Values are counted with a partial aggregate; the per-column top-k uses
    row_number, which Spark turns into a map-side WindowGroupLimit.
    """
    parts = []
    for name, (df, cols) in newest_datasets(spark, root, records).items():
        present = [c for c, _ in present_columns(cols)]
        if not present:
            continue
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                             F.col(c).cast("string").alias("value")) for c in present]))
        vals = df.select(cells.alias("c")).select("c.column_name", "c.value").where(~is_missing(F.col("value")))
        counts = vals.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
        w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
        ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        parts.append(ranked.select(F.lit(name).alias("dataset"), "column_name", "rank", "value", "count"))
    return _union(parts, spark, "dataset string, column_name string, rank int, value string, count bigint")


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of each dataset's newest snapshot."""
    parts = []
    for name, (df, cols) in newest_datasets(spark, root).items():
        n_cols = len([c for c in cols if c != "loaded_at"])
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count", F.lit(n_cols).cast("int").alias("column_count")))
    return _union(parts, spark, "dataset string, row_count bigint, column_count int")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest landed name of each dataset, by name order."""
    return latest_names(read_table(spark, root, FACILITY_LISTING), read_table(spark, root, SERVICE_LISTING),
                        read_table(spark, root, CROSSWALK_LINES))


def validate_load(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the two raw tables a load produces, each checked above 0; logs the overall verdict.

    A table that cannot be loaded, as when header names collide, counts 0 rows.
    """
    listing = read_table(spark, root, FACILITY_LISTING)
    dump = newest_dump(listing, required=False)
    try:
        history = history_rows(spark, root)
    except ValueError as exc:
        log.warning("%s cannot be loaded: %s", RAW_HISTORY, exc)
        history = listing.limit(0)
    checks = table_row_counts({RAW_FACILITIES: dump if dump is not None else listing.limit(0), RAW_HISTORY: history})
    checks = spark.createDataFrame(checks.collect(), checks.schema)  # one row per raw table
    log.warning("load validation: %s", "passed" if checks.where("not passed").isEmpty() else "failed")
    return checks


def approx_top_values(spark: SparkSession, root: str, share: float = 0.01, per_column: int = 20) -> DataFrame:
    """Frequent values of every raw column over all landed facility lines."""
    listing = read_table(spark, root, FACILITY_LISTING)
    hot = heavy_hitters(listing, raw_columns(listing), share, per_column)
    return hot.select("column_name", "value", F.col("count").cast("double").alias("est_count"))


# Reference SQL (DuckDB) for the jobs above.
LATEST_SNAPSHOT_SQL = """
SELECT 'facility_locations' AS dataset, max(source_file) AS latest_name FROM facility_listing
UNION ALL SELECT 'facility_services', max(source_file) FROM service_listing
UNION ALL SELECT 'across_time', max(regexp_extract(file_name, '^(.*)/[^/]*$', 1)) FROM crosswalk_lines
          WHERE contains(file_name, '/')
"""
