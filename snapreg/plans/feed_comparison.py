"""What the listing, the service and the history feeds say about the same facility.

Ids compare without surrounding white space; null and blank ids belong to no
facility.  Every feed is reduced to one row per id before the join, so
repeated lines change nothing and no join repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.functions.numbers import parse_decimal, parse_integer
from snapreg.functions.text import strip_white, trim_spaces
from snapreg.operators.dedup import first_per_key
from snapreg.plans.crosswalk import RAW_HISTORY, history_rows
from snapreg.plans.file_branch import run_instant
from snapreg.plans.ingest import load_tables
from snapreg.plans.warehouse import RAW_FACILITIES
from snapreg.sources.snapshots import newest_dump
from snapreg.sources.tables import FACILITY_LISTING, SERVICE_LISTING, read_table
from snapreg.workspace import work_dir


def _with_id(rows: DataFrame, id_col: str) -> DataFrame:
    return rows.withColumn("_id", strip_white(id_col)).where("_id != ''")


def _newest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest dump with stripped ids; no rows when none has landed."""
    table = read_table(spark, root, name)
    dump = newest_dump(table, required=False)
    return _with_id(table.limit(0) if dump is None else dump, "FACID")


def facility_master(spark: SparkSession, root: str) -> DataFrame:
    """One row per facility of any feed: where it is known, its listing values, services and last history status."""
    listed = _newest(spark, root, FACILITY_LISTING).groupBy("_id").agg(
        F.min_by(F.struct("FACNAME", "COUNTY_NAME", "LICENSED_CERTIFIED"), "line_no").alias("line"))
    served = _newest(spark, root, SERVICE_LISTING).groupBy("_id").agg(
        F.sort_array(F.collect_set("TYPE_OF_SERVICE")).alias("services"))
    history = _with_id(history_rows(spark, root), "facility_id").select(
        "_id", "file_name", "line_no", parse_integer("year", "int").alias("year"),
        trim_spaces(F.upper("status")).alias("status")).withColumn("_age", -F.col("year").cast("long"))
    history = first_per_key(history, ["_id"], ["_age", "file_name", "line_no"]).select(
        "_id", "year", "status", F.lit(True).alias("recorded"))
    both = listed.join(served, "_id", "full_outer").join(history, "_id", "full_outer")
    return both.select(
        F.col("_id").alias("facility_id"), F.col("line").isNotNull().alias("in_listing"),
        F.col("services").isNotNull().alias("in_services"), F.col("recorded").isNotNull().alias("in_history"),
        F.col("line.FACNAME").alias("facility_name"), F.col("line.COUNTY_NAME").alias("county"),
        F.col("line.LICENSED_CERTIFIED").alias("license_status"),
        F.coalesce("services", F.array().cast("array<string>")).alias("services"),
        F.col("year").alias("history_year"), F.when(F.col("year").isNotNull(), F.col("status")).alias("history_status"))


def bed_count_gaps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load both raw tables and compare listed capacity with the latest year's licensed beds, by the tables' names."""
    load_tables(spark, root, out or work_dir(spark, "warehouse", fresh=True), run_instant())
    listed = _with_id(spark.table(RAW_FACILITIES), "facid").groupBy("_id").agg(
        F.max(parse_decimal("capacity", "double")).alias("capacity"))
    # The greatest (year, beds) pair: nulls sort first, so known beds win within the year.
    latest = (_with_id(spark.table(RAW_HISTORY), "facility_id")
              .select("_id", F.struct(parse_integer("year", "int").alias("year"),
                                      parse_integer("beds_licensed", "bigint").alias("beds_licensed")).alias("latest"))
              .where("latest.year is not null").groupBy("_id").agg(F.max("latest").alias("latest")))
    return listed.join(latest, "_id").select(
        F.col("_id").alias("facility_id"), "latest.year", "capacity", "latest.beds_licensed",
        (F.col("capacity") - F.col("latest.beds_licensed")).alias("difference"))
