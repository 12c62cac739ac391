"""History-feed jobs: load, header health, status changes, beds, coverage.

All of them start from the records rebuilt by sources.history_feed.  The
feed's newest landing is the greatest landing directory; within it, a
(facility, year) pair keeps the record from the smallest (file, line).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreg.functions.numbers import parse_integer
from snapreg.functions.text import county_key, normalize_header_col, null_token_to_null, trim_spaces
from snapreg.operators.dedup import first_per_key
from snapreg.operators.joins import join_small, localize_if_small
from snapreg.plans.file_branch import run_instant
from snapreg.plans.warehouse import loaded_at_literal
from snapreg.sources import history_feed as feed
from snapreg.sources.snapshots import landing_dir, newest_dump
from snapreg.sources.tables import CROSSWALK_LINES, FACILITY_LISTING, MIRROR_LINES, read_table

RAW_HISTORY = "raw_across_time_summary"


def newest_records(spark: SparkSession, root: str) -> DataFrame:
    lines = feed.newest_landing_lines(read_table(spark, root, CROSSWALK_LINES))
    return feed.parsed_records(lines)


def history_rows(spark: SparkSession, root: str, records: DataFrame | None = None) -> DataFrame:
    """Well-formed records of the newest landing, with file_name and line_no kept.

    ``records`` may pass records already parsed by newest_records (for a run
    that uses them several times); otherwise they are parsed here.
    """
    recs = newest_records(spark, root) if records is None else records
    lines = feed.newest_landing_lines(read_table(spark, root, CROSSWALK_LINES))
    return feed.typed_records(recs, feed.header_layout(feed.file_headers(lines)))


def raw_history(spark: SparkSession, root: str, run_ts: datetime | None = None,
                records: DataFrame | None = None) -> DataFrame:
    """The raw history table's rows: one of text per well-formed record, plus loaded_at."""
    rows = history_rows(spark, root, records)
    names = [c for c in rows.columns if c not in ("file_name", "line_no")]
    return rows.select(*names, loaded_at_literal(run_instant(run_ts)).alias("loaded_at"))


def crosswalk_quarantine(spark: SparkSession, root: str, records: DataFrame | None = None) -> DataFrame:
    """Malformed records of the newest landing with file name and line numbers."""
    return feed.malformed_records(newest_records(spark, root) if records is None else records)


def malformed_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Malformed records of every history-feed file, landed or fetched again, with the lines they span."""
    lines = read_table(spark, root, CROSSWALK_LINES).unionByName(read_table(spark, root, MIRROR_LINES))
    return feed.malformed_records(feed.parsed_records(lines)).select(
        "file_name", F.col("line_no").alias("first_line"), F.col("last_line_no").alias("last_line"), "reason")


def history_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Facility years whose status or beds changed from one history landing to the next."""
    lines = read_table(spark, root, CROSSWALK_LINES).where(F.col("file_name").contains("/"))
    good = feed.parsed_records(lines).where(~F.col("is_header") & ~F.col("malformed"))
    value = F.map_from_arrays(F.col("columns"), F.col("fields"))
    rows = good.select(
        landing_dir(F.col("file_name")).alias("landing"), "file_name", "line_no",
        null_token_to_null(value["facility_id"]).alias("facility_id"), parse_integer(value["year"], "int").alias("year"),
        trim_spaces(F.upper(null_token_to_null(value["status"]))).alias("status"),
        parse_integer(value["beds_licensed"], "bigint").alias("beds")).dropna(subset=["facility_id", "year"])
    rows = first_per_key(rows, ["landing", "facility_id", "year"], ["file_name", "line_no"])
    landings = lines.select(landing_dir(F.col("file_name")).alias("landing")).distinct()
    landings = landings.withColumn("next_landing", F.lead("landing").over(Window.orderBy("landing")))
    before = join_small(rows, landings.where("next_landing is not null"), "landing").select(
        F.col("next_landing").alias("landing"), "facility_id", "year", F.col("status").alias("prev_status"),
        F.col("beds").alias("prev_beds"))
    changed = ~F.col("status").eqNullSafe(F.col("prev_status")) | ~F.col("beds").eqNullSafe(F.col("prev_beds"))
    return rows.join(before, ["landing", "facility_id", "year"]).where(changed).select(
        "landing", "facility_id", "year", "prev_status", "status", "prev_beds", "beds")


def complete_history(spark: SparkSession, root: str) -> DataFrame:
    """Every facility's yearly history over all landings and the files fetched again.

    Each facility year comes from its latest landing; within one, landed files go
    before files fetched again, then the smallest file name, then the first line.
    """
    # A mark before the name keeps equal names of the two tables apart and sorts landed files first.
    landed, again = [read_table(spark, root, name).withColumn("file_name", F.concat(F.lit(mark), "file_name"))
                     for name, mark in ((CROSSWALK_LINES, "0"), (MIRROR_LINES, "1"))]
    rows = feed.facility_years(landed.unionByName(again))
    folder = landing_dir(F.expr("substring(file_name, 2)"))
    rows = rows.withColumn("landing", F.substring_index(folder, "/", -1))
    rows = first_per_key(rows, ["facility_id", "year"], [F.desc("landing"), "file_name", "line_no"])
    return rows.select("facility_id", "year", "landing", F.col("file_name").startswith("1").alias("from_mirror"),
                       "fac_type", "county_name", "beds_licensed", "status", "notes")


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Header and record health of every landed history-feed file."""
    recs = feed.parsed_records(read_table(spark, root, CROSSWALK_LINES))
    per_file = recs.groupBy("file_name").agg(
        F.first(F.when(F.col("is_header"), F.col("columns")), ignorenulls=True).alias("columns"),
        F.count_if(~F.col("is_header")).alias("records"),
        F.count_if(~F.col("is_header") & F.col("malformed")).alias("malformed"))
    files, _ = localize_if_small(per_file)
    files = (files.withColumn("_dir", landing_dir(F.col("file_name")))
             .withColumn("_part", F.regexp_extract("file_name", r"([^/]*)$", 1)))
    dirs = files.select("_dir").distinct().withColumn(
        "_prev_dir", F.lag("_dir").over(Window.orderBy("_dir")))
    files = files.join(dirs, "_dir", "left")
    prev = files.select(F.col("_dir").alias("_prev_dir"), "_part", F.col("columns").alias("_prev_cols"))
    out = files.join(prev, ["_prev_dir", "_part"], "left")
    same = F.when(F.col("_prev_cols").isNotNull(), F.col("columns") == F.col("_prev_cols"))
    return out.select("file_name", "columns", F.col("records").cast("bigint"),
                      F.col("malformed").cast("bigint"), same.alias("same_as_previous"))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every header name of every landed file, normalised, with collisions flagged."""
    lines = read_table(spark, root, CROSSWALK_LINES)
    names = feed.file_headers(lines).select("file_name", F.posexplode("header").alias("pos", "raw_name"))
    names = names.select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
                         normalize_header_col("raw_name").alias("normalized_name"))
    w = Window.partitionBy("file_name", "normalized_name")
    return names.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


def kept_history(spark: SparkSession, root: str, present: tuple[str, ...] = ("facility_id", "year")) -> DataFrame:
    """One record per (facility_id, year): the smallest (file_name, line_no) of those with all ``present`` columns."""
    rows = history_rows(spark, root).dropna(subset=list(present))
    return first_per_key(rows, ["facility_id", "year"], ["file_name", "line_no"])


def crosswalk_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year status changes per facility in the newest landing."""
    rows = kept_history(spark, root, ("facility_id", "year", "status"))
    rows = rows.select("facility_id", parse_integer("year", "int").alias("year"),
                       trim_spaces(F.upper("status")).alias("status"))
    w = Window.partitionBy("facility_id").orderBy("year")
    prev = rows.select("*", F.lag("year").over(w).alias("prev_year"),
                       F.lag("status").over(w).alias("prev_status"))
    return prev.where(F.col("prev_year").isNotNull() & (F.col("status") != F.col("prev_status"))).select(
        "facility_id", "year", "prev_year", "prev_status", "status")


def beds_by_county_year(spark: SparkSession, root: str) -> DataFrame:
    """Licensed beds and facility counts per county and year."""
    rows = kept_history(spark, root).select(
        county_key("county_name").alias("county"), parse_integer("year", "int").alias("year"),
        parse_integer("beds_licensed", "bigint").alias("beds")).where(F.col("county").isNotNull())
    return rows.groupBy("county", "year").agg(
        F.count(F.lit(1)).alias("facilities"), F.sum("beds").alias("beds"),
        F.count("beds").alias("with_beds"))


def crosswalk_vs_listing(spark: SparkSession, root: str) -> DataFrame:
    """Ids the feed reports open in its latest year that the newest dump lacks."""
    rows = history_rows(spark, root).withColumn("_year", parse_integer("year", "int"))
    max_year = rows.agg(F.max("_year").alias("y")).first()["y"]
    schema = "facility_id string, year int, county_name string"
    if max_year is None:
        return spark.createDataFrame([], schema)
    open_rows = rows.where((F.col("_year") == F.lit(max_year)) & F.col("facility_id").isNotNull()
                           & (trim_spaces(F.upper("status")) == "OPEN"))
    first = first_per_key(open_rows, ["facility_id"], ["file_name", "line_no"])
    listed = (newest_dump(read_table(spark, root, FACILITY_LISTING))
              .where(F.col("FACID").isNotNull()).select(F.col("FACID").alias("facility_id")))
    missing = first.join(listed, "facility_id", "left_anti")
    return missing.select("facility_id", F.lit(max_year).cast("int").alias("year"), "county_name")
