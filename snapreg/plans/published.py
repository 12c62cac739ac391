"""Jobs that store what they compute, and return the stored rows.

Each writes under ``out``; without it, into a new folder below the session's
checkpoint folder.  Tables are replaced as new versions, so a stopped run leaves
the version before it in place.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.plans import boundaries, crosswalk, file_branch, ingest, repair, warehouse
from snapreg.sources.sinks import replace_table, write_csv
from snapreg.sources.snapshots import NoSnapshotError
from snapreg.sources.tables import FACILITY_LISTING, read_table
from snapreg.workspace import work_dir

log = logging.getLogger(__name__)

OUTLINES = "current_county_outlines"


def clean_facilities(spark: SparkSession, root: str, out: str | None = None, run_ts: datetime | None = None) -> DataFrame:
    """The cleaned newest dump, also written as a CSV table; raises NoSnapshotError when none has landed."""
    return file_branch.store_clean(spark, root, out or work_dir(spark, "file_branch", fresh=True), run_ts)[0]


def county_summary(spark: SparkSession, root: str, out: str | None = None, run_ts: datetime | None = None) -> DataFrame:
    """County by type summary of the cleaned newest dump; clean rows and summary are also written as CSV tables."""
    out = out or work_dir(spark, "file_branch", fresh=True)
    summary = file_branch.summarize_county_type(file_branch.store_clean(spark, root, out, run_ts)[0])
    write_csv(summary, f"{out.rstrip('/')}/county_summary")
    return summary


def load_raw_tables(spark: SparkSession, root: str, out: str | None = None, run_ts: datetime | None = None) -> DataFrame:
    """Load both raw tables, report and validate the load; returns raw_facility_locations, selectable by that name."""
    out = out or work_dir(spark, "warehouse", fresh=True)
    report, checks, ok = ingest.load_and_validate(spark, root, out, run_ts)
    replace_table(report, f"{out.rstrip('/')}/load_report")
    replace_table(checks, f"{out.rstrip('/')}/load_checks")
    log.info("load validation: %s", "passed" if ok else "failed")
    if report.where(F.col("table_name") == warehouse.RAW_FACILITIES).first()["rows_loaded"] == 0:
        raise NoSnapshotError("no facility dump could be loaded")
    return spark.table(warehouse.RAW_FACILITIES)


def load_crosswalk(spark: SparkSession, root: str, out: str | None = None, run_ts: datetime | None = None) -> DataFrame:
    """Load the newest history landing as raw_across_time_summary, selectable by that name, and quarantine malformed records.

    Raises ValueError when two header names of a file become equal.
    """
    out = (out or work_dir(spark, "warehouse", fresh=True)).rstrip("/")
    records = ingest.parsed_history(spark, root)
    replace_table(crosswalk.raw_history(spark, root, run_ts, records), f"{out}/{crosswalk.RAW_HISTORY}", crosswalk.RAW_HISTORY)
    replace_table(crosswalk.crosswalk_quarantine(spark, root, records), f"{out}/{crosswalk.RAW_HISTORY}_quarantine")
    return spark.table(crosswalk.RAW_HISTORY)


def quarantine_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the newest dump's rule-breaking lines with all reasons as one table and the other lines, unchanged, as another."""
    out = (out or work_dir(spark, "quarantine", fresh=True)).rstrip("/")
    folder, good = file_branch.write_quarantine(spark, root, out)
    replace_table(good, f"{out}/passed_lines")
    return spark.read.parquet(folder).select("line_no", F.col("FACID").alias("facility_id"), "reasons")


def decode_boundary_archives(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The polygon layers of all readable archives, stored as a table; the others are named in the log."""
    out = out or work_dir(spark, "boundary_layer", fresh=True)
    return spark.read.parquet(boundaries.store_boundary_layer(spark, root, out))


def current_county_outlines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every county's newest good outline, stored as a table that the map jobs take in place of the landed boundaries."""
    out = (out or work_dir(spark, "boundary_layer", fresh=True)).rstrip("/")
    replace_table(boundaries.newest_outlines(boundaries.fetched_archives(spark, root)), f"{out}/{OUTLINES}", OUTLINES)
    return spark.table(OUTLINES)


def repair_listing(spark: SparkSession, root: str, out: str | None = None, run_ts: datetime | None = None) -> DataFrame:
    """The newest dump with lost ids and values restored; its clean rows and county summary are stored beside it."""
    out = (out or work_dir(spark, "repaired_listing", fresh=True)).rstrip("/")
    rows = spark.read.parquet(replace_table(repair.repaired_dump(read_table(spark, root, FACILITY_LISTING)), f"{out}/listing"))
    file_branch.write_file_branch(spark, root, out, run_ts, dump=rows)
    return rows
