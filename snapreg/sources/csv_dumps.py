"""Read dated facility dumps from the publisher's CSV files.

Files are read as lines, so a large dump is split among many tasks although a
quoted value may hold line breaks: lines are numbered by a prefix sum over the
parts of their file, and the records over several lines are then put together
like those of the history feed.  A very large dump may also be a folder, named
like the file, whose part files continue one another in the order of their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreg.operators.joins import join_small
from snapreg.sources import store
from snapreg.sources.history_feed import assemble_records, file_headers, split_fields
from snapreg.sources.snapshots import NoSnapshotError, landing_dir
from snapreg.workspace import checkpoint_root

FACILITY_FILES = "facility_locations_[0-9][0-9][0-9][0-9][0-9][0-9][0-9][0-9].csv"
# The published column names of a facility dump.
FACILITY_COLUMNS = (
    "FACID", "FACNAME", "FAC_TYPE_CODE", "COUNTY_NAME", "ZIP", "CITY", "ADDRESS", "LICENSED_CERTIFIED", "CAPACITY",
    "CONTACT_PHONE_NUMBER", "COUNTY_CODE", "DISTRICT_NAME", "NPI", "LICENSE_NUMBER", "LICENSE_EXPIRATION_DATE",
    "LATITUDE", "LONGITUDE")


def numbered_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Lines of the dumps whose name matches ``pattern``: file_name, landed_at, line_no (from 1), line."""
    checkpoint_root(spark)
    files, folders = store.matching(spark, f"{folder.rstrip('/')}/{pattern}")
    path = F.col("_metadata.file_path")
    found = [spark.read.text(paths, lineSep="\n").select(
        name.alias("file_name"), F.struct(path, F.col("_metadata.file_block_start")).alias("part"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("line"))
        for paths, name in ((files, path), (folders, landing_dir(path))) if paths]
    if not found:
        raise NoSnapshotError(f"no file named like {pattern} under {folder}")
    # Stored once: a second read could split the files at other places.
    lines = reduce(DataFrame.unionByName, found).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    parts = lines.groupBy("file_name", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1
    return join_small(lines, parts.select("file_name", "part", shift.alias("shift")), ["file_name", "part"]).select(
        "file_name", "landed_at", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def read_dumps(spark: SparkSession, folder: str, pattern: str = FACILITY_FILES,
               columns: tuple[str, ...] = FACILITY_COLUMNS) -> DataFrame:
    """One listing row per data record of every dump in ``folder``.

    Columns are found by their header name and stay text as written; an empty
    field, or a column that a file lacks, is null.  ``landed_at`` is the
    file's modification time.  Raises NoSnapshotError without a dump.
    """
    lines = numbered_lines(spark, folder, pattern)
    heads = file_headers(lines.withColumn("line", F.regexp_replace("line", r"\A\x{FEFF}|\r\z", "")))
    heads = heads.select("file_name", "header_line", F.transform("header", F.trim).alias("header")).join(
        lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at")), "file_name")
    if heads.isEmpty():
        raise NoSnapshotError(f"no file named like {pattern} under {folder}")
    records = assemble_records(lines).select(
        "file_name", "line_no", split_fields(F.regexp_replace("record", r"\r\z", "")).alias("fields"))
    records = join_small(records, heads, "file_name").where("line_no != header_line")
    source_file = F.regexp_extract("file_name", "[^/]+$", 0)

    def value(name: str) -> Column:
        at = F.array_position("header", name).cast("int") - 1
        return F.nullif(F.get("fields", at), F.lit("")).alias(name)

    return records.select(
        F.try_to_timestamp(F.regexp_extract(source_file, "([0-9]{8})", 1), F.lit("yyyyMMdd")).cast("date")
        .alias("snapshot_date"), source_file.alias("source_file"), "landed_at", "line_no", *[value(c) for c in columns])
