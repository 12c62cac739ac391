"""Access to the landed tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACILITY_LISTING = "facility_listing"
SERVICE_LISTING = "service_listing"
CROSSWALK_LINES = "crosswalk_lines"
COUNTY_BOUNDARIES = "county_boundaries"
BOUNDARY_ARCHIVES = "boundary_archives"
COUNTY_ARCHIVES = "county_archives"
MIRROR_LINES = "mirror_lines"

# Columns added by the landing process; every other listing column is a raw
# column exactly as published.
BOOKKEEPING = ("snapshot_date", "source_file", "landed_at", "line_no")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def raw_columns(df: DataFrame, extra: tuple[str, ...] = ()) -> list[str]:
    """The raw feed columns of a landed table, in table order."""
    skip = set(BOOKKEEPING) | set(extra)
    return [c for c in df.columns if c not in skip]
