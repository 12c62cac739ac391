"""Snapshot selection over landed dumps.

A landed dump is named ``{dataset}_{YYYYMMDD}.csv``; its rows in the listing
table carry that name in ``source_file`` and the instant the copy landed in
``landed_at``.  A copy is the set of rows sharing both.  The same file can
land more than once; the earliest copy is the one every job uses (first
landing wins).  The newest snapshot is the greatest file name in plain text
order, never the most recent landing.

Only tiny metadata (one file name and one instant) is collected to the
driver; it becomes a literal filter that Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreg.operators.joins import join_small


class NoSnapshotError(RuntimeError):
    """Raised when a job needs a dump and none has landed."""


def copy_manifest(listing: DataFrame) -> DataFrame:
    """One row per landed copy: source_file, snapshot_date, landed_at, rows."""
    return (listing.groupBy("source_file", "snapshot_date", "landed_at")
            .agg(F.count(F.lit(1)).alias("rows")))


def earliest_copies(listing: DataFrame, by: str = "source_file") -> DataFrame:
    """Rows of the earliest-landed copy of each ``by`` value (file or date).

    The per-file minimum is a partial aggregate over two columns, at most one
    row per landed file; it is broadcast after its size is checked, so the
    listing itself is never shuffled for this step.
    """
    if "landed_at" not in listing.columns:
        return listing
    firsts = listing.groupBy(by).agg(F.min("landed_at").alias("landed_at"))
    return join_small(listing, firsts, [by, "landed_at"], "left_semi")


def _micros_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def newest_copy_key(listing: DataFrame) -> tuple[str, int | None] | None:
    """(greatest source_file, micros of its earliest landed_at), or None.

    One global aggregate, no shuffle: the maximum of (file name, -landing
    micros) is the greatest name paired with its earliest landing.
    """
    if "landed_at" not in listing.columns:
        row = listing.agg(F.max("source_file").alias("f")).first()
        return None if row is None or row["f"] is None else (row["f"], None)
    key = F.struct(F.col("source_file").alias("f"), (-F.unix_micros("landed_at")).alias("neg"))
    row = listing.where(F.col("source_file").isNotNull()).agg(F.max(key).alias("k")).first()
    if row is None or row["k"] is None:
        return None
    return row["k"]["f"], -row["k"]["neg"]


def newest_dump(listing: DataFrame, required: bool = True) -> DataFrame | None:
    """Rows of the newest dump's earliest-landed copy.

    Raises NoSnapshotError when nothing has landed and ``required`` is set;
    otherwise returns None in that case.
    """
    key = newest_copy_key(listing)
    if key is None:
        if required:
            raise NoSnapshotError("no dump has landed")
        return None
    name, micros = key
    cond = F.col("source_file") == F.lit(name)
    if micros is not None:
        cond = cond & (F.col("landed_at") == _micros_literal(micros))
    return listing.where(cond)


def newest_snapshot_date(listing: DataFrame):
    """The greatest snapshot_date, or None."""
    return listing.agg(F.max("snapshot_date").alias("d")).first()["d"]


def two_newest_dates(listing: DataFrame) -> list:
    """The two greatest snapshot dates, newest first (fewer if fewer exist)."""
    rows = (listing.select("snapshot_date").where(F.col("snapshot_date").isNotNull())
            .distinct().orderBy(F.desc("snapshot_date")).limit(2).collect())
    return [r["snapshot_date"] for r in rows]


def landing_dir(file_name: Column) -> Column:
    """The directory part of a part-file path: text before the last '/'."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)


def latest_names(listing: DataFrame, services: DataFrame, lines: DataFrame) -> DataFrame:
    """Greatest landed name per dataset, by code point order."""
    parts = [
        listing.agg(F.max("source_file").alias("latest_name"))
        .select(F.lit("facility_locations").alias("dataset"), "latest_name"),
        services.agg(F.max("source_file").alias("latest_name"))
        .select(F.lit("facility_services").alias("dataset"), "latest_name"),
        lines.where(F.col("file_name").contains("/"))
        .agg(F.max(landing_dir(F.col("file_name"))).alias("latest_name"))
        .select(F.lit("across_time").alias("dataset"), "latest_name"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("latest_name").isNotNull())
