"""Boundary-archive jobs: list members, decode the layer, store it as a table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.operators.dedup import first_per_key
from snapreg.sources import archives as arc
from snapreg.sources.sinks import replace_table
from snapreg.sources.tables import BOUNDARY_ARCHIVES, COUNTY_ARCHIVES, read_table

log = logging.getLogger(__name__)


def unpack_archives(spark: SparkSession, root: str) -> DataFrame:
    """Members (path and uncompressed size) of every fetched archive that opens."""
    return arc.archive_members(read_table(spark, root, BOUNDARY_ARCHIVES))


def fetched_archives(spark: SparkSession, root: str) -> DataFrame:
    """All fetched archives, of the whole layer or of one county."""
    return read_table(spark, root, BOUNDARY_ARCHIVES).unionByName(read_table(spark, root, COUNTY_ARCHIVES))


def unreadable_archives(spark: SparkSession, root: str) -> DataFrame:
    """Fetched archives, of the whole layer or of one county, that cannot be opened and must be fetched again."""
    return arc.unreadable_archives(fetched_archives(spark, root))


def newest_outlines(archives: DataFrame) -> DataFrame:
    """Every county as its newest readable archive has it.

    Archives fetched at the same instant count by name, records of one archive by
    their place in it.  A county that newer archives lack keeps its older outline.
    """
    rows = arc.dated_layers(archives).where("GEOID is not null")
    newest = first_per_key(rows, ["GEOID"], [F.desc("fetched_at"), "archive_name", "record"])
    return newest.select("GEOID", "STATEFP", "COUNTYFP", "NAME", "rings", "archive_name", "fetched_at")


def decode_boundary_archives(spark: SparkSession, root: str) -> DataFrame:
    """Attribute and ring rows of the polygon layer inside each readable archive."""
    return arc.decode_archives(read_table(spark, root, BOUNDARY_ARCHIVES))


def store_boundary_layer(spark: SparkSession, root: str, path: str) -> str:
    """Decode every archive once and keep the layer as a Parquet table; archives that cannot be read are named in the log."""
    folder = replace_table(decode_boundary_archives(spark, root), path)
    broken = arc.unreadable_archives(read_table(spark, root, BOUNDARY_ARCHIVES)).select("archive_name")
    for row in broken.toLocalIterator():
        log.warning("archive cannot be read: %s", row["archive_name"])
    return folder
