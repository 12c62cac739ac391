"""Current-state facility table, maintained by merging monthly snapshots.

Each merge is a full outer join of the stored table with one snapshot's
dedup rows on the facility id: new ids are inserted, known ids take the
snapshot's values, ids missing from the snapshot stay but turn inactive.
Every merge writes a new version folder named after the newest snapshot date
and the number of snapshots merged; the last committed version is the table.
Each version keeps the list of its snapshot dates, so a rerun merges exactly
those that are missing: re-merging changes nothing, a stopped run resumes, and
a snapshot that lands late counts as if it had come in order.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.plans.history import EARLIEST_BY_DATE, dedup_rows
from snapreg.sources import store
from snapreg.sources.snapshots import earliest_copies
from snapreg.sources.tables import FACILITY_LISTING, read_table
from snapreg.workspace import work_dir

VALUES = ["FACNAME", "COUNTY_NAME", "LICENSED_CERTIFIED", "CAPACITY", "NPI"]
SCHEMA = ("facility_id string, first_seen date, last_seen date, is_active boolean, FACNAME string, "
          "COUNTY_NAME string, LICENSED_CERTIFIED string, CAPACITY string, NPI string")
_VERSION = re.compile(r"/v-(\d{4}-\d{2}-\d{2}-\d{6})-[0-9a-f]+$")


def merge_snapshot(current: DataFrame, snapshot: DataFrame, date) -> DataFrame:
    """One MERGE of a snapshot's dedup rows into the current table."""
    s = snapshot.select(F.col("FACID").alias("facility_id"), *[F.col(c).alias(f"_s_{c}") for c in VALUES],
                        F.lit(True).alias("_in"))
    j = current.join(s, "facility_id", "full_outer")
    seen = F.col("_in").isNotNull()
    d = F.lit(date).cast("date")
    return j.select(
        "facility_id",
        F.coalesce(F.col("first_seen"), d).alias("first_seen"),
        F.when(seen, d).otherwise(F.col("last_seen")).alias("last_seen"),
        seen.alias("is_active"),
        *[F.when(seen, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in VALUES])


def stored_versions(spark: SparkSession, table_dir: str) -> list[tuple[str, str]]:
    """(newest date and number of snapshots, folder) of committed versions, oldest first."""
    out = []
    for d in store.complete_batches(spark, table_dir):
        m = _VERSION.search(d)
        if m and store.is_complete(spark, merged_dates_folder(d)):
            out.append((m.group(1), d))
    return sorted(out)


def merged_dates_folder(version: str) -> str:
    """Where a version keeps the dates of the snapshots merged into it."""
    table_dir, _, name = version.rstrip("/").rpartition("/")
    return f"{table_dir}/_merged/{name}"


def catch_up(current: DataFrame, pending: DataFrame, newest_date) -> DataFrame:
    """All pending snapshots merged at once, equal to merging them one by one.

    For each id: first_seen is the earliest date it was seen, last_seen the
    latest, its values come from the row of its latest date, and it is
    active when that date is the newest one merged.  A stored row already
    stands for its id's latest date, so the pending dates may be older than
    stored ones: one aggregate over both is what merging in order gives.
    """
    newest = F.lit(newest_date).cast("date")
    stored = current.select("facility_id", "first_seen", F.col("last_seen").alias("_d"), *VALUES)
    rows = pending.select(F.col("FACID").alias("facility_id"), F.col("snapshot_date").alias("first_seen"),
                          F.col("snapshot_date").alias("_d"), *VALUES)
    both = stored.unionByName(rows)
    agg = both.groupBy("facility_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("_d").alias("last_seen"),
        F.max_by(F.struct(*VALUES), "_d").alias("_v"))
    return agg.select("facility_id", "first_seen", "last_seen", (F.col("last_seen") == newest).alias("is_active"),
                      *[F.col(f"_v.{c}").alias(c) for c in VALUES])


def merge_snapshots(spark: SparkSession, listing: DataFrame, table_dir: str, one_by_one: bool = False) -> str | None:
    """Merge every snapshot that the stored table lacks; returns the folder of the newest version.

    The dedup rows of all missing snapshots are computed in one pass and
    merged in one aggregate (catch_up), written as one version.  With
    ``one_by_one``, snapshots newer than the table are separate MERGEs and
    versions, in date order; late ones are caught up together first.
    """
    table_dir = table_dir.rstrip("/")
    versions = stored_versions(spark, table_dir)
    current, done = spark.createDataFrame([], SCHEMA), []
    if versions:
        current = spark.read.schema(SCHEMA).parquet(versions[-1][1])
        done = [r[0] for r in spark.read.parquet(merged_dates_folder(versions[-1][1])).collect()]
    dates = listing.select("snapshot_date").where("snapshot_date is not null").distinct()
    todo = sorted({r[0] for r in dates.collect()} - set(done))
    if todo:
        staged = f"{table_dir}/_staged-{uuid.uuid4().hex}"
        rows = listing.where(F.col("snapshot_date").isin(todo))
        rows = dedup_rows(earliest_copies(rows, by="snapshot_date")).select("snapshot_date", "FACID", *VALUES)
        # Sorted by date inside each task, so Parquet row-group statistics
        # let each monthly merge skip other months without a further shuffle.
        rows.sortWithinPartitions("snapshot_date").write.parquet(staged)
        pending = spark.read.parquet(staged)

        def write(table: DataFrame, new: list) -> DataFrame:
            done.extend(new)
            folder = f"{table_dir}/v-{max(done).isoformat()}-{len(done):06d}-{uuid.uuid4().hex}"
            # The version counts once both its dates and its rows are committed.
            spark.createDataFrame([(d,) for d in done], "snapshot_date date").coalesce(1).write.parquet(
                merged_dates_folder(folder))
            table.write.parquet(folder)
            return spark.read.schema(SCHEMA).parquet(folder)

        late = [d for d in todo if not one_by_one or done and d < max(done)]
        if late:
            current = write(catch_up(current, pending.where(F.col("snapshot_date").isin(late)), max(done + late)), late)
        for d in sorted(set(todo) - set(late)):
            current = write(merge_snapshot(current, pending.where(F.col("snapshot_date") == F.lit(d)), d), [d])
    versions = stored_versions(spark, table_dir)
    return versions[-1][1] if versions else None


def upsert_current_facilities(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The current-state table after merging every snapshot in date order.

    With no ``table_dir`` the merge starts from an empty table in a fresh
    folder under the session's checkpoint folder.
    """
    table_dir = table_dir or work_dir(spark, "current_facilities", fresh=True)
    latest = merge_snapshots(spark, read_table(spark, root, FACILITY_LISTING), table_dir)
    if latest is None:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(latest)


# Reference SQL (DuckDB): the fixed point of the merges, as one aggregate.
UPSERT_CURRENT_FACILITIES_SQL = f"""WITH {EARLIEST_BY_DATE.strip()},
r AS (SELECT *, row_number() OVER (PARTITION BY FACID ORDER BY snapshot_date DESC) AS k,
             min(snapshot_date) OVER (PARTITION BY FACID) AS first_seen FROM dedup_d)
SELECT FACID AS facility_id, first_seen, snapshot_date AS last_seen,
       snapshot_date = (SELECT max(snapshot_date) FROM facility_listing) AS is_active,
       FACNAME, COUNTY_NAME, LICENSED_CERTIFIED, CAPACITY, NPI
FROM r WHERE k = 1
"""
