"""What every landing run could offer: an append-only log of availability manifests.

A run's manifest is written once, under its day, and never again, so running the
same days twice adds nothing.  Days without new arrivals have no run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.plans.ingest import run_landing
from snapreg.sources import store
from snapreg.sources.tables import FACILITY_LISTING, SERVICE_LISTING, read_table
from snapreg.workspace import work_dir

LOG_SCHEMA = "run_day date, dataset string, snapshot_date date, file_name string, rows bigint, first_stored date"


def arrival_day(landed_at: Column) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(landed_at) / 86_400).cast("int"))


def run_days(spark: SparkSession, root: str) -> DataFrame:
    """run_day: every day on which a copy of either feed arrived, repeated copies included."""
    copies = read_table(spark, root, FACILITY_LISTING).select(arrival_day(F.col("landed_at")).alias("run_day"))
    services = read_table(spark, root, SERVICE_LISTING).select(F.col("snapshot_date").alias("run_day"))
    return copies.distinct().unionByName(services.distinct()).where("run_day is not null").distinct()


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The manifests of all recorded runs."""
    batches = store.complete_batches(spark, folder)
    return spark.read.schema(LOG_SCHEMA).parquet(*batches) if batches else spark.createDataFrame([], LOG_SCHEMA)


def record_runs(manifest: DataFrame, days: DataFrame, folder: str) -> DataFrame:
    """Append the manifest of every run day that the log lacks; returns the whole log.

    ``manifest`` lists the stored snapshots.  A run sees those that had arrived
    by the end of its day: facility dumps when they landed, service dumps, which
    keep no landing time, on their own date.
    """
    spark = manifest.sparkSession
    first = F.coalesce(arrival_day(F.col("landed_at")), F.col("snapshot_date"))
    stored = manifest.select("dataset", "snapshot_date", "file_name", "rows", first.alias("first_stored"))
    todo = days.join(run_log(spark, folder).select("run_day").distinct(), "run_day", "left_anti")
    # Both sides have a row per day or dump, and each run lists all dumps before it.
    new = todo.join(stored, F.col("first_stored") <= F.col("run_day")).select(*run_log(spark, folder).columns)
    if not new.isEmpty():
        new.coalesce(1).write.parquet(store.new_batch(folder))
    return run_log(spark, folder)


def snapshot_landing_manifest_history(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Land both feeds and list, for every day with arrivals, which snapshots were available and since when."""
    landing = (landing or work_dir(spark, "landing", fresh=True)).rstrip("/")
    return record_runs(run_landing(spark, root, landing), run_days(spark, root), f"{landing}/_runs")


# Reference SQL (DuckDB): the manifest as of the end of every day with arrivals.
LANDING_HISTORY_SQL = """
WITH copies AS (SELECT source_file, snapshot_date, landed_at, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows
                FROM facility_listing GROUP BY ALL),
stored AS (
  SELECT 'facility_locations' AS dataset, snapshot_date, source_file AS file_name, CAST(rows AS BIGINT) AS rows, day
  FROM copies QUALIFY landed_at = min(landed_at) OVER (PARTITION BY source_file)
  UNION ALL
  SELECT 'facility_services', snapshot_date, source_file, CAST(count(*) AS BIGINT), snapshot_date FROM service_listing GROUP BY 2, 3),
days AS (SELECT day AS run_day FROM copies UNION SELECT snapshot_date FROM service_listing)
SELECT run_day, dataset, snapshot_date, file_name, rows, day AS first_stored FROM days JOIN stored ON day <= run_day
"""
