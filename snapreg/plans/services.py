"""Services-feed jobs: per-facility service counts, county mix, orphans, status checks.

The services dump lands quarterly on listing snapshot days.  Joins with the
facility dump are equi-joins on the exact id (and the snapshot date); the
service side is aggregated per id first, so each join sees one row per id
and date on either side.  The facility dump is read only for the dates the
services feed has, and that short list of dates is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.functions.text import county_key, trim_spaces
from snapreg.plans.file_branch import newest_clean
from snapreg.plans.history import dedup_rows
from snapreg.plans.oracle_sql import WITH_CLEAN
from snapreg.plans.profile import newest_services
from snapreg.sources.snapshots import earliest_copies
from snapreg.sources.tables import FACILITY_LISTING, SERVICE_LISTING, read_table


def services(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SERVICE_LISTING)


def services_per_facility(spark: SparkSession, root: str) -> DataFrame:
    """Service lines and distinct services of every clean facility of the newest dump."""
    clean = newest_clean(spark, root).select("facility_id", "county")
    newest = newest_services(services(spark, root))
    if newest is None:
        return clean.select("facility_id", "county", F.lit(0).cast("bigint").alias("service_lines"),
                            F.lit(0).cast("bigint").alias("services"))
    per_id = (newest.where(F.col("FACID").isNotNull()).groupBy(F.col("FACID").alias("facility_id"))
              .agg(F.count(F.lit(1)).alias("service_lines"),
                   F.count_distinct("TYPE_OF_SERVICE").alias("services")))
    j = clean.join(per_id, "facility_id", "left")
    return j.select("facility_id", "county",
                    F.coalesce("service_lines", F.lit(0)).cast("bigint").alias("service_lines"),
                    F.coalesce("services", F.lit(0)).cast("bigint").alias("services"))


def service_mix_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct facilities per county and service type (newest services dump)."""
    newest = newest_services(services(spark, root))
    schema = "county string, type_of_service string, lines bigint, facilities bigint"
    if newest is None:
        return spark.createDataFrame([], schema)
    rows = (newest.select(county_key("COUNTY").alias("county"), F.col("TYPE_OF_SERVICE").alias("type_of_service"),
                          "FACID")
            .where(F.col("county").isNotNull() & F.col("type_of_service").isNotNull()))
    return rows.groupBy("county", "type_of_service").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("FACID").alias("facilities"))


def _listing_for_service_dates(spark: SparkSession, root: str, svc: DataFrame) -> DataFrame:
    dates = [r["snapshot_date"] for r in svc.select("snapshot_date").distinct().collect()]
    listing = read_table(spark, root, FACILITY_LISTING)
    return earliest_copies(listing.where(F.col("snapshot_date").isin(*dates)), by="snapshot_date")


def orphan_services(spark: SparkSession, root: str) -> DataFrame:
    """Service lines whose id is absent from the facility dump of the same date."""
    svc = services(spark, root).where(F.col("FACID").isNotNull())
    ids = (_listing_for_service_dates(spark, root, svc).where(F.col("FACID").isNotNull())
           .select("snapshot_date", "FACID").distinct())
    lines = svc.groupBy("snapshot_date", "FACID").agg(F.count(F.lit(1)).alias("lines"))
    orphans = lines.join(ids, ["snapshot_date", "FACID"], "left_anti")
    return orphans.select("snapshot_date", F.col("FACID").alias("facility_id"), "lines")


def normalized_status(c) -> F.Column:
    """Status compared upper-cased with surrounding U+0020 spaces removed."""
    return trim_spaces(F.upper(c))


def service_status_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Facilities whose services-feed status disagrees with the same day's dump."""
    svc = services(spark, root).where(F.col("FACID").isNotNull())
    per_id = (svc.where(F.col("LICENSE_STATUS").isNotNull())
              .groupBy("snapshot_date", "FACID")
              .agg(F.collect_set(normalized_status(F.col("LICENSE_STATUS"))).alias("_statuses")))
    present = svc.select("snapshot_date", "FACID").distinct()
    listing = dedup_rows(_listing_for_service_dates(spark, root, svc)).select(
        "snapshot_date", "FACID", normalized_status(F.col("LICENSED_CERTIFIED")).alias("listing_status"))
    both = listing.join(present, ["snapshot_date", "FACID"]).join(per_id, ["snapshot_date", "FACID"])
    differing = F.array_sort(F.filter("_statuses", lambda s: ~s.eqNullSafe(F.col("listing_status"))))
    out = both.select("snapshot_date", F.col("FACID").alias("facility_id"), "listing_status",
                      differing.alias("service_statuses"))
    return out.where(F.size("service_statuses") > 0)


# Reference SQL (DuckDB) for the jobs above.
_NEWEST_SERVICES = "(SELECT * FROM service_listing WHERE source_file = (SELECT max(source_file) FROM service_listing))"

SERVICES_PER_FACILITY_SQL = WITH_CLEAN + f""",
s AS (SELECT FACID, count(*) AS n, count(DISTINCT TYPE_OF_SERVICE) AS k FROM {_NEWEST_SERVICES}
      WHERE FACID IS NOT NULL GROUP BY FACID)
SELECT facility_id, county, CAST(coalesce(n, 0) AS BIGINT) AS service_lines,
       CAST(coalesce(k, 0) AS BIGINT) AS services
FROM clean LEFT JOIN s ON s.FACID = clean.facility_id
"""

SERVICE_MIX_BY_COUNTY_SQL = f"""
SELECT trim(lower(COUNTY), ' ') AS county, TYPE_OF_SERVICE AS type_of_service,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT FACID) AS BIGINT) AS facilities
FROM {_NEWEST_SERVICES} WHERE COUNTY IS NOT NULL AND TYPE_OF_SERVICE IS NOT NULL GROUP BY 1, 2
"""

_EARLIEST_BY_DATE = """
earliest_d AS (
  SELECT l.* FROM facility_listing l
  JOIN (SELECT snapshot_date, min(landed_at) AS landed_at FROM facility_listing GROUP BY 1) f
    ON l.snapshot_date = f.snapshot_date AND l.landed_at = f.landed_at
)"""

ORPHAN_SERVICES_SQL = f"""WITH {_EARLIEST_BY_DATE.strip()}
SELECT s.snapshot_date, s.FACID AS facility_id, CAST(count(*) AS BIGINT) AS lines
FROM service_listing s
WHERE s.FACID IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM earliest_d e WHERE e.snapshot_date = s.snapshot_date AND e.FACID = s.FACID)
GROUP BY 1, 2
"""

SERVICE_STATUS_MISMATCH_SQL = f"""WITH {_EARLIEST_BY_DATE.strip()},
d AS (SELECT snapshot_date, FACID, trim(upper(LICENSED_CERTIFIED), ' ') AS listing_status FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_date, FACID ORDER BY line_no) AS rn
        FROM earliest_d WHERE FACID IS NOT NULL) WHERE rn = 1),
s AS (SELECT DISTINCT snapshot_date, FACID, trim(upper(LICENSE_STATUS), ' ') AS st
      FROM service_listing WHERE FACID IS NOT NULL AND LICENSE_STATUS IS NOT NULL)
SELECT d.snapshot_date, d.FACID AS facility_id, d.listing_status,
       list_sort(list(s.st)) AS service_statuses
FROM d JOIN s ON d.snapshot_date = s.snapshot_date AND d.FACID = s.FACID
WHERE s.st IS DISTINCT FROM d.listing_status
GROUP BY 1, 2, 3
"""
