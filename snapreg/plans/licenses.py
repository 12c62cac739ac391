"""Licence expiry and contact-data quality for the newest snapshot.

The listing's expiration dates arrive as ISO text or US month/day/year
text; both are read with pattern guards so other text stays unknown
instead of failing the job.  Days to expiry are counted from the
snapshot's own date, not from the day the job runs, so a rerun gives the
same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.functions.text import county_key, strip_white
from snapreg.plans.history import dedup_rows
from snapreg.sources.snapshots import earliest_copies, newest_snapshot_date
from snapreg.sources.tables import FACILITY_LISTING, read_table

# Days before expiry from which a licence is due for renewal.
DUE_WITHIN_DAYS = 90

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_license_date(c) -> Column:
    """ISO 'yyyy-MM-dd' or 'MM/dd/yyyy' text as a date; null for anything else."""
    s = strip_white(F.col(c) if isinstance(c, str) else c)
    iso = F.try_to_timestamp(s, F.lit("yyyy-MM-dd")).cast("date")
    us = F.try_to_timestamp(s, F.lit("MM/dd/yyyy")).cast("date")
    return F.when(s.rlike(ISO_DATE), iso).when(s.rlike(US_DATE), us)


def newest_snapshot_rows(spark: SparkSession, root: str) -> tuple[DataFrame, object]:
    listing = read_table(spark, root, FACILITY_LISTING)
    newest = newest_snapshot_date(listing)
    rows = dedup_rows(earliest_copies(listing.where(F.col("snapshot_date") == F.lit(newest)), by="snapshot_date"))
    return rows, newest


def expiry_rows(rows: DataFrame, due_within: int = DUE_WITHIN_DAYS) -> DataFrame:
    expires = parse_license_date("LICENSE_EXPIRATION_DATE")
    days = F.datediff(expires, F.col("snapshot_date"))
    state = (F.when(expires.isNull(), "unknown").when(days < 0, "expired")
             .when(days <= due_within, "due").otherwise("current"))
    return rows.select(F.col("FACID").alias("facility_id"), county_key("COUNTY_NAME").alias("county"),
                       F.col("LICENSE_NUMBER").alias("license_number"), expires.alias("expires_on"),
                       days.alias("days_to_expiry"), state.alias("expiry_state"))


def license_expiry_watch(spark: SparkSession, root: str) -> DataFrame:
    """Facilities of the newest snapshot whose licence has expired or falls due within 90 days."""
    rows, _ = newest_snapshot_rows(spark, root)
    return expiry_rows(rows).where(F.col("expiry_state").isin("expired", "due"))


def license_expiry_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Per county: facilities, expired, due within 90 days, and unreadable expiry dates."""
    rows, _ = newest_snapshot_rows(spark, root)
    e = expiry_rows(rows).where(F.col("county").isNotNull())
    return e.groupBy("county").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count_if(F.col("expiry_state") == "expired").alias("expired"),
        F.count_if(F.col("expiry_state") == "due").alias("due_soon"),
        F.count_if(F.col("expiry_state") == "unknown").alias("unknown_date"))


def phone_pattern(c) -> Column:
    """The shape of a phone text: every digit becomes 9, other characters stay."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "[0-9]", "9")


def phone_formats(spark: SparkSession, root: str) -> DataFrame:
    """Contact-phone shapes in the newest snapshot, with counts and whether ten digits remain."""
    rows, _ = newest_snapshot_rows(spark, root)
    digits = F.regexp_replace("CONTACT_PHONE_NUMBER", "[^0-9]", "")
    shaped = rows.where(F.col("CONTACT_PHONE_NUMBER").isNotNull()).select(
        phone_pattern("CONTACT_PHONE_NUMBER").alias("pattern"), (F.length(digits) == 10).alias("ten_digits"))
    return shaped.groupBy("pattern", "ten_digits").agg(F.count(F.lit(1)).alias("facilities"))


# Reference SQL (DuckDB) for the jobs above.
_NEWEST_DATE_ROWS = """
WITH d AS (SELECT * FROM facility_listing WHERE snapshot_date = (SELECT max(snapshot_date) FROM facility_listing)),
e AS (SELECT * FROM d WHERE landed_at = (SELECT min(landed_at) FROM d)),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY FACID ORDER BY line_no) AS rn
                     FROM e WHERE FACID IS NOT NULL) WHERE rn = 1),
x AS (SELECT *, CASE WHEN regexp_matches(trim(LICENSE_EXPIRATION_DATE), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                       THEN CAST(try_strptime(trim(LICENSE_EXPIRATION_DATE), '%Y-%m-%d') AS DATE)
                     WHEN regexp_matches(trim(LICENSE_EXPIRATION_DATE), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                       THEN CAST(try_strptime(trim(LICENSE_EXPIRATION_DATE), '%m/%d/%Y') AS DATE) END AS expires_on
      FROM r),
y AS (SELECT *, CAST(expires_on - snapshot_date AS INTEGER) AS days_to_expiry FROM x),
z AS (SELECT *, CASE WHEN expires_on IS NULL THEN 'unknown' WHEN days_to_expiry < 0 THEN 'expired'
                     WHEN days_to_expiry <= 90 THEN 'due' ELSE 'current' END AS expiry_state FROM y)
"""

LICENSE_EXPIRY_WATCH_SQL = _NEWEST_DATE_ROWS + """
SELECT FACID AS facility_id, trim(lower(COUNTY_NAME), ' ') AS county, LICENSE_NUMBER AS license_number,
       expires_on, days_to_expiry, expiry_state
FROM z WHERE expiry_state IN ('expired', 'due')
"""

LICENSE_EXPIRY_BY_COUNTY_SQL = _NEWEST_DATE_ROWS + """
SELECT trim(lower(COUNTY_NAME), ' ') AS county, CAST(count(*) AS BIGINT) AS facilities,
       CAST(count(*) FILTER (WHERE expiry_state = 'expired') AS BIGINT) AS expired,
       CAST(count(*) FILTER (WHERE expiry_state = 'due') AS BIGINT) AS due_soon,
       CAST(count(*) FILTER (WHERE expiry_state = 'unknown') AS BIGINT) AS unknown_date
FROM z WHERE COUNTY_NAME IS NOT NULL GROUP BY 1
"""

PHONE_FORMATS_SQL = _NEWEST_DATE_ROWS + """
SELECT regexp_replace(CONTACT_PHONE_NUMBER, '[0-9]', '9', 'g') AS pattern,
       length(regexp_replace(CONTACT_PHONE_NUMBER, '[^0-9]', '', 'g')) = 10 AS ten_digits,
       CAST(count(*) AS BIGINT) AS facilities
FROM z WHERE CONTACT_PHONE_NUMBER IS NOT NULL GROUP BY 1, 2
"""
