"""Warehouse branch: raw table, staging model, mart, example models and tests.

The raw table holds the newest dump's lines with normalised headers, null
tokens read as missing and one load instant.  Staging renames and keeps
every line with an id (duplicates included); the mart aggregates staging
without case-normalising the status, so it differs from the file branch by
design.  Models are published as temporary views under their model names.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.functions.text import NULL_TOKENS, county_key, normalized_names, null_token_to_null
from snapreg.operators import quality
from snapreg.operators.summary import licensing_summary, order_summary
from snapreg.plans.file_branch import iso_instant, newest_clean, run_instant, summarize_county_type
from snapreg.plans.oracle_sql import CLEAN, NEWEST_COPY, rate_sql
from snapreg.sources.sinks import replace_table
from snapreg.sources.snapshots import newest_dump
from snapreg.sources.tables import FACILITY_LISTING, raw_columns, read_table
from snapreg.workspace import work_dir

log = logging.getLogger(__name__)

RAW_FACILITIES = "raw_facility_locations"
STAGING_VIEW = "stg_facilities"
MART_VIEW = "mart_facility_access"

STAGING_COLUMNS = [
    ("facility_id", "facid"), ("facility_name", "facname"), ("facility_type", "fac_type_code"),
    ("county", None), ("zip_code", "zip"), ("city", "city"), ("address", "address"),
    ("county_code", "county_code"), ("district_name", "district_name"),
    ("license_status", "licensed_certified"), ("capacity", "capacity"), ("npi", "npi"),
    ("phone", "contact_phone_number"), ("loaded_at", "loaded_at"),
]

# Column tests declared on the models: (model, column, test).
DECLARED_TESTS = [
    (STAGING_VIEW, "facility_id", "not_null"),
    (STAGING_VIEW, "facility_id", "unique"),
    (STAGING_VIEW, "facility_name", "not_null"),
    (STAGING_VIEW, "county", "not_null"),
    (STAGING_VIEW, "license_status", "not_null"),
    (MART_VIEW, "county", "not_null"),
    (MART_VIEW, "total_facilities", "not_null"),
    ("first_model", "id", "unique"),
    ("first_model", "id", "not_null"),
    ("second_model", "id", "unique"),
    ("second_model", "id", "not_null"),
]


def loaded_at_literal(run_ts: datetime):
    return F.lit(iso_instant(run_ts)).cast("timestamp_ntz")


def raw_table_rows(dump: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Lines of one dump as the raw warehouse table.

    Headers are normalised (a collision raises), values equal to a null
    token become null, everything else stays text as landed.
    """
    run_ts = run_instant(run_ts)
    raw = raw_columns(dump)
    names = normalized_names(raw)
    cols = [null_token_to_null(F.col(c).cast("string")).alias(n) for c, n in zip(raw, names)]
    return dump.select(*cols, loaded_at_literal(run_ts).alias("loaded_at"))


def raw_facilities(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """The raw facility table's rows: the newest dump's earliest copy."""
    return raw_table_rows(newest_dump(read_table(spark, root, FACILITY_LISTING)), run_ts)


def staging_rows(raw: DataFrame) -> DataFrame:
    """The staging model over the raw table: renamed, county normalised, ids required."""
    cols = []
    for out, src in STAGING_COLUMNS:
        if out == "county":
            cols.append(county_key("county_name").alias("county"))
        else:
            cols.append(F.col(src).alias(out))
    return raw.where(F.col("facid").isNotNull()).select(*cols)


def staging_facilities(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Staging model of the newest dump, published as the stg_facilities view."""
    df = staging_rows(raw_facilities(spark, root, run_ts))
    df.createOrReplaceTempView(STAGING_VIEW)
    return df


def mart_rows(staging: DataFrame) -> DataFrame:
    """Counts and licensed rate per county and type, status taken as loaded."""
    rows = staging.where(F.col("county").isNotNull())
    return order_summary(licensing_summary(rows, ["county", "facility_type"], as_decimal=True))


def access_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart over staging, published as the mart_facility_access view."""
    df = mart_rows(staging_facilities(spark, root))
    df.createOrReplaceTempView(MART_VIEW)
    return df


def example_models(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The starter models: ids {1, NULL}, and the view keeping id = 1."""
    first = spark.sql("SELECT 1 AS id UNION ALL SELECT NULL AS id")
    first.createOrReplaceTempView("first_model")
    second = first.where(F.col("id") == 1)
    second.createOrReplaceTempView("second_model")
    return first, second


def record_tests(results: DataFrame, out: str) -> DataFrame:
    """Store test results and, beside them, how many passed and the overall verdict; returns the stored results."""
    spark = results.sparkSession
    stored = spark.read.parquet(replace_table(results, f"{out.rstrip('/')}/data_test_results"))
    v = quality.verdict(stored)
    log.info("data tests: %s of %s passed", v["passed"], v["total"])
    replace_table(spark.createDataFrame([(v["passed"], v["total"], v["ok"])], "passed bigint, total bigint, ok boolean"),
                  f"{out.rstrip('/')}/data_test_verdict")
    return stored


def data_tests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every declared column test over the staging, mart and example models; results and verdict are stored."""
    staging = staging_facilities(spark, root)
    mart = mart_rows(staging)
    first, second = example_models(spark)
    models = {STAGING_VIEW: staging, MART_VIEW: mart, "first_model": first, "second_model": second}
    return record_tests(quality.run_column_tests(models, DECLARED_TESTS), out or work_dir(spark, "data_tests", fresh=True))


def branch_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The file-branch summary and the warehouse mart, group by group.

    Both inputs are aggregates (one row per county and type), so the full
    outer join is small; null types match each other through <=>.
    """
    clean = summarize_county_type(newest_clean(spark, root)).select(
        "county", "facility_type", F.col("total_facilities").alias("clean_total"),
        F.col("licensed_count").alias("clean_licensed"))
    mart = mart_rows(staging_facilities(spark, root)).select(
        F.col("county").alias("m_county"), F.col("facility_type").alias("m_type"),
        F.col("total_facilities").alias("mart_total"), F.col("licensed_count").alias("mart_licensed"))
    cond = clean["county"].eqNullSafe(mart["m_county"]) & clean["facility_type"].eqNullSafe(mart["m_type"])
    j = clean.join(mart, cond, "full_outer")
    same = (F.col("clean_total").isNotNull() & F.col("mart_total").isNotNull()
            & (F.col("clean_total") == F.col("mart_total"))
            & (F.col("clean_licensed") == F.col("mart_licensed")))
    return j.select(F.coalesce("county", "m_county").alias("county"),
                    F.when(F.col("clean_total").isNotNull(), F.col("facility_type"))
                    .otherwise(F.col("m_type")).alias("facility_type"),
                    "clean_total", "mart_total", "clean_licensed", "mart_licensed",
                    F.coalesce(same, F.lit(False)).alias("same"))


def district_summary(spark: SparkSession, root: str) -> DataFrame:
    """Facilities, counties and licensed lines per health district (staging)."""
    staging = staging_facilities(spark, root)
    return (staging.groupBy("district_name")
            .agg(F.count(F.lit(1)).alias("facilities"),
                 F.count_distinct("county").alias("counties"),
                 F.count_if(F.coalesce(F.col("license_status") == "LICENSED", F.lit(False)))
                 .alias("licensed_count")))


# Reference SQL (DuckDB) for the jobs above.
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


STAGING_SQL_BODY = f"""WITH {NEWEST_COPY.strip()},
staging AS (
  SELECT facid AS facility_id, facname AS facility_name, fac_type_code AS facility_type,
         trim(lower(county_name), ' ') AS county, zip AS zip_code, city, address, county_code,
         district_name, licensed_certified AS license_status, capacity, npi,
         contact_phone_number AS phone
  FROM (SELECT {_nulled('FACID')} AS facid, {_nulled('FACNAME')} AS facname,
               {_nulled('FAC_TYPE_CODE')} AS fac_type_code, {_nulled('COUNTY_NAME')} AS county_name,
               {_nulled('ZIP')} AS zip, {_nulled('CITY')} AS city, {_nulled('ADDRESS')} AS address,
               {_nulled('COUNTY_CODE')} AS county_code, {_nulled('DISTRICT_NAME')} AS district_name,
               {_nulled('LICENSED_CERTIFIED')} AS licensed_certified, {_nulled('CAPACITY')} AS capacity,
               {_nulled('NPI')} AS npi, {_nulled('CONTACT_PHONE_NUMBER')} AS contact_phone_number
        FROM newest)
  WHERE facid IS NOT NULL
)
"""

ACCESS_MART_SQL = STAGING_SQL_BODY + f"""
SELECT county, facility_type, CAST(count(*) AS BIGINT) AS total_facilities,
       CAST(count(CASE WHEN license_status = 'LICENSED' THEN 1 END) AS BIGINT) AS licensed_count,
       CAST({rate_sql("count(CASE WHEN license_status = 'LICENSED' THEN 1 END)", "count(*)")}
            AS DECIMAL(5,2)) AS compliance_rate_pct
FROM staging WHERE county IS NOT NULL
GROUP BY county, facility_type ORDER BY county, total_facilities DESC
"""

DISTRICT_SUMMARY_SQL = STAGING_SQL_BODY + """
SELECT district_name, CAST(count(*) AS BIGINT) AS facilities,
       CAST(count(DISTINCT county) AS BIGINT) AS counties,
       CAST(count(CASE WHEN license_status = 'LICENSED' THEN 1 END) AS BIGINT) AS licensed_count
FROM staging GROUP BY district_name
"""

DATA_TESTS_SQL = STAGING_SQL_BODY + """,
mart AS (SELECT county, count(*) AS total_facilities FROM staging WHERE county IS NOT NULL
         GROUP BY county, facility_type),
first_model AS (SELECT 1 AS id UNION ALL SELECT NULL AS id),
second_model AS (SELECT * FROM first_model WHERE id = 1),
t(model, column_name, test, failures) AS (
  SELECT 'stg_facilities', 'facility_id', 'not_null', count(*) FILTER (WHERE facility_id IS NULL) FROM staging
  UNION ALL SELECT 'stg_facilities', 'facility_id', 'unique',
    (SELECT count(*) FROM (SELECT facility_id FROM staging WHERE facility_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_facilities', 'facility_name', 'not_null', count(*) FILTER (WHERE facility_name IS NULL) FROM staging
  UNION ALL SELECT 'stg_facilities', 'county', 'not_null', count(*) FILTER (WHERE county IS NULL) FROM staging
  UNION ALL SELECT 'stg_facilities', 'license_status', 'not_null', count(*) FILTER (WHERE license_status IS NULL) FROM staging
  UNION ALL SELECT 'mart_facility_access', 'county', 'not_null', count(*) FILTER (WHERE county IS NULL) FROM mart
  UNION ALL SELECT 'mart_facility_access', 'total_facilities', 'not_null', count(*) FILTER (WHERE total_facilities IS NULL) FROM mart
  UNION ALL SELECT 'first_model', 'id', 'unique',
    (SELECT count(*) FROM (SELECT id FROM first_model WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'first_model', 'id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM first_model
  UNION ALL SELECT 'second_model', 'id', 'unique',
    (SELECT count(*) FROM (SELECT id FROM second_model WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'second_model', 'id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM second_model
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
"""

BRANCH_COMPARISON_SQL = STAGING_SQL_BODY + f""", {CLEAN.strip()},
c AS (SELECT county, facility_type, count(*) AS n,
             count(CASE WHEN license_status = 'LICENSED' THEN 1 END) AS k
      FROM clean WHERE county IS NOT NULL GROUP BY 1, 2),
m AS (SELECT county, facility_type, count(*) AS n,
             count(CASE WHEN license_status = 'LICENSED' THEN 1 END) AS k
      FROM staging WHERE county IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(c.county, m.county) AS county,
       CASE WHEN c.n IS NOT NULL THEN c.facility_type ELSE m.facility_type END AS facility_type,
       CAST(c.n AS BIGINT) AS clean_total, CAST(m.n AS BIGINT) AS mart_total,
       CAST(c.k AS BIGINT) AS clean_licensed, CAST(m.k AS BIGINT) AS mart_licensed,
       coalesce(c.n IS NOT NULL AND m.n IS NOT NULL AND c.n = m.n AND c.k = m.k, false) AS same
FROM c FULL OUTER JOIN m ON c.county IS NOT DISTINCT FROM m.county
                        AND c.facility_type IS NOT DISTINCT FROM m.facility_type
"""
