"""File branch: clean the newest facility dump and summarise it.

clean_facilities keeps one typed, normalised row per facility id of the
newest dump's earliest-landed copy; county_summary and the jobs after it
aggregate those rows.  All steps are built-in expressions, so the whole
branch stays inside whole-stage code generation; the only shuffle before
the aggregates is the per-id dedup.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreg.functions.numbers import parse_decimal, rate_pct
from snapreg.functions.text import county_key, upper_status
from snapreg.operators.dedup import first_per_key
from snapreg.operators.summary import LICENSED, licensing_summary, order_summary
from snapreg.plans.oracle_sql import NEWEST_COPY, WITH_CLEAN, parse_decimal_sql, rate_sql
from snapreg.sources.sinks import replace_table, write_csv
from snapreg.sources.snapshots import newest_dump
from snapreg.sources.tables import FACILITY_LISTING, raw_columns, read_table

def run_instant(run_ts: datetime | None = None) -> datetime:
    """One UTC run instant (naive, in UTC) shared by every row a run stamps."""
    if run_ts is None:
        return datetime.now(timezone.utc).replace(tzinfo=None)
    if run_ts.tzinfo is not None:
        return run_ts.astimezone(timezone.utc).replace(tzinfo=None)
    return run_ts


def iso_instant(run_ts: datetime) -> str:
    return run_ts.isoformat(timespec="microseconds")


def clean_rows(dump: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """One row per exact FACID (smallest line_no), typed and normalised."""
    run_ts = run_instant(run_ts)
    rows = first_per_key(dump.where(F.col("FACID").isNotNull()), ["FACID"])
    return rows.select(
        F.col("FACID").alias("facility_id"),
        F.col("FACNAME").alias("facility_name"),
        F.col("FAC_TYPE_CODE").alias("facility_type"),
        county_key("COUNTY_NAME").alias("county"),
        F.col("ZIP").alias("zip_code"),
        F.col("CITY").alias("city"),
        F.col("ADDRESS").alias("address"),
        upper_status("LICENSED_CERTIFIED").alias("license_status"),
        parse_decimal("CAPACITY", "float").alias("capacity"),
        F.col("CONTACT_PHONE_NUMBER").alias("phone"),
        F.col("COUNTY_CODE").alias("county_code"),
        F.lit(iso_instant(run_ts)).alias("processed_at"),
    )


def newest_clean(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    listing = read_table(spark, root, FACILITY_LISTING)
    return clean_rows(newest_dump(listing), run_ts)


def clean_facilities(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """The cleaned newest dump; raises NoSnapshotError when none has landed."""
    return newest_clean(spark, root, run_ts)


def summarize_county_type(clean: DataFrame, accepted: tuple[str, ...] = (LICENSED,)) -> DataFrame:
    """Facilities, licensed facilities and licensed rate per county and type.

    ``accepted`` lists the (upper-cased) status values that count as
    licensed; by default only the exact text 'LICENSED'.
    """
    rows = clean.where(F.col("county").isNotNull())
    summary = licensing_summary(rows, ["county", "facility_type"], accepted=accepted)
    return order_summary(summary)


def county_summary(spark: SparkSession, root: str, accepted: tuple[str, ...] = (LICENSED,)) -> DataFrame:
    """County by type summary of the cleaned newest dump (the flagship job)."""
    return summarize_county_type(newest_clean(spark, root), accepted)


def store_clean(spark: SparkSession, root: str, out_dir: str, run_ts: datetime | None = None,
                dump: DataFrame | None = None) -> tuple[DataFrame, str]:
    """Store the clean rows of ``dump``, by default the newest, once as Parquet and from there as CSV.

    Returns the rows and the CSV table's folder.
    """
    clean = newest_clean(spark, root, run_ts) if dump is None else clean_rows(dump, run_ts)
    written = spark.read.parquet(replace_table(clean, f"{out_dir.rstrip('/')}/clean_rows"))
    return written, write_csv(written, f"{out_dir.rstrip('/')}/facilities_clean")


def write_file_branch(spark: SparkSession, root: str, out_dir: str, run_ts: datetime | None = None,
                      dump: DataFrame | None = None) -> dict[str, str]:
    """Write the clean rows and the summary as CSV tables with headers.

    Raises NoSnapshotError (a failed run) when no dump exists.  The clean
    rows are stored once as Parquet, from which both CSV tables are written.  Each CSV replaces the previous one as a new version.
    """
    written, clean_path = store_clean(spark, root, out_dir, run_ts, dump)
    summary_path = write_csv(summarize_county_type(written), f"{out_dir.rstrip('/')}/county_summary")
    return {"facilities_clean": clean_path, "county_summary": summary_path}


def licensed_rate_by_county(spark: SparkSession, root: str, accepted: tuple[str, ...] = (LICENSED,)) -> DataFrame:
    """Total, licensed count and rate per county over all types."""
    rows = newest_clean(spark, root).where(F.col("county").isNotNull())
    return licensing_summary(rows, ["county"], accepted=accepted).orderBy("county")


def county_totals(summary: DataFrame) -> DataFrame:
    return summary.groupBy("county").agg(F.sum("total_facilities").cast("bigint").alias("total"))


def top_counties(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k counties with the most facilities; ties by smaller county text."""
    totals = county_totals(county_summary(spark, root))
    return totals.orderBy(F.desc("total"), F.asc("county")).limit(k)


def type_share_in_county(spark: SparkSession, root: str) -> DataFrame:
    """Each type's share of its county and its rank within the county.

    The window runs over the summary (one row per county and type), never
    over raw rows, so the busiest county is one small window partition.
    """
    summary = county_summary(spark, root)
    by_county = Window.partitionBy("county")
    ranked = Window.partitionBy("county").orderBy(F.desc("total_facilities"),
                                                 F.col("facility_type").asc_nulls_last())
    out = (summary
           .withColumn("_county_total", F.sum("total_facilities").over(by_county))
           .withColumn("type_rank", F.row_number().over(ranked)))
    return out.select("county", "facility_type", "total_facilities",
                      rate_pct("total_facilities", "_county_total").alias("share_pct"),
                      F.col("type_rank").cast("int").alias("type_rank"))


def summary_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Type rows, county subtotals and a state total in one pass (ROLLUP)."""
    rows = newest_clean(spark, root).where(F.col("county").isNotNull())
    agg = (rows.rollup("county", "facility_type")
           .agg(F.count(F.lit(1)).alias("total_facilities"),
                F.count_if(F.coalesce(F.col("license_status") == LICENSED, F.lit(False)))
                .alias("licensed_count"),
                F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "type").when(F.col("_g") == 1, "county").otherwise("all"))
    return agg.select(level.alias("level"), "county", "facility_type", "total_facilities",
                      "licensed_count",
                      rate_pct("licensed_count", "total_facilities").alias("compliance_rate_pct"))


def capacity_by_county_type(spark: SparkSession, root: str) -> DataFrame:
    """Capacity totals, averages and maxima per county and type."""
    rows = newest_clean(spark, root).where(F.col("county").isNotNull())
    agg = (rows.groupBy("county", "facility_type")
           .agg(F.count(F.lit(1)).alias("facilities"),
                F.count("capacity").alias("with_capacity"),
                F.sum(F.col("capacity").cast("double")).alias("total_capacity"),
                F.max("capacity").alias("max_capacity")))
    return agg.select("county", "facility_type", "facilities", "with_capacity", "total_capacity",
                      F.when(F.col("with_capacity") > 0,
                             F.col("total_capacity") / F.col("with_capacity")).alias("avg_capacity"),
                      "max_capacity")


def approx_capacity_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of parsed capacity per county.

    percentile_approx keeps a bounded sketch per county and merges sketches
    across tasks, so no county's values are ever gathered in one place.
    """
    rows = newest_clean(spark, root).where(F.col("county").isNotNull() & F.col("capacity").isNotNull())
    agg = (rows.groupBy("county")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("capacity", [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return agg.select("county", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def county_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Counties whose facilities carry more than one county code."""
    rows = newest_clean(spark, root).where(F.col("county").isNotNull() & F.col("county_code").isNotNull())
    agg = (rows.groupBy("county")
           .agg(F.array_sort(F.collect_set("county_code")).alias("codes"),
                F.count(F.lit(1)).alias("facilities")))
    return agg.where(F.size("codes") >= 2)


def zip_county_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Five-digit ZIP codes whose facilities lie in more than one county."""
    rows = (newest_clean(spark, root)
            .where(F.col("county").isNotNull() & F.col("zip_code").isNotNull())
            .withColumn("zip5", F.substring("zip_code", 1, 5)))
    agg = (rows.groupBy("zip5")
           .agg(F.array_sort(F.collect_set("county")).alias("counties"),
                F.count(F.lit(1)).alias("facilities")))
    return agg.where(F.size("counties") >= 2)


def quarantine_flags(dump: DataFrame) -> DataFrame:
    """Every line of a dump with the array of cleaning rules it breaks."""
    # An aggregate, not a window: a repeated id costs one row per task, and null ids are left out.
    firsts = dump.where(F.col("FACID").isNotNull()).groupBy("FACID").agg(F.min("line_no").alias("_first"))
    cap = F.col("CAPACITY")
    parsed = parse_decimal(cap, "double")
    rules = [
        ("null_id", F.col("FACID").isNull()),
        ("duplicate_id", F.col("line_no") > F.col("_first")),
        ("null_name", F.col("FACNAME").isNull()),
        ("null_county", F.col("COUNTY_NAME").isNull()),
        ("blank_county", county_key("COUNTY_NAME") == ""),
        ("null_status", F.col("LICENSED_CERTIFIED").isNull()),
        ("bad_capacity", cap.isNotNull() & (parsed.isNull() | (parsed < 0))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                       lambda x: x.isNotNull())
    return (dump.join(firsts, "FACID", "left").withColumn("reasons", reasons)
            .select(*dump.columns, "reasons"))


def split_quarantine(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing lines unchanged, quarantined lines with their reasons)."""
    flagged = quarantine_flags(dump)
    good = flagged.where(F.size("reasons") == 0).drop("reasons")
    bad = flagged.where(F.size("reasons") > 0)
    return good, bad


def write_quarantine(spark: SparkSession, root: str, out_dir: str) -> tuple[str, DataFrame]:
    """Store the newest dump's quarantined lines (all columns plus reasons) as a
    table; return its folder and the passing lines, unchanged, for the next step."""
    dump = newest_dump(read_table(spark, root, FACILITY_LISTING))
    good, bad = split_quarantine(dump)
    return replace_table(bad, f"{out_dir.rstrip('/')}/quarantined_lines"), good


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the newest dump that break a cleaning rule, with all reasons."""
    dump = newest_dump(read_table(spark, root, FACILITY_LISTING))
    _, bad = split_quarantine(dump)
    return bad.select("line_no", F.col("FACID").alias("facility_id"), "reasons")


def duplicate_ids_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids on several lines of the newest dump and how many versions they show."""
    dump = newest_dump(read_table(spark, root, FACILITY_LISTING))
    raw = raw_columns(dump)
    agg = (dump.where(F.col("FACID").isNotNull()).groupBy("FACID")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count_distinct(F.struct(*raw)).alias("versions"),
                F.min("line_no").alias("first_line_no")))
    return agg.where(F.col("lines") > 1).select(F.col("FACID").alias("facility_id"), "lines",
                                                "versions", "first_line_no")


# Reference SQL (DuckDB) for the jobs above, over the landed tables as views.

COUNTY_SUMMARY_SQL = WITH_CLEAN + f"""
SELECT county, facility_type, CAST(count(*) AS BIGINT) AS total_facilities,
       CAST(count(CASE WHEN license_status = 'LICENSED' THEN 1 END) AS BIGINT) AS licensed_count,
       {rate_sql("count(CASE WHEN license_status = 'LICENSED' THEN 1 END)", "count(*)")} AS compliance_rate_pct
FROM clean WHERE county IS NOT NULL
GROUP BY county, facility_type
ORDER BY county, total_facilities DESC, facility_type NULLS LAST
"""

LICENSED_RATE_BY_COUNTY_SQL = WITH_CLEAN + f"""
SELECT county, CAST(count(*) AS BIGINT) AS total_facilities,
       CAST(count(CASE WHEN license_status = 'LICENSED' THEN 1 END) AS BIGINT) AS licensed_count,
       {rate_sql("count(CASE WHEN license_status = 'LICENSED' THEN 1 END)", "count(*)")} AS compliance_rate_pct
FROM clean WHERE county IS NOT NULL GROUP BY county ORDER BY county
"""

TOP_COUNTIES_SQL = WITH_CLEAN + """
SELECT county, CAST(count(*) AS BIGINT) AS total
FROM clean WHERE county IS NOT NULL GROUP BY county
ORDER BY total DESC, county LIMIT 10
"""

TYPE_SHARE_IN_COUNTY_SQL = WITH_CLEAN + f""",
s AS (SELECT county, facility_type, count(*) AS n FROM clean WHERE county IS NOT NULL GROUP BY 1, 2)
SELECT county, facility_type, CAST(n AS BIGINT) AS total_facilities,
       {rate_sql("n", "sum(n) OVER (PARTITION BY county)")} AS share_pct,
       CAST(row_number() OVER (PARTITION BY county ORDER BY n DESC, facility_type NULLS LAST) AS INTEGER)
         AS type_rank
FROM s
"""

SUMMARY_ROLLUP_SQL = WITH_CLEAN + f"""
SELECT CASE grouping(county, facility_type) WHEN 0 THEN 'type' WHEN 1 THEN 'county' ELSE 'all' END AS level,
       county, facility_type, CAST(count(*) AS BIGINT) AS total_facilities,
       CAST(count(CASE WHEN license_status = 'LICENSED' THEN 1 END) AS BIGINT) AS licensed_count,
       {rate_sql("count(CASE WHEN license_status = 'LICENSED' THEN 1 END)", "count(*)")} AS compliance_rate_pct
FROM clean WHERE county IS NOT NULL
GROUP BY ROLLUP (county, facility_type)
"""

CAPACITY_BY_COUNTY_TYPE_SQL = WITH_CLEAN + """
SELECT county, facility_type, CAST(count(*) AS BIGINT) AS facilities,
       CAST(count(capacity) AS BIGINT) AS with_capacity,
       sum(CAST(capacity AS DOUBLE)) AS total_capacity,
       sum(CAST(capacity AS DOUBLE)) / count(capacity) AS avg_capacity,
       max(capacity) AS max_capacity
FROM clean WHERE county IS NOT NULL GROUP BY county, facility_type
"""

COUNTY_CODE_CONFLICTS_SQL = WITH_CLEAN + """
SELECT county, list_sort(list_distinct(list(county_code))) AS codes, CAST(count(*) AS BIGINT) AS facilities
FROM clean WHERE county IS NOT NULL AND county_code IS NOT NULL
GROUP BY county HAVING count(DISTINCT county_code) >= 2
"""

ZIP_COUNTY_CONFLICTS_SQL = WITH_CLEAN + """
SELECT substr(zip_code, 1, 5) AS zip5, list_sort(list_distinct(list(county))) AS counties,
       CAST(count(*) AS BIGINT) AS facilities
FROM clean WHERE county IS NOT NULL AND zip_code IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT county) >= 2
"""

QUARANTINE_ROWS_SQL = f"""WITH {NEWEST_COPY.strip()},
r AS (SELECT *, row_number() OVER (PARTITION BY FACID ORDER BY line_no) AS rn,
             {parse_decimal_sql('CAPACITY', 'DOUBLE')} AS cap FROM newest),
f AS (SELECT line_no, FACID AS facility_id, list_filter([
        CASE WHEN FACID IS NULL THEN 'null_id' END,
        CASE WHEN FACID IS NOT NULL AND rn > 1 THEN 'duplicate_id' END,
        CASE WHEN FACNAME IS NULL THEN 'null_name' END,
        CASE WHEN COUNTY_NAME IS NULL THEN 'null_county' END,
        CASE WHEN trim(lower(COUNTY_NAME), ' ') = '' THEN 'blank_county' END,
        CASE WHEN LICENSED_CERTIFIED IS NULL THEN 'null_status' END,
        CASE WHEN CAPACITY IS NOT NULL AND (cap IS NULL OR cap < 0) THEN 'bad_capacity' END],
        lambda x: x IS NOT NULL) AS reasons FROM r)
SELECT * FROM f WHERE len(reasons) > 0
"""

DUPLICATE_IDS_REPORT_SQL = f"""WITH {NEWEST_COPY.strip()}
SELECT FACID AS facility_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT (FACNAME, FAC_TYPE_CODE, COUNTY_NAME, ZIP, CITY, ADDRESS, LICENSED_CERTIFIED, CAPACITY,
                            CONTACT_PHONE_NUMBER, COUNTY_CODE, DISTRICT_NAME, NPI, LICENSE_NUMBER,
                            LICENSE_EXPIRATION_DATE, LATITUDE, LONGITUDE)) AS BIGINT) AS versions,
       min(line_no) AS first_line_no
FROM newest WHERE FACID IS NOT NULL GROUP BY FACID HAVING count(*) > 1
"""
