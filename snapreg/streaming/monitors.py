"""Monitoring jobs over dump lines arriving as a stream.

Each job is one or two running aggregations.  Their totals live in Structured
Streaming's checkpointed state, so a restart neither loses nor repeats lines, and
every micro-batch stores them as a new version of a table.  Totals are kept per
landed copy: lines may arrive in any order, and only when all copies seen are
compared does each source file's earliest-landed copy count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapreg.functions.text import county_key, upper_status
from snapreg.operators.dedup import first_per_key
from snapreg.operators.joins import join_small
from snapreg.plans.history import flag_copies
from snapreg.sources.sinks import new_version, read_table_version, replace_table
from snapreg.sources.tables import FACILITY_LISTING, read_table
from snapreg.workspace import work_dir

COPY = ["source_file", "landed_at", "snapshot_date"]
CURRENT_VALUES = ["FACNAME", "COUNTY_NAME", "LICENSED_CERTIFIED", "CAPACITY", "NPI"]


def listing_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """facility_listing read as a stream of its files."""
    reader = spark.readStream.schema(read_table(spark, root, FACILITY_LISTING).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The pattern names exactly the landed table, whether it is a file or a folder.
    return reader.parquet(f"{root.rstrip('/')}/{FACILITY_LISTING}.parque[t]")


def start_totals(totals: dict[str, DataFrame], work: str, every: str | None = None) -> list[StreamingQuery]:
    """Start one query per running aggregation; each stores its totals as the table ``work``/name.

    By default a query ends when all landed files are read.  With ``every`` (for
    example '10 minutes') it keeps running on that trigger.
    """
    def start(name: str, rows: DataFrame) -> StreamingQuery:
        def store(batch: DataFrame, _: int) -> None:
            batch.write.parquet(new_version(f"{work}/{name}"))

        writer = rows.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", f"{work}/{name}_state")
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()

    return [start(name, rows) for name, rows in totals.items()]


def final_totals(spark: SparkSession, totals: dict[str, DataFrame], work: str) -> list[DataFrame]:
    """The stored totals once every landed file has been read."""
    for query in start_totals(totals, work):
        query.awaitTermination()
    return [read_table_version(spark, f"{work}/{name}") for name in totals]


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return (work or work_dir(spark, name, fresh=True)).rstrip("/")


def _earliest(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """The rows of each source file's earliest-landed copy."""
    firsts = copies.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    return join_small(rows, firsts, ["source_file", "landed_at"], "left_semi")


def _copies(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*COPY).agg(F.count(F.lit(1)).alias("rows"))


def stream_snapshot_counts(spark: SparkSession, root: str, work: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Lines, distinct ids and licensed lines per snapshot and county, from a stream."""
    lines = listing_stream(spark, root, files_per_trigger).withColumn("county", county_key("COUNTY_NAME"))
    by_county = [*COPY, "county"]
    counts, ids = final_totals(spark, {
        # Lines without a county are counted too, as they tell which copies have landed.
        "counts": lines.groupBy(*by_county).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(upper_status("LICENSED_CERTIFIED") == "LICENSED").alias("licensed_lines")),
        "ids": lines.where("FACID is not null and county is not null").select(*by_county, "FACID").dropDuplicates().groupBy(
            *by_county).agg(F.count(F.lit(1)).alias("distinct_ids")),
    }, _work(spark, "stream_snapshot_counts", work))
    rows = _earliest(counts.where("county is not null"), counts).join(ids, by_county, "left")
    return rows.groupBy("snapshot_date", "county").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "distinct_ids", "licensed_lines")])


def stream_current_facilities(spark: SparkSession, root: str, work: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Current-state facility table kept up to date from a stream of dump lines.

    The state holds, per source file and id, the first line of the earliest copy seen
    with that id.  A facility takes the values of its newest snapshot, so a late older
    one never overwrites them and a repeated copy changes nothing.
    """
    work = _work(spark, "stream_current_facilities", work)
    lines = listing_stream(spark, root, files_per_trigger)
    copies, firsts = final_totals(spark, {
        "copies": _copies(lines),
        "first_lines": lines.where("FACID is not null").groupBy("source_file", "snapshot_date", "FACID").agg(
            F.min(F.struct("landed_at", "line_no", *CURRENT_VALUES)).alias("line")),
    }, work)
    rows = _earliest(firsts.select("source_file", "snapshot_date", "FACID", "line.*"), copies)
    newest = copies.agg(F.max("snapshot_date").alias("d")).first()["d"]
    current = first_per_key(rows, ["snapshot_date", "FACID"]).groupBy(F.col("FACID").alias("facility_id")).agg(
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
        F.max_by(F.struct(*CURRENT_VALUES), "snapshot_date").alias("values"))
    current = current.select("facility_id", "first_seen", "last_seen", (F.col("last_seen") == F.lit(newest)).alias("is_active"), "values.*")
    return spark.read.parquet(replace_table(current, f"{work}/current_facilities"))


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def stream_daily_landings(spark: SparkSession, root: str, work: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Copies, lines and late copies landed per UTC day, from a stream of landings."""
    [copies] = final_totals(spark, {"copies": _copies(listing_stream(spark, root, files_per_trigger))},
                            _work(spark, "stream_daily_landings", work))
    return flag_copies(copies).groupBy(utc_day("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("copies"), F.sum("rows").cast("bigint").alias("lines"),
        F.count_if("is_late").alias("late_copies"))


def stream_quality_monitor(spark: SparkSession, root: str, work: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Per landed copy, running counts of lines breaking the staging checks."""
    copy = ["source_file", "landed_at"]
    lines = listing_stream(spark, root, files_per_trigger)
    missing = {"null_id": "FACID", "null_name": "FACNAME", "null_county": "COUNTY_NAME", "null_status": "LICENSED_CERTIFIED"}
    counts, ids = final_totals(spark, {
        "counts": lines.groupBy(*copy).agg(
            F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col(c).isNull()).alias(name) for name, c in missing.items()]),
        "ids": lines.where("FACID is not null").select(*copy, "FACID").dropDuplicates().groupBy(*copy).agg(
            F.count(F.lit(1)).alias("distinct_ids")),
    }, _work(spark, "stream_quality_monitor", work))
    repeated = F.col("lines") - F.col("null_id") - F.coalesce("distinct_ids", F.lit(0))
    return counts.join(ids, copy, "left").select(
        *copy, "lines", "null_id", repeated.alias("duplicate_id_lines"), "null_name", "null_county", "null_status")


# Reference SQL (DuckDB): the batch answers the streams must reach.
_EARLIEST_BY_FILE = """
earliest AS (
  SELECT l.* FROM facility_listing l
  JOIN (SELECT source_file, min(landed_at) AS landed_at FROM facility_listing GROUP BY 1) f
    ON l.source_file = f.source_file AND l.landed_at = f.landed_at
)"""

STREAM_SNAPSHOT_COUNTS_SQL = f"""WITH {_EARLIEST_BY_FILE.strip()}
SELECT snapshot_date, trim(lower(COUNTY_NAME), ' ') AS county, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT FACID) AS BIGINT) AS distinct_ids,
       CAST(count(CASE WHEN upper(LICENSED_CERTIFIED) = 'LICENSED' THEN 1 END) AS BIGINT) AS licensed_lines
FROM earliest WHERE COUNTY_NAME IS NOT NULL GROUP BY 1, 2
"""

STREAM_CURRENT_FACILITIES_SQL = f"""WITH {_EARLIEST_BY_FILE.strip()},
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, FACID ORDER BY line_no) AS rn
                     FROM earliest WHERE FACID IS NOT NULL) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY FACID ORDER BY snapshot_date DESC) AS k,
             min(snapshot_date) OVER (PARTITION BY FACID) AS first_seen FROM d)
SELECT FACID AS facility_id, first_seen, snapshot_date AS last_seen,
       snapshot_date = (SELECT max(snapshot_date) FROM facility_listing) AS is_active,
       FACNAME, COUNTY_NAME, LICENSED_CERTIFIED, CAPACITY, NPI
FROM r WHERE k = 1
"""

STREAM_DAILY_LANDINGS_SQL = """
WITH m AS (SELECT source_file, snapshot_date, landed_at, count(*) AS rows FROM facility_listing GROUP BY 1, 2, 3),
f AS (SELECT *, EXISTS (SELECT 1 FROM m m2 WHERE m2.snapshot_date > m.snapshot_date
                        AND m2.landed_at < m.landed_at) AS is_late FROM m)
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, CAST(count(*) AS BIGINT) AS copies,
       CAST(sum(rows) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_copies
FROM f GROUP BY 1
"""

STREAM_QUALITY_MONITOR_SQL = """
WITH ids AS (SELECT source_file, landed_at, sum(n - 1) AS dup FROM (
               SELECT source_file, landed_at, FACID, count(*) AS n FROM facility_listing
               WHERE FACID IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2)
SELECT l.source_file, l.landed_at, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE FACID IS NULL) AS BIGINT) AS null_id,
       CAST(coalesce(any_value(ids.dup), 0) AS BIGINT) AS duplicate_id_lines,
       CAST(count(*) FILTER (WHERE FACNAME IS NULL) AS BIGINT) AS null_name,
       CAST(count(*) FILTER (WHERE COUNTY_NAME IS NULL) AS BIGINT) AS null_county,
       CAST(count(*) FILTER (WHERE LICENSED_CERTIFIED IS NULL) AS BIGINT) AS null_status
FROM facility_listing l LEFT JOIN ids ON ids.source_file = l.source_file AND ids.landed_at = l.landed_at
GROUP BY 1, 2
"""
