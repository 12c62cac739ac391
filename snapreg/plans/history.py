"""Jobs over every landed dump: per-file checks, per-snapshot summaries, history.

Every dump is taken as its earliest-landed copy.  Per-snapshot work is keyed
by (snapshot_date, FACID) or aggregated with partial aggregation, so a busy
county or a large month never lands in one task.  The snapshot calendar
(one row per snapshot date) is tiny metadata and is broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreg.functions.numbers import parse_decimal
from snapreg.functions.text import county_key, county_key_strict, upper_status
from snapreg.operators.dedup import first_per_key
from snapreg.operators.joins import localize_if_small
from snapreg.operators.summary import licensing_summary
from snapreg.plans.oracle_sql import EARLIEST_COPIES, NEWEST_COPY, WS_CLASS, parse_decimal_sql, rate_sql
from snapreg.sources.snapshots import copy_manifest, earliest_copies, newest_dump, two_newest_dates
from snapreg.sources.tables import FACILITY_LISTING, raw_columns, read_table

DEDUP_COLUMNS = ["snapshot_date", "FACID", "line_no", "landed_at", "FACNAME", "FAC_TYPE_CODE",
                 "COUNTY_NAME", "ZIP", "CITY", "ADDRESS", "LICENSED_CERTIFIED", "CAPACITY",
                 "CONTACT_PHONE_NUMBER", "COUNTY_CODE", "DISTRICT_NAME", "NPI", "source_file",
                 "LICENSE_NUMBER", "LICENSE_EXPIRATION_DATE", "LATITUDE", "LONGITUDE"]

TRACKED = ["FACNAME", "COUNTY_NAME", "LICENSED_CERTIFIED", "CAPACITY"]


def listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FACILITY_LISTING)


def dedup_rows(rows: DataFrame) -> DataFrame:
    """One row per (snapshot_date, exact FACID): the smallest line_no."""
    keep = rows.where(F.col("FACID").isNotNull())
    return first_per_key(keep, ["snapshot_date", "FACID"])


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Every dump reduced to one row per facility id, keeping the first line."""
    rows = dedup_rows(earliest_copies(listing(spark, root)))
    cols = [c for c in DEDUP_COLUMNS if c in rows.columns]
    cols += [c for c in rows.columns if c not in cols]
    return rows.select(*cols)


def snapshot_rows(spark: SparkSession, root: str, by_id: bool = False) -> DataFrame:
    """dedup_by_key rows of every snapshot date (earliest copy per date).

    ``by_id`` hash-partitions the remaining rows by FACID, for the windows and
    aggregates per facility that follow; repeated ids are gone by then.
    """
    rows = dedup_rows(earliest_copies(listing(spark, root), by="snapshot_date"))
    return rows.repartition("FACID") if by_id else rows


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every raw column in every landed dump, in one pass."""
    rows = earliest_copies(listing(spark, root))
    raw = raw_columns(rows)
    agg = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(raw)])
    stacked = agg.select("source_file", "rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("failures"))
        for i, c in enumerate(raw)])).alias("r"))
    return stacked.select("source_file", "r.column_name", "rows",
                          F.col("r.failures").cast("bigint").alias("failures"),
                          (F.col("r.failures") == 0).alias("passed"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Facility ids repeated within each landed dump, one row per dump.

    Two partial aggregates: lines per (file, id), then per file.  The null
    id is kept as a group so that a file whose ids are all null still gets
    its row (with zero ids).
    """
    rows = earliest_copies(listing(spark, root))
    per_id = rows.groupBy("source_file", "FACID").agg(F.count(F.lit(1)).alias("n"))
    has_id = F.col("FACID").isNotNull()
    return per_id.groupBy("source_file").agg(
        F.count_if(has_id).cast("bigint").alias("distinct_ids"),
        F.count_if(has_id & (F.col("n") > 1)).cast("bigint").alias("failures"),
        F.coalesce(F.sum(F.when(has_id, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("extra_rows"),
        (F.count_if(has_id & (F.col("n") > 1)) == 0).alias("passed"))


def flag_copies(manifest: DataFrame) -> DataFrame:
    """Mark repeated and late copies on a copy manifest (one row per copy).

    The manifest holds one row per landed copy, so its windows are small.
    """
    per_file = Window.partitionBy("source_file")
    newer = (Window.orderBy(F.unix_date("snapshot_date"))
             .rangeBetween(1, Window.unboundedFollowing))
    first_newer = F.min("landed_at").over(newer)
    return (manifest
            .withColumn("is_repeat", F.col("landed_at") > F.min("landed_at").over(per_file))
            .withColumn("is_late", F.coalesce(first_newer < F.col("landed_at"), F.lit(False))))


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every landed copy of the facility dump, flagging repeated and late ones."""
    manifest, _ = localize_if_small(copy_manifest(listing(spark, root)))
    return flag_copies(manifest).select("source_file", "snapshot_date", "landed_at", "rows",
                                        "is_repeat", "is_late")


def status_values(spark: SparkSession, root: str) -> DataFrame:
    """Every raw status spelling per snapshot and whether each branch counts it."""
    rows = earliest_copies(listing(spark, root), by="snapshot_date")
    agg = rows.groupBy("snapshot_date", F.col("LICENSED_CERTIFIED").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows"))
    upper = upper_status("raw_value")
    return agg.select("snapshot_date", "raw_value", upper.alias("upper_value"),
                      F.coalesce(upper == "LICENSED", F.lit(False)).alias("licensed_clean"),
                      F.coalesce(F.col("raw_value") == "LICENSED", F.lit(False)).alias("licensed_mart"),
                      "rows")


def snapshot_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean-rule rows (county key, upper status) for every snapshot date."""
    rows = snapshot_rows(spark, root)
    return rows.select("snapshot_date", F.col("FACID").alias("facility_id"),
                       F.col("FAC_TYPE_CODE").alias("facility_type"),
                       county_key("COUNTY_NAME").alias("county"),
                       upper_status("LICENSED_CERTIFIED").alias("license_status"))


def snapshot_county_summary(spark: SparkSession, root: str) -> DataFrame:
    """The county by type summary for every monthly snapshot."""
    rows = snapshot_clean(spark, root).where(F.col("county").isNotNull())
    return licensing_summary(rows, ["snapshot_date", "county", "facility_type"])


def snapshot_calendar(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Distinct snapshot dates with their position and the next date (small, local)."""
    dates = rows.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()
    local, _ = localize_if_small(dates)
    w = Window.orderBy("snapshot_date")
    return (local.withColumn("idx", F.row_number().over(w))
            .withColumn("next_date", F.lead("snapshot_date").over(w)))


def county_trend(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change in facility totals per county.

    The (county, date) grid is built by exploding the short list of feed
    dates for each county, then the windows run per county over at most
    one row per feed date.
    """
    all_rows = listing(spark, root)
    cal = snapshot_calendar(spark, all_rows)
    totals = (snapshot_clean(spark, root).where(F.col("county").isNotNull())
              .groupBy("county", "snapshot_date").agg(F.count(F.lit(1)).alias("total")))
    dates = [r["snapshot_date"] for r in cal.orderBy("snapshot_date").collect()]
    grid = (totals.select("county").distinct()
            .select("county", F.explode(F.array(*[F.lit(d) for d in dates])).alias("snapshot_date")))
    dense = grid.join(totals, ["county", "snapshot_date"], "left").withColumn(
        "total", F.coalesce("total", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("county").orderBy("snapshot_date")
    prev = F.lag("total").over(w)
    return dense.select("county", "snapshot_date", "total", prev.alias("prev_total"),
                        (F.col("total") - prev).alias("change"))


def compared_columns(df: DataFrame) -> list[str]:
    return [c for c in raw_columns(df) if c != "FACID"]


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Facilities added, removed or changed between the two newest snapshots.

    One aggregate per FACID over both dates' earliest copies picks each
    date's first line (min_by on line_no), so the whole diff is a single
    shuffle on the id, with no join.
    """
    all_rows = listing(spark, root)
    dates = two_newest_dates(all_rows)
    cols = compared_columns(all_rows)
    schema = "facility_id string, change string, changed_columns array<string>"
    if len(dates) < 2:
        return spark.createDataFrame([], schema)
    newer, older = F.lit(dates[0]), F.lit(dates[1])
    rows = earliest_copies(all_rows.where(F.col("snapshot_date").isin(*dates)), by="snapshot_date")
    rows = rows.where(F.col("FACID").isNotNull())
    state = F.struct(*cols)
    d = F.col("snapshot_date")
    per_id = rows.groupBy("FACID").agg(
        F.min_by(state, F.when(d == newer, F.col("line_no"))).alias("n"),
        F.min_by(state, F.when(d == older, F.col("line_no"))).alias("o"),
        F.max((d == newer).cast("int")).alias("_in_new"),
        F.max((d == older).cast("int")).alias("_in_old"))
    diffs = F.filter(F.array(*[F.when(~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")), F.lit(c)) for c in cols]),
                     lambda x: x.isNotNull())
    added, removed = F.col("_in_old") == 0, F.col("_in_new") == 0
    change = F.when(added, "added").when(removed, "removed").when(F.size(diffs) > 0, "changed")
    out = per_id.select(F.col("FACID").alias("facility_id"), change.alias("change"),
                        F.when(added | removed, F.array().cast("array<string>")).otherwise(diffs)
                        .alias("changed_columns"))
    return out.where(F.col("change").isNotNull())


def _state_equal(cols: list[str], prefix: str) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def versioned_history(spark: SparkSession, rows: DataFrame, cal: DataFrame) -> DataFrame:
    """Versions of every facility from its per-date rows.

    ``rows`` holds one row per (snapshot_date, FACID); ``cal`` the snapshot
    calendar.  A version is a maximal run of consecutive feed dates with the
    same state; windows run per facility, over at most one row per date.
    """
    cols = compared_columns(rows)
    withidx = rows.join(F.broadcast(cal.select("snapshot_date", "idx")), "snapshot_date")
    w = Window.partitionBy("FACID").orderBy("idx")
    prev = withidx.select("*", F.lag("idx").over(w).alias("_prev_idx"),
                          *[F.lag(c).over(w).alias(f"_p_{c}") for c in cols])
    starts = (F.col("_prev_idx").isNull() | (F.col("idx") - F.col("_prev_idx") > 1)
              | ~_state_equal(cols, "_p_"))
    marked = prev.withColumn("_start", starts.cast("int"))
    marked = marked.withColumn("version", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    grouped = marked.groupBy("FACID", "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("idx").alias("_last_idx"),
        *[F.first(c).alias(c) for c in TRACKED])
    ends = F.broadcast(cal.select(F.col("idx").alias("_last_idx"), F.col("next_date").alias("valid_to")))
    out = grouped.join(ends, "_last_idx", "left")
    return out.select(F.col("FACID").alias("facility_id"), "version", "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"), *TRACKED)


def facility_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of every facility across monthly snapshots."""
    rows = snapshot_rows(spark, root, by_id=True)
    cal = snapshot_calendar(spark, listing(spark, root))
    return versioned_history(spark, rows, cal)


def facility_lifespans(spark: SparkSession, root: str) -> DataFrame:
    """First and last appearance of each id and how often it went missing."""
    all_rows = listing(spark, root)
    cal = snapshot_calendar(spark, all_rows)
    present = (earliest_copies(all_rows, by="snapshot_date").where(F.col("FACID").isNotNull())
               .select("FACID", "snapshot_date").distinct()
               .join(F.broadcast(cal.select("snapshot_date", "idx")), "snapshot_date"))
    w = Window.partitionBy("FACID").orderBy("idx")
    gap = (F.col("idx") - F.lag("idx").over(w) > 1).cast("int")
    marked = present.withColumn("_gap", gap)
    return marked.groupBy("FACID").agg(
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("snapshots_present"),
        F.coalesce(F.sum("_gap"), F.lit(0)).cast("int").alias("gaps"),
    ).withColumnRenamed("FACID", "facility_id")


def approx_distinct_facilities(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ids per snapshot and county from mergeable HLL sketches.

    Each task builds one sketch per group and sketches merge across tasks,
    so no group's ids are ever gathered.  The DataSketches HLL keeps an
    exact coupon list while a group is small and switches to 2^lg_k
    registers (relative error about 1.04 / 2^(lg_k/2)) only when it grows.
    """
    rows = earliest_copies(listing(spark, root), by="snapshot_date").withColumn(
        "county", county_key("COUNTY_NAME")).where(F.col("county").isNotNull())
    agg = rows.groupBy("snapshot_date", "county").agg(F.hll_sketch_agg("FACID", lg_k).alias("_s"))
    return agg.select("snapshot_date", "county",
                      F.hll_sketch_estimate("_s").cast("double").alias("approx_ids"))


def normalize_county(spark: SparkSession, root: str) -> DataFrame:
    """Every raw county spelling with both normalised keys and its row count."""
    agg = (listing(spark, root).where(F.col("COUNTY_NAME").isNotNull())
           .groupBy(F.col("COUNTY_NAME").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")))
    return agg.select("raw_value", county_key("raw_value").alias("county"),
                      county_key_strict("raw_value").alias("county_strict"), "rows")


def parse_capacity(spark: SparkSession, root: str) -> DataFrame:
    """How every raw capacity text parses, with row counts."""
    agg = (listing(spark, root).where(F.col("CAPACITY").isNotNull())
           .groupBy(F.col("CAPACITY").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")))
    return agg.select("raw_value", parse_decimal("raw_value", "float").alias("capacity"), "rows")


def sample_head(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The first ``n`` lines of the newest dump (a top-k, not a full sort)."""
    dump = newest_dump(listing(spark, root))
    cols = ["line_no"] + raw_columns(dump)
    return dump.orderBy("line_no").limit(n).select(*cols)




def licensed_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Licensed percentage per county for every snapshot, with the county's previous one.

    Built on the per-snapshot clean rows (earliest copy per date, one row per
    id, county key, upper-cased status).  prev_rate_pct is the county's rate
    at the previous feed date where the county had facilities.
    """
    rows = snapshot_clean(spark, root).where(F.col("county").isNotNull())
    rates = licensing_summary(rows, ["snapshot_date", "county"])
    w = Window.partitionBy("county").orderBy("snapshot_date")
    prev = F.lag("compliance_rate_pct").over(w)
    return rates.select("county", "snapshot_date", "total_facilities", "licensed_count", "compliance_rate_pct",
                        prev.alias("prev_rate_pct"))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Facilities whose upper-cased licence status changed between consecutive feed dates.

    One row per (snapshot_date, from_status, to_status) with the number of
    facilities present on that date and on the feed date just before it
    whose status differs (a null status counts as a value).  The rows are
    clustered by id once, so the dedup and the per-facility lag share one
    shuffle; the final counts are a partial aggregate.
    """
    rows = snapshot_rows(spark, root, by_id=True)
    cal = snapshot_calendar(spark, listing(spark, root))
    r = rows.select("snapshot_date", "FACID", upper_status("LICENSED_CERTIFIED").alias("status")).join(
        F.broadcast(cal.select("snapshot_date", "idx")), "snapshot_date")
    w = Window.partitionBy("FACID").orderBy("idx")
    r = r.select("*", F.lag("idx").over(w).alias("_pidx"), F.lag("status").over(w).alias("from_status"))
    moved = r.where((F.col("_pidx") == F.col("idx") - 1) & ~F.col("status").eqNullSafe(F.col("from_status")))
    return moved.groupBy("snapshot_date", "from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("facilities"))


# Reference SQL (DuckDB) for the jobs above.
LISTING_RAW_COLUMNS = ["FACID", "FACNAME", "FAC_TYPE_CODE", "COUNTY_NAME", "ZIP", "CITY", "ADDRESS",
                       "LICENSED_CERTIFIED", "CAPACITY", "CONTACT_PHONE_NUMBER", "COUNTY_CODE",
                       "DISTRICT_NAME", "NPI", "LICENSE_NUMBER", "LICENSE_EXPIRATION_DATE",
                       "LATITUDE", "LONGITUDE"]
_COMPARED = [c for c in LISTING_RAW_COLUMNS if c != "FACID"]

EARLIEST_BY_DATE = """
earliest_d AS (
  SELECT l.* FROM facility_listing l
  JOIN (SELECT snapshot_date, min(landed_at) AS landed_at FROM facility_listing GROUP BY 1) f
    ON l.snapshot_date = f.snapshot_date AND l.landed_at = f.landed_at
),
dedup_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, FACID ORDER BY line_no) AS rn
    FROM earliest_d WHERE FACID IS NOT NULL) WHERE rn = 1
)"""

DEDUP_BY_KEY_SQL = f"""WITH {EARLIEST_COPIES.strip()}
SELECT {", ".join(DEDUP_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, FACID ORDER BY line_no) AS rn
  FROM earliest WHERE FACID IS NOT NULL) WHERE rn = 1
"""

CHECK_NOT_NULL_SQL = f"""WITH {EARLIEST_COPIES.strip()}
""" + "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM earliest GROUP BY source_file"
    for c in LISTING_RAW_COLUMNS)

CHECK_UNIQUE_SQL = f"""WITH {EARLIEST_COPIES.strip()},
per_id AS (SELECT source_file, FACID, count(*) AS n FROM earliest GROUP BY 1, 2)
SELECT source_file, CAST(count(*) FILTER (WHERE FACID IS NOT NULL) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE FACID IS NOT NULL AND n > 1) AS BIGINT) AS failures,
       CAST(coalesce(sum(n - 1) FILTER (WHERE FACID IS NOT NULL), 0) AS BIGINT) AS extra_rows,
       count(*) FILTER (WHERE FACID IS NOT NULL AND n > 1) = 0 AS passed
FROM per_id GROUP BY source_file
"""

LANDING_AUDIT_SQL = """
WITH m AS (SELECT source_file, snapshot_date, landed_at, count(*) AS rows
           FROM facility_listing GROUP BY 1, 2, 3)
SELECT source_file, snapshot_date, landed_at, CAST(rows AS BIGINT) AS rows,
       landed_at > min(landed_at) OVER (PARTITION BY source_file) AS is_repeat,
       EXISTS (SELECT 1 FROM m m2 WHERE m2.snapshot_date > m.snapshot_date
               AND m2.landed_at < m.landed_at) AS is_late
FROM m
"""

STATUS_VALUES_SQL = f"""WITH {EARLIEST_BY_DATE.strip()}
SELECT snapshot_date, LICENSED_CERTIFIED AS raw_value, upper(LICENSED_CERTIFIED) AS upper_value,
       coalesce(upper(LICENSED_CERTIFIED) = 'LICENSED', false) AS licensed_clean,
       coalesce(LICENSED_CERTIFIED = 'LICENSED', false) AS licensed_mart,
       CAST(count(*) AS BIGINT) AS rows
FROM earliest_d GROUP BY 1, 2
"""

_LICENSED = "count(CASE WHEN upper(LICENSED_CERTIFIED) = 'LICENSED' THEN 1 END)"

SNAPSHOT_COUNTY_SUMMARY_SQL = f"""WITH {EARLIEST_BY_DATE.strip()}
SELECT snapshot_date, trim(lower(COUNTY_NAME), ' ') AS county, FAC_TYPE_CODE AS facility_type,
       CAST(count(*) AS BIGINT) AS total_facilities, CAST({_LICENSED} AS BIGINT) AS licensed_count,
       {rate_sql(_LICENSED, "count(*)")} AS compliance_rate_pct
FROM dedup_d WHERE COUNTY_NAME IS NOT NULL GROUP BY 1, 2, 3
"""

COUNTY_TREND_SQL = f"""WITH {EARLIEST_BY_DATE.strip()},
t AS (SELECT trim(lower(COUNTY_NAME), ' ') AS county, snapshot_date, count(*) AS total
      FROM dedup_d WHERE COUNTY_NAME IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT c.county, d.snapshot_date FROM (SELECT DISTINCT county FROM t) c,
         (SELECT DISTINCT snapshot_date FROM facility_listing) d),
dense AS (SELECT g.county, g.snapshot_date, CAST(coalesce(t.total, 0) AS BIGINT) AS total
          FROM grid g LEFT JOIN t USING (county, snapshot_date))
SELECT county, snapshot_date, total,
       lag(total) OVER (PARTITION BY county ORDER BY snapshot_date) AS prev_total,
       total - lag(total) OVER (PARTITION BY county ORDER BY snapshot_date) AS change
FROM dense
"""

_DIFF_LIST = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _COMPARED)

SNAPSHOT_DIFF_SQL = f"""WITH {EARLIEST_BY_DATE.strip()},
d AS (SELECT DISTINCT snapshot_date FROM facility_listing ORDER BY 1 DESC LIMIT 2),
n AS (SELECT * FROM dedup_d WHERE snapshot_date = (SELECT max(snapshot_date) FROM d)),
o AS (SELECT * FROM dedup_d WHERE snapshot_date = (SELECT min(snapshot_date) FROM d)),
j AS (SELECT coalesce(n.FACID, o.FACID) AS facility_id,
             CASE WHEN o.FACID IS NULL THEN 'added' WHEN n.FACID IS NULL THEN 'removed' END AS side,
             list_filter([{_DIFF_LIST}], lambda x: x IS NOT NULL) AS diffs
      FROM n FULL OUTER JOIN o ON n.FACID = o.FACID)
SELECT facility_id, coalesce(side, 'changed') AS change,
       CASE WHEN side IS NULL THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE side IS NOT NULL OR len(diffs) > 0
"""

_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM p_{c}" for c in _COMPARED)
_LAGS = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in _COMPARED)

FACILITY_HISTORY_SCD2_SQL = f"""WITH {EARLIEST_BY_DATE.strip()},
cal AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx,
               lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
        FROM (SELECT DISTINCT snapshot_date FROM facility_listing)),
r AS (SELECT d.*, cal.idx FROM dedup_d d JOIN cal USING (snapshot_date)),
p AS (SELECT *, lag(idx) OVER w AS prev_idx, {_LAGS} FROM r WINDOW w AS (PARTITION BY FACID ORDER BY idx)),
s AS (SELECT *, CASE WHEN prev_idx IS NULL OR idx - prev_idx > 1 OR NOT ({_SAME}) THEN 1 ELSE 0 END AS st FROM p),
v AS (SELECT *, CAST(sum(st) OVER (PARTITION BY FACID ORDER BY idx) AS INTEGER) AS version FROM s),
g AS (SELECT FACID, version, min(snapshot_date) AS valid_from, max(idx) AS last_idx,
             first(FACNAME) AS FACNAME, first(COUNTY_NAME) AS COUNTY_NAME,
             first(LICENSED_CERTIFIED) AS LICENSED_CERTIFIED, first(CAPACITY) AS CAPACITY
      FROM v GROUP BY 1, 2)
SELECT FACID AS facility_id, version, valid_from, cal.next_date AS valid_to, cal.next_date IS NULL AS is_current,
       FACNAME, COUNTY_NAME, LICENSED_CERTIFIED, CAPACITY
FROM g JOIN cal ON cal.idx = g.last_idx
"""

FACILITY_LIFESPANS_SQL = f"""WITH {EARLIEST_BY_DATE.strip()},
cal AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
        FROM (SELECT DISTINCT snapshot_date FROM facility_listing)),
p AS (SELECT DISTINCT FACID, snapshot_date FROM earliest_d WHERE FACID IS NOT NULL),
r AS (SELECT p.*, cal.idx, idx - lag(idx) OVER (PARTITION BY FACID ORDER BY idx) AS step
      FROM p JOIN cal USING (snapshot_date))
SELECT FACID AS facility_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       CAST(count(*) AS INTEGER) AS snapshots_present, CAST(count(*) FILTER (WHERE step > 1) AS INTEGER) AS gaps
FROM r GROUP BY FACID
"""

NORMALIZE_COUNTY_SQL = f"""
SELECT COUNTY_NAME AS raw_value, trim(lower(COUNTY_NAME), ' ') AS county,
       regexp_replace(lower(COUNTY_NAME), '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g') AS county_strict,
       CAST(count(*) AS BIGINT) AS rows
FROM facility_listing WHERE COUNTY_NAME IS NOT NULL GROUP BY COUNTY_NAME
"""

PARSE_CAPACITY_SQL = f"""
SELECT CAPACITY AS raw_value, {parse_decimal_sql('CAPACITY')} AS capacity, CAST(count(*) AS BIGINT) AS rows
FROM facility_listing WHERE CAPACITY IS NOT NULL GROUP BY CAPACITY
"""


LICENSED_RATE_TREND_SQL = f"""WITH {EARLIEST_BY_DATE.strip()},
r AS (SELECT trim(lower(COUNTY_NAME), ' ') AS county, snapshot_date, CAST(count(*) AS BIGINT) AS total_facilities,
             CAST({_LICENSED} AS BIGINT) AS licensed_count,
             {rate_sql(_LICENSED, "count(*)")} AS compliance_rate_pct
      FROM dedup_d WHERE COUNTY_NAME IS NOT NULL GROUP BY 1, 2)
SELECT *, lag(compliance_rate_pct) OVER (PARTITION BY county ORDER BY snapshot_date) AS prev_rate_pct
FROM r
"""

SAMPLE_HEAD_SQL = f"""WITH {NEWEST_COPY.strip()}
SELECT line_no, {", ".join(LISTING_RAW_COLUMNS)} FROM newest ORDER BY line_no LIMIT 3
"""


STATUS_TRANSITIONS_SQL = f"""WITH {EARLIEST_BY_DATE.strip()},
cal AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
        FROM (SELECT DISTINCT snapshot_date FROM facility_listing)),
r AS (SELECT d.snapshot_date, d.FACID, upper(d.LICENSED_CERTIFIED) AS status, cal.idx FROM dedup_d d JOIN cal USING (snapshot_date)),
l AS (SELECT *, lag(idx) OVER (PARTITION BY FACID ORDER BY idx) AS pidx,
             lag(status) OVER (PARTITION BY FACID ORDER BY idx) AS from_status FROM r)
SELECT snapshot_date, from_status, status AS to_status, CAST(count(*) AS BIGINT) AS facilities
FROM l WHERE pidx = idx - 1 AND status IS DISTINCT FROM from_status GROUP BY 1, 2, 3
"""
