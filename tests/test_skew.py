"""Results stay exact when one key holds a large share of the rows.

The tables are a copy of the 1% scale tables in which one county holds a
third of all lines and one facility id repeats on a seventh of them (made
up for the test).
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from snapreg.plans import file_branch, history, services, warehouse
from snapreg.streaming import monitors


@pytest.fixture(scope="module")
def skewed(spark, sf001):
    out = tempfile.mkdtemp(prefix="snapreg-skew-")
    df = spark.read.parquet(f"{sf001}/facility_listing.parquet")
    hot = (df.withColumn("COUNTY_NAME", F.when(F.col("line_no") % 3 == 0, F.lit("Yarrow Mesa"))
                         .otherwise(F.col("COUNTY_NAME")))
             .withColumn("FACID", F.when(F.col("line_no") % 7 == 0, F.lit("000000001"))
                         .otherwise(F.col("FACID"))))
    hot.write.parquet(f"{out}/facility_listing.parquet")
    for name in ("service_listing", "crosswalk_lines", "county_boundaries", "boundary_archives"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job,sql", [
    (file_branch.county_summary, file_branch.COUNTY_SUMMARY_SQL),
    (warehouse.access_mart, warehouse.ACCESS_MART_SQL),
    (history.dedup_by_key, history.DEDUP_BY_KEY_SQL),
    (history.check_unique, history.CHECK_UNIQUE_SQL),
    (history.snapshot_diff, history.SNAPSHOT_DIFF_SQL),
    (history.facility_history_scd2, history.FACILITY_HISTORY_SCD2_SQL),
    (services.service_status_mismatch, services.SERVICE_STATUS_MISMATCH_SQL),
    (monitors.stream_snapshot_counts, monitors.STREAM_SNAPSHOT_COUNTS_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_exact_under_skew(spark, skewed, job, sql):
    assert_same(job(spark, skewed), skewed, sql)
