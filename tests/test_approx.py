"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb

from snapreg.plans import file_branch, history, profile
from snapreg.plans.oracle_sql import WITH_CLEAN


def test_capacity_quantiles_rank_error(spark, sf001):
    rows = duckdb.sql(WITH_CLEAN.replace("facility_listing", f"'{sf001}/facility_listing.parquet'") +
                      "SELECT county, capacity FROM clean WHERE county IS NOT NULL AND capacity IS NOT NULL"
                      ).fetchall()
    by_county = defaultdict(list)
    for c, v in rows:
        by_county[c].append(v)
    got = {r.county: r for r in file_branch.approx_capacity_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_county)
    for c, vals in by_county.items():
        vals.sort()
        n = len(vals)
        assert got[c].n == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_ids_within_five_percent(spark, sf001):
    sql = f"""
      WITH e AS (SELECT l.* FROM '{sf001}/facility_listing.parquet' l JOIN (
                   SELECT snapshot_date, min(landed_at) m FROM '{sf001}/facility_listing.parquet' GROUP BY 1) f
                 ON l.snapshot_date = f.snapshot_date AND l.landed_at = f.m)
      SELECT snapshot_date, trim(lower(COUNTY_NAME), ' '), count(DISTINCT FACID) FROM e
      WHERE COUNTY_NAME IS NOT NULL GROUP BY 1, 2"""
    want = {(d, c): n for d, c, n in duckdb.sql(sql).fetchall()}
    got = {(r.snapshot_date, r.county): r.approx_ids for r in history.approx_distinct_facilities(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_top_values_cover_heavy_hitters(spark, sf001):
    listing = spark.read.parquet(f"{sf001}/facility_listing.parquet")
    cols = [c for c in listing.columns if c not in ("snapshot_date", "source_file", "landed_at", "line_no")]
    total = listing.count()
    counts = {c: Counter(r[0] for r in listing.select(c).collect() if r[0] is not None) for c in cols}
    got = defaultdict(dict)
    for r in profile.approx_top_values(spark, sf001).collect():
        got[r.column_name][r.value] = r.est_count
    for c in cols:
        assert len(got[c]) <= 20
        for v, n in counts[c].items():
            if n > 0.05 * total:
                assert v in got[c]
        for v, est in got[c].items():
            assert counts[c][v] > 0.01 * total
            assert abs(est - counts[c][v]) <= 0.05 * counts[c][v]
