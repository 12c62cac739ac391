"""Jobs without reference SQL of their own, checked against brute force or DuckDB
with the run instant fixed."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import duckdb
import pytest

from oracle import assert_same, duck
from snapreg.functions.text import NULL_TOKENS
from snapreg.plans import crosswalk, entities, file_branch, geo, profile, warehouse
from snapreg.plans.oracle_sql import NEWEST_COPY, WITH_CLEAN
from test_feeds import python_records

RUN = datetime(2027, 1, 2, 3, 4, 5, 678901)
RUN_TEXT = "2027-01-02T03:04:05.678901"


def test_clean_facilities_with_fixed_run_instant(spark, sf001):
    sql = WITH_CLEAN + f"SELECT *, '{RUN_TEXT}' AS processed_at FROM clean"
    assert_same(file_branch.clean_facilities(spark, sf001, RUN), sf001, sql)


def _nulled(c):
    toks = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {c} IN ({toks}) THEN NULL ELSE {c} END"


def test_raw_table_and_staging_with_fixed_run_instant(spark, sf001):
    raw_cols = ["FACID", "FACNAME", "FAC_TYPE_CODE", "COUNTY_NAME", "ZIP", "CITY", "ADDRESS", "LICENSED_CERTIFIED",
                "CAPACITY", "CONTACT_PHONE_NUMBER", "COUNTY_CODE", "DISTRICT_NAME", "NPI", "LICENSE_NUMBER",
                "LICENSE_EXPIRATION_DATE", "LATITUDE", "LONGITUDE"]
    cols = ", ".join(f"{_nulled(c)} AS {c.lower()}" for c in raw_cols)
    sql = f"WITH {NEWEST_COPY.strip()} SELECT {cols}, TIMESTAMP '{RUN_TEXT.replace('T', ' ')}' AS loaded_at FROM newest"
    raw = warehouse.raw_facilities(spark, sf001, RUN)
    assert raw.columns == [c.lower() for c in raw_cols] + ["loaded_at"]
    assert_same(raw, sf001, sql)
    staging = warehouse.staging_facilities(spark, sf001, RUN)
    assert staging.count() == raw.where("facid IS NOT NULL").count()
    assert spark.table(warehouse.STAGING_VIEW).count() == staging.count()


def test_entity_clusters_match_union_find(spark, odd):
    got = {r.facility_id: (r.cluster_id, r.cluster_size) for r in entities.facility_entity_clusters(spark, odd).collect()}
    rows = duck(odd).execute(f"""
        WITH d0 AS (SELECT * FROM facility_listing WHERE snapshot_date = (SELECT max(snapshot_date) FROM facility_listing)),
        e AS (SELECT * FROM d0 WHERE landed_at = (SELECT min(landed_at) FROM d0)),
        r AS (SELECT *, row_number() OVER (PARTITION BY FACID ORDER BY line_no) rn FROM e WHERE FACID IS NOT NULL)
        SELECT FACID, NPI, ADDRESS, ZIP FROM r WHERE rn = 1""").fetchall()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    first: dict = {}
    for fid, npi, addr, z in rows:
        find(fid)
        keys = ([("npi", npi)] if npi is not None else []) + ([("addr", addr, z)] if addr and z else [])
        for k in keys:
            if k in first:
                a, b = find(fid), find(first[k])
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = fid
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    want = {x: (min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}
    assert got == want


def test_crosswalk_vs_listing(spark, sf001):
    recs = crosswalk.history_rows(spark, sf001).collect()
    years = [int(r.year) for r in recs if r.year is not None and r.year.strip().isdigit()]
    max_year = max(years)
    first = {}
    for r in sorted(recs, key=lambda r: (r.file_name, r.line_no)):
        if (r.facility_id is not None and r.year is not None and r.year.strip().isdigit()
                and int(r.year) == max_year and r.status is not None and r.status.strip(" ").upper() == "OPEN"):
            first.setdefault(r.facility_id, r.county_name)
    listed = {r[0] for r in duckdb.sql(f"""
        WITH {NEWEST_COPY.strip().replace('facility_listing', f"'{sf001}/facility_listing.parquet'")}
        SELECT DISTINCT FACID FROM newest WHERE FACID IS NOT NULL""").fetchall()}
    want = {(fid, max_year, c) for fid, c in first.items() if fid not in listed}
    assert {tuple(r) for r in crosswalk.crosswalk_vs_listing(spark, sf001).collect()} == want


def _history_columns(root):
    parsed = python_records(root)
    newest = max(f.rsplit("/", 1)[0] for f in parsed)
    header, rows = None, []
    for f in sorted(parsed):
        if f.startswith(newest + "/"):
            h, body = parsed[f]
            header = header or h
            rows += [dict(zip(h, fields)) for _, fields, bad in body if not bad]
    return header, rows


def test_profiles_and_shapes(spark, sf001):
    con = duck(sf001)
    prof = {(r.dataset, r.column_name): r for r in profile.profile_datasets(spark, sf001).collect()}
    shape = {r.dataset: (r.row_count, r.column_count) for r in profile.table_shape(spark, sf001).collect()}
    toks = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    for dataset, table in [("facility_locations", "newest"), ("facility_services", "svc")]:
        cte = (f"WITH {NEWEST_COPY.strip()}, svc AS (SELECT * FROM service_listing "
               "WHERE source_file = (SELECT max(source_file) FROM service_listing))")
        cols = [c for (c,) in con.execute(f"{cte} SELECT column_name FROM (DESCRIBE SELECT * FROM {table})").fetchall()
                if c not in ("snapshot_date", "source_file", "landed_at", "line_no")]
        n = con.execute(f"{cte} SELECT count(*) FROM {table}").fetchall()[0][0]
        assert shape[dataset] == (n, len(cols))
        for i, c in enumerate(cols):
            nulls = con.execute(f"{cte} SELECT count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({toks})) "
                                f"FROM {table}").fetchall()[0][0]
            r = prof[(dataset, c)]
            assert (r.position, r.row_count, r.null_count) == (i + 1, n, nulls)
            assert r.null_pct == ((2000 * nulls + n) // (2 * n)) / 10
    header, rows = _history_columns(sf001)
    assert shape["across_time"] == (len(rows), len(header))
    for i, c in enumerate(header):
        nulls = sum(1 for row in rows if row[c] in NULL_TOKENS)
        assert (prof[("across_time", c)].position, prof[("across_time", c)].null_count) == (i + 1, nulls)


def test_key_columns_and_top_values(spark, sf001):
    present = {(r.dataset, r.column_name, r.candidate_order)
               for r in profile.present_key_columns(spark, sf001).collect()}
    svc_cols = duckdb.sql(f"SELECT * FROM '{sf001}/service_listing.parquet' LIMIT 0").columns
    want = {("facility_services", c, i + 1) for i, c in enumerate(profile.KEY_COLUMNS) if c in svc_cols}
    header, rows = _history_columns(sf001)
    want |= {("across_time", c, i + 1) for i, c in enumerate(profile.KEY_COLUMNS) if c in header}
    assert present == want
    svc = duckdb.sql(f"""SELECT * FROM '{sf001}/service_listing.parquet'
        WHERE source_file = (SELECT max(source_file) FROM '{sf001}/service_listing.parquet')""").df()
    top = defaultdict(list)
    for r in profile.top_value_counts(spark, sf001).collect():
        top[(r.dataset, r.column_name)].append((r.rank, r.value, r["count"]))
    for _, c, _ in [p for p in want if p[0] == "facility_services"]:
        counts = Counter(v for v in svc[c] if v is not None and v not in NULL_TOKENS)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        assert sorted(top[("facility_services", c)]) == [(i + 1, v, n) for i, (v, n) in enumerate(ranked)]


def test_validate_load_counts(spark, sf001):
    got = {r.table_name: (r.row_count, r.passed) for r in profile.validate_load(spark, sf001).collect()}
    n_hist = crosswalk.raw_history(spark, sf001).count()
    n_raw = warehouse.raw_facilities(spark, sf001).count()
    assert got == {"raw_facility_locations": (n_raw, True), "raw_across_time_summary": (n_hist, True)}


def test_map_labels_are_the_top_ten(spark, sf001):
    chor = sorted(geo.county_choropleth(spark, sf001).collect(), key=lambda r: (-r.total_facilities, r.GEOID))[:10]
    labels = {r.GEOID: r for r in geo.map_labels(spark, sf001).collect()}
    assert set(labels) == {r.GEOID for r in chor}
    for r in chor:
        lab = labels[r.GEOID]
        assert lab.label == f"{r.NAME}\n{r.total_facilities:,}"
        a = sx = sy = 0.0
        for ring in r.rings:
            for i in range(len(ring)):
                p, q = ring[i], ring[(i + 1) % len(ring)]
                c = p.x * q.y - q.x * p.y
                a, sx, sy = a + c, sx + (p.x + q.x) * c, sy + (p.y + q.y) * c
        assert lab.cx == pytest.approx(sx / (3 * a)) and lab.cy == pytest.approx(sy / (3 * a))
