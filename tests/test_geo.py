"""Polygon measures and point location, against closed forms and brute force."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from snapreg.functions import geometry as geo
from snapreg.plans import geo as geo_jobs

RINGS = "rings array<array<struct<x:double,y:double>>>"


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def shapes(spark, items):
    return spark.createDataFrame([(k, r) for k, r in items], f"k string, {RINGS}")


def test_square_with_hole(spark):
    outer = ring((0, 0), (0, 4), (4, 4), (4, 0), (0, 0))       # clockwise
    hole = ring((1, 1), (2, 1), (2, 2), (1, 2), (1, 1))        # counter-clockwise
    df = shapes(spark, [("a", [outer, hole]), ("empty", [[]]), ("line", [ring((0, 0), (1, 1), (0, 0))])])
    s = geo.shoelace_sums("rings")
    got = {r.k: (r.area, r.cx, r.cy) for r in df.select("k", geo.area(s).alias("area"),
                                                            geo.centroid_x(s).alias("cx"),
                                                            geo.centroid_y(s).alias("cy")).collect()}
    assert got["a"][0] == pytest.approx(15.0)
    assert got["a"][1] == pytest.approx(30.5 / 15) and got["a"][2] == pytest.approx(30.5 / 15)
    assert got["empty"] == (0.0, None, None) and got["line"] == (0.0, None, None)


def test_shifted_triangle_centroid(spark):
    # Clockwise ring (0,0) (0,1) (1,1) (2,0) shifted by (x0, y0): centroid (x0 + 7/9, y0 + 4/9).
    r = ring((3, 5), (3, 6), (4, 6), (5, 5), (3, 5))
    s = geo.shoelace_sums("rings")
    row = shapes(spark, [("t", [r])]).select(geo.centroid_x(s), geo.centroid_y(s)).first()
    assert row[0] == pytest.approx(3 + 7 / 9) and row[1] == pytest.approx(5 + 4 / 9)


def test_contains_point_even_odd(spark):
    outer = ring((0, 0), (0, 4), (4, 4), (4, 0), (0, 0))
    hole = ring((1, 1), (2, 1), (2, 2), (1, 2), (1, 1))
    pts = [(0.5, 0.5, True), (1.5, 1.5, False), (3.0, 3.5, True), (5.0, 1.0, False), (-1.0, 2.0, False)]
    df = spark.createDataFrame([([outer, hole], x, y) for x, y, _ in pts], f"{RINGS}, px double, py double")
    got = [r[0] for r in df.select(geo.contains_point("rings", "px", "py")).collect()]
    assert got == [w for *_, w in pts]


def _brute_inside(rings, x, y):
    inside = False
    for r in rings:
        n = len(r)
        for i in range(n):
            x1, y1 = r[i]["x"], r[i]["y"]
            x2, y2 = r[(i + 1) % n]["x"], r[(i + 1) % n]["y"]
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                inside = not inside
    return inside


def test_polygon_centroids_match_python(spark, sf001):
    got = {r.GEOID: (r.area, r.cx, r.cy) for r in geo_jobs.polygon_centroids(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/county_boundaries.parquet").select("GEOID", "rings").collect()
    for r in rows:
        a = sx = sy = 0.0
        for ring_ in r.rings:
            n = len(ring_)
            for i in range(n):
                p, q = ring_[i], ring_[(i + 1) % n]
                c = p.x * q.y - q.x * p.y
                a += c
                sx += (p.x + q.x) * c
                sy += (p.y + q.y) * c
        area, cx, cy = got[r.GEOID]
        assert area == pytest.approx(abs(a) / 2)
        assert cx == pytest.approx(sx / (3 * a)) and cy == pytest.approx(sy / (3 * a))


def test_locate_matches_brute_force(spark, sf001):
    got = {r.facility_id: r.located_geoid for r in geo_jobs.locate_facilities_in_counties(spark, sf001).collect()}
    bounds = [r for r in spark.read.parquet(f"{sf001}/county_boundaries.parquet").collect() if r.STATEFP == "06"]
    bounds = [(b.GEOID, [[{"x": p.x, "y": p.y} for p in rg] for rg in b.rings]) for b in bounds]
    pts = duckdb.sql(f"""
        WITH d AS (SELECT * FROM '{sf001}/facility_listing.parquet'
                   WHERE snapshot_date = (SELECT max(snapshot_date) FROM '{sf001}/facility_listing.parquet')),
        e AS (SELECT * FROM d WHERE landed_at = (SELECT min(landed_at) FROM d)),
        r AS (SELECT *, row_number() OVER (PARTITION BY FACID ORDER BY line_no) rn FROM e WHERE FACID IS NOT NULL)
        SELECT FACID, TRY_CAST(trim(LONGITUDE) AS DOUBLE), TRY_CAST(trim(LATITUDE) AS DOUBLE) FROM r WHERE rn = 1
    """).fetchall()
    want = {}
    for fid, x, y in pts:
        if x is None or y is None:
            continue
        hits = sorted(g for g, rings in bounds if _brute_inside(rings, x, y))
        want[fid] = hits[0] if hits else None
    assert got == want


def test_choropleth_zero_fill_and_state_filter(spark, sf001):
    chor = geo_jobs.county_choropleth(spark, sf001)
    rows = chor.collect()
    assert all(r.GEOID.startswith("06") for r in rows)
    assert len(rows) == spark.read.parquet(f"{sf001}/county_boundaries.parquet").where(
        F.col("STATEFP") == "06").count()
    assert min(r.color_pos for r in rows) == 0.0 and max(r.color_pos for r in rows) == 1.0
