"""Nearest places and the access jobs against measuring every pair."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from snapreg.operators.nearest import nearest_places
from snapreg.plans import access

POINTS, PLACES = "point long, group string, lat double, lon double", "place string, group string, lat double, lon double"


def km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_places_match_brute_force(spark):
    r = random.Random(4)
    odd = [(90.0, 0.0), (-90.0, 50.0), (0.0, 180.0), (0.0, -180.0), (10.0, 179.999), (10.0, -179.999), (0.0, 0.0)]
    spots = odd + [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(60)]
    spots += [(37 + r.gauss(0, 0.05), -122 + r.gauss(0, 0.05)) for _ in range(300)]  # a city
    places = [(f"p{i:03}", "ab"[i % 2], *s) for i, s in enumerate(spots)] + [(f"q{i}", "a", 37.0, -122.0) for i in range(50)]
    places += [("null", "a", None, 1.0), ("infinite", "a", math.inf, 1.0), ("none", None, 0.0, 0.0)]
    points = [(i, "ab"[i // 2 % 2], *s) for i, s in enumerate([*odd, *((r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(150)), *spots[70:120]])]
    points.append((len(points) + 1, "a", 37.0, -122.0))
    got = {row.point: row for row in nearest_places(
        spark.createDataFrame(points + [(900, "a", None, None), (901, None, 0.0, 0.0), (902, "c", 0.0, 0.0)], POINTS),
        spark.createDataFrame(places, PLACES)).collect()}
    assert got.keys() == {p[0] for p in points}
    for point, group, *at in points:
        near = sorted((km(at, p[2:]), p[0]) for p in places[:-3] if p[1] == group)
        assert got[point].km == pytest.approx(near[0][0], abs=1e-5)
        assert got[point].place in {name for d, name in near if d < near[0][0] + 1e-5}
    assert got[len(points)].place == "q0"  # fifty places lie at its very spot


def test_nearest_places_of_nothing(spark):
    points, places = spark.createDataFrame([(1, "a", 0.0, 0.0)], POINTS), spark.createDataFrame([("p", "a", 0.0, 0.0)], PLACES)
    assert nearest_places(points, places.limit(0)).isEmpty() and nearest_places(points.limit(0), places).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_access_jobs_match_duckdb(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    for job, sql in [(access.closure_alternatives, access.CLOSURE_ALTERNATIVES_SQL),
                     (access.service_access_by_county, access.SERVICE_ACCESS_BY_COUNTY_SQL)]:
        df = job(spark, root)
        assert_same(df, root, sql)
        assert df.where(F.col("nearest_km").isNotNull()).count() > 0
