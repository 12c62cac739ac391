"""For every point, the nearest place of its group on the globe.

Points on the sphere are compared in space, so the date line and the poles need
no special care.  Places are summarised in a few grids, each sixteen times finer
than the one before: a cell keeps the box that its places fill.  A point starts
with the whole globe and takes its candidate cells from grid to grid.  The
farthest corner of the best box limits how far the nearest place can be, and
cells beyond that limit go.  Only the places of the last few cells are measured.
Every step is an equi-join on group and cell, so a point in the countryside does
not meet all places of a distant city, and places that share their coordinates
are one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapreg.workspace import checkpoint_root

EARTH_RADIUS_KM = 6371.0
GRIDS = (4, 8, 12)  # cells per axis as powers of two; the finest are about 3 km wide
# Squared distances in units of the radius are rounded at about 1e-16.
SLACK = 1e-12
AXES = ("x", "y", "z")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance between two places given in degrees."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _on_sphere(rows: DataFrame) -> DataFrame:
    """Add x, y, z of the coordinates; rows without usable ones go."""
    lat, lon = F.radians("lat"), F.radians("lon")
    rows = rows.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    return rows.where("not isnan(x + y + z)")  # false for null, too


def _cell(bits: int) -> Column:
    """The number of a place's cell in the grid with 2^bits cells per axis."""
    at = [F.least(F.floor((F.col(a) + 1) * (1 << (bits - 1))), F.lit((1 << bits) - 1)) for a in AXES]
    return at[0] * (1 << 40) + at[1] * (1 << 20) + at[2]


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """point, km, place: the nearest place of every point's group.

    ``points`` has the columns point, group, lat and lon, ``places`` has place,
    group, lat and lon, in degrees.  A (point, group) pair occurs once.  Of
    places equally near, the smallest name counts.  A point without coordinates
    or group, or whose group has no place with coordinates, has no row.
    """
    checkpoint_root(points.sparkSession)
    places = _on_sphere(places.where("group is not null").groupBy("group", "lat", "lon").agg(F.min("place").alias("place")))
    for bits in GRIDS:
        places = places.withColumn(f"cell{bits}", _cell(bits))
    places = places.checkpoint()
    found = _on_sphere(points.select("point", "group", "lat", "lon")).withColumn("cell", F.lit(0).cast("long"))
    above = F.lit(0).cast("long")
    for bits in GRIDS:
        cells = places.groupBy("group", above.alias("cell"), F.col(f"cell{bits}").alias("next")).agg(
            *[f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))])
        above = F.col(f"cell{bits}")
        least = most = F.lit(0.0)
        for a in AXES:
            under, over = F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}")
            least = least + F.pow(F.greatest(under, over, F.lit(0.0)), 2)
            most = most + F.pow(F.greatest(F.abs(under), F.abs(over)), 2)
        limit = F.min("most").over(Window.partitionBy("point", "group"))
        found = (found.join(cells, ["group", "cell"]).withColumns({"least": least, "most": most})
                 .withColumn("limit", limit).where(F.col("least") <= F.col("limit") * (1 + SLACK) + SLACK)
                 .select("point", "group", "lat", "lon", *AXES, F.col("next").alias("cell")))
    ends = places.select("group", above.alias("cell"), "place", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"))
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    best = F.min(F.struct(km.alias("km"), "place")).alias("best")
    return found.join(ends, ["group", "cell"]).groupBy("point", "group").agg(best).select("point", "group", "best.km", "best.place")
