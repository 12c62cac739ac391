"""Facility counts per web-map tile, for an interactive map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.functions.text import upper_status
from snapreg.operators.dedup import first_per_key
from snapreg.operators.summary import LICENSED
from snapreg.plans.access import with_coordinates
from snapreg.plans.oracle_sql import NEWEST_COPY, parse_decimal_sql
from snapreg.sources.snapshots import newest_dump
from snapreg.sources.tables import FACILITY_LISTING, read_table

DEEPEST_ZOOM = 14


def map_tiles(places: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """Places (lat, lon, licensed) counted per tile of every zoom level from 0 to ``deepest``.

    Places are counted once, in the deepest tiles.  A tile's column and row in the
    level above are its own, halved, so the other levels are sums over tiles.
    """
    places = places.where("lat between -85 and 85 and lon >= -180 and lon < 180")
    p, side = F.radians("lat"), 1 << deepest
    tiles = places.groupBy(
        F.floor(side * (F.col("lon") + 180) / 360).cast("int").alias("x"),
        F.floor(side * (1 - F.log(F.tan(p) + 1 / F.cos(p)) / F.pi()) / 2).cast("int").alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("licensed").alias("licensed"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
    levels = tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    levels = levels.withColumns({c: F.expr(f"shiftright({c}, {deepest} - zoom)") for c in ("x", "y")})
    return levels.groupBy("zoom", "x", "y").agg(
        F.sum("n").alias("facilities"), F.sum("licensed").alias("licensed_count"),
        (F.sum("lat") / F.sum("n")).alias("latitude"), (F.sum("lon") / F.sum("n")).alias("longitude"))


def facility_map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Facilities of the newest dump per web-map tile, with the licensed ones and the mean position for a marker."""
    dump = newest_dump(read_table(spark, root, FACILITY_LISTING)).where("FACID is not null")
    rows = with_coordinates(first_per_key(dump, ["FACID"]))
    return map_tiles(rows.select("lat", "lon", (upper_status("LICENSED_CERTIFIED") == LICENSED).alias("licensed")))


FACILITY_MAP_TILES_SQL = f"""WITH {NEWEST_COPY.strip()},
places AS (SELECT {parse_decimal_sql('LATITUDE', 'DOUBLE')} AS lat, {parse_decimal_sql('LONGITUDE', 'DOUBLE')} AS lon,
                  upper(LICENSED_CERTIFIED) AS status
           FROM (SELECT *, row_number() OVER (PARTITION BY FACID ORDER BY line_no) AS rn FROM newest WHERE FACID IS NOT NULL)
           WHERE rn = 1)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(pow(2, zoom) * (lon + 180) / 360) AS INTEGER) AS x,
       CAST(floor(pow(2, zoom) * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2) AS INTEGER) AS y,
       count(*) AS facilities, count(*) FILTER (WHERE status = 'LICENSED') AS licensed_count, avg(lat) AS latitude, avg(lon) AS longitude
FROM places, range({DEEPEST_ZOOM + 1}) AS levels(zoom)
WHERE lat BETWEEN -85 AND 85 AND lon >= -180 AND lon < 180 GROUP BY 1, 2, 3
"""
