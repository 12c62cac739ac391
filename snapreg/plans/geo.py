"""Map tables: county totals joined to county outlines, labels, centroids, locating.

The join to outlines is by normalised name, never spatial, and only the
registry's state is kept, because county names repeat across states.  The
outline table is small and fixed; county totals are an aggregate with at
most one row per county spelling.  Both are checked before broadcasting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreg.functions import geometry as geo
from snapreg.functions.numbers import parse_decimal
from snapreg.functions.text import county_key_strict
from snapreg.operators.joins import join_small, localize_if_small
from snapreg.plans.file_branch import county_summary
from snapreg.plans.history import dedup_rows
from snapreg.plans.oracle_sql import WITH_CLEAN, strip_white_sql
from snapreg.sources.snapshots import earliest_copies, newest_snapshot_date
from snapreg.sources.tables import COUNTY_BOUNDARIES, FACILITY_LISTING, read_table

STATE_FP = "06"
# Side of the square grid cells used to index outlines, in degrees.
CELL_DEGREES = 0.25


def state_boundaries(spark: SparkSession, root: str, state: str = STATE_FP, outlines: DataFrame | None = None) -> DataFrame:
    """The state's outlines, from ``outlines`` or else the landed county boundaries."""
    b = (read_table(spark, root, COUNTY_BOUNDARIES) if outlines is None else outlines).where(F.col("STATEFP") == F.lit(state))
    return b.withColumn("county", county_key_strict("NAME"))


def strict_totals(summary: DataFrame) -> DataFrame:
    """Summary totals per county name normalised the strict way."""
    return (summary.groupBy(county_key_strict("county").alias("county"))
            .agg(F.sum("total_facilities").cast("bigint").alias("total_facilities")))


def choropleth_rows(boundaries: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per boundary with its total (0 when none) and colour position."""
    joined = join_small(boundaries, totals, "county", "left").withColumn(
        "total_facilities", F.coalesce("total_facilities", F.lit(0)).cast("bigint"))
    everything = Window.partitionBy()
    lo, hi = F.min("total_facilities").over(everything), F.max("total_facilities").over(everything)
    pos = F.when(hi == lo, F.lit(0.0)).otherwise((F.col("total_facilities") - lo) / (hi - lo))
    return joined.withColumn("color_pos", pos.cast("double"))


def county_choropleth(spark: SparkSession, root: str, outlines: DataFrame | None = None) -> DataFrame:
    """One map row per county of the state: outline, total and colour position."""
    rows = choropleth_rows(state_boundaries(spark, root, outlines=outlines), strict_totals(county_summary(spark, root)))
    return rows.select("GEOID", "NAME", "county", "total_facilities", "color_pos", "rings")


def map_labels(spark: SparkSession, root: str, k: int = 10, outlines: DataFrame | None = None) -> DataFrame:
    """Label text and centroid anchor for the k map counties with the most facilities."""
    rows = choropleth_rows(state_boundaries(spark, root, outlines=outlines), strict_totals(county_summary(spark, root)))
    top = rows.orderBy(F.desc("total_facilities"), F.asc("GEOID")).limit(k)
    sums = geo.shoelace_sums("rings")
    label = F.concat(F.col("NAME"), F.lit("\n"), F.format_number(F.col("total_facilities"), 0))
    return top.select("GEOID", "NAME", "total_facilities", label.alias("label"),
                      geo.centroid_x(sums).alias("cx"), geo.centroid_y(sums).alias("cy"))


def polygon_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Area and area-weighted centroid of every county outline, in raw degrees."""
    b = read_table(spark, root, COUNTY_BOUNDARIES).withColumn("_s", geo.shoelace_sums("rings"))
    return b.select("GEOID", geo.area(F.col("_s")).alias("area"),
                    geo.centroid_x(F.col("_s")).alias("cx"), geo.centroid_y(F.col("_s")).alias("cy"))


def coverage_counts(spark: SparkSession, root: str) -> DataFrame:
    """How the county totals cover the state's outlines, in one row.

    One full outer join of totals (one row per name) with outlines on the
    name, then a single aggregate: every boundary keeps exactly one row, so
    boundary-side counts equal the map join's rows.
    """
    totals = strict_totals(county_summary(spark, root)).withColumn("_t", F.lit(True))
    bounds = state_boundaries(spark, root).select("GEOID", "county").withColumn("_b", F.lit(True))
    j = join_small(totals, bounds, "county", "full_outer")
    has_t, has_b = F.col("_t").isNotNull(), F.col("_b").isNotNull()
    return j.agg(
        F.count_distinct(F.when(has_t, F.col("county"))).alias("summary_counties"),
        F.count_if(has_b).alias("boundaries"),
        F.count_if(has_b).alias("joined_rows"),
        F.count_if(has_b & (F.coalesce("total_facilities", F.lit(0)) > 0)).alias("counties_with_data"),
        F.count_distinct(F.when(has_t & ~has_b, F.col("county"))).alias("unmatched_totals"))


def unmatched_counties(spark: SparkSession, root: str) -> DataFrame:
    """Names the map join loses (no boundary) or zero-fills (no facilities)."""
    names = state_boundaries(spark, root).select("county").distinct()
    totals = strict_totals(county_summary(spark, root))
    lost = join_small(totals, names, "county", "left_anti").select(
        "county", F.lit("no_boundary").alias("side"), "total_facilities")
    zero = join_small(names, totals, "county", "left_anti").select(
        "county", F.lit("no_facilities").alias("side"), F.lit(0).cast("bigint").alias("total_facilities"))
    return lost.unionByName(zero)


def cell_index(boundaries: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """(cell_x, cell_y, GEOID) for every grid cell an outline's bounding box meets."""
    b = boundaries.withColumn("_bb", geo.bounding_box("rings"))
    xs = F.sequence(F.floor(F.col("_bb.min_x") / cell).cast("int"), F.floor(F.col("_bb.max_x") / cell).cast("int"))
    ys = F.sequence(F.floor(F.col("_bb.min_y") / cell).cast("int"), F.floor(F.col("_bb.max_y") / cell).cast("int"))
    cells = b.select("GEOID", F.explode(xs).alias("cell_x"), ys.alias("_ys"))
    return cells.select("cell_x", F.explode("_ys").alias("cell_y"), "GEOID")


def locate_points(points: DataFrame, boundaries: DataFrame, keys: list[str],
                  cell: float = CELL_DEGREES) -> DataFrame:
    """Add located_geoid and located_name: the smallest GEOID whose outline holds (px, py).

    Each point meets only the outlines listed for its grid cell (an
    equi-join on the cell, no other pairs).  Cells list GEOIDs only and each
    outline is broadcast once, keyed by GEOID, however many cells it covers.
    The even-odd test runs in-row; the smallest containing GEOID per point is
    an aggregate on ``keys``, which should be the columns the points are
    already partitioned by, so it needs no further shuffle.
    """
    index, small_index = localize_if_small(cell_index(boundaries, cell))
    outlines, small_outlines = localize_if_small(boundaries.select("GEOID", "NAME", "rings"))
    pts = (points.withColumn("cell_x", F.floor(F.col("px") / cell).cast("int"))
           .withColumn("cell_y", F.floor(F.col("py") / cell).cast("int")))
    j = pts.join(F.broadcast(index) if small_index else index, ["cell_x", "cell_y"], "left")
    j = j.join(F.broadcast(outlines) if small_outlines else outlines, "GEOID", "left")
    inside = F.coalesce(geo.contains_point("rings", "px", "py"), F.lit(False))
    hit = F.when(inside, F.struct(F.col("GEOID").alias("g"), F.col("NAME").alias("n")))
    others = [c for c in points.columns if c not in keys]
    agg = j.groupBy(*keys).agg(*[F.first(c).alias(c) for c in others], F.min(hit).alias("_hit"))
    return (agg.withColumn("located_geoid", F.col("_hit.g")).withColumn("located_name", F.col("_hit.n"))
            .drop("_hit"))


def locate_facilities_in_counties(spark: SparkSession, root: str) -> DataFrame:
    """Place each facility of the newest snapshot in a county outline and compare."""
    listing = read_table(spark, root, FACILITY_LISTING)
    newest = newest_snapshot_date(listing)
    rows = dedup_rows(earliest_copies(listing.where(F.col("snapshot_date") == F.lit(newest)),
                                      by="snapshot_date"))
    pts = rows.select("snapshot_date", F.col("FACID").alias("facility_id"),
                      county_key_strict("COUNTY_NAME").alias("stated_county"),
                      parse_decimal("LONGITUDE", "double").alias("px"),
                      parse_decimal("LATITUDE", "double").alias("py")).where(
        F.col("px").isNotNull() & F.col("py").isNotNull())
    located = locate_points(pts, state_boundaries(spark, root), ["snapshot_date", "facility_id"])
    loc_county = county_key_strict("located_name")
    agrees = F.coalesce(F.col("stated_county") == loc_county, F.lit(False))
    return located.select("facility_id", "stated_county", "located_geoid",
                          loc_county.alias("located_county"), agrees.alias("agrees"))


# Reference SQL (DuckDB) for the jobs above.
def _strict(expr: str) -> str:
    return strip_white_sql(f"lower({expr})")


_TOTALS = WITH_CLEAN + f""",
totals AS (SELECT {_strict('county')} AS county, CAST(count(*) AS BIGINT) AS total_facilities
           FROM clean WHERE county IS NOT NULL GROUP BY 1),
b AS (SELECT *, {_strict('NAME')} AS county FROM county_boundaries WHERE STATEFP = '06'),
j AS (SELECT b.GEOID, b.NAME, b.county, CAST(coalesce(t.total_facilities, 0) AS BIGINT) AS total_facilities,
             b.rings
      FROM b LEFT JOIN totals t ON t.county = b.county)
"""

COUNTY_CHOROPLETH_SQL = _TOTALS + """
SELECT GEOID, NAME, county, total_facilities,
       CASE WHEN max(total_facilities) OVER () = min(total_facilities) OVER () THEN 0.0
            ELSE (total_facilities - min(total_facilities) OVER ())
                 / CAST(max(total_facilities) OVER () - min(total_facilities) OVER () AS DOUBLE) END AS color_pos,
       rings
FROM j
"""

UNMATCHED_COUNTIES_SQL = _TOTALS + """
SELECT county, 'no_boundary' AS side, total_facilities FROM totals
WHERE county NOT IN (SELECT county FROM b)
UNION ALL
SELECT DISTINCT county, 'no_facilities', CAST(0 AS BIGINT) FROM b
WHERE county NOT IN (SELECT county FROM totals)
"""

COVERAGE_COUNTS_SQL = _TOTALS + """
SELECT (SELECT CAST(count(DISTINCT county) AS BIGINT) FROM totals) AS summary_counties,
       (SELECT CAST(count(*) AS BIGINT) FROM b) AS boundaries,
       (SELECT CAST(count(*) AS BIGINT) FROM j) AS joined_rows,
       (SELECT CAST(count(*) FILTER (WHERE total_facilities > 0) AS BIGINT) FROM j) AS counties_with_data,
       (SELECT CAST(count(DISTINCT county) AS BIGINT) FROM totals WHERE county NOT IN (SELECT county FROM b))
         AS unmatched_totals
"""
