"""Access to care: how far the next open facility or the next offer of a service is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.functions import geometry as geo
from snapreg.functions.numbers import parse_decimal
from snapreg.functions.text import county_key_strict, strip_white
from snapreg.operators.dedup import first_per_key
from snapreg.operators.nearest import EARTH_RADIUS_KM, nearest_places
from snapreg.plans.geo import state_boundaries
from snapreg.plans.history import dedup_rows
from snapreg.plans.oracle_sql import EARLIEST_COPIES, parse_decimal_sql, strip_white_sql
from snapreg.plans.profile import newest_services
from snapreg.sources.snapshots import earliest_copies, newest_snapshot_date
from snapreg.sources.tables import FACILITY_LISTING, SERVICE_LISTING, read_table


def with_coordinates(rows: DataFrame) -> DataFrame:
    """Add lat and lon in degrees: both null unless both texts read as decimal numbers."""
    lat, lon = parse_decimal("LATITUDE", "double"), parse_decimal("LONGITUDE", "double")
    both = lat.isNotNull() & lon.isNotNull()
    return rows.withColumns({"lat": F.when(both, lat), "lon": F.when(both, lon)})


def last_known(listing: DataFrame) -> DataFrame:
    """Every facility's first line in the latest snapshot that has it; ids compare without surrounding white space."""
    rows = earliest_copies(listing).withColumn("facility_id", strip_white("FACID")).where("facility_id != ''")
    rows = rows.withColumn("_age", -F.unix_date("snapshot_date"))
    return first_per_key(rows, ["facility_id"], ["_age", "line_no"]).drop("_age")


def closure_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """For every facility that has closed, the nearest open one of the same type and its distance."""
    listing = read_table(spark, root, FACILITY_LISTING)
    rows = with_coordinates(last_known(listing)).select(
        "facility_id", F.col("snapshot_date").alias("last_seen"), F.upper("FAC_TYPE_CODE").alias("facility_type"), "lat", "lon")
    is_open = F.col("last_seen") == F.lit(newest_snapshot_date(listing))
    closed = rows.where(~is_open)
    near = nearest_places(closed.select(F.col("facility_id").alias("point"), F.col("facility_type").alias("group"), "lat", "lon"),
                          rows.where(is_open).select(F.col("facility_id").alias("place"), F.col("facility_type").alias("group"), "lat", "lon"))
    near = near.select(F.col("point").alias("facility_id"), F.col("km").alias("nearest_km"), F.col("place").alias("nearest_id"))
    return closed.join(near, "facility_id", "left").select("facility_id", "last_seen", "facility_type", "nearest_km", "nearest_id")


def offered_services(spark: SparkSession, root: str) -> DataFrame:
    """type_of_service with id, county and coordinates of every facility of the newest snapshot that offers it."""
    listing = read_table(spark, root, FACILITY_LISTING)
    newest = listing.where(F.col("snapshot_date") == F.lit(newest_snapshot_date(listing)))
    facilities = with_coordinates(dedup_rows(earliest_copies(newest))).select(
        strip_white("FACID").alias("facility_id"), county_key_strict("COUNTY_NAME").alias("county"), "lat", "lon")
    lines = newest_services(read_table(spark, root, SERVICE_LISTING))
    if lines is None:
        return facilities.limit(0).withColumn("type_of_service", F.lit(None).cast("string"))
    offers = lines.where("TYPE_OF_SERVICE is not null").select(
        strip_white("FACID").alias("facility_id"), F.col("TYPE_OF_SERVICE").alias("type_of_service")).distinct()
    return facilities.join(offers, "facility_id")


def service_access_by_county(spark: SparkSession, root: str) -> DataFrame:
    """For every county of the state and every service, its offers there and the distance to the nearest one anywhere."""
    offers = offered_services(spark, root)
    sums = geo.shoelace_sums("rings")
    counties = state_boundaries(spark, root).select("GEOID", "NAME", "county", geo.centroid_x(sums).alias("lon"), geo.centroid_y(sums).alias("lat"))
    # The result has a row for each county and service, so every service lists the state's few counties.
    listed = counties.agg(F.to_json(F.collect_list(F.struct(*counties.columns)))).first()[0]
    kind = "array<struct<GEOID: string, NAME: string, county: string, lon: double, lat: double>>"
    pairs = offers.select("type_of_service").distinct().select("type_of_service", F.inline(F.from_json(F.lit(listed), kind)))
    near = nearest_places(pairs.select(F.col("GEOID").alias("point"), F.col("type_of_service").alias("group"), "lat", "lon"),
                          offers.select(F.col("facility_id").alias("place"), F.col("type_of_service").alias("group"), "lat", "lon"))
    near = near.select(F.col("point").alias("GEOID"), F.col("group").alias("type_of_service"), F.col("km").alias("nearest_km"))
    here = offers.groupBy("county", "type_of_service").agg(F.count_distinct("facility_id").alias("facilities"))
    return (pairs.join(here, ["county", "type_of_service"], "left").join(near, ["GEOID", "type_of_service"], "left")
            .select("GEOID", "NAME", "type_of_service", F.coalesce("facilities", F.lit(0)).cast("bigint").alias("facilities"), "nearest_km"))


# Reference SQL (DuckDB): every pair is measured.
def _km_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"if({lat1} + {lon1} + {lat2} + {lon2} IS NULL, NULL, 2 * {EARTH_RADIUS_KM} * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))")


_LAT, _LON = parse_decimal_sql("LATITUDE", "DOUBLE"), parse_decimal_sql("LONGITUDE", "DOUBLE")

CLOSURE_ALTERNATIVES_SQL = f"""WITH {EARLIEST_COPIES.strip()},
ids AS (SELECT {strip_white_sql('FACID')} AS id, snapshot_date, upper(FAC_TYPE_CODE) AS type, {_LAT} AS lat, {_LON} AS lon, line_no
        FROM earliest),
last AS (SELECT * FROM ids WHERE id != ''
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, line_no) = 1),
newest AS (SELECT max(snapshot_date) AS day FROM facility_listing),
pairs AS (SELECT c.id, o.id AS other, {_km_sql('c.lat', 'c.lon', 'o.lat', 'o.lon')} AS km
          FROM last c JOIN last o ON c.type = o.type
          WHERE c.snapshot_date < (SELECT day FROM newest) AND o.snapshot_date = (SELECT day FROM newest)),
near AS (SELECT id, min(km) AS km, arg_min(other, (km, other)) AS other FROM pairs WHERE km IS NOT NULL GROUP BY id)
SELECT id AS facility_id, snapshot_date AS last_seen, type AS facility_type, km AS nearest_km, other AS nearest_id
FROM last LEFT JOIN near USING (id) WHERE snapshot_date < (SELECT day FROM newest)
"""

_STRICT_COUNTY, _STRICT_NAME = strip_white_sql("lower(COUNTY_NAME)"), strip_white_sql("lower(NAME)")

SERVICE_ACCESS_BY_COUNTY_SQL = f"""WITH {EARLIEST_COPIES.strip()},
facilities AS (SELECT {strip_white_sql('FACID')} AS id, {_STRICT_COUNTY} AS county, {_LAT} AS lat, {_LON} AS lon
               FROM (SELECT * FROM earliest WHERE FACID IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM facility_listing)
                     QUALIFY row_number() OVER (PARTITION BY FACID ORDER BY line_no) = 1)),
offers AS (SELECT DISTINCT f.*, TYPE_OF_SERVICE AS service FROM service_listing s JOIN facilities f ON {strip_white_sql('s.FACID')} = f.id
           WHERE source_file = (SELECT max(source_file) FROM service_listing) AND TYPE_OF_SERVICE IS NOT NULL),
edges AS (SELECT GEOID, r[i] AS p, r[i % len(r) + 1] AS q
          FROM (SELECT GEOID, r, unnest(range(1, len(r) + 1)) AS i FROM (SELECT GEOID, unnest(rings) AS r FROM county_boundaries))),
centres AS (SELECT GEOID, sum((p.x + q.x) * (p.x * q.y - q.x * p.y)) / (3 * sum(p.x * q.y - q.x * p.y)) AS lon,
                   sum((p.y + q.y) * (p.x * q.y - q.x * p.y)) / (3 * sum(p.x * q.y - q.x * p.y)) AS lat FROM edges GROUP BY GEOID)
SELECT GEOID, NAME, o.service AS type_of_service,
       CAST(count(DISTINCT CASE WHEN o.county = {_STRICT_NAME} THEN o.id END) AS BIGINT) AS facilities,
       min({_km_sql('c.lat', 'c.lon', 'o.lat', 'o.lon')}) AS nearest_km
FROM county_boundaries JOIN centres c USING (GEOID) CROSS JOIN offers o WHERE STATEFP = '06' GROUP BY GEOID, NAME, o.service
"""
