"""What all feeds had said about each facility by every monthly snapshot, and nothing later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreg.functions.numbers import parse_decimal
from snapreg.functions.text import county_key, strip_white, upper_status
from snapreg.operators.dedup import first_per_key
from snapreg.operators.joins import join_small
from snapreg.sources.history_feed import facility_years
from snapreg.sources.snapshots import earliest_copies, landing_dir
from snapreg.sources.tables import CROSSWALK_LINES, FACILITY_LISTING, SERVICE_LISTING, read_table


def feed_calendar(snapshots: DataFrame, services: DataFrame, landings: DataFrame) -> DataFrame:
    """Per snapshot_date: next_date, and the latest service_date and history landing no later than it.

    One row per date goes through the windows, so they stay tiny at any size of the feeds.
    """
    day = F.try_to_timestamp(F.regexp_extract("landing", r"(\d{8})$", 1), F.lit("yyyyMMdd")).cast("date")
    days = snapshots.select(F.col("snapshot_date").alias("day"), F.lit(True).alias("listed")).distinct().unionByName(
        services.select(F.col("snapshot_date").alias("day"), F.col("snapshot_date").alias("service_date")).distinct(), True).unionByName(
        landings.select(day.alias("day"), "landing").distinct(), True)
    days = days.where("day is not null").groupBy("day").agg(F.max("listed").alias("listed"), F.max("service_date").alias("service_date"),
                                                           F.max("landing").alias("landing"))
    in_order = Window.orderBy("day")
    days = days.withColumns({c: F.last(c, ignorenulls=True).over(in_order) for c in ("service_date", "landing")})
    return days.where("listed").select(F.col("day").alias("snapshot_date"), F.lead("day").over(in_order).alias("next_date"),
                                       "service_date", "landing")


def facility_month_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per monthly snapshot and facility, with its services and last yearly record as known at that date.

    Ids compare without surrounding white space.  Data dated after a row changes only
    ``listed_next``: whether the next snapshot still has the facility.
    """
    listing, services = read_table(spark, root, FACILITY_LISTING), read_table(spark, root, SERVICE_LISTING)
    lines = read_table(spark, root, CROSSWALK_LINES).where(F.col("file_name").contains("/"))
    landing = landing_dir(F.col("file_name")).alias("landing")

    rows = earliest_copies(listing).withColumn("facility_id", strip_white("FACID")).where("facility_id != ''")
    rows = first_per_key(rows, ["snapshot_date", "facility_id"], ["line_no", "source_file"]).select(
        "snapshot_date", "facility_id", F.col("FAC_TYPE_CODE").alias("facility_type"), county_key("COUNTY_NAME").alias("county"),
        upper_status("LICENSED_CERTIFIED").alias("license_status"), parse_decimal("CAPACITY", "float").alias("capacity"))
    following = F.lead("snapshot_date").over(Window.partitionBy("facility_id").orderBy("snapshot_date"))
    rows = join_small(rows.withColumn("following", following), feed_calendar(listing, services, lines.select(landing)), "snapshot_date", "left")

    offered = services.select(F.col("snapshot_date").alias("service_date"), strip_white("FACID").alias("facility_id"), "TYPE_OF_SERVICE").where(
        "facility_id != ''").groupBy("service_date", "facility_id").agg(F.array_sort(F.collect_set("TYPE_OF_SERVICE")).alias("services"))
    history = first_per_key(facility_years(lines).select("*", landing), ["landing", "facility_id"], [F.desc("year"), "file_name", "line_no"]).select(
        "landing", "facility_id", F.col("year").alias("history_year"), F.col("status").alias("history_status"),
        F.col("beds_licensed").alias("history_beds"))
    rows = rows.join(offered, ["service_date", "facility_id"], "left").join(history, ["landing", "facility_id"], "left")
    no_services = F.when(F.col("service_date").isNotNull(), F.array().cast("array<string>"))
    return rows.select(
        "snapshot_date", "facility_id", "facility_type", "county", "license_status", "capacity",
        F.coalesce("services", no_services).alias("services"), "history_year", "history_status", "history_beds",
        F.when(F.col("next_date").isNotNull(), F.col("following").eqNullSafe(F.col("next_date"))).alias("listed_next"))
