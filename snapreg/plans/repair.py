"""Give lines of the newest dump back what they lost, as other dumps know it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreg.functions.text import strip_white
from snapreg.operators.joins import join_small
from snapreg.plans.oracle_sql import EARLIEST_COPIES, strip_white_sql
from snapreg.sources.snapshots import earliest_copies, newest_dump
from snapreg.sources.tables import raw_columns

# These change over time, so an older value would be a guess.
CHANGING = ("LICENSED_CERTIFIED", "CAPACITY", "LICENSE_EXPIRATION_DATE")
COORDINATES = ("LATITUDE", "LONGITUDE")


def _present(*names: str) -> Column:
    found = F.lit(True)
    for name in names:
        found = found & (strip_white(F.coalesce(name, F.lit(""))) != "")
    return found


def ids_by_license(listing: DataFrame) -> DataFrame:
    """LICENSE_NUMBER and found_id, for every licence number that lines state with exactly one id."""
    rows = listing.where(_present("FACID", "LICENSE_NUMBER")).groupBy("LICENSE_NUMBER").agg(
        F.min(strip_white("FACID")).alias("found_id"), F.max(strip_white("FACID")).alias("last_id"))
    return rows.where("found_id = last_id").drop("last_id")


def known_values(listing: DataFrame, groups: list[tuple[str, ...]]) -> DataFrame:
    """Per id, the latest values of each group of columns, as structs v0, v1, ...; a group counts only when complete."""
    newest_first = F.struct("source_file", -F.col("line_no"))
    return listing.groupBy("_id").agg(*[
        F.max_by(F.struct(*names), F.when(_present(*names), newest_first)).alias(f"v{i}") for i, names in enumerate(groups)])


def repaired_dump(listing: DataFrame) -> DataFrame:
    """Every line of the newest dump, its missing id and values restored, and ``restored``: the columns that changed.

    Null and white space are missing.  An id comes from the only one that lines with
    the same licence number state; other values come from the latest line with the
    same id that has them.  Latitude and longitude are restored together.
    """
    columns, raw = listing.columns, raw_columns(listing)
    groups = [(c,) for c in raw if c not in ("FACID", *CHANGING, *COORDINATES)] + [COORDINATES]
    dump, copies = newest_dump(listing), earliest_copies(listing)

    # Only licences and ids of damaged lines are looked up, so few rows of the other dumps are shuffled.
    lost = dump.where(~_present("FACID") & _present("LICENSE_NUMBER")).select("LICENSE_NUMBER").distinct()
    found = ids_by_license(join_small(copies, lost, "LICENSE_NUMBER", "left_semi"))
    dump = join_small(dump, found, "LICENSE_NUMBER", "left")
    stated = F.when(_present("FACID"), F.col("FACID")).otherwise(F.coalesce("found_id", "FACID"))
    dump = dump.withColumn("_id", strip_white(stated)).withColumn("new_FACID", stated)

    damaged = F.lit(False)
    for names in groups:
        damaged = damaged | ~_present(*names)
    wanted = dump.where(damaged & (F.col("_id") != "")).select("_id").distinct()
    donors = copies.withColumn("_id", strip_white("FACID")).join(wanted, "_id", "left_semi")
    # Lines without an id match nothing; a key of their own spreads them over the tasks.
    own_key = F.when(F.col("_id") != "", F.col("_id")).otherwise(F.concat(F.lit(" "), "line_no"))
    dump = dump.withColumn("_id", F.coalesce(own_key, F.concat(F.lit(" "), "line_no"))).join(
        known_values(donors, groups), "_id", "left")

    new = {"FACID": F.col("new_FACID")}
    for i, names in enumerate(groups):
        restore = ~_present(*names) & F.col(f"v{i}").isNotNull()
        new |= {c: F.when(restore, F.col(f"v{i}.{c}")).otherwise(F.col(c)) for c in names}
    changed = F.array_compact(F.array(*[F.when(~new[c].eqNullSafe(F.col(c)), F.lit(c)) for c in columns if c in new]))
    return dump.select(*[new[c].alias(c) if c in new else F.col(c) for c in columns], changed.alias("restored"))


def _has(c: str) -> str:
    return f"coalesce({strip_white_sql(c)}, '') != ''"


_RESTORED = ("FACNAME", "FAC_TYPE_CODE", "COUNTY_NAME", "ZIP", "CITY", "ADDRESS", "CONTACT_PHONE_NUMBER", "COUNTY_CODE",
             "DISTRICT_NAME", "NPI", "LICENSE_NUMBER")
_BOTH = f"({_has('LATITUDE')} AND {_has('LONGITUDE')})"
_KNOWN = ", ".join(
    [f"arg_max({c}, (source_file, -line_no)) FILTER ({_has(c)}) AS k_{c}" for c in _RESTORED]
    + [f"arg_max({c}, (source_file, -line_no)) FILTER {_BOTH} AS k_{c}" for c in COORDINATES])
_NEW = ", ".join(
    [f"CASE WHEN {_has('d.' + c)} THEN d.{c} ELSE coalesce(k_{c}, d.{c}) END AS {c}" for c in _RESTORED]
    + [f"CASE WHEN {_has('d.LATITUDE')} AND {_has('d.LONGITUDE')} THEN d.{c} ELSE coalesce(k_{c}, d.{c}) END AS {c}" for c in COORDINATES])
REPAIRABLE = ("FACID", "FACNAME", "FAC_TYPE_CODE", "COUNTY_NAME", "ZIP", "CITY", "ADDRESS", "CONTACT_PHONE_NUMBER", "COUNTY_CODE",
          "DISTRICT_NAME", "NPI", "LICENSE_NUMBER", "LATITUDE", "LONGITUDE")

REPAIRED_VALUES_SQL = f"""WITH {EARLIEST_COPIES.strip()},
ids AS (SELECT LICENSE_NUMBER, min({strip_white_sql('FACID')}) AS found FROM earliest
        WHERE {_has('FACID')} AND {_has('LICENSE_NUMBER')} GROUP BY 1 HAVING count(DISTINCT {strip_white_sql('FACID')}) = 1),
known AS (SELECT {strip_white_sql('FACID')} AS id, {_KNOWN} FROM earliest WHERE {_has('FACID')} GROUP BY 1),
dump AS (SELECT e.*, CASE WHEN {_has('FACID')} THEN FACID ELSE coalesce(found, FACID) END AS new_id
         FROM earliest e LEFT JOIN ids USING (LICENSE_NUMBER) WHERE source_file = (SELECT max(source_file) FROM earliest)),
repaired AS (SELECT d.line_no, d.new_id AS FACID, {_NEW}
             FROM dump d LEFT JOIN known ON id = {strip_white_sql('d.new_id')})
SELECT r.line_no, {', '.join('r.' + c for c in REPAIRABLE)}, list_filter([{', '.join(
    f"CASE WHEN r.{c} IS DISTINCT FROM d.{c} THEN '{c}' END" for c in REPAIRABLE)}], lambda x: x IS NOT NULL) AS restored
FROM repaired r JOIN dump d USING (line_no)
"""
