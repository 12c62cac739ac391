"""Shared pieces of the DuckDB reference SQL that tests compare jobs with.

Each job's reference query is a constant beside the job's code; these
fragments hold the common steps (newest copy, clean rows) written once.
"""

from snapreg.functions.numbers import DECIMAL_PATTERN

# Unicode white space, as a character class for the RE2 engine.
WS_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_white_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


DECIMAL_RE = DECIMAL_PATTERN


def parse_decimal_sql(expr: str, dtype: str = "FLOAT") -> str:
    s = strip_white_sql(expr)
    return f"CASE WHEN regexp_matches({s}, '{DECIMAL_RE}') THEN CAST({s} AS {dtype}) END"


def rate_sql(part: str, whole: str, places: int = 2) -> str:
    scale = 10 ** places
    return (f"CASE WHEN ({whole}) = 0 THEN NULL ELSE "
            f"CAST((CAST({part} AS BIGINT) * {200 * scale} + CAST({whole} AS BIGINT)) // "
            f"(2 * CAST({whole} AS BIGINT)) AS DOUBLE) / {scale} END")


NEWEST_COPY = """
newest AS (
  SELECT * FROM facility_listing
  WHERE source_file = (SELECT max(source_file) FROM facility_listing)
    AND landed_at = (SELECT min(landed_at) FROM facility_listing
                     WHERE source_file = (SELECT max(source_file) FROM facility_listing))
)"""

EARLIEST_COPIES = """
earliest AS (
  SELECT l.* FROM facility_listing l
  JOIN (SELECT source_file, min(landed_at) AS landed_at FROM facility_listing GROUP BY source_file) f
    ON l.source_file = f.source_file AND l.landed_at = f.landed_at
)"""

CLEAN = f"""
clean AS (
  SELECT FACID AS facility_id, FACNAME AS facility_name, FAC_TYPE_CODE AS facility_type,
         trim(lower(COUNTY_NAME), ' ') AS county, ZIP AS zip_code, CITY AS city,
         ADDRESS AS address, upper(LICENSED_CERTIFIED) AS license_status,
         {parse_decimal_sql('CAPACITY')} AS capacity,
         CONTACT_PHONE_NUMBER AS phone, COUNTY_CODE AS county_code
  FROM (SELECT *, row_number() OVER (PARTITION BY FACID ORDER BY line_no) AS rn
        FROM newest WHERE FACID IS NOT NULL)
  WHERE rn = 1
)"""

WITH_CLEAN = f"WITH {NEWEST_COPY.strip()},\n{CLEAN.strip()}\n"
