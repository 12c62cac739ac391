"""Writers for result tables.

A table is a folder of versions: replacing it writes a new version folder
(named so that name order is write order) and readers take the newest one
whose write committed.  Nothing is ever deleted or overwritten, so a stopped
write cannot damage the version before it.

CSV output is a folder of part files with a header, quoting like the common
CSV dialect: quotes are doubled, nothing is trimmed and an empty string
stays an empty quoted field.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapreg.sources import store

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading keeps the write's distinction: an unquoted empty field is null,
# a quoted empty field ("") is the empty string.  The null marker is a
# character that never occurs in the text, so "" is not mistaken for it.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Written after the commit marker; a version without it is counted when asked.
ROWS_FILE = "_rows"


def new_version(path: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{path.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:12]}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder of a table, or None."""
    versions = [d for d in store.complete_batches(spark, path) if d.rstrip("/").rsplit("/", 1)[-1].startswith("v-")]
    return versions[-1] if versions else None


def replace_table(df: DataFrame, path: str, name: str | None = None) -> str:
    """Replace a Parquet table's schema and rows with a new version; returns its folder.

    The rows are counted while they are written.  With ``name``, SQL and
    ``spark.table`` read the new version under that name from then on.
    """
    folder, counted = new_version(path), Observation()
    df.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
    store.write_text(df.sparkSession, f"{folder}/{ROWS_FILE}", str(counted.get["rows"]))
    if name:
        # One catalogue entry changes, so no reader sees a mix of two versions.
        df.sparkSession.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{folder}`")
    return folder


def stored_rows(spark: SparkSession, folder: str) -> int:
    """How many rows a table version holds, as counted by its write."""
    text = store.read_text(spark, f"{folder.rstrip('/')}/{ROWS_FILE}")
    return spark.read.parquet(folder).count() if text is None else int(text)


def read_table_version(spark: SparkSession, path: str) -> DataFrame:
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(folder)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Replace the CSV table at ``path`` with ``df`` as a new version folder."""
    out = df.coalesce(1) if single_file else df
    folder = new_version(path)
    out.write.options(**CSV_OPTIONS).csv(folder)
    return folder


def read_csv(spark: SparkSession, path: str, multi_line: bool = False, schema=None) -> DataFrame:
    """Read a CSV folder (or any landed CSV) as text columns."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
