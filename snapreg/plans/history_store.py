"""Versioned facility history kept up to date one snapshot at a time.

The stored history has two parts:

* closed versions, appended as immutable batches and never rewritten;
* the head: one row per facility id ever seen with its latest version
  number, its dates, whether that version is still open and, for open
  versions, the facility's state; the head is replaced (as a new version
  folder named after the snapshot date) on every extension.

Extending with snapshot date d compares each open version with the id's
dedup row of d: same state keeps it open, a different state closes it at d
and opens version + 1, absence closes it at d; ids without an open version
that appear in d open version + 1.  Closed versions plus the open head rows
equal the batch facility_history_scd2 result.

A snapshot already in the history is skipped, so reprocessing changes nothing.
One that lands late changes versions already closed, so the history is then
built anew from all snapshots, as another generation beside the old one; a
generation replaces the earlier ones once it holds more snapshots.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.plans.history import TRACKED, compared_columns, dedup_rows
from snapreg.sources import store
from snapreg.sources.snapshots import earliest_copies

_HEAD = re.compile(r"/head/v-(\d{4}-\d{2}-\d{2})-[0-9a-f]+$")


def _generation(spark: SparkSession, base: str) -> str:
    """The generation folder with the most snapshots; of equals the newest."""
    folders = store.list_dirs(spark, f"{base}/generations")
    return max(folders, key=lambda g: (len(_head_versions(spark, g)), g), default=f"{base}/generations/000000")


def _head_versions(spark: SparkSession, base: str) -> list[tuple[str, str]]:
    out = []
    for d in store.complete_batches(spark, f"{base}/head"):
        m = _HEAD.search(d.rstrip("/"))
        if m:
            out.append((m.group(1), d))
    return sorted(out)


def _same_state(cols: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"h_{c}").eqNullSafe(F.col(f"s_{c}"))
    return cond


def extend_once(head: DataFrame | None, snap: DataFrame, date, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(new head, versions closed at ``date``) after one snapshot."""
    d = F.lit(date).cast("date")
    s = snap.select("FACID", *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_in"))
    if head is None:
        new_head = s.select("FACID", F.lit(1).alias("version"), d.alias("valid_from"), F.lit(True).alias("is_open"),
                            *[F.col(f"s_{c}").alias(c) for c in cols])
        empty = new_head.limit(0).select("FACID", "version", "valid_from", d.alias("valid_to"), *TRACKED)
        return new_head, empty
    h = head.select("FACID", "version", "valid_from", "is_open", *[F.col(c).alias(f"h_{c}") for c in cols])
    j = h.join(s, "FACID", "full_outer")
    present = F.col("_in").isNotNull()
    was_open = F.coalesce(F.col("is_open"), F.lit(False))
    keeps = was_open & present & _same_state(cols)
    closes = was_open & ~keeps
    opens = present & ~keeps
    closed = j.where(closes).select("FACID", "version", "valid_from", d.alias("valid_to"),
                                    *[F.col(f"h_{c}").alias(c) for c in TRACKED])
    version = F.when(opens, F.coalesce(F.col("version"), F.lit(0)) + 1).otherwise(F.col("version"))
    new_head = j.select(
        "FACID", version.cast("int").alias("version"),
        F.when(opens, d).otherwise(F.col("valid_from")).alias("valid_from"),
        present.alias("is_open"),
        *[F.when(present, F.col(f"s_{c}")).alias(c) for c in cols])
    return new_head, closed


def extend_history(spark: SparkSession, listing: DataFrame, base: str) -> str | None:
    """Extend the stored history with every snapshot that it lacks."""
    root = base.rstrip("/")
    base = _generation(spark, root)
    heads = _head_versions(spark, base)
    landed = listing.select("snapshot_date").where("snapshot_date is not null").distinct().collect()
    missing = {r[0].isoformat() for r in landed} - {d for d, _ in heads}
    if heads and missing and min(missing) < heads[-1][0]:
        base = f"{root}/generations/{len(store.list_dirs(spark, f'{root}/generations')):06d}"
        heads = []
    done = heads[-1][0] if heads else None
    cols = compared_columns(listing)
    head = spark.read.parquet(heads[-1][1]) if heads else None
    todo = listing if done is None else listing.where(F.col("snapshot_date") > F.lit(done).cast("date"))
    dates = [r["snapshot_date"] for r in todo.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    if dates:
        staged = f"{base}/_staged-{uuid.uuid4().hex}"
        dedup_rows(earliest_copies(todo, by="snapshot_date")).select("snapshot_date", "FACID", *cols) \
            .sortWithinPartitions("snapshot_date").write.parquet(staged)
        pending = spark.read.parquet(staged)
        for d in dates:
            new_head, closed = extend_once(head, pending.where(F.col("snapshot_date") == F.lit(d)), d, cols)
            # The closed batch and the head share a token; a closed batch
            # counts only once its head has committed.
            token = uuid.uuid4().hex
            closed.write.parquet(f"{base}/closed/b-{d.isoformat()}-{token}")
            folder = f"{base}/head/v-{d.isoformat()}-{token}"
            new_head.write.parquet(folder)
            head = spark.read.parquet(folder)
    heads = _head_versions(spark, base)
    return heads[-1][1] if heads else None


CLOSED_SCHEMA = ("FACID string, version int, valid_from date, valid_to date, "
                 + ", ".join(f"{c} string" for c in TRACKED))


def stored_history(spark: SparkSession, base: str) -> DataFrame:
    """Closed versions plus open head rows, in the facility_history_scd2 layout."""
    base = _generation(spark, base.rstrip("/"))
    heads = _head_versions(spark, base)
    if not heads:
        raise FileNotFoundError(f"no stored history under {base}")
    tokens = {folder.rstrip("/").rsplit("-", 1)[-1] for _, folder in heads}
    closed_dirs = [d for d in store.complete_batches(spark, f"{base}/closed")
                   if d.rstrip("/").rsplit("-", 1)[-1] in tokens]
    head = spark.read.parquet(heads[-1][1]).where(F.col("is_open"))
    open_rows = head.select(F.col("FACID").alias("facility_id"), F.col("version").cast("int"), "valid_from",
                            F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"), *TRACKED)
    if not closed_dirs:
        return open_rows
    closed = spark.read.schema(CLOSED_SCHEMA).parquet(*closed_dirs).select(
        F.col("FACID").alias("facility_id"), "version", "valid_from", "valid_to",
        F.lit(False).alias("is_current"), *TRACKED)
    return closed.unionByName(open_rows)
