"""Landing, day-one ingest and the monthly refresh.

land_snapshots keeps each dataset's dump at most once per snapshot day
(first landing wins) in a write-once store; day_one_ingest lands, profiles,
loads and validates; monthly_refresh runs the whole chain and can be rerun
after a stop without doubling any output.  Every step writes into a folder
under the session's checkpoint folder (or one given by the caller).
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreg.operators.joins import join_small, localize_if_small
from snapreg.operators.quality import row_count_checks, run_column_tests
from snapreg.plans import crosswalk, file_branch, profile, warehouse
from snapreg.sources import store
from snapreg.sources.csv_dumps import read_dumps
from snapreg.sources.sinks import current_version, read_table_version, replace_table, stored_rows, write_csv
from snapreg.sources.snapshots import earliest_copies, newest_dump
from snapreg.sources.tables import FACILITY_LISTING, SERVICE_LISTING, read_table, table_path
from snapreg.workspace import checkpoint_root, work_dir

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "dataset string, snapshot_date date, file_name string, landed_at timestamp, rows bigint"
FEEDS = {"facility_locations": FACILITY_LISTING, "facility_services": SERVICE_LISTING}


def kept_copies(df: DataFrame) -> DataFrame:
    """Each source file's earliest-landed copy (service files have one copy each)."""
    return earliest_copies(df)


def _stored_files(spark: SparkSession, base: str) -> set[str]:
    """Source files already stored in a committed batch."""
    out: set[str] = set()
    for batch in store.complete_batches(spark, base):
        for d in store.list_dirs(spark, batch):
            name = d.rstrip("/").rsplit("/", 1)[-1]
            if name.startswith("source_file="):
                out.add(name.split("=", 1)[1])
    return out


# About how many rows a task stores, and so the most that a stored file holds.
ROWS_PER_FILE = 250_000


def land_dataset(spark: SparkSession, df: DataFrame, base: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store every not-yet-stored kept copy, partitioned by its dated file name.

    All new days go out in one write job; the job's commit marker is what
    makes them count, so a stopped write leaves nothing that counts.  The
    days, in the order of their names, are first laid end to end and cut into
    tasks of about ``rows_per_file`` rows: a large day is shared by several
    tasks, and there are at most as many files as tasks and days together.
    """
    stored = _stored_files(spark, base)
    todo = kept_copies(df)
    if stored:
        todo = todo.where(~F.col("source_file").isin(*sorted(stored)))
    sizes = todo.where("source_file is not null").groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"))
    sizes, _ = localize_if_small(sizes.withColumn("_end", F.sum("_rows").over(Window.orderBy("source_file"))))
    total = sizes.agg(F.max("_end")).first()[0]
    if total is None:
        return
    # A row's place within its day comes from its values, so a repeated task sends it to the same place.
    place = F.col("_end") - 1 - F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in todo.columns]), F.col("_rows"))
    placed = join_small(todo, sizes, "source_file", "inner").withColumn("_task", F.floor(place / rows_per_file).cast("int"))
    (placed.repartitionById(-(-total // rows_per_file), "_task").drop("_task", "_rows", "_end")
     .write.partitionBy("source_file").parquet(store.new_batch(base)))


def landed_manifest(spark: SparkSession, base: str, dataset: str) -> DataFrame:
    """Availability manifest of one dataset's committed snapshots."""
    batches = store.complete_batches(spark, base)
    if not batches:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    stored = spark.read.parquet(batches[0])
    for b in batches[1:]:
        stored = stored.unionByName(spark.read.parquet(b), allowMissingColumns=True)
    landed = F.col("landed_at") if "landed_at" in stored.columns else F.lit(None).cast("timestamp")
    return (stored.groupBy("source_file", "snapshot_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(landed).alias("landed_at"))
            .select(F.lit(dataset).alias("dataset"), "snapshot_date", F.col("source_file").alias("file_name"),
                    "landed_at", F.col("rows").cast("bigint")))


def run_landing(spark: SparkSession, root: str, landing: str) -> DataFrame:
    """Land both dump feeds into ``landing`` and return the availability manifest.

    The feeds are independent, so their write jobs run concurrently.
    """
    def land(item: tuple[str, str]) -> DataFrame:
        dataset, table = item
        base = f"{landing.rstrip('/')}/{dataset}"
        land_dataset(spark, read_table(spark, root, table), base)
        return landed_manifest(spark, base, dataset)

    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        parts = list(pool.map(land, FEEDS.items()))
    manifest = parts[0].unionByName(parts[1])
    return spark.read.parquet(replace_table(manifest, f"{landing.rstrip('/')}/_manifest"))


def land_snapshots(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Keep each dump at most once per snapshot day; report the stored snapshots."""
    return run_landing(spark, root, landing or work_dir(spark, "landing", fresh=True))


def import_dumps(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Start from the publisher's CSV files: store their rows as the listing under ``root``, then clean and summarise.

    ``root`` must not hold a listing yet.  Clean rows and the county summary
    are written to its ``file_branch`` folder; the listing rows are returned.
    """
    read_dumps(spark, folder).write.parquet(table_path(root, FACILITY_LISTING))
    file_branch.write_file_branch(spark, root, f"{root.rstrip('/')}/file_branch")
    return read_table(spark, root, FACILITY_LISTING)


def parsed_history(spark: SparkSession, root: str) -> DataFrame:
    """The newest history landing parsed once and checkpointed for reuse in one run."""
    checkpoint_root(spark)
    return crosswalk.newest_records(spark, root).checkpoint()


def load_tables(spark: SparkSession, root: str, out: str, run_ts: datetime,
                records: DataFrame | None = None) -> dict[str, int | None]:
    """Replace both raw tables, also under their names in SQL; rows loaded per table (None when it could not load)."""
    counts: dict[str, int | None] = {}
    records = parsed_history(spark, root) if records is None else records
    jobs: dict[str, Callable[[], DataFrame]] = {
        warehouse.RAW_FACILITIES: lambda: warehouse.raw_facilities(spark, root, run_ts),
        crosswalk.RAW_HISTORY: lambda: crosswalk.raw_history(spark, root, run_ts, records),
    }
    for name, build in jobs.items():
        try:
            counts[name] = stored_rows(spark, replace_table(build(), f"{out.rstrip('/')}/{name}", name))
        except (ValueError, RuntimeError) as exc:
            log.warning("loading %s failed: %s", name, exc)
            counts[name] = None
    # Malformed history-feed records are kept, with file and line numbers.
    replace_table(crosswalk.crosswalk_quarantine(spark, root, records),
                  f"{out.rstrip('/')}/{crosswalk.RAW_HISTORY}_quarantine")
    return counts


def load_report(spark: SparkSession, counts: dict[str, int | None]) -> DataFrame:
    """Rows loaded per table (0 when a table could not load) and their total."""
    rows = [(name, int(n or 0)) for name, n in counts.items()]
    rows.append(("total", sum(n for _, n in rows)))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint")


def load_and_validate(spark: SparkSession, root: str, out: str,
                      run_ts: datetime | None = None) -> tuple[DataFrame, DataFrame, bool]:
    """Load both raw tables, then validate: (load report, checks, verdict)."""
    counts = load_tables(spark, root, out, file_branch.run_instant(run_ts))
    checks = row_count_checks(spark, counts)
    ok = all(n is not None and n > 0 for n in counts.values())
    if not ok:
        log.warning("load validation failed: %s", counts)
    return load_report(spark, counts), checks, ok


def day_one_ingest(spark: SparkSession, root: str, out: str | None = None,
                   run_ts: datetime | None = None) -> DataFrame:
    """Land, profile, load and validate; one row per dataset with the load outcome."""
    out = out or work_dir(spark, "day_one", fresh=True)
    run_ts = file_branch.run_instant(run_ts)
    run_landing(spark, root, f"{out}/landing")
    records = parsed_history(spark, root)
    # One step after the other: a step that raises ends the run before anything later is written.
    replace_table(profile.profile_datasets(spark, root, records), f"{out}/profile")
    replace_table(profile.top_value_counts(spark, root, records=records), f"{out}/top_values")
    counts = load_tables(spark, root, f"{out}/warehouse", run_ts, records)
    checks = [(name, n or 0) for name, n in counts.items()]
    ok = all(n > 0 for _, n in checks)
    if not ok:
        log.warning("load validation failed: %s", checks)
    latest = {r["dataset"]: r["latest_name"] for r in profile.latest_snapshot(spark, root).collect()}
    mapped = {"facility_locations": warehouse.RAW_FACILITIES, "across_time": crosswalk.RAW_HISTORY}
    rows = []
    for dataset in profile.DATASETS:
        if dataset in mapped:
            n = counts.get(mapped[dataset]) or 0
            rows.append((dataset, latest.get(dataset), True, int(n), n > 0))
        else:
            rows.append((dataset, latest.get(dataset), False, None, None))
    return spark.createDataFrame(rows, "dataset string, latest_name string, loaded boolean, "
                                       "rows_loaded bigint, passed boolean")


def _step(spark: SparkSession, marker: str, action: Callable[[], None], retries: int = 1) -> None:
    """Run a step unless its marker exists; retry once; mark it done."""
    if store.exists(spark, marker):
        return
    for attempt in range(retries + 1):
        try:
            action()
            break
        except Exception:
            if attempt == retries:
                raise
            log.warning("step %s failed, retrying once", marker)
    store.write_text(spark, marker, "done")


def monthly_refresh(spark: SparkSession, root: str, out: str | None = None,
                    run_ts: datetime | None = None) -> DataFrame:
    """One monthly run: land, load, validate, transform, models, tests.

    Each step writes whole tables under ``out`` and then a done-marker that
    belongs to the newest snapshots of all feeds; a rerun after a stop skips
    finished steps, so nothing is written twice, and a new month runs them all.
    Only the newest snapshot is processed (no backfill).
    """
    out = (out or work_dir(spark, "monthly_refresh", fresh=True)).rstrip("/")
    run_ts = file_branch.run_instant(run_ts)
    newest = sorted(f"{r['dataset']}={r['latest_name']}" for r in profile.latest_snapshot(spark, root).collect())
    steps = f"{out}/_steps/{hashlib.sha256('|'.join(newest).encode()).hexdigest()[:16]}"
    tables = f"{out}/tables"

    def land() -> None:
        run_landing(spark, root, f"{out}/landing")

    def load() -> None:
        failed = [name for name, n in load_tables(spark, root, tables, run_ts).items() if n is None]
        if failed:
            raise RuntimeError(f"loading failed: {', '.join(failed)}")

    def table(name: str) -> DataFrame:
        return read_table_version(spark, f"{tables}/{name}")

    def rows_in(name: str) -> int:
        folder = current_version(spark, f"{tables}/{name}")
        return stored_rows(spark, folder) if folder else 0

    def validate() -> None:
        counts = {n: rows_in(n) for n in (warehouse.RAW_FACILITIES, crosswalk.RAW_HISTORY)}
        if not all(v > 0 for v in counts.values()):
            log.warning("load validation failed: %s", counts)

    def transform() -> None:
        dump = newest_dump(read_table(spark, root, FACILITY_LISTING))
        replace_table(file_branch.clean_rows(dump, run_ts), f"{tables}/facilities_clean")
        clean = table("facilities_clean")
        write_csv(clean, f"{out}/csv/facilities_clean")
        replace_table(file_branch.summarize_county_type(clean), f"{tables}/county_summary")
        write_csv(table("county_summary"), f"{out}/csv/county_summary")

    def models() -> None:
        replace_table(warehouse.staging_rows(table(warehouse.RAW_FACILITIES)), f"{tables}/{warehouse.STAGING_VIEW}")
        stg = table(warehouse.STAGING_VIEW)
        stg.createOrReplaceTempView(warehouse.STAGING_VIEW)
        replace_table(warehouse.mart_rows(stg), f"{tables}/{warehouse.MART_VIEW}")
        table(warehouse.MART_VIEW).createOrReplaceTempView(warehouse.MART_VIEW)
        first, second = warehouse.example_models(spark)
        replace_table(first, f"{tables}/first_model")
        replace_table(second, f"{tables}/second_model")

    def tests() -> None:
        models_ = {name: table(name) for name in
                   (warehouse.STAGING_VIEW, warehouse.MART_VIEW, "first_model", "second_model")}
        warehouse.record_tests(run_column_tests(models_, warehouse.DECLARED_TESTS), tables)

    for name, action in [("land", land), ("load", load), ("validate", validate), ("transform", transform),
                         ("models", models), ("tests", tests)]:
        _step(spark, f"{steps}/{name}", action)

    names = [warehouse.RAW_FACILITIES, crosswalk.RAW_HISTORY, "facilities_clean", "county_summary",
             warehouse.STAGING_VIEW, warehouse.MART_VIEW, "first_model", "second_model", "data_test_results"]
    counts = [(n, rows_in(n)) for n in names]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Reference SQL (DuckDB): the availability manifest after landing.
LAND_SNAPSHOTS_SQL = """
WITH f AS (SELECT source_file, snapshot_date, landed_at, count(*) AS rows FROM facility_listing GROUP BY 1, 2, 3),
k AS (SELECT * FROM f WHERE landed_at = (SELECT min(landed_at) FROM f f2 WHERE f2.source_file = f.source_file))
SELECT 'facility_locations' AS dataset, snapshot_date, source_file AS file_name, landed_at, CAST(rows AS BIGINT) AS rows
FROM k
UNION ALL
SELECT 'facility_services', snapshot_date, source_file, CAST(NULL AS TIMESTAMPTZ), CAST(count(*) AS BIGINT)
FROM service_listing GROUP BY 2, 3
"""
