"""Stored-state jobs: reruns change nothing, stops resume, streams ignore arrival order."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from oracle import assert_same
from snapreg.plans import current_table, history_store, ingest
from snapreg.sources import store
from snapreg.streaming import monitors


def test_landing_twice_keeps_first_store(spark, sf001, scratch_dir):
    first = sorted(tuple(r) for r in ingest.land_snapshots(spark, sf001, scratch_dir).collect())
    batches = store.complete_batches(spark, f"{scratch_dir}/facility_locations")
    again = sorted(tuple(r) for r in ingest.land_snapshots(spark, sf001, scratch_dir).collect())
    assert first == again
    assert store.complete_batches(spark, f"{scratch_dir}/facility_locations") == batches


def test_upsert_resumes_after_stop(spark, sf001, scratch_dir):
    listing = spark.read.parquet(f"{sf001}/facility_listing.parquet")
    dates = sorted(r[0] for r in listing.select("snapshot_date").distinct().collect())
    # Stop after the first half of the months, then resume over all of them.
    current_table.merge_snapshots(spark, listing.where(F.col("snapshot_date") <= dates[5]), scratch_dir,
                                  one_by_one=True)
    n_versions = len(current_table.stored_versions(spark, scratch_dir))
    latest = current_table.merge_snapshots(spark, listing, scratch_dir, one_by_one=True)
    assert len(current_table.stored_versions(spark, scratch_dir)) == n_versions + len(dates) - 6
    again = current_table.merge_snapshots(spark, listing, scratch_dir)
    assert again == latest
    assert_same(spark.read.parquet(latest), sf001, current_table.UPSERT_CURRENT_FACILITIES_SQL)


def _scrambled_copy(spark, root, n_files=9):
    """The listing rewritten as many files in random row order, so streams see lines out of order."""
    out = tempfile.mkdtemp(prefix="snapreg-scrambled-")
    df = spark.read.parquet(f"{root}/facility_listing.parquet")
    df.withColumn("_r", F.rand(11)).repartition(n_files, "_r").sortWithinPartitions("_r").drop("_r") \
        .write.parquet(f"{out}/facility_listing.parquet")
    for name in ("service_listing", "crosswalk_lines", "county_boundaries", "boundary_archives"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    return out


def test_streams_ignore_arrival_order(spark, sf001):
    root = _scrambled_copy(spark, sf001)
    for job, sql in [(monitors.stream_snapshot_counts, monitors.STREAM_SNAPSHOT_COUNTS_SQL),
                     (monitors.stream_quality_monitor, monitors.STREAM_QUALITY_MONITOR_SQL),
                     (monitors.stream_current_facilities, monitors.STREAM_CURRENT_FACILITIES_SQL),
                     (monitors.stream_daily_landings, monitors.STREAM_DAILY_LANDINGS_SQL)]:
        assert_same(job(spark, root, files_per_trigger=2), sf001, sql)


def test_stream_restart_neither_loses_nor_doubles(spark, sf001, scratch_dir):
    root = _scrambled_copy(spark, sf001, n_files=6)
    # The second run reuses the first run's checkpoint: every file is already
    # committed, so nothing is read twice.
    a = monitors.stream_quality_monitor(spark, root, work=scratch_dir, files_per_trigger=1)
    rows_a = sorted(tuple(r) for r in a.collect())
    b = monitors.stream_quality_monitor(spark, root, work=scratch_dir, files_per_trigger=1)
    assert sorted(tuple(r) for r in b.collect()) == rows_a


def test_monthly_refresh_rerun_gives_same_counts(spark, sf001, scratch_dir):
    first = dict(tuple(r) for r in ingest.monthly_refresh(spark, sf001, scratch_dir).collect())
    again = dict(tuple(r) for r in ingest.monthly_refresh(spark, sf001, scratch_dir).collect())
    assert first == again
    assert first["first_model"] == 2 and first["second_model"] == 1 and first["data_test_results"] == 11


def test_day_one_reports_each_feed(spark, sf001, scratch_dir):
    rows = {r.dataset: r for r in ingest.day_one_ingest(spark, sf001, scratch_dir).collect()}
    assert rows["facility_services"].loaded is False and rows["facility_services"].rows_loaded is None
    assert rows["facility_locations"].passed and rows["across_time"].passed
    assert rows["facility_locations"].latest_name == max(
        r[0] for r in spark.read.parquet(f"{sf001}/facility_listing.parquet").select("source_file").collect())


def test_history_extends_without_rewriting(spark, sf001, scratch_dir):
    from snapreg.plans import history, history_store
    listing = spark.read.parquet(f"{sf001}/facility_listing.parquet")
    dates = sorted(r[0] for r in listing.select("snapshot_date").distinct().collect())
    history_store.extend_history(spark, listing.where(F.col("snapshot_date") <= dates[6]), scratch_dir)
    closed_before = store.complete_batches(spark, f"{scratch_dir}/closed")
    history_store.extend_history(spark, listing, scratch_dir)
    history_store.extend_history(spark, listing, scratch_dir)  # reprocessing changes nothing
    assert store.complete_batches(spark, f"{scratch_dir}/closed")[:len(closed_before)] == closed_before
    got = sorted(tuple(r) for r in history_store.stored_history(spark, scratch_dir).collect())
    want = sorted(tuple(r) for r in history.facility_history_scd2(spark, sf001).collect())
    assert got == want


def test_load_report_and_quarantines(spark, sf001, scratch_dir):
    from snapreg.plans import file_branch
    report, checks, ok = ingest.load_and_validate(spark, sf001, scratch_dir)
    rows = dict(tuple(r) for r in report.collect())
    assert ok and rows["total"] == rows["raw_facility_locations"] + rows["raw_across_time_summary"]
    assert {r.table_name: r.passed for r in checks.collect()} == {"raw_facility_locations": True,
                                                                  "raw_across_time_summary": True}
    folder, good = file_branch.write_quarantine(spark, sf001, scratch_dir)
    bad = spark.read.parquet(folder)
    assert bad.count() == file_branch.quarantine_rows(spark, sf001).count()
    dump = spark.read.parquet(f"{sf001}/facility_listing.parquet")
    newest = dump.agg(F.max("source_file")).first()[0]
    first = dump.where(F.col("source_file") == newest).agg(F.min("landed_at")).first()[0]
    assert good.count() + bad.count() == dump.where(
        (F.col("source_file") == newest) & (F.col("landed_at") == first)).count()


def test_catch_up_equals_one_by_one(spark, sf001, scratch_dir):
    listing = spark.read.parquet(f"{sf001}/facility_listing.parquet")
    dates = sorted(r[0] for r in listing.select("snapshot_date").distinct().collect())
    one = current_table.merge_snapshots(spark, listing, f"{scratch_dir}/one", one_by_one=True)
    # Stop after four months, then catch up on the rest in one pass.
    current_table.merge_snapshots(spark, listing.where(F.col("snapshot_date") <= dates[3]), f"{scratch_dir}/all")
    both = current_table.merge_snapshots(spark, listing, f"{scratch_dir}/all")
    a = sorted(tuple(r) for r in spark.read.parquet(one).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(both).collect())
    assert a == b


def test_streams_take_up_files_that_land_after_a_stop(spark, sf001, scratch_dir):
    listing, root = spark.read.parquet(f"{sf001}/facility_listing.parquet"), tempfile.mkdtemp(prefix="snapreg-landing-")
    jobs = [(monitors.stream_snapshot_counts, monitors.STREAM_SNAPSHOT_COUNTS_SQL),
            (monitors.stream_quality_monitor, monitors.STREAM_QUALITY_MONITOR_SQL),
            (monitors.stream_current_facilities, monitors.STREAM_CURRENT_FACILITIES_SQL)]
    for part in (F.col("line_no") % 3 != 1, F.col("line_no") % 3 == 1):
        listing.where(part).write.mode("append").parquet(f"{root}/facility_listing.parquet")
        got = [job(spark, root, work=f"{scratch_dir}/{job.__name__}") for job, _ in jobs]
    for df, (_, sql) in zip(got, jobs):
        assert_same(df, sf001, sql)


def test_a_late_snapshot_changes_nothing_in_the_end(spark, sf0001, scratch_dir):
    listing = spark.read.parquet(f"{sf0001}/facility_listing.parquet")
    dates = sorted(r[0] for r in listing.select("snapshot_date").distinct().collect())
    for hold_back in (dates[3], dates[0]):
        late, ordered = f"{scratch_dir}/late-{hold_back}", f"{scratch_dir}/ordered-{hold_back}"
        rest = listing.where(F.col("snapshot_date") != F.lit(hold_back))
        current_table.merge_snapshots(spark, rest, late)
        got = spark.read.parquet(current_table.merge_snapshots(spark, listing, late))
        want = spark.read.parquet(current_table.merge_snapshots(spark, listing, ordered))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
        history_store.extend_history(spark, rest, f"{late}/history")
        history_store.extend_history(spark, listing, f"{late}/history")
        history_store.extend_history(spark, listing, f"{ordered}/history")
        assert sorted(map(str, history_store.stored_history(spark, f"{late}/history").collect())) == sorted(
            map(str, history_store.stored_history(spark, f"{ordered}/history").collect()))


def test_written_county_summary_equals_the_query(spark, data_root, scratch_dir):
    from snapreg.plans import file_branch
    from snapreg.sources.sinks import read_csv
    root = f"{data_root}/sf0.1"  # addresses here hold line breaks
    want = file_branch.county_summary(spark, root)
    got = read_csv(spark, file_branch.write_file_branch(spark, root, scratch_dir)["county_summary"], schema=want.schema)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_large_day_is_stored_by_several_tasks(spark, scratch_dir):
    day = F.when(F.col("id") < 2000, "d_20260101.csv").otherwise(F.concat(F.lit("d_2026020"), F.col("id") % 3, F.lit(".csv")))
    rows = spark.range(2030).select(day.alias("source_file"), F.lit(1).alias("line_no"), "id")
    ingest.land_dataset(spark, rows, scratch_dir, rows_per_file=200)
    stored = spark.read.parquet(*store.complete_batches(spark, scratch_dir))
    assert stored.select(*rows.columns).exceptAll(rows).isEmpty() and stored.count() == 2030
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) < 300 and len(sizes) <= 15
