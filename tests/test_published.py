"""Jobs that store their results: what they write, under which names, and what a second run changes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from snapreg.plans import crosswalk, feed_comparison, file_branch, ingest, landing_history, published, warehouse
from snapreg.sources import store
from snapreg.sources.sinks import current_version, read_csv, read_table_version, replace_table, stored_rows


def test_loaded_tables_are_selectable_by_name(spark, sf001, sf0001, scratch_dir):
    loaded = published.load_raw_tables(spark, sf001, scratch_dir).count()
    assert loaded == spark.sql(f"SELECT * FROM {warehouse.RAW_FACILITIES}").count() == warehouse.raw_facilities(spark, sf001).count()
    history = spark.table(crosswalk.RAW_HISTORY).count()
    report = {r.table_name: r.rows_loaded for r in read_table_version(spark, f"{scratch_dir}/load_report").collect()}
    assert report == {warehouse.RAW_FACILITIES: loaded, crosswalk.RAW_HISTORY: history, "total": loaded + history}
    smaller = published.load_raw_tables(spark, sf0001, scratch_dir).count()
    assert smaller == spark.table(warehouse.RAW_FACILITIES).count() != loaded


def test_rows_are_counted_while_they_are_written(spark, scratch_dir):
    for rows in (spark.range(1000).repartition(7), spark.range(5).where("false")):
        folder = replace_table(rows, f"{scratch_dir}/t")
        assert stored_rows(spark, folder) == spark.read.parquet(folder).count() == int(store.read_text(spark, f"{folder}/_rows"))
    spark.range(3).write.parquet(f"{scratch_dir}/plain")
    assert stored_rows(spark, f"{scratch_dir}/plain") == 3


def test_file_branch_jobs_write_their_csv(spark, sf001, scratch_dir):
    summary = published.county_summary(spark, sf001, scratch_dir)
    assert_same(summary, sf001, file_branch.COUNTY_SUMMARY_SQL)
    written = read_csv(spark, current_version(spark, f"{scratch_dir}/county_summary"), schema=summary.schema)
    assert sorted(map(str, written.collect())) == sorted(map(str, summary.collect()))
    assert published.clean_facilities(spark, sf001, scratch_dir).count() == read_csv(
        spark, current_version(spark, f"{scratch_dir}/facilities_clean"), multi_line=True).count()


def test_quarantine_and_passing_lines_make_up_the_dump(spark, sf001, scratch_dir):
    assert_same(published.quarantine_rows(spark, sf001, scratch_dir), sf001, file_branch.QUARANTINE_ROWS_SQL)
    parts = [read_table_version(spark, f"{scratch_dir}/{n}").count() for n in ("quarantined_lines", "passed_lines")]
    assert min(parts) > 0 and sum(parts) == warehouse.raw_facilities(spark, sf001).count()


def test_history_load_quarantines_malformed_records(spark, sf001, scratch_dir):
    loaded = published.load_crosswalk(spark, sf001, scratch_dir)
    assert loaded.count() == crosswalk.raw_history(spark, sf001).count()
    bad = read_table_version(spark, f"{scratch_dir}/{crosswalk.RAW_HISTORY}_quarantine")
    assert bad.count() == crosswalk.crosswalk_quarantine(spark, sf001).count()
    # Made-up feed lines whose header names collide once normalised.
    spark.createDataFrame([("d/across_time_20260101/part-0.csv", 1, "A B,a-b")], "file_name string, line_no bigint, line string").write.parquet(
        f"{scratch_dir}/crosswalk_lines.parquet")
    with pytest.raises(ValueError):
        published.load_crosswalk(spark, scratch_dir, scratch_dir)


def test_test_results_are_recorded_with_a_verdict(spark, sf001, scratch_dir):
    results = warehouse.data_tests(spark, sf001, scratch_dir).collect()
    verdict = read_table_version(spark, f"{scratch_dir}/data_test_verdict").first()
    passed = sum(r.passed for r in results)
    assert tuple(verdict) == (passed, len(results), False) and passed < len(results)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_history_matches_duckdb(spark, data_root, scale, scratch_dir):
    root = f"{data_root}/{scale}"
    log = landing_history.snapshot_landing_manifest_history(spark, root, scratch_dir)
    assert_same(log, root, landing_history.LANDING_HISTORY_SQL)
    batches = store.complete_batches(spark, f"{scratch_dir}/_runs")
    again = landing_history.snapshot_landing_manifest_history(spark, root, scratch_dir)
    assert store.complete_batches(spark, f"{scratch_dir}/_runs") == batches and again.count() == log.count()
    last = again.where(F.col("run_day") == again.agg(F.max("run_day")).first()[0])
    landed = ingest.land_snapshots(spark, root, scratch_dir)
    assert sorted(map(str, last.select("dataset", "snapshot_date", "rows").collect())) == sorted(
        map(str, landed.select("dataset", "snapshot_date", "rows").collect()))


def test_earlier_runs_stay_as_they_were(spark, scratch_dir):
    schema = "dataset string, snapshot_date date, file_name string, landed_at timestamp, rows bigint"
    rows = [("f", "2026-01-05", "a.csv", "2026-01-05 23:59:59", 3), ("f", "2026-02-05", "b.csv", "2026-03-01 00:00:00", 4),
            ("s", "2026-01-06", "c.csv", None, 5)]
    manifest = spark.createDataFrame([(d, None, f, None, n) for d, _, f, _, n in rows], schema).drop("snapshot_date", "landed_at").join(
        spark.createDataFrame([(f, s, at) for _, s, f, at, _ in rows], "file_name string, s string, at string")
        .selectExpr("file_name", "date(s) as snapshot_date", "timestamp(at) as landed_at"), "file_name")
    days = spark.sql("SELECT explode(array(date'2026-01-05', date'2026-01-06', date'2026-03-01')) AS run_day")
    landing_history.record_runs(manifest.where("file_name != 'b.csv'"), days.where("run_day < '2026-02-01'"), scratch_dir)
    log = landing_history.record_runs(manifest.withColumn("rows", F.lit(9).cast("bigint")), days, scratch_dir)
    assert sorted((str(r.run_day), r.file_name, r.rows) for r in log.collect()) == [
        ("2026-01-05", "a.csv", 3), ("2026-01-06", "a.csv", 3), ("2026-01-06", "c.csv", 5),
        ("2026-03-01", "a.csv", 9), ("2026-03-01", "b.csv", 9), ("2026-03-01", "c.csv", 9)]


def test_names_follow_the_newest_load(spark, sf0001, scratch_dir):
    feed_comparison.bed_count_gaps(spark, sf0001, scratch_dir)
    folder = current_version(spark, f"{scratch_dir}/{warehouse.RAW_FACILITIES}")
    assert {Path(f).parent.name for f in spark.table(warehouse.RAW_FACILITIES).inputFiles()} == {Path(folder).name}
