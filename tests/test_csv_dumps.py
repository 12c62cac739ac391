"""Dated CSV dumps: columns by name, quoting, line endings and files split among tasks."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from snapreg.plans import file_branch, ingest
from snapreg.sources.csv_dumps import read_dumps
from snapreg.sources.snapshots import NoSnapshotError


def test_columns_are_matched_by_name(spark, scratch_dir):
    # Invented rows: other column orders, a byte order mark, both line endings, a repeated record, quoted line breaks.
    Path(scratch_dir, "facility_locations_20260101.csv").write_bytes(
        b'\xef\xbb\xbfFACID,FACNAME,COUNTY_NAME\r\n001," A ""b"", c",Kern\r\n001," A ""b"", c",Kern\r\n002,,""\r\n')
    Path(scratch_dir, "facility_locations_20260201.csv").write_text('COUNTY_NAME,FACID,FACNAME\nKern,003,"two\n\nlines"\n')
    Path(scratch_dir, "notes.csv").write_text("FACID\n9\n")
    rows = read_dumps(spark, scratch_dir).orderBy("source_file", "line_no").collect()
    assert [(str(r.snapshot_date), r.FACID, r.FACNAME, r.COUNTY_NAME, r.ZIP) for r in rows] == [
        ("2026-01-01", "001", ' A "b", c', "Kern", None), ("2026-01-01", "001", ' A "b", c', "Kern", None),
        ("2026-01-01", "002", None, None, None), ("2026-02-01", "003", "two\n\nlines", "Kern", None)]


def test_a_file_split_among_tasks_keeps_its_order(spark, scratch_dir):
    written = [(f"{i:05}", f"name {i}\nsecond line" if i % 7 == 0 else f"name {i}") for i in range(3000)]
    with open(f"{scratch_dir}/facility_locations_20260301.csv", "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([("FACID", "FACNAME"), *written])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = read_dumps(spark, scratch_dir).select("line_no", "FACID", "FACNAME").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.FACID, r.FACNAME) for r in sorted(rows)] == written


def test_import_feeds_the_listing_jobs(spark, scratch_dir):
    files, root = Path(scratch_dir, "files"), f"{scratch_dir}/root"
    files.mkdir()
    with pytest.raises(NoSnapshotError):
        ingest.import_dumps(spark, str(files), root)
    (files / "facility_locations_20260101.csv").write_text(
        "FACID,COUNTY_NAME,FAC_TYPE_CODE,LICENSED_CERTIFIED\n1,Kern,X,LICENSED\n2,Kern,X,PENDING\n")
    assert ingest.import_dumps(spark, str(files), root).count() == 2
    assert [tuple(r) for r in file_branch.county_summary(spark, root).collect()] == [("kern", "X", 2, 1, 50.0)]


def test_a_dump_may_be_a_folder_of_parts(spark, scratch_dir):
    # Invented rows; only the first part has the header.
    dump = Path(scratch_dir, "facility_locations_20260401.csv")
    dump.mkdir()
    (dump / "part-00000.csv").write_text('FACID,FACNAME\n1,"two\nlines"\n')
    (dump / "part-00001.csv").write_text("2,b\n3,c\n")
    Path(scratch_dir, "facility_locations_20260501.csv").write_text("FACID,FACNAME\n4,d\n")
    rows = read_dumps(spark, scratch_dir).orderBy("source_file", "line_no").collect()
    assert [(r.source_file[-8:-4], r.line_no, r.FACID, r.FACNAME) for r in rows] == [
        ("0401", 2, "1", "two\nlines"), ("0401", 4, "2", "b"), ("0401", 5, "3", "c"), ("0501", 2, "4", "d")]
