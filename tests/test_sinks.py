"""CSV and table writers round-trip exactly and never overwrite."""

from __future__ import annotations

from snapreg.sources import store
from snapreg.sources.sinks import current_version, read_csv, read_table_version, replace_table, write_csv


def test_csv_round_trip_is_lossless(spark, scratch_dir):
    # Made-up values covering the awkward cases of the landed dumps.
    rows = [("1", 'Quiet "Oak" Care, LLC', " padded ", None),
            ("2", "", "line one\nline two", "x"),
            ("3", None, "tab\there", "")]
    df = spark.createDataFrame(rows, "id string, name string, note string, extra string")
    folder = write_csv(df, f"{scratch_dir}/t")
    back = read_csv(spark, folder, multi_line=True, schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_replace_keeps_old_versions(spark, scratch_dir):
    a = replace_table(spark.range(3), f"{scratch_dir}/tbl")
    b = replace_table(spark.range(5), f"{scratch_dir}/tbl")
    assert a != b and store.is_complete(spark, a) and store.is_complete(spark, b)
    assert current_version(spark, f"{scratch_dir}/tbl").endswith(b.rsplit("/", 1)[-1])
    assert read_table_version(spark, f"{scratch_dir}/tbl").count() == 5
    assert spark.read.parquet(a).count() == 3
