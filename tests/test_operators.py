"""Reusable operators on small rows built here, checked against brute force."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from snapreg.operators.components import connected_components, star_edges
from snapreg.operators.dedup import first_per_key
from snapreg.operators.heavy_hitters import heavy_hitters
from snapreg.operators.quality import run_column_tests, unique_result, verdict
from snapreg.operators.scan import running_aggregate
from snapreg.plans.history import flag_copies
from snapreg.plans.warehouse import DECLARED_TESTS, example_models
from snapreg.sources.history_feed import assemble_records


def test_first_per_key_keeps_smallest_line(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z"), ("a ", 5, "w")]
    df = spark.createDataFrame(rows, "FACID string, line_no bigint, v string")
    got = sorted(tuple(r) for r in first_per_key(df, ["FACID"]).collect())
    assert got == [("a", 1, "y"), ("a ", 5, "w"), ("b", 2, "z")]


def test_unique_counts_repeated_values_not_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "id int")
    assert unique_result(df, "m", "id").first()["failures"] == 1


def test_example_models_fail_not_null_once(spark):
    first, second = example_models(spark)
    tests = [t for t in DECLARED_TESTS if t[0] in ("first_model", "second_model")]
    res = {(r.model, r.test): r.failures for r in
           run_column_tests({"first_model": first, "second_model": second}, tests).collect()}
    assert res == {("first_model", "unique"): 0, ("first_model", "not_null"): 1,
                   ("second_model", "unique"): 0, ("second_model", "not_null"): 0}
    v = verdict(run_column_tests({"first_model": first, "second_model": second}, tests))
    assert v == {"passed": 3, "total": 4, "ok": False}


def _union_find(n_nodes, edges):
    parent = list(range(n_nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in range(n_nodes)}


def test_components_long_chain(spark):
    # A path of 60 nodes given in shuffled order: one component, whatever the diameter.
    ids = [f"{i:04d}" for i in range(60)]
    edges = [(ids[i], ids[i + 1]) for i in range(59)]
    random.Random(3).shuffle(edges)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert len(got) == 60 and set(got.values()) == {"0000"}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    n = 300
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(220)]
    df = spark.createDataFrame([(f"{a:05d}", f"{b:05d}") for a, b in edges], "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    roots = _union_find(n, edges)
    on_edges = {x for e in edges for x in e if e[0] != e[1]}
    want = {f"{i:05d}": f"{roots[i]:05d}" for i in on_edges}
    assert got == want


def test_star_edges_no_pairs(spark):
    # A value shared by many rows gives one edge per extra row, not all pairs.
    rows = [(f"{i:03d}", "npi-1") for i in range(50)] + [("900", None), ("901", None)]
    df = spark.createDataFrame(rows, "FACID string, NPI string")
    e = star_edges(df, "FACID", ["NPI"])
    assert e.count() == 49
    assert {r.dst for r in e.collect()} == {"000"}


def test_heavy_hitters_exact_counts(spark):
    vals = ["a"] * 500 + ["b"] * 120 + ["c"] * 30 + [f"u{i}" for i in range(350)]
    rnd = random.Random(1)
    rnd.shuffle(vals)
    df = spark.createDataFrame([(v, v[:1]) for v in vals], "x string, y string").repartition(7)
    got = {(r.column_name, r.value): r["count"] for r in heavy_hitters(df, ["x", "y"], 0.05, 20).collect()}
    cx, cy = Counter(vals), Counter(v[:1] for v in vals)
    want = {("x", k): n for k, n in cx.items() if n > 0.05 * len(vals)}
    want.update({("y", k): n for k, n in cy.items() if n > 0.05 * len(vals)})
    assert got == want


def test_running_aggregate_carries_across_blocks(spark):
    rows = [("f", i, i % 3) for i in range(1, 40)] + [("g", i, 1) for i in range(1, 10)]
    df = spark.createDataFrame(rows, "file string, n bigint, v bigint")
    out = running_aggregate(df, "file", "n", "v", "sum", "s", block_size=4)
    got = {(r.file, r.n): r.s for r in out.collect()}
    acc = {}
    for f, n, v in sorted(rows):
        acc[f] = acc.get(f, 0) + v
        assert got[(f, n)] == acc[f]


def test_records_span_lines_and_blocks(spark):
    # Made-up history-feed lines: a quoted note with a newline crosses a block edge.
    lines = ["id,note", "1,plain", '2,"first', 'second"', '3,"a ""q"" b"', '4,"open']
    df = spark.createDataFrame([("d/p.csv", i + 1, t) for i, t in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    recs = {r.line_no: (r.record, r.open_quote, r.last_line_no)
            for r in assemble_records(df).collect()}
    assert recs[3] == ('2,"first\nsecond"', False, 4)
    assert recs[5][1] is False and recs[6][1] is True
    assert sorted(recs) == [1, 2, 3, 5, 6]


def test_flag_copies(spark):
    t = datetime
    rows = [("f1", t(2026, 1, 1).date(), t(2026, 1, 1, 6), 10), ("f2", t(2026, 2, 1).date(), t(2026, 4, 1, 6), 10),
            ("f3", t(2026, 3, 1).date(), t(2026, 3, 1, 6), 10), ("f3", t(2026, 3, 1).date(), t(2026, 3, 1, 9), 10)]
    df = spark.createDataFrame(rows, "source_file string, snapshot_date date, landed_at timestamp, rows bigint")
    got = {(r.source_file, r.landed_at.hour): (r.is_repeat, r.is_late) for r in flag_copies(df).collect()}
    assert got == {("f1", 6): (False, False), ("f2", 6): (False, True), ("f3", 6): (False, False),
                   ("f3", 9): (True, False)}


def test_repartitioning_changes_nothing(spark, sf001):
    from snapreg.plans.file_branch import clean_rows, summarize_county_type
    from snapreg.sources.snapshots import newest_dump
    from snapreg.sources.tables import read_table
    dump = newest_dump(read_table(spark, sf001, "facility_listing"))
    a = {tuple(r) for r in summarize_county_type(clean_rows(dump)).collect()}
    b = {tuple(r) for r in summarize_county_type(clean_rows(dump.repartition(13, F.rand(5)))).collect()}
    assert a == b


def test_localized_instants_survive_any_driver_time_zone(spark):
    import os
    import time
    from snapreg.operators.joins import localize_if_small
    # An instant inside the hour repeated when daylight saving ends in New York.
    df = spark.sql("SELECT TIMESTAMP'2026-11-01 05:30:00 UTC' AS t, 'x' AS k")
    old = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        local, small = localize_if_small(df)
    finally:
        if old is None:
            os.environ.pop("TZ")
        else:
            os.environ["TZ"] = old
        time.tzset()
    assert small
    assert local.join(df, ["t", "k"]).count() == 1


def test_accepted_statuses_are_a_parameter(spark):
    from snapreg.plans.file_branch import summarize_county_type
    # Made-up clean rows: statuses as the file branch upper-cases them.
    rows = [("a", "X", "LICENSED"), ("a", "X", "LICENSED AND CERTIFIED"), ("a", "X", "LICENSED "), ("a", "X", None)]
    df = spark.createDataFrame(rows, "county string, facility_type string, license_status string")
    exact = summarize_county_type(df).first()
    wide = summarize_county_type(df, ("LICENSED", "LICENSED AND CERTIFIED")).first()
    assert (exact.total_facilities, exact.licensed_count, exact.compliance_rate_pct) == (4, 1, 25.0)
    assert (wide.licensed_count, wide.compliance_rate_pct) == (2, 50.0)


def test_check_unique_keeps_files_without_ids(spark, scratch_dir):
    from snapreg.plans.history import check_unique
    # Made-up landed lines: one file's ids are all null.
    t = datetime(2026, 1, 1, 6)
    rows = [("a.csv", t.date(), t, 2, "1"), ("a.csv", t.date(), t, 3, "1"), ("a.csv", t.date(), t, 4, "1"),
            ("a.csv", t.date(), t, 5, None), ("b.csv", t.date(), t, 2, None)]
    df = spark.createDataFrame(rows, "source_file string, snapshot_date date, landed_at timestamp, "
                                     "line_no bigint, FACID string")
    df.write.parquet(f"{scratch_dir}/facility_listing.parquet")
    got = {r.source_file: tuple(r)[1:] for r in check_unique(spark, scratch_dir).collect()}
    assert got == {"a.csv": (1, 1, 2, False), "b.csv": (0, 0, 0, True)}


def test_few_large_rows_are_not_broadcast(spark):
    from snapreg.operators.joins import join_small
    # Three made-up outlines of about 100 kB each.
    outlines = spark.range(3).select("id", F.expr("transform(sequence(1, 4000), i -> struct(double(i) as x, double(id) as y))").alias("ring"))
    big = spark.range(100).select((F.col("id") % 4).alias("id"), F.col("id").alias("n"))
    kept = []
    for limit, broadcast in ((1 << 20, True), (150_000, False)):
        joined = join_small(big, outlines, "id", "left", max_bytes=limit)
        assert ("broadcast" in joined._jdf.queryExecution().optimizedPlan().toString().lower()) == broadcast
        kept.append(sorted(map(str, joined.collect())))
    assert kept[0] == kept[1] and len(kept[0]) == 100
