"""Physical plans keep the properties that matter on large data.

Filters reach the Parquet scan, only needed columns are read, aggregates
combine map-side before shuffling, dedup limits rows before the shuffle,
and no job pairs rows with a cartesian or nested-loop join.
"""

from __future__ import annotations

import pytest

from snapreg.jobs import JOBS
from snapreg.plans import file_branch, geo, history

# Jobs that write stored state when called; their plans read stored tables.
STATEFUL = {"land_snapshots", "day_one_ingest", "monthly_refresh", "upsert_current_facilities",
            "facility_entity_clusters", "stream_snapshot_counts", "stream_current_facilities",
            "stream_daily_landings", "stream_quality_monitor"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_newest_dump_filter_and_pruning_reach_the_scan(spark, sf0001):
    text = formatted(file_branch.county_summary(spark, sf0001))
    assert "EqualTo(source_file," in text and "EqualTo(landed_at," in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("ADDRESS" not in r and "NPI" not in r for r in read)


def test_summary_combines_before_shuffle(spark, sf0001):
    p = plan(file_branch.county_summary(spark, sf0001))
    assert "partial_count" in p
    assert "WindowGroupLimit" in p and "Partial" in p


def test_earliest_copies_never_shuffle_the_listing(spark, sf0001):
    p = plan(history.dedup_by_key(spark, sf0001))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
    assert "SortMergeJoin" not in p


def test_repeated_ids_go_before_the_shuffle_by_id(spark, sf0001):
    for df in (history.facility_history_scd2(spark, sf0001), history.status_transitions(spark, sf0001)):
        p = plan(df)
        assert "WindowGroupLimit" in p and "Partial" in p


def test_point_location_is_an_equi_join(spark, sf0001):
    p = plan(geo.locate_facilities_in_counties(spark, sf0001))
    assert "BroadcastHashJoin" in p
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


@pytest.mark.parametrize("name", sorted(set(JOBS) - STATEFUL))
def test_no_pairwise_joins(spark, sf0001, name):
    p = plan(JOBS[name](spark, sf0001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
