"""Every job that has reference SQL gives the same rows as DuckDB on the same tables.

Run on the 1% scale tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from oracle import assert_same
from snapreg.plans import current_table, file_branch, geo, history, ingest, licenses, profile, services, warehouse
from snapreg.streaming import monitors

CASES = {
    "county_summary": (file_branch.county_summary, file_branch.COUNTY_SUMMARY_SQL),
    "licensed_rate_by_county": (file_branch.licensed_rate_by_county, file_branch.LICENSED_RATE_BY_COUNTY_SQL),
    "top_counties": (file_branch.top_counties, file_branch.TOP_COUNTIES_SQL),
    "type_share_in_county": (file_branch.type_share_in_county, file_branch.TYPE_SHARE_IN_COUNTY_SQL),
    "summary_rollup": (file_branch.summary_rollup, file_branch.SUMMARY_ROLLUP_SQL),
    "capacity_by_county_type": (file_branch.capacity_by_county_type, file_branch.CAPACITY_BY_COUNTY_TYPE_SQL),
    "county_code_conflicts": (file_branch.county_code_conflicts, file_branch.COUNTY_CODE_CONFLICTS_SQL),
    "zip_county_conflicts": (file_branch.zip_county_conflicts, file_branch.ZIP_COUNTY_CONFLICTS_SQL),
    "quarantine_rows": (file_branch.quarantine_rows, file_branch.QUARANTINE_ROWS_SQL),
    "duplicate_ids_report": (file_branch.duplicate_ids_report, file_branch.DUPLICATE_IDS_REPORT_SQL),
    "access_mart": (warehouse.access_mart, warehouse.ACCESS_MART_SQL),
    "data_tests": (warehouse.data_tests, warehouse.DATA_TESTS_SQL),
    "district_summary": (warehouse.district_summary, warehouse.DISTRICT_SUMMARY_SQL),
    "branch_comparison": (warehouse.branch_comparison, warehouse.BRANCH_COMPARISON_SQL),
    "dedup_by_key": (history.dedup_by_key, history.DEDUP_BY_KEY_SQL),
    "check_not_null": (history.check_not_null, history.CHECK_NOT_NULL_SQL),
    "check_unique": (history.check_unique, history.CHECK_UNIQUE_SQL),
    "landing_audit": (history.landing_audit, history.LANDING_AUDIT_SQL),
    "status_values": (history.status_values, history.STATUS_VALUES_SQL),
    "snapshot_county_summary": (history.snapshot_county_summary, history.SNAPSHOT_COUNTY_SUMMARY_SQL),
    "county_trend": (history.county_trend, history.COUNTY_TREND_SQL),
    "snapshot_diff": (history.snapshot_diff, history.SNAPSHOT_DIFF_SQL),
    "facility_history_scd2": (history.facility_history_scd2, history.FACILITY_HISTORY_SCD2_SQL),
    "facility_lifespans": (history.facility_lifespans, history.FACILITY_LIFESPANS_SQL),
    "normalize_county": (history.normalize_county, history.NORMALIZE_COUNTY_SQL),
    "parse_capacity": (history.parse_capacity, history.PARSE_CAPACITY_SQL),
    "licensed_rate_trend": (history.licensed_rate_trend, history.LICENSED_RATE_TREND_SQL),
    "sample_head": (history.sample_head, history.SAMPLE_HEAD_SQL),
    "status_transitions": (history.status_transitions, history.STATUS_TRANSITIONS_SQL),
    "latest_snapshot": (profile.latest_snapshot, profile.LATEST_SNAPSHOT_SQL),
    "services_per_facility": (services.services_per_facility, services.SERVICES_PER_FACILITY_SQL),
    "service_mix_by_county": (services.service_mix_by_county, services.SERVICE_MIX_BY_COUNTY_SQL),
    "orphan_services": (services.orphan_services, services.ORPHAN_SERVICES_SQL),
    "service_status_mismatch": (services.service_status_mismatch, services.SERVICE_STATUS_MISMATCH_SQL),
    "county_choropleth": (geo.county_choropleth, geo.COUNTY_CHOROPLETH_SQL),
    "unmatched_counties": (geo.unmatched_counties, geo.UNMATCHED_COUNTIES_SQL),
    "coverage_counts": (geo.coverage_counts, geo.COVERAGE_COUNTS_SQL),
    "upsert_current_facilities": (current_table.upsert_current_facilities,
                                  current_table.UPSERT_CURRENT_FACILITIES_SQL),
    "land_snapshots": (ingest.land_snapshots, ingest.LAND_SNAPSHOTS_SQL),
    "stream_snapshot_counts": (monitors.stream_snapshot_counts, monitors.STREAM_SNAPSHOT_COUNTS_SQL),
    "stream_current_facilities": (monitors.stream_current_facilities, monitors.STREAM_CURRENT_FACILITIES_SQL),
    "stream_daily_landings": (monitors.stream_daily_landings, monitors.STREAM_DAILY_LANDINGS_SQL),
    "stream_quality_monitor": (monitors.stream_quality_monitor, monitors.STREAM_QUALITY_MONITOR_SQL),
    "license_expiry_watch": (licenses.license_expiry_watch, licenses.LICENSE_EXPIRY_WATCH_SQL),
    "license_expiry_by_county": (licenses.license_expiry_by_county, licenses.LICENSE_EXPIRY_BY_COUNTY_SQL),
    "phone_formats": (licenses.phone_formats, licenses.PHONE_FORMATS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


ODD_CASES = ["county_summary", "access_mart", "data_tests", "dedup_by_key", "check_unique", "snapshot_diff",
             "facility_history_scd2", "quarantine_rows", "service_status_mismatch", "county_choropleth",
             "stream_quality_monitor", "upsert_current_facilities", "license_expiry_watch", "phone_formats"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_duckdb_odd(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
