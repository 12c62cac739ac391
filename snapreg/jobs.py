"""Every job of the library by name, each a function of (spark, root)."""

from __future__ import annotations

from snapreg.plans import (access, boundaries, crosswalk, current_table, entities, feed_comparison, file_branch, geo, history,
                           ingest, landing_history, licenses, month_panel, profile, published, services, tiles, warehouse)
from snapreg.streaming import monitors

JOBS = {
    f.__name__: f for f in [
        published.clean_facilities, published.county_summary, file_branch.licensed_rate_by_county,
        file_branch.top_counties, file_branch.type_share_in_county, file_branch.summary_rollup,
        file_branch.capacity_by_county_type, file_branch.approx_capacity_quantiles,
        file_branch.county_code_conflicts, file_branch.zip_county_conflicts, published.quarantine_rows,
        file_branch.duplicate_ids_report,
        published.load_raw_tables, warehouse.staging_facilities, warehouse.access_mart, warehouse.data_tests,
        warehouse.branch_comparison, warehouse.district_summary,
        history.dedup_by_key, history.check_not_null, history.check_unique, history.landing_audit,
        history.status_values, history.snapshot_county_summary, history.county_trend, history.snapshot_diff,
        history.facility_history_scd2, history.facility_lifespans, history.approx_distinct_facilities,
        history.normalize_county, history.parse_capacity, history.sample_head, history.licensed_rate_trend,
        history.status_transitions,
        published.load_crosswalk, crosswalk.schema_drift_report, crosswalk.normalize_headers,
        crosswalk.malformed_feed_records, crosswalk.history_revisions, crosswalk.complete_history,
        crosswalk.crosswalk_status_changes, crosswalk.beds_by_county_year, crosswalk.crosswalk_vs_listing,
        profile.profile_datasets, profile.present_key_columns, profile.top_value_counts, profile.table_shape,
        profile.latest_snapshot, profile.validate_load, profile.approx_top_values,
        services.services_per_facility, services.service_mix_by_county, services.orphan_services,
        services.service_status_mismatch,
        geo.county_choropleth, geo.map_labels, geo.polygon_centroids, geo.coverage_counts,
        geo.unmatched_counties, geo.locate_facilities_in_counties,
        tiles.facility_map_tiles, month_panel.facility_month_panel, published.repair_listing,
        access.closure_alternatives, access.service_access_by_county,
        boundaries.unpack_archives, boundaries.unreadable_archives, published.decode_boundary_archives,
        published.current_county_outlines,
        feed_comparison.facility_master, feed_comparison.bed_count_gaps,
        entities.facility_entity_clusters, current_table.upsert_current_facilities,
        ingest.land_snapshots, landing_history.snapshot_landing_manifest_history, ingest.day_one_ingest, ingest.monthly_refresh,
        monitors.stream_snapshot_counts, monitors.stream_current_facilities, monitors.stream_daily_landings,
        monitors.stream_quality_monitor,
        licenses.license_expiry_watch, licenses.license_expiry_by_county, licenses.phone_formats,
    ]
}
