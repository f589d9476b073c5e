"""Every job that takes ``(spark, folder)``, by name: the catalog a scheduler or a test walks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bidmetrics.plans import audience, behaviour, identity, reports, tables, traffic, views
from bidmetrics.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

BATCH_JOBS: dict[str, Job] = {
    "tanx_app_category_report": reports.tanx_app_category_report,
    "tanx_daily_requests_report": reports.tanx_daily_requests_report,
    "tanx_daily_active_devices_report": reports.tanx_daily_active_devices_report,
    "tanx_period_active_devices_report": reports.tanx_period_active_devices_report,
    "tanx_period_device_days_report": reports.tanx_period_device_days_report,
    "amax_app_category_report": reports.amax_app_category_report,
    "amax_daily_requests_report": reports.amax_daily_requests_report,
    "amax_daily_active_devices_report": reports.amax_daily_active_devices_report,
    "amax_period_active_devices_report": reports.amax_period_active_devices_report,
    "amax_period_device_days_report": reports.amax_period_device_days_report,
    "all_tanx_reports": reports.all_tanx_reports,
    "all_amax_reports": reports.all_amax_reports,
    "normalize_tanx_requests": views.normalize_tanx_requests,
    "normalize_amax_requests": views.normalize_amax_requests,
    "unified_requests": views.unified_request_table,
    "unified_daily_active_devices": views.unified_daily_active_devices,
    "unified_period_active_devices": views.unified_period_active_devices,
    "extract_request_time": views.extract_request_time,
    "calendar_buckets": views.calendar_buckets,
    "expand_request_grains": views.expand_request_grains,
    "explode_request_categories": views.explode_request_categories,
    "distinct_device_days": views.distinct_device_days,
    "distinct_period_devices": views.distinct_period_devices,
    "tanx_period_stickiness": views.tanx_period_stickiness,
    "amax_period_stickiness": views.amax_period_stickiness,
    "tanx_daily_active_devices_in_window": views.tanx_daily_active_devices_in_window,
    "tanx_requests_in_time_window": views.tanx_requests_in_time_window,
    "approx_tanx_daily_active_devices": views.approx_tanx_daily_active_devices,
    "approx_amax_daily_active_devices": views.approx_amax_daily_active_devices,
    "approx_tanx_period_active_devices": views.approx_tanx_period_active_devices,
    "approx_amax_period_active_devices": views.approx_amax_period_active_devices,
    "approx_tanx_period_device_days": views.approx_tanx_period_device_days,
    "approx_amax_period_device_days": views.approx_amax_period_device_days,
    "select_columns_by_pattern": views.select_columns_by_pattern,
    "filter_device_equals": views.filter_device_equals,
    "filter_windows_any_equals": views.filter_windows_any_equals,
    "timeline_key_range": views.timeline_key_range,
    "flag_expired_marks": views.flag_expired_marks,
    "count_log_rows_by_pattern": views.count_log_rows_by_pattern,
    "count_report_rows": views.count_report_rows,
    "log_key_audit": views.log_key_audit,
    "purge_junk_key_rows": tables.purge_junk_key_rows,
    "purge_amax_junk_key_rows": tables.purge_amax_junk_key_rows,
    "rows_with_key_prefix": tables.rows_with_key_prefix,
    "delete_picked_rows": tables.delete_picked_rows,
    "lookup_picked_rows": tables.lookup_picked_rows,
    "cells_to_wide_rows": tables.cells_to_wide_rows,
    "wide_rows_to_cells": tables.wide_rows_to_cells,
    "merge_cell_writes": tables.merge_cell_writes,
    "refresh_daily_report_rows": tables.refresh_daily_report_rows,
    "refresh_period_report_rows": tables.refresh_period_report_rows,
    "read_keyed_category_report": tables.read_keyed_category_report,
    "read_keyed_period_report": tables.read_keyed_period_report,
    "export_category_report_rows": tables.export_category_report_rows,
    "export_daily_report_rows": tables.export_daily_report_rows,
    "export_period_report_by_grain": tables.export_period_report_by_grain,
    "write_keyed_category_report": tables.write_keyed_category_report,
    "ingest_tanx_requests": tables.ingest_tanx_requests,
    "ingest_amax_requests": tables.ingest_amax_requests,
    "build_time_first_index": tables.build_time_first_index,
    "device_identity_clusters": identity.device_identity_clusters,
    "clustered_daily_active_devices": identity.clustered_daily_active_devices,
    "clustered_period_active_devices": identity.clustered_period_active_devices,
    "clustered_daily_active_devices_report": identity.clustered_daily_active_devices_report,
    "daily_requests_forecast": views.daily_requests_forecast,
    "app_category_prediction": views.app_category_prediction,
    "weekly_device_retention": audience.weekly_device_retention,
    "campaign_window_reach": audience.campaign_window_reach,
    "approx_period_from_stored_sketches": audience.approx_period_from_stored_sketches,
    "audit_stored_reports": audience.audit_stored_reports,
    "monthly_audience_change": audience.monthly_audience_change,
    "similar_apps_by_audience": behaviour.similar_apps_by_audience,
    "app_session_report": behaviour.app_session_report,
    "next_app_transitions": behaviour.next_app_transitions,
    "widest_reach_apps": behaviour.widest_reach_apps,
    "device_interest_profiles": behaviour.device_interest_profiles,
    "app_lifetime_curves": behaviour.app_lifetime_curves,
    "app_traffic_changes": traffic.app_traffic_changes,
    "frequent_packages": traffic.frequent_packages,
    "tanx_reports_after_corrections": tables.tanx_reports_after_corrections,
}

STREAMING_JOBS: dict[str, Job] = {
    "stream_tanx_daily_requests": streams.stream_tanx_daily_requests,
    "stream_tanx_daily_active_devices": streams.stream_tanx_daily_active_devices,
    "stream_tanx_period_device_days": streams.stream_tanx_period_device_days,
    "stream_amax_period_active_devices": streams.stream_amax_period_active_devices,
    "stream_amax_app_category_counts": streams.stream_amax_app_category_counts,
    "stream_cell_merge": streams.stream_cell_merge,
    "stream_purge_junk_keys": streams.stream_purge_junk_keys,
    "stream_unified_requests": streams.stream_unified_requests,
    "stream_refresh_daily_report_rows": streams.stream_refresh_daily_report_rows,
    "stream_device_sessions": streams.stream_device_sessions,
    "stream_suspicious_devices": streams.stream_suspicious_devices,
}

JOBS: dict[str, Job] = {**BATCH_JOBS, **STREAMING_JOBS}
