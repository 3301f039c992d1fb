"""Every job of the library by name: ``name -> function(spark, data_dir)``.

Used by the command line and the tests to run a job by name over a folder of
tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import alarm, column_jobs, devices, ingest, messages, standardize, whitelist

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    # column jobs
    "salted_row_keys": column_jobs.salted_row_keys,
    "feature_salted_row_keys": column_jobs.feature_salted_row_keys,
    "device_fingerprints": column_jobs.device_fingerprints,
    "format_event_times": column_jobs.format_event_times,
    "parse_period_times": column_jobs.parse_period_times,
    "parse_times_or_now": column_jobs.parse_times_or_now,
    "shift_period_times": column_jobs.shift_period_times,
    "shift_calendar_times": column_jobs.shift_calendar_times,
    "period_elapsed_days": column_jobs.period_elapsed_days,
    "machine_status_bits": column_jobs.machine_status_bits,
    "stamp_processing_time": column_jobs.stamp_processing_time,
    # ingest
    "explode_meter_batches": ingest.explode_meter_batches,
    "flatten_batch_leaves": ingest.flatten_batch_leaves,
    "project_machine_readings": ingest.project_machine_readings,
    "quarantine_bad_items": ingest.quarantine_bad_items,
    "ingest_rejects_by_reason": ingest.ingest_rejects_by_reason,
    "ingest_machine_readings": ingest.ingest_machine_readings,
    "widen_batches_by_schema": ingest.widen_batches_by_schema,
    "machine_state_timeline": ingest.machine_state_timeline,
    "energy_use_by_production_line": ingest.energy_use_by_production_line,
    "upsert_readings_table": ingest.upsert_readings_table,
    "read_topic_from_latest": ingest.read_topic_from_latest,
    # messages
    "flatten_json_messages": messages.flatten_json_messages,
    "flatten_json_lossy": messages.flatten_json_lossy,
    "rejected_json_payloads": messages.rejected_json_payloads,
    # alarm
    "filter_clutch_points": alarm.filter_clutch_points,
    "flatten_point_records": alarm.flatten_point_records,
    "alarm_candidate_points": alarm.alarm_candidate_points,
    "poll_rule_snapshots": alarm.poll_rule_snapshots,
    "key_alarm_rules": alarm.key_alarm_rules,
    "latest_alarm_rule_state": alarm.latest_alarm_rule_state,
    "alarm_rule_state_per_poll": alarm.alarm_rule_state_per_poll,
    "alarm_rule_version_history": alarm.alarm_rule_version_history,
    "match_point_rules": alarm.match_point_rules,
    "evaluate_threshold_alarms": alarm.evaluate_threshold_alarms,
    "alarm_rules_replace_on_refresh": alarm.alarm_rules_replace_on_refresh,
    "read_hash_snapshot": alarm.read_hash_snapshot,
    "alarm_periods_from_points": alarm.alarm_periods_from_points,
    "notify_new_alarm_periods": alarm.notify_new_alarm_periods,
    "refresh_alarm_period_store": alarm.refresh_alarm_period_store,
    # devices
    "alarms_with_machine_state": devices.alarms_with_machine_state,
    "silent_devices": devices.silent_devices,
    # whitelist
    "stringify_whitelist_rows": whitelist.stringify_whitelist_rows,
    "key_whitelist_rows": whitelist.key_whitelist_rows,
    "key_named_rules": whitelist.key_named_rules,
    "latest_whitelist_state": whitelist.latest_whitelist_state,
    "whitelist_state_per_poll": whitelist.whitelist_state_per_poll,
    # standardize
    "standardize_grouped_readings": standardize.standardize_grouped_readings,
    "merge_record_attributes": standardize.merge_record_attributes,
    "pivot_wide_columns": standardize.pivot_wide_columns,
    "whitelisted_device_rows": standardize.whitelisted_device_rows,
    "mask_unlisted_metrics": standardize.mask_unlisted_metrics,
    "whitelisted_wide_rows_batch": standardize.whitelisted_wide_rows_batch,
    "rowkey_collision_report": standardize.rowkey_collision_report,
    "device_tumbling_windows": standardize.device_tumbling_windows,
    "reorder_device_windows": standardize.reorder_device_windows,
    "late_rows_by_watermark": standardize.late_rows_by_watermark,
    "open_windows_at_end": standardize.open_windows_at_end,
    "whitelist_as_of_window_close": standardize.whitelist_as_of_window_close,
}
