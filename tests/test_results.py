"""Compare every query that can be expressed in SQL against its reference SQL in DuckDB."""

import pytest

from dewline.plans import (
    calibration,
    calibration_sql,
    climate,
    climate_sql,
    faults,
    faults_sql,
    late_merge,
    lateness,
    lateness_sql,
    messages,
    messages_sql,
    minutes,
    minutes_sql,
    quality,
    quality_sql,
    registry,
    registry_sql,
    retention,
    retention_sql,
    series,
    series_sql,
    summaries,
    summaries_sql,
    workspace,
)
from dewline.streaming import (
    alerts,
    alerts_sql,
    ingest,
    latest,
    minute_job,
    minute_job_sql,
    open_windows,
    statements,
    windows,
    windows_sql,
)
from tests.compare import assert_matches_sql, run_sql

REFERENCE_SQL = {
    alerts.silence_alerts_stream: alerts_sql.SILENCE_ALERTS,
    alerts.excursion_alerts_stream: alerts_sql.OVERHEATING_ALERTS,
    alerts.online_anomaly_stream: alerts_sql.ANOMALOUS_MINUTES,
    calibration.peer_outliers: calibration_sql.PEER_OUTLIERS,
    calibration.clipped_baselines: calibration_sql.CLIPPED_BASELINES,
    calibration.sensor_offsets: calibration_sql.SENSOR_OFFSETS,
    calibration.temperature_change_points: calibration_sql.CHANGE_POINTS,
    climate.condensation_risk: climate_sql.DEW_MARGINS,
    climate.mean_kinetic_temperature: climate_sql.KINETIC_MEANS,
    faults.reporting_gaps: faults_sql.REPORTING_GAPS,
    faults.excursion_episodes: faults_sql.EXCURSION_EPISODES,
    faults.stuck_sensors: faults_sql.STUCK_RUNS,
    faults.temperature_spikes: faults_sql.SPIKES,
    ingest.ingest_messages_stream: minute_job_sql.ARCHIVED_MESSAGES,
    late_merge.minute_metrics_late_merge: minutes_sql.MERGED_MINUTES,
    lateness.late_readings: lateness_sql.LATE_READINGS,
    lateness.watermark_delay_tuning: lateness_sql.LOSSES_BY_DELAY,
    lateness.window_close_latency: lateness_sql.CLOSE_LATENCIES,
    lateness.device_arrival_delay: lateness_sql.DELAY_PROFILES,
    lateness.late_data_impact: lateness_sql.LIVE_AND_COMPLETE_METRICS,
    lateness.partition_watermarks: lateness_sql.PARTITION_CLOSE_TIMES,
    latest.device_latest_state_stream: windows_sql.LATEST_STATE,
    messages.decode_messages_strict: messages_sql.DECODED_MESSAGES,
    messages.message_rejects: messages_sql.REJECTED_MESSAGES,
    messages.strict_validation_gate: messages_sql.VALIDATION_GATE,
    messages.partition_health: messages_sql.PARTITION_HEALTH,
    messages.payload_schema_drift: messages_sql.FIELD_COUNTS,
    minute_job.minute_metrics_stream: minute_job_sql.PUBLISHED_MINUTES,
    minute_job.minute_metrics_nullable_stream: minute_job_sql.PUBLISHED_NULLABLE_MINUTES,
    minute_job.minute_metrics_restart: minute_job_sql.MINUTES_ACROSS_RESTART,
    minute_job.minute_metrics_from_latest: minute_job_sql.MINUTES_FROM_LATEST,
    minutes.minute_metrics_backfill: minutes_sql.BACKFILLED_MINUTES,
    minutes.minute_metrics_nullable_backfill: minutes_sql.BACKFILLED_NULLABLE_MINUTES,
    minutes.window_accumulators: minutes_sql.MINUTE_ACCUMULATORS,
    minutes.hourly_metrics_from_partials: minutes_sql.HOURLY_METRICS,
    minutes.variant_comparison: minutes_sql.VARIANT_DIFFERENCES,
    open_windows.device_sessions_stream: windows_sql.DEVICE_SESSIONS,
    open_windows.early_results_stream: windows_sql.RUNNING_HOURS,
    quality.readings_dedup: quality_sql.DISTINCT_READINGS,
    quality.device_data_quality: quality_sql.DEFECT_COUNTS,
    quality.heavy_devices: quality_sql.HEAVY_DEVICES,
    registry.registry_merge: registry_sql.CURRENT_REGISTRY,
    registry.registry_audit: registry_sql.AUDIT,
    registry.registry_coverage: registry_sql.COVERAGE,
    registry.registry_history: registry_sql.VALIDITY_PERIODS,
    registry.metrics_by_type_at_event_time: registry_sql.MINUTES_AS_OF,
    retention.archive_retention: retention_sql.TIERED_DAYS,
    series.rolling_metrics: series_sql.TRAILING_HOURS,
    series.minute_gap_fill: series_sql.FILLED_MINUTES,
    series.time_weighted_daily: series_sql.TIME_WEIGHTED_DAYS,
    series.smoothed_temperature: series_sql.SMOOTHED_MINUTES,
    statements.sql_publish_stream: minute_job_sql.OUT_OF_RANGE_MINUTES,
    statements.sql_window_stream: minute_job_sql.FEED_MINUTES,
    summaries.type_minute_metrics: summaries_sql.TYPE_MINUTES,
    summaries.device_daily_summary: summaries_sql.DAILY_SUMMARY,
    summaries.type_percentiles: summaries_sql.TYPE_PERCENTILES,
    summaries.hour_of_day_profile: summaries_sql.HOUR_OF_DAY_PROFILE,
    summaries.warmest_devices: summaries_sql.WARMEST_DEVICES,
    summaries.device_trends: summaries_sql.DAILY_TRENDS,
    windows.minute_metrics_late_drop: windows_sql.MINUTES_WITHOUT_LATE_READINGS,
    windows.minute_metrics_live_lookup: windows_sql.LIVE_LABELLED_MINUTES,
    windows.registry_lookup_stream: windows_sql.LOGGED_LOOKUPS,
    windows.sliding_metrics_stream: windows_sql.SLIDING_WINDOWS,
    windows.dedup_metrics_stream: windows_sql.DISTINCT_READING_MINUTES,
    windows.hourly_rollup_stream: windows_sql.HOURLY_ROLLUP,
    workspace.sql_over_minute_metrics: minutes_sql.DAILY_TYPE_REPORT,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
@pytest.mark.parametrize("fleet", ["small_fleet", "odd_fleet", "empty_fleet"])
def test_result_matches_reference_sql(result, data_dir, query):
    assert_matches_sql(result, data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_reference_sql_returns_rows_for_odd_fleet(odd_fleet, query):
    assert run_sql(odd_fleet, REFERENCE_SQL[query]).num_rows > 0
