"""The reports, stored tables, streams and models that can be run by name, each wired to a deployment's inputs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from dewline import schemas
from dewline.deployment import ConfigurationError, Deployment
from dewline.functions.clock import DAY, window_start
from dewline.models import (
    anomalies,
    clusters,
    device_type,
    fault_risk,
    forecast,
    humidity,
)
from dewline.operators.metrics import DATED_PARTIAL_AGG_SCHEMA
from dewline.plans import (
    calibration,
    climate,
    faults,
    lateness,
    messages,
    minutes,
    quality,
    registry,
    repair,
    series,
    sketches,
    summaries,
)
from dewline.plans.late_merge import LateMergeTable
from dewline.plans.retention import TieredArchive
from dewline.sources.folders import Folder
from dewline.sources.tables import read_output_table
from dewline.streaming import alerts, latest, open_windows, windows
from dewline.streaming.running import ReadingsJob

_STORED_SCHEMAS = {
    "quarantine": schemas.REJECTS,
    "minute-partials": DATED_PARTIAL_AGG_SCHEMA,
    "humidity-sketches": sketches.HUMIDITY_SKETCHES,
    "device-sketches": sketches.DEVICE_SKETCHES,
}


def _stored(site: Deployment, table: str) -> DataFrame:
    return read_output_table(
        site.spark, site.result(table).path, _STORED_SCHEMAS[table]
    )


def _read_stream_output(site: Deployment, name: str) -> DataFrame:
    return build_stream_job(site, name).read()


REPORTS: dict[str, Callable[[Deployment], DataFrame]] = {
    "decoded-messages": lambda site: messages.decode_valid_messages(site.messages()),
    "repaired-messages": lambda site: repair.repair_rejects(
        _stored(site, "quarantine")
    ),
    "partition-health": lambda site: messages.profile_partitions(
        site.positioned_messages()
    ),
    "schema-drift": lambda site: messages.count_fields(site.messages()),
    "accumulators": lambda site: minutes.build_minute_accumulators(site.readings()),
    "variant-comparison": lambda site: minutes.compare_variants(site.readings()),
    "hourly-metrics": lambda site: minutes.merge_partials_by_hour(
        _stored(site, "minute-partials")
    ),
    "complete-minutes": lambda site: LateMergeTable(
        site.result("complete-minutes")
    ).read(),
    "tiered-archive": lambda site: TieredArchive(
        site.result("tiered-archive")
    ).report(),
    "early-hours": lambda site: _read_stream_output(site, "early-hours"),
    "latest-state": lambda site: _read_stream_output(site, "latest-state"),
    "late-readings": lambda site: lateness.find_late_readings(site.readings()),
    "late-impact": lambda site: lateness.compare_with_complete(site.readings()),
    "partition-watermarks": lambda site: lateness.compute_partition_close_times(
        site.messages()
    ),
    "delay-tuning": lambda site: lateness.count_losses_by_delay(site.readings()),
    "close-latency": lambda site: lateness.compute_close_latencies(site.readings()),
    "arrival-delay": lambda site: lateness.delay_profiles(site.readings()),
    "data-quality": lambda site: quality.count_defects(site.readings()),
    "heavy-devices": lambda site: quality.find_heavy_hitters(site.readings()),
    "registry-audit": lambda site: registry.audit_registry(site.device_types()),
    "registry-copy": lambda site: registry.RegistryReplica(
        site.result("registry-copy")
    ).read(),
    "registry-coverage": lambda site: registry.compute_registry_coverage(
        site.readings(), site.device_types()
    ),
    "registry-history": lambda site: registry.build_validity_periods(
        site.first_device_types(), site.device_type_changes()
    ),
    "metrics-as-of": lambda site: registry.minutes_as_of(
        site.readings(), site.first_device_types(), site.device_type_changes()
    ),
    "type-minutes": lambda site: summaries.aggregate_by_type(
        site.readings(), site.device_types()
    ),
    "type-percentiles": lambda site: summaries.percentiles_by_type(
        site.readings(), site.device_types()
    ),
    "typical-day": lambda site: summaries.compute_hour_of_day_profile(
        site.readings(), site.device_types()
    ),
    "warmest-devices": lambda site: summaries.rank_warmest(
        site.readings(), site.device_types()
    ),
    "trends": lambda site: summaries.daily_trends(site.readings()),
    "condensation-risk": lambda site: climate.dew_margins(site.readings()),
    "kinetic-temperature": lambda site: climate.kinetic_means(site.readings()),
    "trailing-hours": lambda site: series.trailing_hours(site.readings()),
    "filled-minutes": lambda site: series.fill_gaps(site.readings()),
    "smoothed-minutes": lambda site: series.smooth(site.readings()),
    "time-weighted-days": lambda site: series.weight_by_time(site.readings()),
    "reporting-gaps": lambda site: faults.find_gaps(site.readings()),
    "excursions": lambda site: faults.find_excursions(site.readings()),
    "stuck-sensors": lambda site: faults.find_stuck(site.readings()),
    "spikes": lambda site: faults.find_spikes(site.readings()),
    "baselines": lambda site: calibration.clip_outliers(site.readings()),
    "peer-outliers": lambda site: calibration.find_peer_outliers(
        site.readings(), site.device_types()
    ),
    "sensor-offsets": lambda site: calibration.fit_offsets(
        site.readings(), site.device_types()
    ),
    "change-points": lambda site: calibration.find_change_points(site.readings()),
    "humidity-percentiles": lambda site: sketches.percentiles_from_sketches(
        _stored(site, "humidity-sketches")
    ),
    "active-devices": lambda site: sketches.active_devices_from_sketches(
        _stored(site, "device-sketches")
    ),
    "sample": lambda site: sketches.sample_strata(site.readings(), site.device_types()),
}


def _load_completed_days(site: Deployment, table: Folder) -> None:
    if site.dates:
        raise ConfigurationError(
            "complete-minutes loads each day's arrivals whole, so it takes no dates"
        )
    today = window_start(current_timestamp(), DAY)
    LateMergeTable(table).catch_up(site.readings().where(col("arrived_at") < today))


def _merge_registry_changes(site: Deployment, table: Folder) -> None:
    replica = registry.RegistryReplica(table)
    replica.seed(site.first_device_types())
    replica.merge(site.device_type_changes())


# These updates are idempotent: rerunning one on the same input has no effect.
TABLES: dict[str, Callable[[Deployment, Folder], object]] = {
    "quarantine": lambda site, table: messages.quarantine(
        site.positioned_messages(), table.path
    ),
    "cleaned-readings": lambda site, table: quality.store_deduplicated(
        site.readings(), table.path, site.dates
    ),
    "minute-partials": lambda site, table: minutes.store_partials(
        site.readings(), table.path, site.dates
    ),
    "complete-minutes": _load_completed_days,
    "daily-summary": lambda site, table: summaries.store_daily_summary(
        site.readings(), table.path, site.dates
    ),
    "registry-copy": _merge_registry_changes,
    "device-sketches": lambda site, table: sketches.store_device_sketches(
        site.readings(), table.path, site.dates
    ),
    "humidity-sketches": lambda site, table: sketches.store_humidity_sketches(
        site.readings(), site.device_types(), table.path, site.dates
    ),
}

# Each factory takes the deployment, followed by the job's output and checkpoint folders.
STREAMS: dict[str, Callable[[Deployment, Folder, Folder], ReadingsJob]] = {
    "minutes": lambda site, *folders: windows.MinuteMetricsJob(*folders),
    "labelled-minutes": lambda site, *folders: windows.LabelledMinutesJob(
        *folders, site.registry().find
    ),
    "lookup-log": lambda site, *folders: windows.LookupLogJob(
        *folders, site.registry().find
    ),
    "distinct-minutes": lambda site, *folders: windows.DistinctMinuteMetricsJob(
        *folders
    ),
    "hourly-rollup": lambda site, *folders: windows.HourlyRollupJob(
        *folders, site.registry().find
    ),
    "approximate-hours": lambda site, *folders: windows.ApproximateHoursJob(*folders),
    "sliding-metrics": lambda site, *folders: windows.SlidingMetricsJob(*folders),
    "early-hours": lambda site, *folders: open_windows.RunningHoursJob(
        *folders, site.readings_of
    ),
    "sessions": lambda site, *folders: open_windows.DeviceSessionsJob(
        *folders, site.readings_of
    ),
    "latest-state": lambda site, *folders: latest.LatestStateJob(*folders),
    "silence-alerts": lambda site, *folders: alerts.AlertJob(
        *folders, alerts.SilenceDetector()
    ),
    "overheating-alerts": lambda site, *folders: alerts.AlertJob(
        *folders, alerts.OverheatingDetector()
    ),
    "surprise-alerts": lambda site, *folders: alerts.AlertJob(
        *folders, alerts.AnomalyDetector()
    ),
}


def build_stream_job(site: Deployment, name: str) -> ReadingsJob:
    """Build the streaming job ``name``, using the deployment's output and checkpoint folders of the same name."""
    return STREAMS[name](site, site.result(name), site.checkpoint(name))


@dataclass(frozen=True)
class Model:
    """Functions to train a model and save it to a folder, and to score with the saved model."""

    train: Callable[[Deployment, Folder], None]
    score: Callable[[Deployment, Folder], DataFrame]


MODELS = {
    "clusters": Model(
        lambda site, model: clusters.train(
            clusters.compute_device_medians(site.readings()), model
        ),
        lambda site, model: clusters.score(
            clusters.compute_device_medians(site.readings()), model
        ),
    ),
    "device-type": Model(
        lambda site, model: device_type.train(
            device_type.build_daily_features(site.readings()),
            site.device_types(),
            model,
        ),
        lambda site, model: device_type.score(
            device_type.build_daily_features(site.readings()), model
        ),
    ),
    "fault-risk": Model(
        lambda site, model: fault_risk.train(
            fault_risk.device_days(site.readings(), site.device_types()),
            site.inspections(),
            model,
        ),
        lambda site, model: fault_risk.score(
            fault_risk.device_days(site.readings(), site.device_types()), model
        ),
    ),
    "forecast": Model(
        lambda site, model: forecast.train(
            forecast.build_hourly_series(site.readings()), model
        ),
        lambda site, model: forecast.score(
            forecast.build_hourly_series(site.readings()), model
        ),
    ),
    "humidity": Model(
        lambda site, model: humidity.train(site.readings(), model),
        lambda site, model: humidity.score(
            humidity.with_splits(site.readings()).where("role = 'missing'"), model
        ),
    ),
    "anomalies": Model(
        lambda site, model: anomalies.train(
            anomalies.build_hourly_features(site.readings(), site.device_types()), model
        ),
        lambda site, model: anomalies.score(
            anomalies.build_hourly_features(site.readings(), site.device_types()), model
        ),
    ),
}
