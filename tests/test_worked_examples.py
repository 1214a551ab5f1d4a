"""Test reports on small synthetic datasets against hand-calculated results and published reference tables."""

import json

import pytest

from dewline import schemas
from dewline.functions.clock import MINUTE, SECOND
from dewline.plans import (
    calibration,
    climate,
    faults,
    lateness,
    quality,
    series,
    summaries,
)
from dewline.plans.reconciliation import reconcile_published
from tests.compare import collect_sorted_rows
from tests.fleets import create_messages_df, parse_utc, create_df, payload, make_reading


def create_minute_readings_df(spark, *temperatures, step=1):
    """Create readings for a single device, starting at 10:00 and spaced `step` minutes apart."""
    return create_df(
        spark,
        [
            make_reading(1, f"10:{step * n:02}:00", temperature)
            for n, temperature in enumerate(temperatures)
        ],
    )


def test_dew_points_match_psychrometric_table(spark):
    readings = [
        make_reading(1, "10:00:00", 20.0, 50.0),
        make_reading(2, "10:00:00", 30.0, 90.0),
    ]
    assert collect_sorted_rows(
        climate.dew_margins(create_df(spark, readings)),
        "id",
        "avg_dew_point",
        "risk_minutes",
    ) == [
        (1, pytest.approx(9.3, abs=0.05), 0),
        (2, pytest.approx(28.2, abs=0.05), 1),
    ]


def test_mean_kinetic_temperature_matches_reference_value(spark):
    actual = collect_sorted_rows(
        climate.kinetic_means(create_minute_readings_df(spark, 20.0, 30.0)),
        "avg_temperature",
        "kinetic_temperature",
    )
    assert actual == [(25.0, pytest.approx(26.26, abs=0.01))]


def test_reports_late_reading_and_its_effect_on_minute_metrics(spark):
    late_reading = make_reading(1, "10:00:50", 30.0, 60.0, arrived="10:01:06")
    readings_df = create_df(
        spark,
        [
            make_reading(1, "10:00:10", 20.0, 40.0),
            make_reading(2, "10:01:05"),
            late_reading,
        ],
    )
    assert collect_sorted_rows(
        lateness.find_late_readings(readings_df), "event_time", "watermark"
    ) == [(parse_utc("10:00:50"), parse_utc("10:01:00"))]
    assert collect_sorted_rows(lateness.compare_with_complete(readings_df)) == [
        (1, parse_utc("10:01:00"), 2, 1, 25.0, 50.0, 20.0, 40.0)
    ]


def test_lagging_partition_delays_window_close(spark):
    partitioned_readings = [
        (0, make_reading(1, "10:00:10")),
        (0, make_reading(1, "10:01:05")),
        (1, make_reading(2, "10:01:07", arrived="10:01:45")),
    ]
    messages = [
        (partition, offset, row.arrived_at, payload(row))
        for offset, (partition, row) in enumerate(partitioned_readings)
    ]
    first_window, _ = collect_sorted_rows(
        lateness.compute_partition_close_times(
            create_df(spark, messages, schemas.MESSAGES)
        )
    )
    assert first_window == (
        parse_utc("10:01:00"),
        parse_utc("10:01:05"),
        parse_utc("10:01:45"),
        40 * SECOND,
        1,
    )


def test_spike_detection_ignores_step_changes(spark):
    assert collect_sorted_rows(
        faults.find_spikes(
            create_minute_readings_df(spark, 20.0, 26.0, 20.5, 21.0, 28.0, 28.5)
        )
    ) == [(1, parse_utc("10:01:00"), 26.0, 20.0, 20.5)]


def test_stuck_sensor_requires_ten_consecutive_equal_values(spark):
    stuck_df = faults.find_stuck(
        create_minute_readings_df(spark, *[21.0] * 10, *[22.0] * 9)
    )
    assert collect_sorted_rows(stuck_df) == [
        (1, parse_utc("10:00:00"), parse_utc("10:09:00"), 21.0, 10)
    ]


def test_excursion_ends_when_value_equals_threshold(spark):
    excursions_df = faults.find_excursions(
        create_minute_readings_df(spark, 33.0, 35.0, 32.5, 32.0, 40.0)
    )
    assert collect_sorted_rows(
        excursions_df, "end_time", "reading_count", "worst_value"
    ) == [(parse_utc("10:02:00"), 3, 35.0)]


def test_fills_gaps_by_linear_interpolation(spark):
    filled_rows = collect_sorted_rows(
        series.fill_gaps(create_minute_readings_df(spark, 20.0, 23.0, step=3)),
        "avg_temperature",
        "filled",
    )
    assert filled_rows == [
        (20.0, False),
        (pytest.approx(21), True),
        (pytest.approx(22), True),
        (23.0, False),
    ]


def test_time_weighted_average_carries_values_forward_up_to_ten_minutes(spark):
    daily_df = series.weight_by_time(
        create_minute_readings_df(spark, 10.0, None, None, 30.0, 99.0)
    )
    assert collect_sorted_rows(daily_df, "covered_us", "weighted_temperature") == [
        (14 * MINUTE, (3 * 10 + 1 * 30 + 10 * 99) / 14)
    ]


def test_daily_trend_computes_hourly_slope_and_correlation(spark):
    readings = [
        make_reading(1, f"{10 + n // 12}:{n % 12 * 5:02}:00", 20 + n / 2, 80.0 - n)
        for n in range(13)
    ]
    trend_rows = collect_sorted_rows(
        summaries.daily_trends(create_df(spark, readings)),
        "slope_per_hour",
        "correlation",
    )
    assert trend_rows == [(pytest.approx(6), pytest.approx(-1))]


def test_baseline_excludes_outliers(spark):
    baselines_df = calibration.clip_outliers(
        create_minute_readings_df(spark, *[19.0, 21.0] * 20, 100.0)
    )
    assert collect_sorted_rows(baselines_df) == [
        (1, 41, 40, 1, pytest.approx(20), pytest.approx(1))
    ]


def test_removes_duplicates_and_reports_conflicts(spark):
    readings = [
        make_reading(1, "10:00:00"),
        make_reading(1, "10:00:00", arrived="11:00:00"),
        make_reading(1, "10:00:00", 21.0),
    ]
    deduplicated_rows = collect_sorted_rows(
        quality.deduplicate(create_df(spark, readings)),
        "temperature",
        "copies",
        "variants",
    )
    assert deduplicated_rows == [(20.0, 2, 2), (21.0, 1, 2)]


def test_reconciliation_reports_all_mismatch_types(spark, folder):
    def make_payload(time):
        return json.dumps(
            {
                "time": time,
                "type_name": None,
                "avg_temperature": 20,
                "median_humidity": 50.0,
            }
        )

    malformed_payloads = [
        None,
        make_payload("10:01")[:-1],
        make_payload("10:01").replace("20", '"warm"'),
        '{"time": "10:01"}',
    ]
    published_df = create_messages_df(
        spark,
        [*map(make_payload, ["10:01", "10:02", "10:02", "10:09"]), *malformed_payloads],
    )
    registry_df = create_df(spark, [(1, None)], schemas.DEVICE_TYPES)
    unreadable_path = (folder / "unreadable").path
    differences_df = reconcile_published(
        published_df,
        create_minute_readings_df(spark, 20.0, 20.0, 20.0),
        registry_df,
        unreadable_path,
    )
    assert collect_sorted_rows(
        differences_df, "time", "expected_count", "published_count", "status"
    ) == [
        ("10:02", 1, 2, "repeated"),
        ("10:03", 1, 0, "missing"),
        ("10:09", 0, 1, "unexpected"),
    ]
    assert spark.read.parquet(unreadable_path).count() == len(malformed_payloads)
