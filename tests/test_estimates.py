"""Test the error bounds of approximate and sampled results against exact values computed in DuckDB."""

import pytest
from pyspark.sql.functions import explode, lit, sequence

from dewline import schemas
from dewline.operators.rules_sql import (
    READINGS_WITH_ID,
    TIMESTAMPED_READINGS,
    TYPES,
    ZERO_FILLED_READINGS,
    end_of,
    final_watermark,
    to_utc,
)
from dewline.plans import sketches
from dewline.sources.tables import FleetDataset
from dewline.streaming.windows import approx_median_stream
from tests.compare import assert_sql_checks_pass, collect_sorted_rows
from tests.fleets import create_df, make_reading

READINGS_WITH_TYPE_SQL = f"(SELECT *, event_time::DATE AS day FROM {READINGS_WITH_ID} LEFT JOIN {TYPES} USING (id))"


def parametrize_two_fleets(query):
    return pytest.mark.parametrize(
        ("query", "fleet"), [(query, "odd_fleet"), (query, "large_fleet")]
    )


@parametrize_two_fleets(approx_median_stream)
def test_streaming_median_rank_error_is_within_one_percent(result, data_dir):
    checks = f"""
        SELECT count(*) = reading_count AS counted,
               abs(avg(temperature) - avg_temperature) < 1e-9 AS exact_mean,
               median_humidity BETWEEN min(humidity) AND max(humidity) AS in_range,
               greatest(count_if(humidity < median_humidity), count_if(humidity > median_humidity)) <= 0.51 * count(*)
                   AS central
        FROM (SELECT *, {end_of("hour")} AS window_end FROM {ZERO_FILLED_READINGS} WHERE window_end <= {final_watermark(TIMESTAMPED_READINGS)})
        FULL JOIN result USING (id, window_end)
        GROUP BY id, window_end, reading_count, avg_temperature, median_humidity
    """
    assert_sql_checks_pass(result, data_dir, checks)


@parametrize_two_fleets(sketches.approx_percentile_rollup)
def test_merged_percentile_rank_error_is_within_two_percent(result, data_dir):
    rank_checks = ", ".join(
        f"count_if(humidity < {name}) <= {fraction + 0.02} * count(*) "
        f"AND count_if(humidity > {name}) <= {1.02 - fraction} * count(*) AS {name}_in_rank"
        for name, fraction in sketches.ESTIMATED_PERCENTILES.items()
    )
    checks = f"""
        SELECT count(*) = value_count AS counted, {rank_checks},
               min(humidity) <= p05 AND p05 <= p50 AND p50 <= p95 AND p95 <= max(humidity) AS ascending
        FROM (SELECT *, unnest([day, NULL]) AS period FROM {READINGS_WITH_TYPE_SQL} WHERE humidity IS NOT NULL) exact
        FULL JOIN result
            ON exact.type_name IS NOT DISTINCT FROM result.type_name AND period IS NOT DISTINCT FROM reading_date
        GROUP BY result.type_name, reading_date, value_count, p05, p50, p95
    """
    assert_sql_checks_pass(result, data_dir, checks)


@parametrize_two_fleets(sketches.approx_active_devices)
def test_active_device_estimates_are_within_five_percent(result, data_dir):
    checks = f"""
        SELECT count(*) = reading_count AS counted,
               abs(active_devices - count(DISTINCT id)) <= 0.05 * count(DISTINCT id) AS close
        FROM (SELECT id, unnest(['hour', 'day', 'all']) AS grain,
                     unnest([date_trunc('hour', event_time), day::TIMESTAMP, NULL]) AS period FROM {READINGS_WITH_TYPE_SQL}) exact
        FULL JOIN result ON exact.grain = result.grain AND period IS NOT DISTINCT FROM period_start
        GROUP BY result.grain, period_start, reading_count, active_devices
    """
    assert_sql_checks_pass(result, data_dir, checks)


def test_high_cardinality_sketch_stays_small_and_ignores_duplicates(spark, folder):
    single_reading_df = create_df(spark, [make_reading(1, "10:00:00")])
    readings_df = single_reading_df.withColumn(
        "id", explode(sequence(lit(1), lit(200_000)))
    )
    estimates = []
    for input_df in (readings_df, readings_df.union(readings_df).repartition(5)):
        sketches_df = sketches.store_device_sketches(input_df, folder.path)
        assert len(sketches_df.first().sketch) < 140_000
        estimates.append(
            sketches.active_devices_from_sketches(sketches_df)
            .where("grain = 'all'")
            .first()
            .active_devices
        )
    assert estimates[0] == estimates[1] == pytest.approx(200_000, rel=0.03)


@parametrize_two_fleets(sketches.stratified_sample)
def test_stratified_samples_have_expected_size_and_distribution(result, data_dir):
    stats_sql = "count(*) AS size, avg((hour(event_time) < 12)::INT) AS early, avg((id % 2 = 0)::INT) AS even"
    checks = f"""
        SELECT stratum.size = stratum_count AS counted, drawn.size = least(stratum.size, 200) AS sized,
               greatest(abs(stratum.early - drawn.early), abs(stratum.even - drawn.even)) <= 0.2 AS alike,
               NOT EXISTS (SELECT id, event_time, temperature, humidity FROM result EXCEPT ALL
                           SELECT id, {to_utc("event_time")}, temperature, humidity FROM readings) AS without_replacement
        FROM (SELECT type_name, day, {stats_sql} FROM {READINGS_WITH_TYPE_SQL} GROUP BY ALL) stratum
        FULL JOIN (SELECT type_name, reading_date, stratum_count, {stats_sql} FROM result GROUP BY ALL) drawn
            ON stratum.type_name IS NOT DISTINCT FROM drawn.type_name AND day = reading_date
    """
    assert_sql_checks_pass(result, data_dir, checks)


def test_sample_is_independent_of_row_order(spark, odd_fleet):
    fleet = FleetDataset(spark, odd_fleet)
    original_sample, reordered_sample = (
        collect_sorted_rows(
            sketches.sample_strata(readings_df, fleet.device_types(), size=20),
            "id",
            "event_time",
        )
        for readings_df in (
            fleet.readings(),
            fleet.readings().repartition(5).sortWithinPartitions("arrived_at"),
        )
    )
    assert original_sample == reordered_sample


def test_duplicate_readings_are_sampled_independently(spark):
    readings = [make_reading(1, "10:00:00")] * 1000 + [
        make_reading(2, "10:00:00", float(value)) for value in range(2000)
    ]
    sample_df = sketches.sample_strata(
        create_df(spark, readings), create_df(spark, [], schemas.DEVICE_TYPES), size=600
    )
    assert sample_df.where("id = 1").count() == pytest.approx(200, abs=35)


@pytest.mark.parametrize(
    "query",
    [
        approx_median_stream,
        sketches.approx_percentile_rollup,
        sketches.approx_active_devices,
        sketches.stratified_sample,
    ],
)
@pytest.mark.parametrize("fleet", ["empty_fleet"])
def test_empty_input_returns_no_rows(result):
    assert result.count() == 0
