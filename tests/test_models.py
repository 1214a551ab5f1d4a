"""Test that models beat a simple baseline on held-out rows, avoid label leakage, and handle edge-case data."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from dewline.models import (
    anomalies,
    clusters,
    device_type,
    fault_risk,
    forecast,
    humidity,
)
from dewline.operators.rules_sql import (
    HOURLY_MEDIANS,
    READINGS_WITH_ID,
    READINGS_WITH_TEMPERATURE,
    TYPES,
    exact_median,
)
from dewline.sources.tables import FleetDataset
from tests.compare import (
    assert_sql_checks_pass,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    to_arrow,
)
from tests.fleets import make_reading, write_fleet


def build_split_role_sql(label_col):
    return f"CASE WHEN {label_col} IS NULL THEN 'unlabelled' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS role"


# Maps each query to its model output columns, a per-row check on them, and reference SQL for the remaining columns.
OUTPUTS = {
    clusters.device_clusters: (
        ["cluster"],
        "cluster BETWEEN 0 AND 7",
        f"""SELECT id, {exact_median("temperature")} AS median_temperature, {exact_median("humidity")} AS median_humidity
            FROM {READINGS_WITH_ID} GROUP BY id HAVING count(temperature) > 0 AND count(humidity) > 0""",
    ),
    device_type.device_type_classifier: (
        ["predicted_type"],
        "predicted_type IN (SELECT known_type FROM result WHERE role = 'train')",
        f"""SELECT DISTINCT id, {build_split_role_sql("type_name")}, type_name AS known_type
            FROM {READINGS_WITH_TEMPERATURE} LEFT JOIN {TYPES} USING (id)""",
    ),
    forecast.temperature_forecast: (
        ["forecast"],
        "isfinite(forecast)",
        f"""SELECT id, window_end, median AS actual, lag(median) OVER (PARTITION BY id ORDER BY window_end) AS naive
            FROM {HOURLY_MEDIANS}
            QUALIFY naive IS NOT NULL AND window_end > (SELECT max(event_time)::DATE FROM {READINGS_WITH_TEMPERATURE})""",
    ),
    humidity.humidity_imputation: (
        ["estimated_humidity"],
        "estimated_humidity BETWEEN 0 AND 100",
        f"""SELECT id, event_time, if(humidity IS NULL, 'missing', 'test') AS role, temperature, humidity
            FROM {READINGS_WITH_TEMPERATURE} WHERE humidity IS NULL OR minute(event_time) % 10 = 0""",
    ),
    fault_risk.fault_classifier: (
        ["fault_score"],
        "fault_score BETWEEN 0 AND 1",
        f"""SELECT DISTINCT id, reading_date, {build_split_role_sql("label")}, label
            FROM (SELECT id, event_time::DATE AS reading_date FROM {READINGS_WITH_TEMPERATURE})
            LEFT JOIN (SELECT id, checked_on AS reading_date, bool_or(faulty) AS label FROM inspections GROUP BY ALL)
                USING (id, reading_date)""",
    ),
    anomalies.anomaly_scores: (
        [*anomalies.FEATURES, "score", "main_trait", "place"],
        "isfinite(score) AND place = row_number() OVER (ORDER BY score DESC, id, window_end)",
        f"""SELECT id, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, type_name,
                   count(*) AS reading_count
            FROM {READINGS_WITH_TEMPERATURE} LEFT JOIN {TYPES} USING (id) GROUP BY ALL""",
    ),
}


def copy_with_replaced_table(data_dir, target_dir, table, sql):
    """Copy the data directory, overwrite ``table`` in the copy with the result of ``sql``, and return the new path."""
    shutil.copytree(data_dir, target_dir)
    pq.write_table(run_sql(data_dir, sql), Path(target_dir, f"{table}.parquet"))
    return str(target_dir)


@pytest.mark.parametrize("query", OUTPUTS)
@pytest.mark.parametrize("fleet", ["odd_fleet", "large_fleet"])
def test_every_row_is_scored(result, data_dir, query):
    model_cols, condition, reference_sql = OUTPUTS[query]
    assert_matches_sql(result.drop(*model_cols), data_dir, reference_sql)
    assert_sql_checks_pass(result, data_dir, f"SELECT {condition} FROM result")


@pytest.mark.parametrize("query", OUTPUTS)
@pytest.mark.parametrize("fleet", ["empty_fleet", "lone_fleet"])
def test_handles_insufficient_training_data(result, data_dir, query):
    model_cols, _, reference_sql = OUTPUTS[query]
    assert_matches_sql(result.drop(*model_cols), data_dir, reference_sql)


@pytest.mark.parametrize(
    ("query", "fleet"), [(clusters.device_clusters, "large_fleet")]
)
def test_clusters_have_lower_variance_than_temperature_buckets(result, data_dir):
    checks = """
        WITH points AS (
            SELECT id, cluster, ntile(8) OVER (ORDER BY median_temperature, id) AS band,
                   median_temperature / stddev_pop(median_temperature) OVER () AS x,
                   median_humidity / stddev_pop(median_humidity) OVER () AS y
            FROM result
        ), groups AS (
            SELECT cluster, avg(x) AS x, avg(y) AS y, count(*) * (var_pop(x) + var_pop(y)) AS squares
            FROM points GROUP BY GROUPING SETS (cluster, band)
        )
        SELECT (SELECT sum(squares) FILTER (cluster IS NOT NULL) <= 0.6 * sum(squares) FILTER (cluster IS NULL)
                FROM groups) AS tight,
               avg((cluster = (SELECT arg_min(cluster, (x - points.x) ** 2 + (y - points.y) ** 2)
                               FROM groups WHERE cluster IS NOT NULL))::INT) >= 0.95 AS settled
        FROM points
    """
    assert_sql_checks_pass(result, data_dir, checks)


@pytest.mark.parametrize(
    ("query", "fleet"), [(device_type.device_type_classifier, "large_fleet")]
)
def test_type_classifier_halves_majority_class_baseline_errors(result, data_dir):
    checks = """
        SELECT 2 * count_if(predicted_type <> known_type)
                   <= count_if(known_type <> (SELECT mode(known_type) FROM result WHERE role = 'train'))
        FROM result WHERE role = 'test'
    """
    assert_sql_checks_pass(result, data_dir, checks)


@pytest.mark.parametrize(
    ("query", "fleet"), [(forecast.temperature_forecast, "large_fleet")]
)
def test_forecast_beats_last_value_baseline(result, data_dir):
    checks = "SELECT avg(abs(forecast - actual)) <= 0.9 * avg(abs(naive - actual)) FROM result"
    assert_sql_checks_pass(result, data_dir, checks)


@pytest.mark.parametrize(
    ("query", "fleet"), [(humidity.humidity_imputation, "large_fleet")]
)
def test_humidity_imputation_beats_device_median_baseline(result, data_dir):
    checks = f"""
        SELECT avg(abs(estimated_humidity - humidity)) <= 0.85 * avg(abs(usual - humidity))
        FROM result JOIN (SELECT id, median(humidity) AS usual FROM {READINGS_WITH_TEMPERATURE}
                          WHERE humidity IS NOT NULL AND minute(event_time) % 10 <> 0 GROUP BY id) USING (id)
        WHERE role = 'test'
    """
    assert_sql_checks_pass(result, data_dir, checks)


@pytest.mark.parametrize(
    ("query", "fleet"), [(fault_risk.fault_classifier, "large_fleet")]
)
def test_fault_classifier_meets_roc_auc_threshold(result, data_dir):
    checks = """
        SELECT sum(faulty * (sound_so_far - sound / 2)) >= 0.8 * sum(faulty) * sum(sound)
        FROM (SELECT count_if(label) AS faulty, count_if(NOT label) AS sound,
                     sum(sound) OVER (ORDER BY fault_score) AS sound_so_far
              FROM result WHERE role = 'test' GROUP BY fault_score)
    """
    assert_sql_checks_pass(result, data_dir, checks)


@pytest.mark.parametrize(
    ("query", "fleet"), [(anomalies.anomaly_scores, "large_fleet")]
)
def test_top_anomalies_have_higher_inspection_fault_rate(result, data_dir):
    checks = """
        SELECT avg(faulty::INT) FILTER (place <= 0.05 * (SELECT count(*) FROM result)) >= 1.5 * avg(faulty::INT)
        FROM result JOIN inspections ON result.id = inspections.id AND (window_end - INTERVAL 1 HOUR)::DATE = checked_on
    """
    assert_sql_checks_pass(result, data_dir, checks)


@pytest.mark.parametrize(
    ("query", "columns", "table", "change"),
    [
        (
            device_type.device_type_classifier,
            ["id", "predicted_type"],
            "device_types",
            "if(id % 5 = 0, 'other', type_name) AS type_name",
        ),
        (
            fault_risk.fault_classifier,
            ["id", "reading_date", "fault_score"],
            "inspections",
            "if(id % 5 = 0, NOT faulty, faulty) AS faulty",
        ),
        (
            humidity.humidity_imputation,
            ["id", "event_time", "estimated_humidity"],
            "readings",
            "if(minute(event_time) % 10 = 0, humidity / 2, humidity) AS humidity",
        ),
        (
            forecast.temperature_forecast,
            ["id", "window_end", "forecast"],
            "readings",
            "if(event_time >= '2025-04-01', 30, temperature) AS temperature",
        ),
    ],
    ids=["types", "verdicts", "humidities", "future"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_fleet, tmp_path, query, columns, table, change
):
    modified_dir = copy_with_replaced_table(
        odd_fleet,
        tmp_path / "fleet",
        table,
        f"SELECT * REPLACE ({change}) FROM {table}",
    )
    with ThreadPoolExecutor() as pool:
        assert_same_rows(
            *pool.map(
                lambda path: to_arrow(query(spark, path).select(*columns)),
                (odd_fleet, modified_dir),
            )
        )


@pytest.fixture(scope="module")
def varied_fleet(tmp_path_factory):
    """Write a fleet of 120 synthetic types, each with a distinct climate, one training device and one test device."""
    rng = random.Random(0)
    devices = [
        (5 * type_id + offset, type_id) for type_id in range(120) for offset in (0, 1)
    ]
    readings = [
        make_reading(
            device_id,
            time,
            rng.gauss(type_id % 12 * 6 - 20, 0.2),
            rng.gauss(type_id // 12 * 9 + 5, 0.3),
        )
        for device_id, type_id in devices
        for time in (
            f"{hour:02}:{minute}:00" for hour in range(12) for minute in (10, 30, 50)
        )
    ]
    device_types = [(device_id, f"type {type_id}") for device_id, type_id in devices]
    return write_fleet(
        tmp_path_factory.mktemp("varied-fleet"),
        readings=readings,
        device_types=device_types,
    )


@pytest.mark.parametrize(
    ("query", "fleet"), [(device_type.device_type_classifier, "varied_fleet")]
)
def test_type_classifier_handles_many_rare_types(result, data_dir):
    assert_sql_checks_pass(
        result,
        data_dir,
        "SELECT count_if(predicted_type = known_type) > 100 FROM result WHERE role = 'test'",
    )


def test_anomaly_scores_use_per_type_baselines_for_rare_types(
    spark, varied_fleet, folder
):
    fleet = FleetDataset(spark, varied_fleet)
    features_df = anomalies.build_hourly_features(
        fleet.readings(), fleet.device_types()
    )
    anomalies.train(features_df, folder)
    # A ten-degree shift is small relative to the fleet-wide spread, but anomalous within any one type.
    shifted_df = features_df.withColumn(
        "temperature", col("temperature") + 10 * (col("id") % 5)
    )
    checks = "SELECT avg(score) FILTER (id % 5 = 1) > avg(score) FILTER (id % 5 = 0) FROM result GROUP BY type_name"
    assert_sql_checks_pass(anomalies.score(shifted_df, folder), varied_fleet, checks)
