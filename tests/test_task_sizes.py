"""Test that sorts scale by adding tasks of bounded size, even when the session has few shuffle partitions."""

import uuid

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    format_string,
    input_file_name,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from dewline.models import anomalies, device_type, fault_risk
from dewline.operators.joins import BROADCAST_BYTES_SETTING, lookup_join
from dewline.operators.ordered import in_order, previous_row
from dewline.operators.quantiles import exact_median
from dewline.operators.skew import TASK_ROWS_SETTING, measure_skew
from dewline.plans import faults, lateness, minutes, series
from dewline.plans.reconciliation import reconcile_published
from dewline.session import configured, scratch_folder
from dewline.sources.tables import FleetDataset
from dewline.variants import NULLABLE, STANDARD
from tests.compare import collect_sorted_rows
from tests.fleets import make_reading, write_fleet

READINGS, TASK_ROWS = 4000, 50
MAX_ROWS_PER_TASK = 4 * TASK_ROWS


def published_reconciliation(spark, data_dir):
    """Reconcile the fleet's readings against an empty set of published messages."""
    fleet = FleetDataset(spark, data_dir)
    unreadable_dir = scratch_folder(spark, "reconciliation") / "unreadable"
    published_df = spark.range(0).select(lit("").alias("payload"))
    return reconcile_published(
        published_df, fleet.readings(), fleet.device_types(), unreadable_dir.path
    )


def get_group_sizes(df, group_key):
    return [size for _, size in collect_sorted_rows(df.groupBy(group_key).count())]


QUERIES = [
    faults.reporting_gaps,
    lateness.device_arrival_delay,
    faults.temperature_spikes,
    anomalies.anomaly_scores,
    device_type.device_type_classifier,
    fault_risk.fault_classifier,
    series.time_weighted_daily,
    published_reconciliation,
    minutes.minute_metrics_backfill,
    faults.stuck_sensors,
    minutes.variant_comparison,
    minutes.minute_metrics_nullable_backfill,
    faults.excursion_episodes,
]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with configured(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
        yield


@pytest.fixture
def no_broadcast(spark):
    with configured(
        spark,
        {BROADCAST_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(scope="module")
def even_fleet(tmp_path_factory):
    """Write a synthetic fleet with the same number of readings per device, so there are no hot keys."""
    readings = [
        make_reading(n % 200, f"10:{n // 200:02}:00", 20.0 + n % 7, 50.0 + n % 11)
        for n in range(READINGS)
    ]
    return write_fleet(
        tmp_path_factory.mktemp("even-fleet"),
        readings=readings,
        device_types=[(1, "room")],
    )


@pytest.fixture
def registry(spark):
    """Assign a distinct type to each device in `even_fleet`, so every output message is unique."""
    return spark.range(200).withColumn("type_name", format_string("type %d", "id"))


@pytest.mark.parametrize("keys", [1, 4, 400])
def test_ordered_scan_task_size_is_bounded(spark, keys):
    df = spark.range(READINGS).withColumn("key", col("id") % keys)
    scanned_df = (
        in_order(df, ["key"], ["id"], measure_skew(df, ["key"]))
        .scan(before=previous_row("id"))
        .to_frame()
    )
    partition_counts_df = scanned_df.groupBy(spark_partition_id()).agg(
        count_if(col("before.id") == col("id") - keys)
    )
    partition_sizes = [size for _, size in collect_sorted_rows(partition_counts_df)]
    assert sum(partition_sizes) == READINGS - keys
    assert max(partition_sizes) <= 2 * MAX_ROWS_PER_TASK


@pytest.mark.parametrize("query", QUERIES)
def test_task_count_scales_with_reading_count(spark, even_fleet, query):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        query(spark, even_fleet).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= READINGS / MAX_ROWS_PER_TASK
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_task_size_is_bounded(spark, no_broadcast, how):
    skewed_df = spark.range(READINGS).withColumn(
        "key", when(col("id") % 5 == 0, 0).otherwise(col("id") % 1000)
    )
    lookup_df = spark.range(900).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        max(get_group_sizes(joined_df.where("key != 0"), spark_partition_id()))
        <= 2 * MAX_ROWS_PER_TASK
    )


def test_reconciliation_task_size_is_bounded(
    spark, even_fleet, registry, no_broadcast, folder
):
    # Synthetic published messages: one heavily duplicated, one correctly published once, and one unexpected.
    payload_template = '{"time": "10:01", "type_name": "type %d", "avg_temperature": %d.0, "median_humidity": %d.0}'
    device_id = when(col("id").isin(1, 999), col("id")).otherwise(0)
    published_df = spark.range(2000).select(
        format_string(
            payload_template, device_id, device_id + 20, device_id + 50
        ).alias("payload")
    )
    differences_df = reconcile_published(
        published_df,
        FleetDataset(spark, even_fleet).readings(),
        registry,
        (folder / "bad").path,
    )
    assert set(collect_sorted_rows(differences_df.where("status != 'missing'"))) == {
        ("10:01", "type 0", 20.0, 50.0, 1, 1998, "repeated"),
        ("10:01", "type 999", 1019.0, 1049.0, 0, 1, "unexpected"),
    }
    partition_sizes = get_group_sizes(differences_df, spark_partition_id())
    assert sum(partition_sizes) == READINGS
    assert max(partition_sizes) <= 2 * MAX_ROWS_PER_TASK


def test_backfill_task_size_is_bounded(
    spark, even_fleet, registry, no_broadcast, folder
):
    readings_df = FleetDataset(spark, even_fleet).readings()
    registry_with_duplicate_df = registry.union(registry.where("id = 7"))
    output_df = minutes.backfill(
        readings_df,
        registry_with_duplicate_df,
        (folder / "minutes").path,
        (folder / "untimed").path,
    )
    rows_per_file = get_group_sizes(output_df, input_file_name())
    assert sum(rows_per_file) == READINGS + 20
    assert max(rows_per_file) <= 2 * MAX_ROWS_PER_TASK


def test_backfill_task_size_is_bounded_with_unregistered_devices(
    spark, even_fleet, no_broadcast, folder
):
    fleet = FleetDataset(spark, even_fleet)
    paths = ((folder / name).path for name in ("minutes", "untimed"))
    readings_df = fleet.readings().withColumn("id", nullif("id", lit(0)))
    output_df = minutes.backfill(readings_df, fleet.device_types(), *paths, NULLABLE)
    assert dict(output_df.groupBy("type_name").count().collect()) == {
        "room": 20,
        None: READINGS - 20,
    }
    assert max(get_group_sizes(output_df, input_file_name())) <= 2 * MAX_ROWS_PER_TASK


@pytest.mark.parametrize(
    ("variant", "device"),
    [(NULLABLE, None), (STANDARD, 0)],
    ids=["nullable", "standard"],
)
def test_skewed_minute_keeps_other_task_sizes_bounded(
    spark, even_fleet, registry, folder, variant, device
):
    # Simulate skew by doubling the input with readings that all have a null ID and fall in the same minute.
    readings_df = FleetDataset(spark, even_fleet).readings()
    noon_reading = make_reading(None, "12:00:00")
    columns = {name: lit(value) for name, value in noon_reading._asdict().items()}
    columns |= {"temperature": lit(21.5), "humidity": col("id").cast("double")}
    skewed_df = spark.range(READINGS).withColumns(columns)
    paths = ((folder / name).path for name in ("minutes", "untimed"))
    output_df = minutes.backfill(
        readings_df.unionByName(skewed_df), registry, *paths, variant
    )
    skewed_minute_df = output_df.where(col(variant.label_column) == "12:01")
    assert collect_sorted_rows(
        skewed_minute_df, "id", "avg_temperature", "median_humidity"
    ) == [(device, 21.5, (READINGS - 1) / 2)]
    rows_per_file = get_group_sizes(output_df, input_file_name())
    assert sum(rows_per_file) == READINGS + 1
    assert max(rows_per_file) <= 2 * MAX_ROWS_PER_TASK


def test_global_median_returns_single_row_across_tasks(spark):
    assert collect_sorted_rows(
        exact_median(spark.range(READINGS), [], "id", "median")
    ) == [((READINGS - 1) / 2,)]
