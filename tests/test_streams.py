"""Test that streaming jobs preserve state across restarts, failures and replays."""

from contextlib import nullcontext
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from dewline import schemas
from dewline.session import DEPLOYMENT_SETTINGS, configured
from dewline.sources.stores import BatchFolder
from dewline.sources.tables import FleetDataset, stream_table
from dewline.streaming import (
    alerts,
    alerts_sql,
    latest,
    open_windows,
    windows,
    windows_sql,
)
from dewline.streaming.device_state import GROUPS_PER_PARTITION
from dewline.streaming.running import await_queries
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.fleets import (
    add_parquet_file,
    parse_utc,
    create_df,
    make_reading,
    write_fleet,
)

JOBS = {
    "sliding": (windows.SlidingMetricsJob, {}, windows_sql.SLIDING_WINDOWS),
    "distinct": (
        windows.DistinctMinuteMetricsJob,
        {},
        windows_sql.DISTINCT_READING_MINUTES,
    ),
    "rollup": (windows.HourlyRollupJob, {}, windows_sql.HOURLY_ROLLUP),
    "sessions": (open_windows.DeviceSessionsJob, {}, windows_sql.DEVICE_SESSIONS),
    "latest": (latest.LatestStateJob, {}, windows_sql.LATEST_STATE),
    "silence": (
        alerts.AlertJob,
        {"detector": alerts.SilenceDetector()},
        alerts_sql.SILENCE_ALERTS,
    ),
    "overheating": (
        alerts.AlertJob,
        {"detector": alerts.OverheatingDetector()},
        alerts_sql.OVERHEATING_ALERTS,
    ),
    "surprise": (
        alerts.AlertJob,
        {"detector": alerts.AnomalyDetector()},
        alerts_sql.ANOMALOUS_MINUTES,
    ),
}


def get_feed_dir(job):
    return job.checkpoint.path.removeprefix("file:") + "-feed"


def create_job(kind, spark, **settings):
    """Create a job in a scratch folder. Jobs that need an archive read it from their own feed directory."""
    if not issubclass(kind, open_windows.GroupJob):
        return kind.in_scratch(spark, **settings)
    job = kind.in_scratch(spark, archive=None, **settings)
    return replace(
        job, archive=lambda start, end: spark.read.parquet(get_feed_dir(job))
    )


def progress(job, *readings):
    """Append readings to the job's feed, process all available input, and return the micro-batch progress reports."""
    add_parquet_file(get_feed_dir(job), readings)
    query = job.start(
        stream_table(job.output.spark, get_feed_dir(job), schemas.READINGS)
    )
    await_queries(query)
    return query.recentProgress


def deliver(job, *readings):
    """Append readings to the job's feed, process all available input, and return the job's output."""
    progress(job, *readings)
    return job.read()


def delete_last_commit(job):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commit_files = Path(job.checkpoint.path.removeprefix("file:")).glob(
        "**/commits/[0-9]*"
    )
    last_commit = max(commit_files, key=lambda file: int(file.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def interrupted(kind, settings, spark, data_dir):
    """Run a job three times, simulating a crash in the second run. Input is split by event time to avoid late data."""
    fleet = FleetDataset(spark, data_dir)
    settings = (
        {"registry": lambda minutes_df: fleet.device_types()}
        if kind is windows.HourlyRollupJob
        else settings
    )
    job = create_job(kind, spark, **settings)
    batch_index = sum(
        (col("event_time") > parse_utc(cutoff)).cast("int")
        for cutoff in ("00:00:30", "03:17:00")
    )
    first_batch, second_batch, third_batch = (
        collect_sorted_rows(fleet.readings().where(batch_index == i)) for i in range(3)
    )
    deliver(job, *first_batch)
    deliver(job, *second_batch)
    delete_last_commit(job)
    return deliver(job, *third_batch)


@pytest.mark.parametrize("fleet", ["odd_fleet"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (partial(interrupted, kind, settings), sql)
        for kind, settings, sql in JOBS.values()
    ],
    ids=JOBS,
)
def test_restarts_and_replay_do_not_change_output(result, data_dir, sql):
    assert_matches_sql(result, data_dir, sql)


def test_cache_loss_does_not_change_output(spark, odd_fleet, monkeypatch):
    """Disable caching to simulate losing all executors, so every step recomputes the batch from state."""
    monkeypatch.setattr("dewline.streaming.running.cached", nullcontext)
    output_df = windows.minute_metrics_late_drop(spark, odd_fleet)
    assert_matches_sql(output_df, odd_fleet, windows_sql.MINUTES_WITHOUT_LATE_READINGS)


def test_state_survives_restart_with_deployment_settings(spark):
    job = windows.MinuteMetricsJob.in_scratch(spark)
    session_settings = {
        name: value
        for name, value in DEPLOYMENT_SETTINGS.items()
        if name.startswith("spark.sql.")
    }
    with configured(spark, session_settings):
        deliver(job, make_reading(1, "10:00:00", 20.0, 40.0))
        output_df = deliver(
            job, make_reading(1, "10:00:01", 21.0, 41.01), make_reading(1, "10:02:00")
        )
    assert collect_sorted_rows(output_df) == [(1, parse_utc("10:01:00"), 2, 20.5, 40.5)]


def test_late_reading_counts_only_in_open_sliding_windows(spark):
    job = windows.SlidingMetricsJob.in_scratch(spark)
    deliver(job, make_reading(1, "10:00:00"), make_reading(2, "10:03:05"))
    output_df = deliver(
        job, make_reading(1, "10:00:30"), make_reading(2, "10:09:00")
    ).where("id = 1")
    assert [
        count
        for _, count in collect_sorted_rows(output_df, "window_end", "reading_count")
    ] == [1, 1, 1, 2, 2]


def test_session_continues_across_gap_of_exactly_five_minutes(spark):
    job = create_job(open_windows.DeviceSessionsJob, spark)
    assert (
        collect_sorted_rows(
            deliver(
                job,
                make_reading(1, "10:00:00", 20.0, 40.0),
                make_reading(2, "10:05:04"),
            )
        )
        == []
    )
    output_df = deliver(
        job,
        make_reading(1, "10:05:00", None, 50.0),
        make_reading(1, "10:10:00.001"),
        make_reading(2, "10:10:05"),
    )
    assert collect_sorted_rows(output_df) == [
        (1, parse_utc("10:00:00"), parse_utc("10:10:00"), 2, 20.0, 45.0)
    ]


def test_hourly_window_emits_updates_until_finalized(spark):
    def process_and_collect_first_hour(*readings):
        return collect_sorted_rows(
            deliver(job, *readings).where("id = 1"),
            "reading_count",
            "median_humidity",
            "is_final",
        )

    job = create_job(open_windows.RunningHoursJob, spark)
    assert process_and_collect_first_hour(
        make_reading(1, "10:10:00", humidity=40.0)
    ) == [(1, 40.0, False)]
    assert process_and_collect_first_hour(
        make_reading(1, "10:00:00", humidity=50.0), make_reading(2, "11:00:04")
    ) == [(2, 45.0, False)]
    assert process_and_collect_first_hour(make_reading(2, "11:00:05")) == [
        (2, 45.0, True)
    ]
    assert process_and_collect_first_hour(
        make_reading(1, "10:30:00", humidity=90.0)
    ) == [(2, 45.0, True)]


def test_silence_alert_fires_without_new_readings_from_device(spark):
    job = alerts.AlertJob.in_scratch(spark, detector=alerts.SilenceDetector())
    silence_alert = (1, "silent", parse_utc("10:30:00"), parse_utc("10:00:00"))
    assert (
        collect_sorted_rows(
            deliver(job, make_reading(1, "10:00:00"), make_reading(2, "10:30:04"))
        )
        == []
    )
    assert collect_sorted_rows(deliver(job, make_reading(2, "10:30:05"))) == [
        silence_alert
    ]
    output_df = deliver(job, make_reading(1, "10:40:00"), make_reading(2, "10:40:05"))
    assert collect_sorted_rows(output_df) == [
        (1, "back", parse_utc("10:40:00"), parse_utc("10:00:00")),
        silence_alert,
    ]


def test_out_of_order_reading_does_not_overwrite_latest_reading(spark):
    job = latest.LatestStateJob.in_scratch(spark)
    deliver(job, make_reading(1, "10:00:00", None, 40.0))
    output_df = deliver(job, make_reading(1, "09:00:00", 25.0, arrived="11:00:00"))
    assert collect_sorted_rows(output_df) == [
        (1, parse_utc("10:00:00"), parse_utc("10:00:00"), None, 40.0, 2)
    ]


def test_out_of_order_reading_merges_into_open_session(spark):
    job = create_job(open_windows.DeviceSessionsJob, spark)
    deliver(job, make_reading(1, "10:00:00"), make_reading(2, "10:00:30"))
    output_df = deliver(job, make_reading(1, "10:00:20"), make_reading(2, "10:05:25"))
    assert collect_sorted_rows(output_df, "session_end", "reading_count") == [
        (parse_utc("10:05:20"), 2)
    ]


def test_medians_are_exact_below_and_above_state_limit(spark):
    readings = [
        make_reading(size, "10:00:00", humidity=float(value**2))
        for size in range(1, 30)
        for value in range(size)
    ]
    output_df = deliver(
        create_job(open_windows.RunningHoursJob, spark, state_values=8), *readings
    )
    expected = [
        (size, (((size - 1) // 2) ** 2 + (size // 2) ** 2) / 2) for size in range(1, 30)
    ]
    assert collect_sorted_rows(output_df, "id", "median_humidity") == expected


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        *(JOBS[name][:2] for name in ("sliding", "sessions", "silence")),
        (open_windows.RunningHoursJob, {}),
    ],
    ids=["sliding", "sessions", "alerts", "early"],
)
def test_source_is_read_once_and_watermark_drops_are_counted(spark, kind, settings):
    job = create_job(kind, spark, **settings)
    assert (
        sum(
            batch.numInputRows
            for batch in progress(
                job, make_reading(1, "10:00:00"), make_reading(2, "10:00:01")
            )
        )
        == 2
    )
    (late_batch,) = progress(job, make_reading(1, "08:00:00"))
    assert late_batch.stateOperators[0].numRowsDroppedByWatermark > 0


def test_hourly_rollup_keeps_only_open_minute_in_state(spark):
    job = windows.HourlyRollupJob.in_scratch(
        spark, registry=lambda minutes_df: create_df(spark, [], schemas.DEVICE_TYPES)
    )
    batches = progress(
        job, *(make_reading(1, f"10:{minute:02}:30") for minute in range(50))
    )
    assert batches[-1].stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize(
    ("name", "state_rows"), [("sliding", 3), ("distinct", 3), ("rollup", 5)]
)
def test_backlog_state_is_compact_and_evicted(spark, tmp_path, name, state_rows):
    kind, settings, sql = JOBS[name]
    backlog = [
        make_reading(n % 37, f"10:{n % 59:02}:{n % 53:02}", n % 101 / 4, n % 997 / 10)
        for n in range(20_000)
    ]
    backlog += [*backlog[::9], make_reading(1, "11:10:05")]
    data_dir = write_fleet(tmp_path, readings=backlog, device_types=[(1, "room")])
    if kind is windows.HourlyRollupJob:
        settings = {
            "registry": lambda minutes_df: FleetDataset(spark, data_dir).device_types()
        }
    job = kind.in_scratch(spark, **settings)
    rows_before_eviction, rows_after_eviction = (
        batch.stateOperators[0].numRowsTotal for batch in progress(job, *backlog)
    )
    assert rows_before_eviction == state_rows
    assert rows_after_eviction < rows_before_eviction
    assert_matches_sql(job.read(), data_dir, sql)


def generate_fleet_readings():
    """Generate readings for 300 devices with staggered gaps and overheating, extreme IDs, duplicates and invalid rows."""
    rows = []
    for n, device_id in enumerate([*range(-148, 149), -(2**63), 2**63 - 2, 2**63 - 1]):
        rows += [
            make_reading(
                device_id, f"10:{minute:02}:{n % 60:02}", 20 + (n + minute) % 7 / 8
            )
            for minute in range(n % 50)
        ]
        rows += [
            make_reading(device_id, f"11:{n % 40:02}:00", 33.0 + n % 5),
            make_reading(device_id, f"11:{n % 59:02}:30", None),
        ]
    invalid_rows = [
        make_reading(None, "23:00:00"),
        make_reading(7, "10:05:00", float("nan")),
        rows[0]._replace(event_time=None),
    ]
    return [*rows, *rows[::9], *invalid_rows]


@pytest.mark.parametrize("name", ["silence", "overheating", "surprise"])
def test_grouped_device_state_survives_shuffle_partition_change(spark, tmp_path, name):
    kind, settings, sql = JOBS[name]
    job = kind.in_scratch(spark, **settings)
    rows = generate_fleet_readings()
    rows_after_cutoff = {
        row for row in rows if row.event_time and row.event_time > parse_utc("10:35:20")
    }
    assert collect_sorted_rows(deliver(job)) == []
    batches = progress(job, *(row for row in rows if row not in rows_after_cutoff))
    with configured(spark, {"spark.sql.shuffle.partitions": "5"}):
        batches += progress(job, *(row for row in rows if row in rows_after_cutoff))
    assert (
        max(batch.stateOperators[0].numRowsTotal for batch in batches)
        <= 2 * GROUPS_PER_PARTITION
    )
    assert job.read().count() > 50
    assert_matches_sql(job.read(), write_fleet(tmp_path, readings=rows), sql)


def test_device_groups_are_balanced_across_state_partitions(spark):
    job = alerts.AlertJob.in_scratch(spark, detector=alerts.SilenceDetector())
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        deliver(job, *(make_reading(n * 96, "10:00:00") for n in range(2000)))
    state_df = spark.read.load(job.checkpoint.path, "statestore")
    assert collect_sorted_rows(state_df.groupBy("partition_id").count()) == [
        (n, GROUPS_PER_PARTITION) for n in range(3)
    ]


def test_alert_job_rejects_checkpoint_without_grouping_metadata(spark):
    job = alerts.AlertJob.in_scratch(spark, detector=alerts.SilenceDetector())
    (job.checkpoint / "offsets").create()
    with pytest.raises(ValueError, match="cannot resume"):
        deliver(job, make_reading(1, "10:00:00"))


def test_buffered_minute_stores_only_fields_required_by_detector(spark):
    job = alerts.AlertJob.in_scratch(spark, detector=alerts.AnomalyDetector())
    deliver(
        job,
        *[make_reading(1, "10:00:00", 20.5)] * 2,
        make_reading(1, "10:00:01", None),
        make_reading(None, "10:00:02"),
    )
    state_df = spark.read.load(job.checkpoint.path, "statestore").select(
        "value.groupState.*"
    )
    assert collect_sorted_rows(
        state_df, "waiting_id", "readings", "temperature_sum"
    ) == [([1], [2], [41.0])]
    assert "last_time" not in state_df.columns


def test_buffered_minutes_without_silence_gap_are_merged(spark, tmp_path):
    job = alerts.AlertJob.in_scratch(spark, detector=alerts.SilenceDetector())
    event_times = [
        *(f"10:{minute:02}:00" for minute in range(31)),
        "11:00:00",
        "11:30:00.000001",
        "11:45:58",
        "11:46:01",
    ]
    first_batch = [
        *[make_reading(1, time) for time in event_times] * 2,
        make_reading(None, "11:15:00"),
    ]
    second_batch = [
        make_reading(1, "11:45:57"),
        make_reading(1, "11:46:30"),
        make_reading(2, "12:16:35"),
    ]
    deliver(job, *first_batch)
    state_df = spark.read.load(job.checkpoint.path, "statestore", batchId=0)
    assert collect_sorted_rows(state_df, "value.groupState.waiting_minutes") == [([2],)]
    assert_matches_sql(
        deliver(job, *second_batch),
        write_fleet(tmp_path, readings=first_batch + second_batch),
        alerts_sql.SILENCE_ALERTS,
    )


def test_scan_stage_sorts_once_to_merge_sessions(spark, tmp_path, capsys):
    job = create_job(open_windows.DeviceSessionsJob, spark)
    rows = [*generate_fleet_readings(), make_reading(1, "1969-12-31 23:59:59.999999")]
    add_parquet_file(get_feed_dir(job), rows)
    query = job.start(stream_table(spark, get_feed_dir(job), schemas.READINGS))
    await_queries(query)
    query.explain()
    scan_stage_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "MergingSessions" in scan_stage_plan
    assert scan_stage_plan.count("Sort [") == 1
    assert "HashAggregate" not in scan_stage_plan
    assert "(event_time" not in scan_stage_plan.partition("Sort [")[0]
    assert_matches_sql(
        job.read(), write_fleet(tmp_path, readings=rows), windows_sql.DEVICE_SESSIONS
    )


def test_median_join_shuffles_only_sessions_exceeding_state_limit(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_append(store, batch_id, df, original_append=BatchFolder.append):
        df.explain()
        original_append(store, batch_id, df)

    monkeypatch.setattr(BatchFolder, "append", explain_and_append)
    rows = [
        row._replace(humidity=None if n % 5 == 0 else n % 97 / 2)
        for n, row in enumerate(generate_fleet_readings())
    ]
    output_df = deliver(
        create_job(open_windows.DeviceSessionsJob, spark, state_values=8), *rows
    )
    plan_before_first_join = capsys.readouterr().out.partition("Join")[0]
    assert "InMemoryTableScan" in plan_before_first_join
    assert "Exchange" not in plan_before_first_join
    assert_matches_sql(
        output_df, write_fleet(tmp_path, readings=rows), windows_sql.DEVICE_SESSIONS
    )


@pytest.mark.parametrize(("usual", "used"), [("1g", 8 * 2**20), ("64k", 64 * 2**10)])
def test_sessions_job_caps_and_restores_max_partition_bytes(
    spark, tmp_path, usual, used
):
    def read_archive(start, end):
        observed_values.append(spark.conf.get(config_key))
        return fleet.readings_of(start, end)

    config_key = "spark.sql.files.maxPartitionBytes"
    observed_values = []
    fleet = FleetDataset(
        spark, write_fleet(tmp_path, readings=generate_fleet_readings())
    )
    job = open_windows.DeviceSessionsJob.in_scratch(
        spark, archive=read_archive, state_values=8
    )
    with configured(spark, {config_key: usual}):
        output_df = job.drain(fleet.stream_readings())
        assert (observed_values, spark.conf.get(config_key)) == ([str(used)], usual)
    assert_matches_sql(output_df, fleet.data_dir, windows_sql.DEVICE_SESSIONS)
