"""Message-level tests for the minute and ingest jobs. Each run also restarts the job. All messages are synthetic."""

import itertools
import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dewline import schemas
from dewline.plans.messages import export_messages
from dewline.sources.registry import RegistryFile
from dewline.sources.topics import BatchLimit, JsonFolder, KafkaTopic, MessageFolder
from dewline.streaming.ingest import IngestJob
from dewline.streaming.minute_job import MinuteJob, Publication
from dewline.streaming.progress import format_progress
from dewline.streaming.running import await_queries
from dewline.streaming.statements import FeedSqlJob
from dewline.variants import NULLABLE
from tests.compare import collect_sorted_rows
from tests.fleets import (
    Reading,
    add_parquet_file,
    parse_utc,
    create_df,
    payload,
    make_reading,
)


class MinuteJobHarness:
    """A MinuteJob with a file-backed topic and registry, all under one directory."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.offsets = itertools.count()
        self.register(1, "room")
        self.send()
        self.job = MinuteJob(
            MessageFolder(self.path("topic")),
            self.path("checkpoint"),
            self.path("minutes"),
            self.path("rejects"),
            Publication(
                RegistryFile(self.path("registry")), JsonFolder(self.path("published"))
            ),
        )

    def path(self, name):
        return str(self.folder / name)

    def register(self, device_id, type_name):
        add_parquet_file(
            self.path("registry"), [(device_id, type_name)], schemas.DEVICE_TYPES
        )

    def send(self, *messages, partition=0):
        payloads = [
            payload(message) if isinstance(message, Reading) else message
            for message in messages
        ]
        rows = [
            (partition, next(self.offsets), parse_utc("16:00:00"), text)
            for text in payloads
        ]
        add_parquet_file(self.path("topic"), rows, schemas.MESSAGES)

    def published(self):
        files = (self.folder / "published").glob("batch=*/*.txt")
        return [
            json.loads(line)
            for line in sorted(
                line for file in files for line in file.read_text().splitlines()
            )
        ]


@pytest.fixture
def site(tmp_path):
    return MinuteJobHarness(tmp_path)


def test_window_closes_after_five_second_watermark_delay_and_never_reopens(spark, site):
    site.send(
        make_reading(1, "15:05:00", 20.0, 40.0),
        make_reading(1, "15:05:59", 21.0, 60.0),
        make_reading(2, "15:06:04"),
    )
    site.job.run(spark)
    assert site.published() == []

    site.send(make_reading(1, "15:05:30", 22.01, 41.01), make_reading(2, "15:06:05"))
    site.job.run(spark)
    expected = [
        {
            "time": "15:06",
            "type_name": "room",
            "avg_temperature": 21.0,
            "median_humidity": 41.01,
        }
    ]
    assert site.published() == expected

    site.send(make_reading(1, "15:05:31"), make_reading(1, "15:01:00"))
    site.job.run(spark)
    site.job.run(spark)
    assert site.published() == expected


def test_running_job_picks_up_registry_updates(spark, site):
    queries = replace(site.job, interval="0 seconds").start(spark)

    def send_and_wait(*messages):
        site.send(*messages)
        for query in queries:
            query.processAllAvailable()

    try:
        send_and_wait(make_reading(3, "15:05:00"), make_reading(3, "15:06:30"))
        site.register(3, "hall")
        site.register(3, "hall")
        send_and_wait(make_reading(3, "15:08:00"))
    finally:
        for query in queries:
            query.stop()
    assert [
        (message["time"], message["type_name"]) for message in site.published()
    ] == [("15:07", "hall")] * 2


def test_missing_fields_default_to_zero_and_malformed_messages_are_rejected(
    spark, site
):
    site.register(0, "unconfigured")
    site.send(
        '{"event_time": "2025-03-30 23:59:30"}',
        '{"id": 0,',
        make_reading(0, "23:59:31", 30.0, 50.0),
    )
    site.send(make_reading(1, "2025-03-31 00:00:05"))
    site.job.run(spark)
    assert site.published() == [
        {
            "time": "00:00",
            "type_name": "unconfigured",
            "avg_temperature": 15.0,
            "median_humidity": 25.0,
        }
    ]
    rejects_df = spark.read.parquet(site.job.rejects)
    assert collect_sorted_rows(rejects_df, "msg_offset", "reason", "payload") == [
        (1, "not_object", '{"id": 0,')
    ]


def test_nullable_variant_skips_nulls_and_publishes_missing_type_as_null(spark, site):
    site.send(
        make_reading(7, "15:05:01.250", 2.675, None),
        make_reading(7, "15:05:02", None, None),
        make_reading(1, "15:06:00"),
    )
    replace(site.job, variant=NULLABLE).run(spark)
    assert site.published() == [
        {
            "window_time": "15:06",
            "type_name": None,
            "avg_temperature": 2.67,
            "median_humidity": 0.0,
        }
    ]
    for name, schema in {
        "sensor_readings": schemas.READINGS,
        "closed_minutes": schemas.WINDOW_RESULTS,
    }.items():
        assert spark.table(name).isStreaming
        assert spark.table(name).schema.simpleString() == schema.simpleString()


def test_job_fails_on_first_invalid_message_without_rejects_path(spark, site):
    site.send(
        make_reading(1, "15:05:00"),
        '{"id": 1}',
        make_reading(1, "15:09:00"),
        partition=4,
    )
    with pytest.raises(StreamingQueryException, match="partition 4, offset 1: no_time"):
        replace(site.job, rejects=None).run(spark)
    assert site.published() == []


@pytest.mark.parametrize("after_sending", [False, True])
def test_recovers_from_publish_failure_without_data_loss_or_duplicates(
    spark, site, monkeypatch, after_sending
):
    original_publish = JsonFolder.publish

    def failing_publish(*args):
        if after_sending:
            original_publish(*args)
        raise ConnectionError

    site.send(make_reading(1, "15:05:00"), make_reading(1, "15:06:30"))
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(JsonFolder, "publish", failing_publish)
        site.job.run(spark)
    site.send(make_reading(1, "15:09:00"))
    site.job.run(spark)
    assert [message["time"] for message in site.published()] == ["15:06", "15:07"]


def test_new_checkpoint_requires_empty_output_directory(spark, site):
    (site.folder / "published" / "batch=1").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="published is not empty"):
        site.job.start(spark)


def test_skips_to_latest_offsets_only_on_first_start(spark, site):
    job = replace(site.job, from_latest=True)
    site.send(make_reading(1, "15:05:00", 10.0), make_reading(1, "18:00:00"))
    job.run(spark)
    site.send(make_reading(1, "15:05:01", 20.0))
    site.send(
        make_reading(1, "15:05:02", 30.0), make_reading(1, "15:07:00"), partition=1
    )
    job.run(spark)
    assert collect_sorted_rows(job.closed_minutes(spark)) == [
        (1, parse_utc("15:06:00"), 2, 25.0, 50.0)
    ]


def test_ingest_archives_or_rejects_each_message_exactly_once(spark, site):
    job = IngestJob(
        site.job.source,
        site.path("archive"),
        site.path("rejects"),
        site.path("checkpoint"),
    )
    site.send(make_reading(1, "15:05:00.500", None), "broken")
    job.run(spark)
    site.send(None, make_reading(None, "1970-01-01 00:00:00"))
    job.run(spark)
    job.run(spark)
    assert collect_sorted_rows(
        job.archived(spark), "msg_offset", "id", "temperature"
    ) == [(0, 1, None), (3, None, 20.0)]
    assert collect_sorted_rows(
        spark.read.parquet(job.rejects), "msg_offset", "payload"
    ) == [(1, "broken"), (2, None)]


def test_exported_archive_can_be_replayed(spark, site):
    archive = [
        make_reading(1, "15:05:00.900", 20.0, None),
        make_reading(1, "15:05:10", 21.0, 50.0),
        make_reading(1, "15:07:00"),
    ]
    export_messages(create_df(spark, archive), site.path("exported"))
    source = JsonFolder(site.path("exported"))
    assert source.load(spark).count() == len(archive)
    replace(site.job, source=source).run(spark)
    assert [list(message.values()) for message in site.published()] == [
        ["15:06", "room", 20.5, 25.0]
    ]


def test_progress_reports_actual_watermark_and_dropped_late_rows(spark, site):
    site.send(make_reading(1, "15:06:05"))
    site.job.run(spark)
    site.send(make_reading(1, "15:05:31"))
    queries = site.job.start(spark)
    await_queries(*queries)
    assert format_progress(queries[-1].lastProgress).endswith(
        "watermark 2025-03-30 15:06:00, 1 dropped as late"
    )


@pytest.mark.parametrize(
    "source",
    [
        MessageFolder("topic", bytes_per_batch=1),
        KafkaTopic("broker", "topic", {"maxOffsetsPerTrigger": "9"}),
    ],
)
def test_rejects_batch_size_limits_that_could_drop_backlog_rows(spark, site, source):
    with pytest.raises(BatchLimit):
        replace(site.job, source=source).start(spark)


def test_custom_sql_publishes_each_minute_once_with_current_registry(spark, site):
    statement = "SELECT id, type_name, avg_temperature FROM closed_minutes LEFT JOIN device_types USING (id)"
    job = replace(
        site.job, publication=replace(site.job.publication, statement=statement)
    )
    site.send(make_reading(3, "15:05:00", 20.125), make_reading(3, "15:06:30"))
    job.run(spark)
    site.register(3, "hall")
    site.send(make_reading(3, "15:08:00"))
    job.run(spark)
    assert [list(message.values()) for message in site.published()] == [
        [3, "hall", 20.0],
        [3, None, 20.13],
    ]


def test_windowed_sql_uses_actual_event_times_and_appends_each_window_once(spark, site):
    statement = "SELECT window.end, count(*) AS readings FROM sensor_readings GROUP BY window(event_time, '2 minutes')"
    job = FeedSqlJob(
        site.job.source,
        statement,
        site.path("windows"),
        site.path("rejects"),
        site.path("checkpoint"),
    )
    site.send(make_reading(1, "15:04:00"), "broken", make_reading(2, "15:06:04"))
    assert collect_sorted_rows(job.run(spark)) == []
    site.send(make_reading(None, "15:05:59.999"), make_reading(2, "15:06:05"))
    assert collect_sorted_rows(job.run(spark)) == [(parse_utc("15:06:00"), 2)]
    site.send(make_reading(1, "15:05:00"))
    assert collect_sorted_rows(job.run(spark)) == [(parse_utc("15:06:00"), 2)]
    assert spark.read.parquet(job.rejects).count() == 1
    with pytest.raises(schemas.SchemaMismatch):
        replace(job, statement=statement.replace("AS readings", "AS other")).start(
            spark
        )
