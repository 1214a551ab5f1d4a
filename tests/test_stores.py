"""Test that stored tables stay consistent after partial, repeated and out-of-order writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from dewline import schemas
from dewline.plans import minutes_sql, registry_sql
from dewline.plans.late_merge import LateMergeTable
from dewline.plans.messages import quarantine
from dewline.plans.minutes import backfill
from dewline.plans.registry import RegistryReplica
from dewline.plans.retention import TieredArchive
from dewline.sources.stores import BatchFolder, KeyedTable
from dewline.sources.tables import FleetDataset
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.fleets import create_messages_df, create_df, make_reading


def create_device_types_df(spark, *rows):
    return create_df(spark, rows, schemas.DEVICE_TYPES)


def fail(*arguments):
    raise ConnectionError


def test_batch_commit_is_atomic_and_idempotent(spark, folder):
    def write_and_fail(path):
        create_device_types_df(spark, (1, "half")).write.parquet(path)
        fail()

    store = BatchFolder(folder, schemas.DEVICE_TYPES)
    with pytest.raises(ConnectionError):
        store.commit(0, write_and_fail)
    assert collect_sorted_rows(store.read()) == []
    store.append(0, create_device_types_df(spark, (1, "whole")))
    store.append(0, create_device_types_df(spark, (1, "again")))
    assert collect_sorted_rows(store.read()) == [(1, "whole")]


def test_upserts_replace_rows_across_snapshots(spark, folder):
    table = KeyedTable(folder, schemas.DEVICE_TYPES, ["id"], snapshot_every=2)
    expected = {}
    for version in range(0, 10, 2):
        updates = {version % 3: f"name {version}", 100 + version: None}
        table.upsert(version, create_device_types_df(spark, *updates.items()))
        expected |= updates
        assert dict(collect_sorted_rows(table.read())) == expected
    table.upsert(2, create_device_types_df(spark, (2, "replayed")))
    assert dict(collect_sorted_rows(table.read())) == expected
    with pytest.raises(ValueError, match="earlier version 3"):
        table.upsert(3, create_device_types_df(spark))


def test_backfill_overwrites_only_affected_date_partitions(spark, folder):
    def run_backfill(*readings):
        result_df = backfill(
            create_df(spark, readings),
            create_device_types_df(spark, (1, "room")),
            output_dir.path,
            untimed_dir.path,
        )
        return collect_sorted_rows(result_df, "result_date", "time", "avg_temperature")

    output_dir = folder / "minutes"
    untimed_dir = folder / "untimed"
    run_backfill(
        make_reading(1, "2025-03-29 23:59:30", 1.0),
        make_reading(1, "08:00:00", 2.0),
        make_reading(1, "09:00:00", 3.0),
    )
    assert run_backfill(
        make_reading(1, "08:00:00", 4.0),
        make_reading(1, "10:00:00")._replace(event_time=None),
    ) == [
        (date(2025, 3, 29), "00:00", 1.0),
        (date(2025, 3, 30), "08:01", 4.0),
    ]
    assert spark.read.parquet(untimed_dir.path).count() == 1


def test_backfill_validates_input_schemas_before_writing(spark, folder):
    with pytest.raises(schemas.SchemaMismatch, match="device_types"):
        backfill(
            create_df(spark, []),
            spark.range(1),
            (folder / "minutes").path,
            (folder / "untimed").path,
        )
    assert folder.names() == []


def test_daily_loads_resume_from_failed_load(spark, odd_fleet, folder, monkeypatch):
    readings_df = FleetDataset(spark, odd_fleet).readings()
    table = LateMergeTable(folder)
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(KeyedTable, "upsert", fail)
        table.catch_up(readings_df)
    table.catch_up(readings_df)
    table.catch_up(readings_df)
    assert_matches_sql(table.read(), odd_fleet, minutes_sql.MERGED_MINUTES)
    with pytest.raises(ValueError, match="in order"):
        table.load(date(2025, 1, 1), readings_df)


def test_registry_merges_out_of_order_and_replayed_changes(spark, odd_fleet, folder):
    fleet = FleetDataset(spark, odd_fleet)
    replica = RegistryReplica(folder)
    for batch_id in (2, 0, 1, 0):
        replica.seed(fleet.device_types())
        replica.merge(
            fleet.device_type_changes().where(col("change_id") % 3 == batch_id)
        )
    assert_matches_sql(replica.read(), odd_fleet, registry_sql.CURRENT_REGISTRY)


def test_upserts_skip_unaffected_partitions_and_bound_file_count(spark, folder):
    def list_partition_files(partition):
        return sorted(Path(folder.path, f"part={partition}").glob("*/*.parquet"))

    table = KeyedTable(
        folder, schemas.DEVICE_TYPES, ["id"], col("id"), snapshot_every=3
    )
    table.upsert(0, create_device_types_df(spark, (1, "busy"), (2, "quiet")))
    unaffected_files = list_partition_files(2)
    for version in range(1, 21):
        table.upsert(version, create_device_types_df(spark, (1, f"name {version}")))
        assert len(list_partition_files(1)) <= 7
    assert list_partition_files(2) == unaffected_files
    assert collect_sorted_rows(table.read()) == [(1, "name 20"), (2, "quiet")]


def test_upsert_survives_failure_after_commit(spark, folder, monkeypatch):
    table = KeyedTable(folder, schemas.DEVICE_TYPES, ["id"], col("id"))
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(KeyedTable, "_versions", fail)
        table.upsert(0, create_device_types_df(spark, (1, "moved"), (2, "waiting")))
    assert collect_sorted_rows(table.read()) == [(1, "moved"), (2, "waiting")]
    table.upsert(1, create_device_types_df(spark, (1, "new")))
    assert collect_sorted_rows(table.read()) == [(1, "new"), (2, "waiting")]


def test_backfill_clears_date_partitions_with_no_results(spark, folder):
    def run_backfill(readings, device_ids, dates=None):
        registry_df = create_device_types_df(
            spark, *((device_id, "room") for device_id in device_ids)
        )
        return collect_sorted_rows(
            backfill(
                create_df(spark, readings),
                registry_df,
                output_dir.path,
                untimed_dir.path,
                dates=dates,
            ),
            "id",
        )

    output_dir = folder / "minutes"
    untimed_dir = folder / "untimed"
    readings = [
        make_reading(1, "1970-01-01 00:00:00"),
        make_reading(2, "08:00:00"),
        make_reading(3, "2025-03-31 08:00:00"),
    ]
    run_backfill([*readings, readings[1]._replace(event_time=None)], [1, 2, 3])
    assert run_backfill(readings[:1], [2, 3]) == [(2,), (3,)]
    assert run_backfill([], [2, 3], [date(2025, 3, 30)]) == [(3,)]
    assert spark.read.parquet(untimed_dir.path).count() == 0


def test_quarantine_retains_messages_expired_from_topic(spark, folder):
    # These synthetic messages are intentionally malformed.
    messages_df = create_messages_df(spark, ["one", "two", "three"])
    quarantine(messages_df.where("msg_offset < 2"), folder.path)
    assert collect_sorted_rows(
        quarantine(messages_df.where("msg_offset > 0"), folder.path), "msg_offset"
    ) == [(0,), (1,), (2,)]


def test_merges_readings_archived_after_their_daily_load(spark, folder):
    readings = [
        make_reading(1, "23:59:00", 10.0),
        make_reading(1, "23:59:01", 20.0, arrived="2025-03-31 00:10:00"),
    ]
    for archived_readings in (readings, [*readings, make_reading(1, "23:59:59", 60.0)]):
        LateMergeTable(folder).catch_up(create_df(spark, archived_readings))
    merged_rows = collect_sorted_rows(
        LateMergeTable(folder).read(),
        "reading_count",
        "avg_temperature",
        "revisions",
        "last_loaded_on",
    )
    assert merged_rows == [(3, 30.0, 2, date(2025, 3, 31))]


def test_late_batch_merges_into_daily_summary_exactly_once(spark, folder):
    archive = TieredArchive(folder)
    archive.land(
        0,
        create_df(
            spark,
            [make_reading(1, "08:00:00", 10.0), make_reading(1, "2025-04-02 08:00:00")],
        ),
    )
    archive.retain()
    assert archive.superseded() == []
    for reopened_archive in (TieredArchive(folder), TieredArchive(folder)):
        reopened_archive.land(
            1,
            create_df(
                spark,
                [
                    make_reading(
                        1, "08:30:00", 30.0, None, arrived="2025-04-02 09:00:00"
                    )
                ],
            ),
        )
        reopened_archive.retain()
        assert collect_sorted_rows(reopened_archive.report()) == [
            (1, date(2025, 3, 30), "summary", 1, 2, 10.0, 30.0, 20.0, 50.0),
            (1, date(2025, 4, 2), "raw", 1, 1, 20.0, 20.0, 20.0, 50.0),
        ]
    assert reopened_archive.superseded() == [
        f"{folder.path}/batch=1/tier=summary/event_date=2025-03-30"
    ]
