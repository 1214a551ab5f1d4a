"""Test input schema enforcement and connector options."""

from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from dewline import schemas
from dewline.session import materialize, scratch_folder, shared_folder
from dewline.sources.registry import RegistryDatabase
from dewline.sources.tables import read_table
from dewline.sources.topics import KafkaTopic, from_kafka_records
from tests.compare import collect_sorted_rows
from tests.fleets import parse_utc, create_df


def test_schema_mismatch_reports_all_errors(spark):
    expected_message = (
        "registry: column id is string, not bigint; column type_name is missing"
    )
    with pytest.raises(schemas.SchemaMismatch, match=expected_message):
        schemas.enforce_schema(
            spark.sql("SELECT '1' AS id"), schemas.DEVICE_TYPES, "registry"
        )


def test_narrower_types_and_extra_columns_are_accepted(spark):
    df = schemas.enforce_schema(
        spark.sql("SELECT 'x' AS TYPE_NAME, 0 AS other, 1 AS ID"),
        schemas.DEVICE_TYPES,
        "registry",
    )
    assert df.dtypes == [("id", "bigint"), ("type_name", "string")]


def test_timestamp_ntz_is_read_as_utc(spark, folder):
    spark.sql("SELECT TIMESTAMP_NTZ '2025-03-30 10:00:00' AS time").write.parquet(
        (folder / "table").path
    )
    df = read_table(
        spark, (folder / "table").path, schemas.columns(time=schemas.TIMESTAMP)
    )
    assert collect_sorted_rows(df) == [(parse_utc("10:00:00"),)]


def test_jdbc_registry_is_reread_on_each_load(spark):
    registry = RegistryDatabase("jdbc:derby:memory:fleet;create=true", "device_types")
    for entry in [(1, "room"), (2, "hall")]:
        create_df(spark, [entry], schemas.DEVICE_TYPES).write.jdbc(
            registry.url, registry.table, mode="append"
        )
        assert collect_sorted_rows(registry.load(spark))[-1] == entry


def test_kafka_topic_options():
    # The password is a dummy test value.
    topic = KafkaTopic("broker:9092", "sensors", {"kafka.ssl.key.password": "made-up"})
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.ssl.key.password": "made-up",
    }
    assert topic.read_options(from_latest=True) == {
        **common_options,
        "subscribe": "sensors",
        "startingOffsets": "latest",
    }
    assert topic.read_options()["startingOffsets"] == "earliest"
    assert topic.write_options() == {**common_options, "topic": "sensors"}
    assert "made-up" not in repr(topic)


def test_kafka_batch_is_resent_only_after_failure(spark, folder):
    topic = KafkaTopic("broker:9092", "minutes")
    batch_df = spark.sql("SELECT '{}' AS value")
    with patch.object(
        DataFrameWriter, "save", side_effect=[ConnectionError, None]
    ) as mock_save:
        with pytest.raises(ConnectionError):
            topic.publish(batch_df, 7, folder)
        topic.publish(batch_df, 7, folder)
        topic.publish(batch_df, 7, folder)
    assert mock_save.call_count == 2


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.sql(
        "SELECT 3 AS partition, 41L AS offset, CAST('{\"é\": 1}' AS BINARY) AS value"
    )
    messages_df = from_kafka_records(
        records_df.withColumn("timestamp", lit(parse_utc("10:00:00")))
    )
    assert messages_df.schema.simpleString() == schemas.MESSAGES.simpleString()
    assert collect_sorted_rows(messages_df) == [
        (3, 41, parse_utc("10:00:00"), '{"é": 1}')
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "test").path


def test_jdbc_registry_partitions_reads_and_pushes_down_id_filters(
    spark, monkeypatch, capsys
):
    registry = RegistryDatabase(
        "jdbc:derby:memory:fleet;create=true", "many_types", connections=4
    )
    entries = [(None, "none"), *((device_id, "room") for device_id in range(100))]
    create_df(spark, entries, schemas.DEVICE_TYPES).write.jdbc(
        registry.url, registry.table
    )
    assert (
        registry.load(spark).rdd.getNumPartitions(),
        collect_sorted_rows(registry.load(spark)),
    ) == (4, entries)

    small_lookup_df = registry.find(spark.range(7, 12, 4))
    small_lookup_df.explain()
    assert "In(id, [11,7])" in capsys.readouterr().out
    assert collect_sorted_rows(small_lookup_df) == [(7, "room"), (11, "room")]

    monkeypatch.setattr("dewline.sources.registry.MAX_LISTED_IDS", 5)
    large_lookup_df = registry.find(spark.range(20, 60))
    assert (
        large_lookup_df.rdd.getNumPartitions(),
        collect_sorted_rows(large_lookup_df),
    ) == (4, entries[21:61])


def test_all_job_queries_share_kafka_starting_timestamp(folder):
    topic = KafkaTopic("broker:9092", "sensors")
    initial_options = topic.start_options(folder)
    with patch("time.time_ns", return_value=0):
        assert topic.start_options(folder) == initial_options
