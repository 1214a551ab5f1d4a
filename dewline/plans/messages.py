"""Decode, validate and profile the raw input topic, and export readings for replay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    json_object_keys,
    lit,
    octet_length,
    raise_error,
    reverse,
    sha2,
    size,
    struct,
    unhex,
    unix_millis,
    when,
    zip_with,
)

from dewline import schemas
from dewline.functions import payloads
from dewline.functions.clock import (
    SECOND,
    format_hour_minute,
    utc_date,
    window_end,
    window_start,
)
from dewline.operators.cleaning import METRICS, timed, zero_filled
from dewline.operators.decoding import (
    POSITION_COLUMNS,
    get_valid_readings,
    decode,
    find_rejects,
)
from dewline.operators.joins import lookup_join
from dewline.session import materialize, scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.tables import (
    FleetDataset,
    repartition_by_arrival_date,
    read_output_table,
)

EXPECTED_TYPES = {
    "id": "number",
    "event_time": "string",
    "temperature": "number",
    "humidity": "number",
}


class UnreadableMessage(ValueError):
    """Raised when strict validation finds a message that the main job cannot decode."""


def decode_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode valid messages, fill nulls with zero, and add epoch milliseconds and the minute window's end and label."""
    end = window_end("event_time")
    return zero_filled(get_valid_readings(decode(messages))).select(
        *POSITION_COLUMNS,
        "id",
        "event_time",
        unix_millis("event_time").alias("event_ms"),
        *METRICS,
        end.alias("window_end"),
        format_hour_minute(end).alias("window_label"),
    )


def decode_messages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the dataset's valid messages using the main job's rules."""
    return decode_valid_messages(FleetDataset(spark, data_dir).messages_to_decode())


def quarantine(messages: DataFrame, output_path: str) -> DataFrame:
    """Append new invalid messages to the quarantine table, partitioned by arrival date, and return the table.

    The table is append-only, so messages remain available beyond the topic's retention period.
    """
    spark = messages.sparkSession
    rejects = find_rejects(_require_offsets(messages))
    if Folder(spark, output_path).names():
        rejects = rejects.join(
            read_output_table(spark, output_path, schemas.REJECTS),
            [*POSITION_COLUMNS, "arrived_at"],
            "left_anti",
        )
    repartition_by_arrival_date(rejects).write.partitionBy("arrival_date").parquet(
        output_path, mode="append"
    )
    return read_output_table(spark, output_path, schemas.REJECTS).drop("arrival_date")


def _require_offsets(messages: DataFrame) -> DataFrame:
    """Fail on messages with no partition or offset (e.g. text file input), which offset-based jobs would miss."""
    missing_error = raise_error(
        "this job needs messages with a partition and an offset"
    ).cast("bigint")
    return messages.withColumns(
        {name: coalesce(name, missing_error) for name in POSITION_COLUMNS}
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message the main job cannot decode, with its rejection reason, for repair and replay."""
    return quarantine(
        FleetDataset(spark, data_dir).messages_to_decode(),
        scratch_folder(spark, "quarantine").path,
    )


def validate(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Report each partition's first invalid offset and how many messages it would block for a fail-fast consumer.

    With ``strict``, an invalid message raises ``UnreadableMessage`` instead.
    """
    messages = _require_offsets(messages)
    reject_stats = materialize(
        find_rejects(messages)
        .groupBy("partition_id")
        .agg(
            F.min("msg_offset").alias("first_bad_offset"),
            count("*").alias("invalid_count"),
        )
    )
    if strict and (first_failure := reject_stats.orderBy("partition_id").first()):
        position = f"partition {first_failure.partition_id}, offset {first_failure.first_bad_offset}"
        raise UnreadableMessage(f"unreadable message at {position}")
    is_blocked = coalesce(col("msg_offset") >= col("first_bad_offset"), lit(False))
    return (
        lookup_join(
            messages.select(*POSITION_COLUMNS), reject_stats, ["partition_id"], "left"
        )
        .groupBy("partition_id", "first_bad_offset")
        .agg(
            count_if(~is_blocked).alias("readable_count"),
            count_if(is_blocked).alias("blocked_count"),
            coalesce(F.max("invalid_count"), lit(0)).alias("invalid_count"),
        )
        .withColumn("passed", col("first_bad_offset").isNull())
    )


def strict_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages a fail-fast consumer would process in each partition."""
    return validate(FleetDataset(spark, data_dir).messages_to_decode())


def profile_partitions(messages: DataFrame) -> DataFrame:
    """Compute volume, peak rate, offset gaps and duplicate payloads per partition, including invalid messages."""
    messages = _require_offsets(messages)
    minute_stats = messages.groupBy("partition_id", window_start("arrived_at")).agg(
        count("*").alias("messages"),
        count("payload").alias("payloads"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(octet_length("payload")).alias("bytes"),
    )
    partition_stats = minute_stats.groupBy("partition_id").agg(
        F.sum("messages").alias("message_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        coalesce(F.sum("bytes"), lit(0)).alias("payload_bytes"),
        F.max("messages").alias("peak_per_minute"),
        F.sum("payloads").alias("payloads"),
    )
    # Every occurrence of a payload after the first is a duplicate, so counting first occurrences is enough. Grouping
    # by hash keeps the shuffle cost independent of payload size.
    first_occurrence_counts = (
        messages.where(col("payload").isNotNull())
        .groupBy(unhex(sha2("payload", 256)))
        .agg(
            F.min(struct("arrived_at", "partition_id"))["partition_id"].alias(
                "partition_id"
            )
        )
        .groupBy("partition_id")
        .agg(count("*").alias("originals"))
    )
    return partition_stats.join(first_occurrence_counts, "partition_id", "left").select(
        "partition_id",
        "message_count",
        "first_offset",
        "last_offset",
        (col("last_offset") - col("first_offset") + 1 - col("message_count")).alias(
            "missing_offsets"
        ),
        "payload_bytes",
        "peak_per_minute",
        (col("payloads") - coalesce("originals", lit(0))).alias("resent_count"),
    )


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partition statistics for sizing the job and detecting skew or data loss in the topic."""
    return profile_partitions(FleetDataset(spark, data_dir).messages())


def count_fields(messages: DataFrame) -> DataFrame:
    """Count JSON object payloads by arrival date, top-level field name and JSON type."""
    payload = col("payload")
    is_plain = col("plain")
    expected_fields = array(
        *(
            _field(lit(name), lit(json_type))
            for name, json_type in EXPECTED_TYPES.items()
        )
    )
    tokenized = (
        messages.withColumn("plain", payloads.is_plain(payload))
        .withColumn("parsed", when(~is_plain, payloads.parse_all_fields(payload)))
        .select(
            "arrived_at",
            "plain",
            when(~is_plain, json_object_keys(payload)).alias("names"),
            explode(array(payloads.extract_all_tokens(col("parsed")))).alias("tokens"),
        )
    )
    fields = when(is_plain, expected_fields).otherwise(
        _typed_fields(col("names"), col("tokens"))
    )
    return (
        tokenized.select("arrived_at", inline(fields))
        .groupBy(
            utc_date("arrived_at").alias("arrival_date"), "field_name", "json_type"
        )
        .agg(count("*").alias("message_count"), F.min("arrived_at").alias("first_seen"))
        .withColumn(
            "expected",
            array_contains(expected_fields, struct("field_name", "json_type")),
        )
    )


def _field(name: Column, json_type: Column) -> Column:
    return struct(name.alias("field_name"), json_type.alias("json_type"))


def _typed_fields(names: Column, tokens: Column) -> Column:
    """Pair each field name with its token's JSON type, keeping the last occurrence of a duplicate name."""
    fields = zip_with(
        names, tokens, lambda name, token: _field(name, payloads.json_type(token))
    )
    deduplicated = F.filter(
        fields,
        lambda field, index: array_position(reverse(names), field["field_name"])
        == size(names) - index,
    )
    return when(size(array_distinct(names)) == size(names), fields).otherwise(
        deduplicated
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed fields and types to detect firmware changes that the fixed schema would reject or zero-fill."""
    return count_fields(FleetDataset(spark, data_dir).messages_to_decode())


def export_messages(readings: DataFrame, output_path: str) -> DataFrame:
    """Write readings as sensor messages to the new directory ``output_path``, and return them with their payloads."""
    messages = (
        timed(readings)
        .select("id", window_start("event_time", SECOND).alias("event_time"), *METRICS)
        .withColumn("payload", payloads.encode_reading())
    )
    messages.select("payload").write.text(output_path)
    return messages


def replay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive in the input topic's format for replay through the streaming job."""
    return export_messages(
        FleetDataset(spark, data_dir).readings(),
        (scratch_folder(spark, "replay") / "messages").path,
    )
