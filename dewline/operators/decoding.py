"""Parse and validate raw messages, producing a reading or a rejection reason for each."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from dewline.functions import payloads

POSITION_COLUMNS = ["partition_id", "msg_offset"]


def decode(messages: DataFrame, allow_millis: bool = False) -> DataFrame:
    """Add ``id``, ``event_time``, ``temperature``, ``humidity`` and ``reason`` to batch or streaming messages.

    Missing fields are null. ``reason`` is null for a valid message, otherwise the first of these that applies:

    * ``empty``: no payload, or only whitespace;
    * ``not_object``: anything other than a single standard JSON object;
    * ``bad_id``: an id that is not a 64-bit integer written without fraction or exponent;
    * ``bad_value``: a temperature or humidity that is not a finite number (``"7"`` is a string);
    * ``no_time``: no event time;
    * ``bad_time``: not a valid ``yyyy-MM-dd HH:mm:ss`` timestamp; ``allow_millis`` also accepts milliseconds.
    """
    payload = col("payload")
    is_plain = col("_plain")
    tokens = col("_sent")
    parsed_values = {
        "id": payloads.as_integer(tokens["id"]),
        "event_time": payloads.as_time(tokens["event_time"], allow_millis),
        "temperature": payloads.as_number(tokens["temperature"]),
        "humidity": payloads.as_number(tokens["humidity"]),
    }
    fast_path_values = payloads.extract_plain_values(payload)
    values = struct(
        *(
            when(is_plain, fast_path_values[name])
            .otherwise(parsed_values[name])
            .alias(name)
            for name in payloads.FIELDS
        )
    )
    is_malformed = {
        name: tokens[name].isNotNull() & col(name).isNull() for name in payloads.FIELDS
    }
    reason = (
        when(
            tokens.isNull(),
            when(payloads.is_blank(payload), "empty").otherwise("not_object"),
        )
        .when(is_malformed["id"], "bad_id")
        .when(is_malformed["temperature"] | is_malformed["humidity"], "bad_value")
        .when(tokens["event_time"].isNull(), "no_time")
        .when(is_malformed["event_time"], "bad_time")
    )
    # The two generators (explode, inline) block predicate pushdown. Without them, each filter would reparse the payload.
    return (
        messages.withColumn("_plain", payloads.is_plain(payload))
        .withColumn("_parsed", when(~is_plain, payloads.parse_fields(payload)))
        .withColumn(
            "_sent", explode(array(payloads.extract_field_tokens(col("_parsed"))))
        )
        .select("*", inline(array(values)))
        .select(
            *messages.columns, *payloads.FIELDS, when(~is_plain, reason).alias("reason")
        )
    )


def get_valid_readings(decoded_df: DataFrame) -> DataFrame:
    """Return the valid messages as readings, keeping their topic partition and offset."""
    return decoded_df.where(col("reason").isNull()).drop("reason", "payload")


def find_rejects(messages: DataFrame, allow_millis: bool = False) -> DataFrame:
    """Return invalid messages with their partition, offset, reason and raw payload. Fast-path payloads skip decoding."""
    decoded_df = decode(
        messages.where(~payloads.is_plain(col("payload"))), allow_millis
    )
    return decoded_df.where(col("reason").isNotNull()).select(
        *POSITION_COLUMNS, "arrived_at", "reason", "payload"
    )


def fail_on_invalid(decoded_df: DataFrame) -> DataFrame:
    """Pass valid messages through, and fail the query with an error identifying the first invalid one encountered."""
    error_message = format_string(
        "unreadable message at partition %d, offset %d: %s", *POSITION_COLUMNS, "reason"
    )
    # Raise from the event_time expression: a standalone filter could be reordered after one that drops the invalid row.
    event_time = when(col("reason").isNull(), col("event_time")).otherwise(
        raise_error(error_message)
    )
    return decoded_df.withColumns(
        {"event_time": event_time, "reason": lit(None).cast("string")}
    )
