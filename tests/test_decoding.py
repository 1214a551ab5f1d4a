"""Test message decoding and validation. All payloads are synthetic, and many are deliberately malformed."""

import json
import math
import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from dewline.operators.decoding import decode
from dewline.plans.messages import (
    UnreadableMessage,
    count_fields,
    export_messages,
    validate,
)
from dewline.sources.tables import FleetDataset
from tests.compare import collect_sorted_rows
from tests.fleets import create_messages_df, parse_utc

EVENT_TIME_FIELD = '"event_time": "2025-03-30 08:14:55"'
VALID_PAYLOAD = (
    f'{{"id": 17, {EVENT_TIME_FIELD}, "temperature": -19.37, "humidity": 57.8}}'
)

EXPECTED_REJECT_REASONS = {
    None: "empty",
    " \t\r\n": "empty",
    "\u00a0": "not_object",
    "null": "not_object",
    "17": "not_object",
    f"[{VALID_PAYLOAD}]": "not_object",
    VALID_PAYLOAD[:-1]: "not_object",
    f"{VALID_PAYLOAD} x": "not_object",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "not_object",
    f'{VALID_PAYLOAD},{{"end":"end"}}]}}': "not_object",
    VALID_PAYLOAD.replace('"', "'"): "not_object",
    VALID_PAYLOAD.replace("57.8", "NaN"): "not_object",
    VALID_PAYLOAD.replace("17", "017"): "not_object",
    f"{{{EVENT_TIME_FIELD},}}": "not_object",
    f'{{{EVENT_TIME_FIELD}, "note": "\\x"}}': "not_object",
    f'{{"id": "17", {EVENT_TIME_FIELD}}}': "bad_id",
    f'{{"id": 1e2, {EVENT_TIME_FIELD}}}': "bad_id",
    f'{{"id": 9223372036854775808, {EVENT_TIME_FIELD}}}': "bad_id",
    VALID_PAYLOAD.replace("17", "17.0"): "bad_id",
    '{"id": true, "humidity": "wet"}': "bad_id",
    f'{{{EVENT_TIME_FIELD}, "temperature": "19.37"}}': "bad_value",
    f'{{{EVENT_TIME_FIELD}, "humidity": 1e999}}': "bad_value",
    '{"humidity": [57.8]}': "bad_value",
    "{}": "no_time",
    VALID_PAYLOAD.replace("event_time", "Event_Time"): "no_time",
    f'{{{EVENT_TIME_FIELD}, "event_time": null}}': "no_time",
    '{"event_time": 1743322495}': "bad_time",
    VALID_PAYLOAD.replace("03-30", "02-30"): "bad_time",
    VALID_PAYLOAD.replace(":55", ":55.5"): "bad_time",
}

EXPECTED_VALUES = {
    VALID_PAYLOAD: (17, -19.37, 57.8),
    f"{{{EVENT_TIME_FIELD}}}": (None, None, None),
    f'\n{{ "humidity" :5E1,"temperature":null, {EVENT_TIME_FIELD},"id":-9223372036854775808 }} ': (
        -(2**63),
        None,
        50.0,
    ),
    f'{{"id": "x", "id": 2, {EVENT_TIME_FIELD}, "Temperature": 1, "radio": {{"id": 3, "humidity": "?"}}}}': (
        2,
        None,
        None,
    ),
    f'{{"\\u0069d": 4, {EVENT_TIME_FIELD}, "note": "\\"}}\\\\", "temperature": 21}}': (
        4,
        21.0,
        None,
    ),
}


def decoded(spark, payloads, *fields):
    return [
        row[1:]
        for row in collect_sorted_rows(
            decode(create_messages_df(spark, payloads)), "msg_offset", *fields
        )
    ]


def get_reference_reject_reason(payload):
    """Return the expected reject reason using the standard library's JSON parser, or None for a valid payload."""

    def reject_constant(constant):
        raise ValueError(constant)

    def is_finite_number(value):
        return type(value) in (int, float) and math.isfinite(value)

    try:
        message = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return "not_object"
    if not isinstance(message, dict):
        return "not_object"
    message = {name: value for name, value in message.items() if value is not None}
    if (
        type(message.get("id", 0)) is not int
        or not -(2**63) <= message.get("id", 0) < 2**63
    ):
        return "bad_id"
    if not is_finite_number(message.get("temperature", 0)) or not is_finite_number(
        message.get("humidity", 0)
    ):
        return "bad_value"
    if "event_time" not in message:
        return "no_time"
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", str(message["event_time"])
    ):
        return "bad_time"
    try:
        parse_utc(message["event_time"])
    except ValueError:
        return "bad_time"
    return None


def test_reports_first_matching_reject_reason(spark):
    assert (
        dict(
            zip(
                EXPECTED_REJECT_REASONS,
                (
                    reason
                    for (reason,) in decoded(spark, EXPECTED_REJECT_REASONS, "reason")
                ),
            )
        )
        == EXPECTED_REJECT_REASONS
    )


def test_valid_messages_keep_their_values(spark):
    actual = decoded(
        spark, EXPECTED_VALUES, "reason", "event_time", "id", "temperature", "humidity"
    )
    assert actual == [
        (None, parse_utc("08:14:55"), *values) for values in EXPECTED_VALUES.values()
    ]


def test_fuzzed_payloads_match_reference_parser(spark):
    rng, payloads = random.Random(1), []
    for text in rng.choices(list(EXPECTED_VALUES), k=20_000):
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]":,\\ \t-+.eE019'])
                + text[pos + rng.randrange(2) :]
            )
        payloads.append(text)
    reasons = decoded(spark, payloads, "reason")
    assert [
        (text, reason)
        for text, (reason,) in zip(payloads, reasons)
        if reason != get_reference_reject_reason(text)
    ] == []


def test_accepts_valid_dates_and_rejects_invalid_dates(spark):
    days = [
        f"{year}-{month:02}-{day:02}"
        for year in (2024, 2025)
        for month in range(14)
        for day in range(33)
    ]
    payloads = [VALID_PAYLOAD.replace("2025-03-30", day) for day in days]
    assert decoded(spark, payloads, "reason") == [
        (get_reference_reject_reason(text),) for text in payloads
    ]


def test_field_counts_use_unescaped_names_and_last_duplicate_key(spark):
    payloads = [
        '{"a": 1, "\\u0061": "x", "id": "7", "b": {"c": 1}, "end": null}',
        '{"id": 7}',
        "[1]",
    ]
    counts_df = count_fields(create_messages_df(spark, payloads))
    assert collect_sorted_rows(
        counts_df, "arrival_date", "field_name", "json_type", "expected"
    ) == [
        (date(2025, 3, 30), "a", "string", False),
        (date(2025, 3, 30), "b", "object", False),
        (date(2025, 3, 30), "end", "null", False),
        (date(2025, 3, 30), "id", "number", True),
        (date(2025, 3, 30), "id", "string", False),
    ]


def test_strict_validation_reports_partition_and_offset(spark):
    assert collect_sorted_rows(
        validate(create_messages_df(spark, [VALID_PAYLOAD]), strict=True), "passed"
    ) == [(True,)]
    with pytest.raises(UnreadableMessage, match="partition 0, offset 1"):
        validate(create_messages_df(spark, [VALID_PAYLOAD, "{", "}"]), strict=True)


def test_exported_messages_decode_to_original_readings(spark, odd_fleet, folder):
    readings_df = FleetDataset(spark, odd_fleet).readings()
    fields = ["id", "event_time", "temperature", "humidity"]
    exported_df = export_messages(readings_df, (folder / "messages").path)
    payloads_df = spark.read.text((folder / "messages").path).toDF("payload")
    assert (
        payloads_df.count() == readings_df.where(col("event_time").isNotNull()).count()
    )
    assert collect_sorted_rows(
        decode(payloads_df), *fields, "payload"
    ) == collect_sorted_rows(exported_df)
    assert all(
        list(json.loads(text)) == fields for (text,) in collect_sorted_rows(payloads_df)
    )
