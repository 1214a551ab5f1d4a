"""Test that only unambiguous messages are repaired. The payloads are synthetic and deliberately corrupted."""

from dewline.operators.decoding import decode, find_rejects
from dewline.plans.repair import repair_rejects, repaired_messages
from tests.compare import collect_sorted_rows
from tests.fleets import create_messages_df, parse_utc

VALID_PAYLOAD = '{"id": 17, "event_time": "2025-03-30 08:14:55", "temperature": 19.37, "humidity": null}'
FIELDS = ["id", "event_time", "temperature", "humidity"]


def repair_payloads(spark, payloads):
    messages_df = create_messages_df(spark, payloads)
    return collect_sorted_rows(repair_rejects(find_rejects(messages_df)), *FIELDS)


def test_known_format_errors_are_repaired(spark):
    repairable_payloads = [
        f" [{VALID_PAYLOAD}] ",
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("17", '"17"').replace("19.37", '"1.937e1"'),
        VALID_PAYLOAD.replace("17", "17.00"),
        VALID_PAYLOAD.replace("30 08", "30T08").replace(":55", ":55.999Z"),
        VALID_PAYLOAD.replace("2025-03-", " 2025/03/"),
    ]
    assert repair_payloads(spark, repairable_payloads) == [
        (17, parse_utc("08:14:55"), 19.37, None)
    ] * len(repairable_payloads)


def test_ambiguous_payloads_are_not_repaired(spark):
    ambiguous_payloads = [
        None,
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace("null", "NaN"),
        VALID_PAYLOAD.replace("19.37", "-Infinity"),
        f"[{VALID_PAYLOAD}, {VALID_PAYLOAD}]",
        VALID_PAYLOAD.replace("17", "17.05"),
        VALID_PAYLOAD.replace("null", '"n/a"'),
        VALID_PAYLOAD.replace(":55", ""),
        VALID_PAYLOAD.replace(":55", ":55+02:00"),
        VALID_PAYLOAD.replace("03-30", "02-30"),
    ]
    assert repair_payloads(spark, ambiguous_payloads) == []


def test_repaired_payloads_decode_to_reported_values(spark, odd_fleet):
    repaired_df = repaired_messages(spark, odd_fleet)
    expected = collect_sorted_rows(repaired_df, *FIELDS)
    assert len(expected) > 50
    assert (
        collect_sorted_rows(
            decode(repaired_df.select("payload")).where("reason IS NULL"), *FIELDS
        )
        == expected
    )
