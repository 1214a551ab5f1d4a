"""Test that windows, labels and timestamp strings use UTC even though the session time zone is not UTC."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from dewline.functions import clock
from tests.compare import collect_sorted_rows
from tests.fleets import parse_utc


def evaluate(spark, *expressions):
    return collect_sorted_rows(spark.range(1).select(*expressions))[0]


@pytest.mark.parametrize(
    ("time", "end", "label", "day"),
    [
        ("15:05:00", "15:06:00", "15:06", date(2025, 3, 30)),
        ("15:05:59.999", "15:06:00", "15:06", date(2025, 3, 30)),
        ("15:06:00", "15:07:00", "15:07", date(2025, 3, 30)),
        ("23:59:30", "2025-03-31 00:00:00", "00:00", date(2025, 3, 30)),
        ("1969-12-31 23:58:30", "1969-12-31 23:59:00", "23:59", date(1969, 12, 31)),
    ],
)
def test_minute_window_is_labelled_by_end_and_dated_by_start(
    spark, time, end, label, day
):
    end_col = clock.window_end(lit(parse_utc(time)))
    assert evaluate(
        spark, end_col, clock.format_hour_minute(end_col), clock.window_date(end_col)
    ) == (parse_utc(end), label, day)


@pytest.mark.parametrize(
    "text", ["2024-02-29 00:00:09", "1969-12-31 23:59:59", "9999-12-31 23:59:59"]
)
def test_timestamp_string_round_trips(spark, text):
    parsed = clock.parse_time(lit(text))
    assert evaluate(spark, parsed, clock.format_time(parsed)) == (parse_utc(text), text)


@pytest.mark.parametrize(
    "text",
    [
        "2025-02-29 10:00:00",
        "2025-02-01 24:00:00",
        "2025-02-01 23:59:60",
        "2025-02-01T10:00:00",
        "2025-02-01 1:00:00",
        " 2025-02-01 10:00:00",
        "2025-02-01 10:00:00\n",
        "2025-02-01 10:00:00.1234",
    ],
)
def test_invalid_timestamps_parse_to_null(spark, text):
    assert evaluate(spark, clock.parse_time(lit(text), allow_fraction=True)) == (None,)


def test_milliseconds_require_allow_fraction(spark):
    text = lit("2025-03-30 10:00:00.5")
    assert evaluate(spark, clock.parse_time(text), clock.parse_time(text, True)) == (
        None,
        parse_utc("10:00:00.500"),
    )
