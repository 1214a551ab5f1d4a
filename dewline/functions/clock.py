"""UTC time arithmetic that is independent of the session time zone. Durations are in microseconds."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def add_micros(time: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``time``."""
    return timestamp_micros(unix_micros(time) + micros)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def window_start(time: Column | str, duration: int = MINUTE) -> Column:
    """Return the start of the epoch-aligned window ``[start, end)`` containing ``time``. Handles pre-1970 times."""
    return add_micros(time, -pmod(unix_micros(time), lit(duration)))


def window_end(time: Column | str, duration: int = MINUTE) -> Column:
    """Return the end of the epoch-aligned window ``[start, end)`` containing ``time``."""
    return add_micros(window_start(time, duration), duration)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(
        _to_whole_units(unix_micros(window_start(time, DAY)), DAY)
    )


def in_date_range(
    time: str, start_date: datetime.date, end_date: datetime.date
) -> Column:
    """Check whether a column's UTC date is in an inclusive range, in a form that allows Parquet predicate pushdown."""
    start_time = datetime.datetime.combine(start_date, datetime.time.min, datetime.UTC)
    return col(time).between(
        start_time, datetime.datetime.combine(end_date, datetime.time.max, datetime.UTC)
    )


def window_date(end: Column | str) -> Column:
    """Return the date of an intraday window from its end. A window ending at midnight belongs to the previous day."""
    return utc_date(add_micros(end, -1))


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour, 0 to 23."""
    return _extract_time_field(time, HOUR, DAY)


def minute_of_hour(time: Column | str) -> Column:
    """Return the UTC minute, 0 to 59."""
    return _extract_time_field(time, MINUTE, HOUR)


def format_hour_minute(time: Column | str) -> Column:
    """Format ``time`` as ``HH:mm`` in UTC."""
    return concat(
        _pad_two_digits(hour_of_day(time)),
        lit(":"),
        _pad_two_digits(minute_of_hour(time)),
    )


def format_time(time: Column | str) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    seconds = _pad_two_digits(_extract_time_field(time, SECOND, MINUTE))
    return concat(
        utc_date(time).cast("string"),
        lit(" "),
        format_hour_minute(time),
        lit(":"),
        seconds,
    )


def parse_time(text: Column, allow_fraction: bool = False) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp. Return null for other formats and invalid times."""
    fraction_pattern = r"(\.\d{1,3})?" if allow_fraction else ""
    is_well_formed = text.rlike(
        rf"\A(?!0000)\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d{fraction_pattern}\z"
    )
    return when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp"))


def _to_whole_units(micros: Column, unit: int) -> Column:
    return call_function("div", micros, lit(unit)).cast("int")


def _extract_time_field(time: Column | str, unit: int, period: int) -> Column:
    return _to_whole_units(pmod(unix_micros(time), lit(period)), unit)


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
