"""Watermarks and event-time windows over a stream of readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import window

from dewline.functions.clock import DAY, MINUTE, add_micros
from dewline.operators.metrics import to_partial_aggregates, histogram_aggregates
from dewline.variants import WATERMARK_DELAY

# Spark's watermark starts at the Unix epoch and drops older rows even in the first batch, but sensors with a reset
# clock do send such timestamps. Watermarks therefore use a ``clock`` column shifted forward by exactly 2,000 calendar
# years. The offset is visible only in progress reports, which show 4025 for 2025.
CLOCK_OFFSET = 5 * 146_097 * DAY


def with_watermark(df: DataFrame, time_col: Column | str, delay: int) -> DataFrame:
    """Add a ``clock`` column, ``time_col`` shifted by ``CLOCK_OFFSET``, and watermark it with the given ``delay``."""
    return df.withColumn("clock", add_micros(time_col, CLOCK_OFFSET)).withWatermark(
        "clock", interval(delay)
    )


def with_clock(watermarked_df: DataFrame, clock: Column) -> DataFrame:
    """Replace ``clock`` but keep its watermark metadata, so windowing and late-row filtering use the new value."""
    return watermarked_df.withColumn("clock", clock).withMetadata(
        "clock", watermarked_df.schema["clock"].metadata
    )


def aggregate_closed_windows(
    readings: DataFrame,
    keys: Sequence[Column | str],
    aggregates: Sequence[Column],
    duration: int = MINUTE,
    delay: int = WATERMARK_DELAY,
    slide: int | None = None,
) -> DataFrame:
    """Aggregate by ``keys`` and window, and emit each group once with its ``window_end``, when the window closes.

    A window closes once a reading's event time is at least ``delay`` past its end. Late readings are dropped.
    Set ``slide`` for sliding windows. If the input already has a ``clock`` column, it and its watermark are reused.
    """
    watermarked_df = (
        readings
        if "clock" in readings.columns
        else with_watermark(readings, "event_time", delay)
    )
    return (
        watermarked_df.groupBy(
            window("clock", interval(duration), interval(slide or duration)), *keys
        )
        .agg(*aggregates)
        .withColumn("window_end", add_micros("window.end", -CLOCK_OFFSET))
        .drop("window")
    )


def aggregate_closed_histograms(
    readings: DataFrame,
    duration: int = MINUTE,
    delay: int = WATERMARK_DELAY,
    slide: int | None = None,
) -> DataFrame:
    """Emit a humidity histogram per device and closed window, which ``Run.each_summary`` reduces to final metrics.

    Each histogram bin is one small state row, so a hot device's state is spread across all state partitions.
    """
    return aggregate_closed_windows(
        to_partial_aggregates(readings),
        ["id", "humidity"],
        histogram_aggregates(),
        duration,
        delay,
        slide,
    )


def interval(micros: int) -> str:
    """Format a duration in microseconds as an interval string for Spark's window functions."""
    return f"{micros} microseconds"
