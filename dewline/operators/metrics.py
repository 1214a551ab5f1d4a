"""Mean temperature and exact median humidity, for any grouping, in batch and streaming jobs.

Medians cannot be merged, but *histograms* can. Each histogram bin is a partial aggregate of the readings in a group
that share one humidity value: the reading count, and the count and sum of their temperatures. Bins have a fixed size,
so even a very high-volume device never accumulates a single large value in a task or in streaming state.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, try_divide

from dewline.functions.clock import HOUR, MINUTE, utc_date, window_date, window_end
from dewline.operators.cleaning import measured
from dewline.operators.quantiles import MergeFunction, exact_median, exact_quantiles
from dewline.operators.skew import SkewProfile
from dewline.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, columns

DEVICE_WINDOW_KEYS = ["id", "window_end"]
DEVICE_DAY_KEYS = ["id", "reading_date"]
PARTIAL_AGG_TYPES = {
    "humidity": DOUBLE,
    "reading_count": BIGINT,
    "temperature_count": BIGINT,
    "temperature_sum": DOUBLE,
}
PARTIAL_AGG_MEASURES = {
    "reading_count": F.sum,
    "temperature_count": F.sum,
    "temperature_sum": F.sum,
}
# Storage schema for the per-device, per-minute histograms.
DATED_PARTIAL_AGG_SCHEMA = columns(
    id=BIGINT, window_end=TIMESTAMP, **PARTIAL_AGG_TYPES, result_date=DATE
)


def with_window_end(readings: DataFrame, window_micros: int = MINUTE) -> DataFrame:
    """Add ``window_end`` for the tumbling window that contains each reading."""
    return readings.withColumn("window_end", window_end("event_time", window_micros))


def with_reading_date(readings: DataFrame) -> DataFrame:
    """Add ``reading_date``, the UTC date of the event time."""
    return readings.withColumn("reading_date", utc_date("event_time"))


def to_partial_aggregates(readings: DataFrame) -> DataFrame:
    """Convert each reading to a partial aggregate with a reading count of 1."""
    return readings.withColumns(
        {
            "reading_count": lit(1).cast("bigint"),
            "temperature_count": col("temperature").isNotNull().cast("bigint"),
            "temperature_sum": col("temperature"),
        }
    )


def histogram_aggregates(
    extra_measures: Mapping[str, MergeFunction] | None = None,
) -> list[Column]:
    """Return the aggregate expressions that merge histogram bins and any ``extra_measures``."""
    return [
        merge_fn(name).alias(name)
        for name, merge_fn in {**PARTIAL_AGG_MEASURES, **(extra_measures or {})}.items()
    ]


def merge_histograms(
    histograms_df: DataFrame,
    keys: Sequence[str],
    extra_measures: Mapping[str, MergeFunction] | None = None,
) -> DataFrame:
    """Merge partial aggregates into one bin per group and humidity value."""
    return histograms_df.groupBy(*keys, "humidity").agg(
        *histogram_aggregates(extra_measures)
    )


def build_dated_histograms(readings: DataFrame) -> DataFrame:
    """Build a histogram per device and minute, with the ``result_date`` to store it under."""
    histograms_df = merge_histograms(
        to_partial_aggregates(with_window_end(readings)), DEVICE_WINDOW_KEYS
    )
    return histograms_df.withColumn("result_date", window_date("window_end"))


def summarise_histograms(
    histograms_df: DataFrame,
    keys: Sequence[str],
    extra_measures: Mapping[str, MergeFunction] | None = None,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Aggregate histograms to one row per group.

    The result has ``keys``, ``reading_count``, ``temperature_count``, ``avg_temperature``, ``median_humidity`` and any
    ``extra_measures``. The mean and median are unrounded, ignore nulls, and are null if all their inputs are null.
    """
    extra_measures = extra_measures or {}
    aggregated_df = exact_quantiles(
        histograms_df,
        keys,
        "humidity",
        {"median_humidity": 0.5},
        weight="reading_count",
        measures={**PARTIAL_AGG_MEASURES, **extra_measures},
        skew=skew,
    )
    avg_temperature = try_divide("temperature_sum", "temperature_count").alias(
        "avg_temperature"
    )
    return aggregated_df.select(
        *keys,
        "reading_count",
        "temperature_count",
        avg_temperature,
        "median_humidity",
        *extra_measures
    )


def compute_window_metrics(
    readings: DataFrame, window_micros: int = MINUTE
) -> DataFrame:
    """Compute the ``summarise_histograms`` metrics per device and tumbling window."""
    return summarise_histograms(
        to_partial_aggregates(with_window_end(readings, window_micros)),
        DEVICE_WINDOW_KEYS,
    )


def compute_minute_means(readings: DataFrame) -> DataFrame:
    """Compute ``avg_temperature`` per device and minute: at most 1,440 rows per device-day at any reporting rate."""
    return (
        with_window_end(measured(readings))
        .groupBy(*DEVICE_WINDOW_KEYS)
        .agg(avg("temperature").alias("avg_temperature"))
    )


def compute_hourly_medians(readings: DataFrame) -> DataFrame:
    """Compute ``median_temperature`` per device and hour, the outlier-resistant series used for trend analysis."""
    return exact_median(
        with_window_end(measured(readings), HOUR),
        DEVICE_WINDOW_KEYS,
        "temperature",
        "median_temperature",
    )
