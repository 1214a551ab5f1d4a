"""Cleaning rules for readings with missing or invalid fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from dewline.functions.numbers import finite

METRICS = ("temperature", "humidity")

# Expected range of each metric, with inclusive bounds.
NOMINAL_RANGES = {"temperature": (15.0, 32.0), "humidity": (40.0, 85.0)}
# Physical measurement range of the sensors. Values outside it are error codes, such as -127 or 255.
PHYSICAL_RANGES = {"temperature": (-60.0, 80.0), "humidity": (0.0, 100.0)}


def null_if_out_of_range(metric: str) -> Column:
    """Return the metric's value, or null if it is outside the physical range (an error code)."""
    return when(col(metric).between(*PHYSICAL_RANGES[metric]), col(metric))


def timed(readings: DataFrame) -> DataFrame:
    """Drop readings without an event time, and replace NaN and infinite metric values with null."""
    return readings.where(col("event_time").isNotNull()).withColumns(
        {name: finite(name) for name in METRICS}
    )


def zero_filled(readings: DataFrame) -> DataFrame:
    """Clean readings for the main job: apply ``timed``, then fill null ids and metrics with 0."""
    return timed(readings).withColumns(
        {name: coalesce(name, lit(0)) for name in ("id", *METRICS)}
    )


def identified(readings: DataFrame) -> DataFrame:
    """Clean readings for analysis: require a device id and an event time, and leave missing metrics null."""
    return timed(readings.where(col("id").isNotNull()))


def measured(readings: DataFrame, metric: str = "temperature") -> DataFrame:
    """Return readings that have a device id, an event time and a finite value for ``metric``."""
    return identified(readings).where(col(metric).isNotNull())
