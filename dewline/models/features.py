"""Feature engineering shared by the models."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    log1p,
    percentile_approx,
    sin,
    var_pop,
    when,
)

from dewline.functions.clock import (
    DAY,
    SECOND,
    elapsed_micros,
    window_end,
    window_start,
)
from dewline.models.fitting import clamp
from dewline.operators.cleaning import METRICS, measured, null_if_out_of_range
from dewline.operators.ordered import in_order, previous_row
from dewline.operators.skew import measure_skew

# Cap deltas between consecutive readings so that a single glitch does not dominate a device's jitter.
_MAX_DELTAS = {"temperature": 3.0, "humidity": 8.0}


def encode_time_of_day(timestamp: Column | str) -> tuple[Column, Column]:
    """Return the cyclical (sine, cosine) encoding of the time of day."""
    angle = elapsed_micros(window_start(timestamp, DAY), timestamp) * (
        2 * math.pi / DAY
    )
    return sin(angle), cos(angle)


def aggregate_features(readings: DataFrame, window_micros: int) -> DataFrame:
    """Aggregate readings that have a temperature into one feature row per device and tumbling window.

    Readings with the same device and timestamp are averaged first. Error codes are excluded from means and deltas, and
    are counted in ``error_share``.
    """
    cleaned_readings = measured(readings).select(
        "id",
        "event_time",
        *(null_if_out_of_range(metric).alias(metric) for metric in METRICS),
    )
    ordered_readings = in_order(
        cleaned_readings,
        ["id"],
        ["event_time"],
        measure_skew(cleaned_readings, ["id"]),
        merge_ties=lambda df: df.groupBy("id", "event_time").agg(
            count("*").alias("readings"),
            *(avg(metric).alias(metric) for metric in METRICS),
        ),
    )
    deltas = {
        metric: F.abs(col(metric) - col(f"before.{metric}")) for metric in METRICS
    }
    paired_temperature = when(col("humidity").isNotNull(), col("temperature"))
    sine, cosine = encode_time_of_day("event_time")
    return (
        ordered_readings.scan(before=previous_row("event_time", *METRICS))
        .to_frame()
        .groupBy("id", window_end("event_time", window_micros).alias("window_end"))
        .agg(
            F.sum("readings").alias("reading_count"),
            *(avg(metric).alias(metric) for metric in METRICS),
            *(
                avg(clamp(deltas[metric], 0, _MAX_DELTAS[metric])).alias(
                    f"{metric}_jitter"
                )
                for metric in METRICS
            ),
            F.max(deltas["temperature"]).alias("largest_step"),
            avg((deltas["temperature"] == 0).cast("double")).alias("repeat_share"),
            avg(col("temperature").isNull().cast("double")).alias("error_share"),
            avg(
                log1p(elapsed_micros("before.event_time", "event_time") / SECOND)
            ).alias("log_interval"),
            var_pop(paired_temperature).alias("temperature_variance"),
            var_pop("humidity").alias("humidity_variance"),
            covar_pop("temperature", "humidity").alias("covariance"),
            avg(sine).alias("sine"),
            avg(cosine).alias("cosine"),
        )
    )


def estimate_humidity_slope(features: DataFrame) -> float:
    """Estimate the median humidity change per degree from ``aggregate_features`` rows with enough temperature variance."""
    slope = when(
        col("temperature_variance") > 1, col("covariance") / col("temperature_variance")
    )
    return features.agg(percentile_approx(slope, 0.5)).first()[0] or 0.0
