"""Per-device time series: rolling metrics, gap filling, exponential smoothing and time-weighted averages.

Windows over a device's *minute aggregates* need no skew handling: a device has at most 1,440 of them per day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    first,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from dewline.functions.clock import (
    DAY,
    MINUTE,
    elapsed_micros,
    add_micros,
    utc_date,
    window_end,
    window_start,
)
from dewline.functions.numbers import denoised
from dewline.operators.cleaning import identified, measured
from dewline.operators.metrics import DEVICE_WINDOW_KEYS, compute_minute_means
from dewline.operators.ordered import in_order, next_row
from dewline.operators.skew import measure_skew
from dewline.operators.trailing import compute_trailing_metrics
from dewline.sources.tables import FleetDataset


def trailing_hours(readings: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and exact median over the 60-minute window ending at each device-minute."""
    metric_cols = [
        "avg_temperature",
        "min_temperature",
        "max_temperature",
        "median_humidity",
    ]
    return compute_trailing_metrics(identified(readings)).select(
        *DEVICE_WINDOW_KEYS,
        col("reading_count").alias("hour_count"),
        *(col(name).alias(f"hour_{name}") for name in metric_cols),
    )


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling one-hour metrics for each device-minute."""
    return trailing_hours(FleetDataset(spark, data_dir).readings())


def fill_gaps(readings: DataFrame, longest_hole: int = 10) -> DataFrame:
    """Return minute means, with gaps of up to ``longest_hole`` minutes linearly interpolated and flagged ``filled``."""
    device_window = Window.partitionBy("id").orderBy("window_end")
    mean = col("avg_temperature")
    step = col("step")
    distance = col("distance")
    num_steps = when(distance <= longest_hole + 1, distance).otherwise(1)
    interpolated = when(step == 0, mean).otherwise(
        mean + (col("next_mean") - mean) * step / distance
    )
    return (
        compute_minute_means(readings)
        .withColumns(
            {
                "next_mean": lead(mean).over(device_window),
                "distance": (
                    elapsed_micros("window_end", lead("window_end").over(device_window))
                    / MINUTE
                ).cast("bigint"),
            }
        )
        .withColumn("step", explode(sequence(lit(0), num_steps - 1)))
        .select(
            "id",
            add_micros("window_end", step * MINUTE).alias("window_end"),
            denoised(interpolated).alias("avg_temperature"),
            (step > 0).alias("filled"),
        )
    )


def minute_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled minute series for charts and models, since the main job emits no row for an empty minute."""
    return fill_gaps(FleetDataset(spark, data_dir).readings())


def smooth(readings: DataFrame, half_life: int = 10 * MINUTE) -> DataFrame:
    """Return minute means and their exponentially weighted moving average (EWMA) with the given ``half_life``.

    The recurrence is unrolled into a running sum: each term is scaled up by the growth factor at its own timestamp,
    and the sum is divided by the factor at the current row. To avoid overflowing a double, time is split into buckets
    (``era``) of 512 half-lives, and each bucket's sum is carried over to the next. Values older than a full bucket
    have a weight below 2 ** -512 and are lost to floating-point rounding.
    """
    bucket_size = 512 * half_life
    device_window = Window.partitionBy("id").orderBy("window_end")
    cumulative_window = device_window.rowsBetween(Window.unboundedPreceding, 0)
    bucket_window = (
        Window.partitionBy("id", "era")
        .orderBy("window_end")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    mean = col("avg_temperature")
    bucket = col("era")

    decay = F.pow(
        0.5,
        elapsed_micros(lag("window_end").over(device_window), "window_end") / half_life,
    )
    weighted_terms = compute_minute_means(readings).withColumns(
        {
            "era": window_start("window_end", bucket_size),
            "share": (1 - coalesce(decay, lit(0.0))) * mean,
            "lowest": F.min(mean).over(cumulative_window),
            "highest": F.max(mean).over(cumulative_window),
        }
    )
    growth = F.pow(2.0, elapsed_micros(bucket, "window_end") / half_life)
    running_sums = weighted_terms.withColumn(
        "era_sum", F.sum(col("share") * growth).over(bucket_window)
    )
    prev_bucket = lag(bucket).over(device_window)
    carryover = lag("era_sum").over(device_window) * F.pow(
        0.5, elapsed_micros(prev_bucket, bucket) / half_life
    )
    smoothed = (
        col("era_sum") + coalesce(first("handed").over(bucket_window), lit(0.0))
    ) / growth
    return running_sums.withColumn("handed", carryover).select(
        *DEVICE_WINDOW_KEYS,
        mean,
        least(greatest(smoothed, col("lowest")), col("highest")).alias("smoothed"),
    )


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each device's irregular minute series with a ten-minute half-life."""
    return smooth(FleetDataset(spark, data_dir).readings())


def weight_by_time(readings: DataFrame, longest_hold: int = 10 * MINUTE) -> DataFrame:
    """Compute daily mean temperature, weighting each value by the time until the next, capped at ``longest_hold``."""
    df = measured(readings).select("id", "event_time", "temperature")
    ordered_readings = in_order(
        df,
        ["id"],
        ["event_time"],
        measure_skew(df, ["id"]),
        merge_ties=lambda ties: ties.groupBy("id", "event_time").agg(
            avg("temperature").alias("temperature")
        ),
    )
    valid_to = least(col("after.event_time"), add_micros("event_time", longest_hold))
    next_midnight = window_end("event_time", DAY)
    intervals = [
        ("event_time", least(valid_to, next_midnight)),
        (next_midnight, valid_to),
    ]
    durations_by_date = array(
        *(
            struct(
                utc_date(start).alias("reading_date"),
                elapsed_micros(start, end).alias("held"),
            )
            for start, end in intervals
        )
    )
    return (
        ordered_readings.scan(after=next_row("event_time"))
        .to_frame()
        .select("id", "temperature", inline(durations_by_date))
        .where(col("held") > 0)
        .groupBy("id", "reading_date")
        .agg(
            F.sum("held").alias("covered_us"),
            (F.sum(col("temperature") * col("held")) / F.sum("held")).alias(
                "weighted_temperature"
            ),
        )
    )


def time_weighted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-weighted daily mean temperature, which is not biased by bursts or duplicates."""
    return weight_by_time(FleetDataset(spark, data_dir).readings())
