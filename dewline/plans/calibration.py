"""Sensor calibration: per-device baselines, peer outliers, offsets and change points."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    pandas_udf,
    size,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from dewline.functions.clock import HOUR, add_micros
from dewline.functions.numbers import EPSILON, denoised
from dewline.operators.cleaning import measured
from dewline.operators.enrichment import enrich_summaries
from dewline.operators.joins import fits_broadcast, skew_join
from dewline.operators.metrics import DEVICE_WINDOW_KEYS, compute_hourly_medians
from dewline.operators.quantiles import exact_median, exact_quantiles
from dewline.operators.skew import measure_skew
from dewline.schemas import BIGINT, DOUBLE, INT, columns
from dewline.session import materialize
from dewline.sources.tables import FleetDataset

TYPE_HOUR = ["type_name", "window_end"]

# The median absolute deviation of a normal distribution, in standard deviations.
MAD_IN_SIGMAS = 0.6745

_CLIPPED = columns(
    id=BIGINT,
    reading_count=BIGINT,
    kept_count=BIGINT,
    rounds=INT,
    baseline=DOUBLE,
    spread=DOUBLE,
)
# Per-device size limit for in-memory clipping, as a multiple of the rows per task (4 MB in total by default).
_TASKS_IN_MEMORY = 5


def clip_outliers(
    readings: DataFrame, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each device's mean and standard deviation after iterative sigma clipping at ``sigmas`` deviations."""
    values = measured(readings).select("id", "temperature")
    skew = measure_skew(values, ["id"], beyond_tasks=_TASKS_IN_MEMORY)
    # Non-skewed devices are shuffled and read once. Hot devices are bounded in number and are not shuffled.
    stats = (
        skew.ordinary(values)
        .groupBy("id")
        .applyInArrow(lambda t: _clip_device(t, sigmas, max_iterations), _CLIPPED)
    )
    if skew:
        stats = stats.unionByName(
            _clip_hot_devices(
                materialize(skew.hot(values)), sigmas, max_iterations
            ).select(*stats.columns)
        )
    return stats.select(
        "id",
        "reading_count",
        "kept_count",
        "rounds",
        denoised(col("baseline")).alias("baseline"),
        denoised(col("spread")).alias("spread"),
    )


def _clip_device(table: pa.Table, sigmas: float, max_iterations: int) -> pa.Table:
    """Sigma-clip one device's temperatures in memory, stopping early once no outliers remain."""
    inliers = np.sort(table["temperature"].to_numpy())
    rounds = 0
    while (
        rounds < max_iterations
        and (
            is_outlier := np.abs(inliers - inliers.mean())
            > sigmas * inliers.std() + EPSILON
        ).any()
    ):
        inliers, rounds = inliers[~is_outlier], rounds + 1
    stats = (
        table["id"][0].as_py(),
        len(table),
        len(inliers),
        np.int32(rounds),
        inliers.mean(),
        inliers.std(),
    )
    return pa.table({name: [value] for name, value in zip(_CLIPPED.names, stats)})


def _clip_hot_devices(
    values: DataFrame, sigmas: float, max_iterations: int
) -> DataFrame:
    """Sigma-clip hot devices using distributed aggregations.

    The inliers always form an interval, so each iteration only needs one row of state per device.
    """
    value = col("temperature")
    statistics = [
        count("*").alias("kept_count"),
        avg(value).alias("baseline"),
        stddev_pop(value).alias("spread"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    ]
    is_inlier = F.abs(value - col("baseline")) <= sigmas * col("spread") + EPSILON
    any_clipped = (count("*") < F.max("kept_count")).cast("int")
    state = values.groupBy("id").agg(
        count("*").alias("reading_count"), lit(0).alias("rounds"), *statistics
    )
    for _ in range(max_iterations):
        state = (
            values.join(broadcast(state), "id")
            .where(value.between(col("lowest"), col("highest")) & is_inlier)
            .groupBy("id")
            .agg(
                F.max("reading_count").alias("reading_count"),
                (F.max("rounds") + any_clipped).alias("rounds"),
                *statistics,
            )
        )
    return state


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline temperature and standard deviation, for setting alarm thresholds."""
    return clip_outliers(FleetDataset(spark, data_dir).readings())


def find_peer_outliers(
    readings: DataFrame,
    device_types: DataFrame,
    min_peers: int = 5,
    z_threshold: float = 3.5,
) -> DataFrame:
    """Find hourly median temperatures whose absolute robust z-score within their device type exceeds ``z_threshold``."""
    hourly = _hourly_medians_with_type(readings, device_types).withColumnRenamed(
        "median_temperature", "device_median"
    )
    skew = measure_skew(hourly, TYPE_HOUR)
    peer_stats = exact_quantiles(
        hourly, TYPE_HOUR, "device_median", {"peer_median": 0.5}, skew=skew
    )
    joined = skew_join(
        hourly, peer_stats.withColumnRenamed("value_count", "peer_count"), skew
    )
    deviation = col("device_median") - col("peer_median")
    peer_mads = exact_median(
        joined.withColumn("distance", F.abs(deviation)),
        TYPE_HOUR,
        "distance",
        "spread",
        skew,
    )
    z_score = when(col("spread") > EPSILON, MAD_IN_SIGMAS * deviation / col("spread"))
    return (
        skew_join(joined, peer_mads, skew)
        .select(
            *DEVICE_WINDOW_KEYS,
            "type_name",
            "device_median",
            "peer_median",
            "peer_count",
            z_score.alias("score"),
        )
        .where((col("peer_count") >= min_peers) & (F.abs("score") > z_threshold))
    )


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose hourly temperature is an outlier among devices of the same type."""
    fleet = FleetDataset(spark, data_dir)
    return find_peer_outliers(fleet.readings(), fleet.device_types())


def fit_offsets(
    readings: DataFrame, device_types: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Decompose hourly medians into a level per type and hour plus a device offset, by alternating least squares."""
    hourly = _hourly_medians_with_type(readings, device_types)
    value = col("median_temperature")

    def fit_levels(df: DataFrame, offset: Column) -> DataFrame:
        return (
            df.withColumn("rest", value - offset)
            .groupBy(*TYPE_HOUR)
            .agg(avg("rest").alias("level"))
        )

    levels = fit_levels(hourly, lit(0.0))
    # The join keys are the same in every iteration, so choose the join strategy once.
    skew = None if fits_broadcast(levels) else measure_skew(hourly, TYPE_HOUR)
    by_device = hourly.repartition("id")

    def join_levels(current_levels: DataFrame) -> DataFrame:
        if skew is None:
            return by_device.join(broadcast(current_levels), TYPE_HOUR)
        return skew_join(hourly, materialize(current_levels), skew)

    offset = avg(value - col("level"))
    for _ in range(num_iterations - 1):
        levels = fit_levels(join_levels(levels), offset.over(Window.partitionBy("id")))
    return (
        join_levels(levels)
        .groupBy("id", "type_name")
        .agg(
            count("*").alias("hour_count"), denoised(offset).alias("temperature_offset")
        )
    )


def sensor_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's constant bias relative to its type, even when devices report in different hours."""
    fleet = FleetDataset(spark, data_dir)
    return fit_offsets(fleet.readings(), fleet.device_types())


def _hourly_medians_with_type(
    readings: DataFrame, device_types: DataFrame
) -> DataFrame:
    return materialize(
        enrich_summaries(compute_hourly_medians(readings), device_types).where(
            col("type_name").isNotNull()
        )
    )


def segment_series(
    values: np.ndarray, min_segment_size: int, min_shift: float
) -> list[dict]:
    """Find change points by binary segmentation, recursively splitting where the squared error is minimised."""
    change_points = []
    segments = [(0, len(values), 1)]
    while segments:
        start, stop, depth = segments.pop()
        length = stop - start
        if length < 2 * min_segment_size:
            continue
        left_sizes = np.arange(min_segment_size, length - min_segment_size + 1)
        left_sums = np.cumsum(values[start:stop] - values[start:stop].mean())[
            left_sizes - 1
        ]
        gains = left_sums**2 * length / (left_sizes * (length - left_sizes))
        split = start + int(left_sizes[np.argmax(gains >= gains.max() - EPSILON)])
        left_mean = values[start:split].mean()
        right_mean = values[split:stop].mean()
        if abs(right_mean - left_mean) > min_shift + EPSILON:
            change_points.append(
                {
                    "position": split,
                    "depth": depth,
                    "mean_before": left_mean,
                    "mean_after": right_mean,
                }
            )
            segments += [(start, split, depth + 1), (split, stop, depth + 1)]
    return change_points


def find_change_points(
    readings: DataFrame, min_segment_size: int = 6, min_shift: float = 3.0
) -> DataFrame:
    """Find shifts of over ``min_shift`` in a device's hourly medians that last at least ``min_segment_size`` hours."""

    @pandas_udf(
        "array<struct<position: int, depth: int, mean_before: double, mean_after: double>>"
    )
    def segment_series_udf(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: segment_series(values, min_segment_size, min_shift)
        )

    # A series has at most 24 values per day. Series too short or too flat to split are filtered out in the JVM.
    values = col("hours.median_temperature")
    return (
        compute_hourly_medians(readings)
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("window_end", "median_temperature"))).alias(
                "hours"
            )
        )
        .where(
            (size("hours") >= 2 * min_segment_size)
            & (array_max(values) - array_min(values) > min_shift)
        )
        .select("id", "hours", inline(segment_series_udf(values)))
        .select(
            "id",
            add_micros(get("hours", "position")["window_end"], -HOUR).alias(
                "change_time"
            ),
            "depth",
            "mean_before",
            "mean_after",
        )
    )


def temperature_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained level shifts in each device's temperature, such as after a fault or a relocation."""
    return find_change_points(FleetDataset(spark, data_dir).readings())
