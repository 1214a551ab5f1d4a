"""Forecast a device's next hourly temperature from its previous value, daily seasonality and its recent level.

The shape of the daily cycle is shared across the fleet. Each device's amplitude is estimated over an expanding window
of its own history, so a forecast never uses data from the target hour or later.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lag,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from dewline.functions.clock import window_date
from dewline.models.features import encode_time_of_day
from dewline.models.fitting import clamp, fit_ridge, load_parameters, save_parameters
from dewline.operators.metrics import DEVICE_WINDOW_KEYS, compute_hourly_medians
from dewline.session import materialize, scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.tables import FleetDataset

# Changes above this many degrees indicate faults or relocations and are excluded from fitting.
_MAX_CHANGE = 10.0
# Weight, in squared degrees, of the prior that a device has the same seasonal amplitude as the fleet.
_PRIOR_WEIGHT = 1.0
_RECENT_HOURS = 5


def build_hourly_series(readings: DataFrame) -> DataFrame:
    """Return each device's hourly median temperature as ``actual``, with the previous available value as ``naive``."""
    hourly_medians = compute_hourly_medians(readings).withColumnRenamed(
        "median_temperature", "actual"
    )
    return materialize(
        hourly_medians.withColumn("naive", lag("actual").over(_device_time_window()))
    )


def train(series: DataFrame, model_dir: Folder) -> None:
    """Fit and save the fleet's daily seasonality and the weights of the two corrections to the naive forecast."""
    delta = col("actual") - col("naive")
    is_inlier = F.abs(delta) <= _MAX_CHANGE
    fourier_terms = dict(zip(("sine", "cosine"), encode_time_of_day("window_end")))
    fourier_deltas = {
        name: term - lag(term).over(_device_time_window())
        for name, term in fourier_terms.items()
    }
    seasonal_weights = fit_ridge(
        series.withColumns(fourier_deltas).where(is_inlier),
        [col(name) for name in fourier_deltas],
        delta,
    )
    correction_weights = fit_ridge(
        _with_corrections(series, seasonal_weights).where(is_inlier),
        _correction_columns(),
        delta,
    )
    save_parameters(model_dir, cycle=seasonal_weights, weights=correction_weights)


def score(series: DataFrame, model_dir: Folder) -> DataFrame:
    """Return a ``forecast`` for every device-hour that has an earlier observation."""
    params = load_parameters(model_dir)
    forecast = sum(
        (
            weight * term
            for weight, term in zip(params["weights"], _correction_columns())
        ),
        col("naive"),
    )
    corrections_df = _with_corrections(series, params["cycle"]).where(
        col("naive").isNotNull()
    )
    return corrections_df.select(
        *DEVICE_WINDOW_KEYS, "actual", "naive", forecast.alias("forecast")
    )


def _device_time_window() -> WindowSpec:
    """Return a per-device window ordered by time. Each partition has at most 24 rows per day."""
    return Window.partitionBy("id").orderBy("window_end")


def _correction_columns() -> list[Column]:
    return [col("along_cycle"), col("towards_level")]


def _with_corrections(series: DataFrame, seasonal_weights: list[float]) -> DataFrame:
    expanding_window = _device_time_window().rowsBetween(Window.unboundedPreceding, -1)
    rolling_window = _device_time_window().rowsBetween(-_RECENT_HOURS, -1)
    seasonal = col("wave")
    seasonal_delta = col("move")
    delta = col("actual") - col("naive")
    amplitude = col("strength")
    inlier_seasonal_delta = when(F.abs(delta) <= _MAX_CHANGE, seasonal_delta)

    def sum_with_prior(product: Column) -> Column:
        return coalesce(F.sum(product).over(expanding_window), lit(0.0)) + _PRIOR_WEIGHT

    deseasonalized_levels = sort_array(
        transform("recent", lambda row: row["actual"] - amplitude * row["wave"])
    )
    median_level = get(deseasonalized_levels, (size("recent") / 2).cast("int"))
    last_level = col("naive") - amplitude * (seasonal - seasonal_delta)
    return (
        series.withColumn(
            "wave",
            sum(
                weight * term
                for weight, term in zip(
                    seasonal_weights, encode_time_of_day("window_end")
                )
            ),
        )
        .withColumn("move", seasonal - lag(seasonal).over(_device_time_window()))
        .withColumns(
            {
                "strength": clamp(
                    sum_with_prior(inlier_seasonal_delta * delta)
                    / sum_with_prior(inlier_seasonal_delta * seasonal_delta),
                    0.0,
                    10.0,
                ),
                "recent": collect_list(struct("actual", "wave")).over(rolling_window),
            }
        )
        .withColumns(
            {
                "along_cycle": amplitude * seasonal_delta,
                "towards_level": when(
                    size("recent") >= 3, median_level - last_level
                ).otherwise(0.0),
            }
        )
    )


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last date in the archive using a model trained on all earlier dates."""
    series = build_hourly_series(FleetDataset(spark, data_dir).readings())
    model_dir = scratch_folder(spark, "forecast")
    date = window_date("window_end")
    last_day = lit(series.agg(F.max(unix_date(date))).first()[0])
    train(series.where(unix_date(date) < last_day), model_dir)
    return score(series, model_dir).where(unix_date(date) == last_day)
