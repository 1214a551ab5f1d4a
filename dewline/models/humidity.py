"""Impute missing humidity from temperature and the device's own measurements.

Each estimate uses the most specific source available: the device's readings in the same hour, then its linear
regression of humidity on temperature, then the fleet's median humidity at that temperature.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    floor,
    lit,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    try_element_at,
    when,
)

from dewline.functions.clock import HOUR, minute_of_hour
from dewline.models.fitting import clamp, load_parameters, save_parameters
from dewline.operators.cleaning import (
    METRICS,
    NOMINAL_RANGES,
    PHYSICAL_RANGES,
    measured,
    null_if_out_of_range,
)
from dewline.operators.joins import lookup_join
from dewline.operators.metrics import DEVICE_WINDOW_KEYS, with_window_end
from dewline.schemas import BIGINT, DOUBLE, TIMESTAMP, columns
from dewline.session import scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.tables import FleetDataset, read_output_table, write_new_table

_HOURLY_SCHEMA = columns(
    id=BIGINT,
    window_end=TIMESTAMP,
    hour_readings=BIGINT,
    hour_temperature=DOUBLE,
    hour_humidity=DOUBLE,
)
_DEVICE_SCHEMA = columns(
    id=BIGINT, device_temperature=DOUBLE, device_humidity=DOUBLE, slope=DOUBLE
)

# Weight, in squared degrees, of the prior that shrinks each device's slope towards the fleet slope.
_PRIOR_WEIGHT = 2.0
# Reading count at which the hourly mean and the device's regression are weighted equally.
_HALF_WEIGHT_POINT = 0.5
_BIN_WIDTH_DEGREES = 2


def with_splits(readings: DataFrame) -> DataFrame:
    """Split readings that have a temperature: 'missing' if humidity is null, 'test' every tenth minute, else 'train'."""
    split = when(col("humidity").isNull(), "missing").when(
        minute_of_hour("event_time") % 10 == 0, "test"
    )
    return measured(readings).withColumn("role", split.otherwise("train"))


def train(readings: DataFrame, model_dir: Folder) -> None:
    """Save means per device and hour, a linear regression per device, and fleet median humidity per temperature bin."""
    valid_readings = (
        measured(readings)
        .withColumns({metric: null_if_out_of_range(metric) for metric in METRICS})
        .dropna(subset=METRICS)
    )
    hourly_stats = write_new_table(
        with_window_end(valid_readings, HOUR)
        .groupBy(*DEVICE_WINDOW_KEYS)
        .agg(
            count("*").alias("hour_readings"),
            *(avg(metric).alias(f"hour_{metric}") for metric in METRICS),
        ),
        (model_dir / "hours").path,
    )
    device_stats = hourly_stats.groupBy("id").agg(
        *(avg(f"hour_{metric}").alias(f"device_{metric}") for metric in METRICS),
        regr_sxx("hour_humidity", "hour_temperature").alias("squares"),
        regr_sxy("hour_humidity", "hour_temperature").alias("products"),
    )
    device_slope = when(
        col("squares") > _PRIOR_WEIGHT, col("products") / col("squares")
    )
    fleet_slope, default_humidity = device_stats.agg(
        percentile_approx(device_slope, 0.5), avg("device_humidity")
    ).first()
    shrunk_slope = (col("products") + _PRIOR_WEIGHT * (fleet_slope or 0.0)) / (
        col("squares") + _PRIOR_WEIGHT
    )
    write_new_table(
        device_stats.withColumn("slope", shrunk_slope).select(*_DEVICE_SCHEMA.names),
        (model_dir / "devices").path,
    )
    # Safe to collect: the physical temperature range spans only about 70 bins.
    bin_medians = (
        hourly_stats.groupBy(_temperature_bin(col("hour_temperature")))
        .agg(percentile_approx("hour_humidity", 0.5))
        .collect()
    )
    default_humidity = (
        sum(NOMINAL_RANGES["humidity"]) / 2
        if default_humidity is None
        else default_humidity
    )
    save_parameters(
        model_dir, bands=sorted(map(list, bin_medians)), overall=default_humidity
    )


def score(readings: DataFrame, model_dir: Folder) -> DataFrame:
    """Add ``estimated_humidity``, from 0 to 100 and never null. The input ``humidity`` column is not used."""
    params = load_parameters(model_dir)
    hourly_stats = read_output_table(
        model_dir.spark, (model_dir / "hours").path, _HOURLY_SCHEMA
    )
    device_stats = read_output_table(
        model_dir.spark, (model_dir / "devices").path, _DEVICE_SCHEMA
    )
    joined_df = lookup_join(
        lookup_join(
            with_window_end(readings, HOUR), hourly_stats, DEVICE_WINDOW_KEYS, "left"
        ),
        device_stats,
        ["id"],
        "left",
    )

    def predict_humidity(temperature: Column) -> Column:
        return col("device_humidity") + col("slope") * (
            temperature - col("device_temperature")
        )

    # Conditions change little within an hour, so a large deviation from the hourly mean is mostly sensor noise.
    temperature = null_if_out_of_range("temperature")
    damped_deviation = coalesce(
        clamp(temperature - col("hour_temperature"), -0.5, 0.5) / 2, lit(0.0)
    )
    hourly_weight = col("hour_readings") / (col("hour_readings") + _HALF_WEIGHT_POINT)
    hourly_estimate = hourly_weight * col("hour_humidity") + (
        1 - hourly_weight
    ) * predict_humidity(col("hour_temperature"))
    humidity_by_bin = create_map(
        *(lit(item) for entry in params["bands"] for item in entry)
    ).cast("map<bigint, double>")
    estimate = coalesce(
        hourly_estimate + col("slope") * damped_deviation,
        predict_humidity(temperature),
        col("device_humidity"),
        try_element_at(humidity_by_bin, _temperature_bin(temperature)),
        lit(params["overall"]),
    )
    return joined_df.select(
        *readings.columns,
        clamp(estimate, *PHYSICAL_RANGES["humidity"]).alias("estimated_humidity"),
    )


def _temperature_bin(temperature: Column) -> Column:
    return floor(temperature / _BIN_WIDTH_DEGREES)


def humidity_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate humidity for readings where it is missing, and for held-out readings used for evaluation."""
    readings = with_splits(FleetDataset(spark, data_dir).readings())
    model_dir = scratch_folder(spark, "humidity")
    train(readings.where(col("role") == "train"), model_dir)
    return score(
        readings.where(col("role") != "train").select(
            "id", "event_time", "role", *METRICS
        ),
        model_dir,
    )
