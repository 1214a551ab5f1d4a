"""Condensation risk and thermal ageing metrics for stored goods, derived from temperature and humidity.

Readings are averaged per device and minute before the daily aggregation, so a burst has the same weight as one reading.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, log

from dewline.operators.cleaning import measured, null_if_out_of_range
from dewline.operators.metrics import (
    DEVICE_DAY_KEYS,
    with_reading_date,
    with_window_end,
)
from dewline.sources.tables import FleetDataset

# Constants of the Magnus formula over water (Sonntag, 1990); MAGNUS_C is in degrees Celsius.
MAGNUS_B, MAGNUS_C = 17.62, 243.12
# Activation energy over the gas constant, in kelvins: the standard value for mean kinetic temperature (Haynes, 1971).
ACTIVATION_TEMPERATURE = 10_000.0
ZERO_CELSIUS = 273.15


def dew_point(temperature: Column, humidity: Column) -> Column:
    """Compute the dew point using the Magnus formula; null when humidity is zero."""
    exponent = log(humidity / 100) + MAGNUS_B * temperature / (MAGNUS_C + temperature)
    return MAGNUS_C * exponent / (MAGNUS_B - exponent)


def dew_margins(readings: DataFrame, safe_margin: float = 3.0) -> DataFrame:
    """Compute the mean dew point, minimum dew point margin and minutes below ``safe_margin`` per device and date."""
    minute_averages = (
        with_window_end(with_reading_date(measured(readings)))
        .withColumn(
            "dew_point",
            dew_point(
                null_if_out_of_range("temperature"), null_if_out_of_range("humidity")
            ),
        )
        .where(col("dew_point").isNotNull())
        .groupBy(*DEVICE_DAY_KEYS, "window_end")
        .agg(
            avg("dew_point").alias("dew_point"),
            avg(col("temperature") - col("dew_point")).alias("margin"),
        )
    )
    return minute_averages.groupBy(*DEVICE_DAY_KEYS).agg(
        count("*").alias("minute_count"),
        avg("dew_point").alias("avg_dew_point"),
        F.min("margin").alias("min_margin"),
        count_if(col("margin") < safe_margin).alias("risk_minutes"),
    )


def condensation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the risk of condensation on surfaces slightly colder than the air, per device and date."""
    return dew_margins(FleetDataset(spark, data_dir).readings())


def kinetic_means(readings: DataFrame) -> DataFrame:
    """Compute the mean kinetic temperature (MKT) per device and date.

    MKT is the constant temperature that would cause the same thermal ageing as the measured temperatures.
    """
    reaction_rate = exp(-ACTIVATION_TEMPERATURE / (col("temperature") + ZERO_CELSIUS))
    minute_averages = (
        with_window_end(with_reading_date(measured(readings)))
        .where(null_if_out_of_range("temperature").isNotNull())
        .groupBy(*DEVICE_DAY_KEYS, "window_end")
        .agg(avg("temperature").alias("temperature"))
    )
    return minute_averages.groupBy(*DEVICE_DAY_KEYS).agg(
        count("*").alias("minute_count"),
        avg("temperature").alias("avg_temperature"),
        (-ACTIVATION_TEMPERATURE / log(avg(reaction_rate)) - ZERO_CELSIUS).alias(
            "kinetic_temperature"
        ),
    )


def mean_kinetic_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily MKT, the cold storage audit metric that weights warm periods more than an arithmetic mean does."""
    return kinetic_means(FleetDataset(spark, data_dir).readings())
