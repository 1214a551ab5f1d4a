"""Exact summaries of the archive per device and per device type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    covar_pop,
    desc,
    lit,
    median,
    regr_slope,
    row_number,
    size,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from dewline.functions.clock import DAY, HOUR, elapsed_micros, hour_of_day, window_start
from dewline.functions.numbers import denoised, round_half_up
from dewline.operators.cleaning import METRICS, identified, measured
from dewline.operators.enrichment import enrich_readings, enrich_summaries
from dewline.operators.joins import null_safe_join
from dewline.operators.metrics import (
    DEVICE_DAY_KEYS,
    DEVICE_WINDOW_KEYS,
    to_partial_aggregates,
    with_reading_date,
    with_window_end,
    merge_histograms,
    summarise_histograms,
)
from dewline.operators.quantiles import exact_median, exact_quantiles
from dewline.operators.skew import measure_skew
from dewline.session import materialize, scratch_folder
from dewline.sources.tables import (
    Dates,
    FleetDataset,
    covered_dates,
    overwrite_date_partitions,
)

PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def aggregate_by_type(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Compute mean temperature and median humidity per type and minute, over all readings of that type's devices."""
    keys = ["type_name", "window_end"]
    df = with_window_end(identified(readings))
    device_minutes = enrich_summaries(
        df.select(*DEVICE_WINDOW_KEYS).distinct(), device_types
    )
    device_counts = device_minutes.groupBy(*keys).agg(count("*").alias("device_count"))
    # Humidity values repeat across devices of a type, so pre-aggregating into histograms greatly reduces the shuffle.
    histograms = materialize(
        merge_histograms(to_partial_aggregates(enrich_readings(df, device_types)), keys)
    )
    return null_safe_join(
        device_counts, summarise_histograms(histograms, keys), keys
    ).drop("temperature_count")


def type_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's two minute metrics per device type instead of per device."""
    fleet = FleetDataset(spark, data_dir)
    return aggregate_by_type(fleet.readings(), fleet.device_types())


def summarise_days(readings: DataFrame) -> DataFrame:
    """Compute activity, temperature min, max, mean and standard deviation, and median humidity per device and date."""
    df = with_reading_date(identified(readings))
    # Merging partial variances can introduce floating-point error even when all values are equal.
    is_constant = (count("temperature") > 1) & (
        F.min("temperature") == F.max("temperature")
    )
    agg_exprs = [
        count("*").alias("reading_count"),
        size(collect_set(window_start("event_time"))).alias("active_minutes"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        avg("temperature").alias("avg_temperature"),
        when(is_constant, 0.0)
        .otherwise(stddev_samp("temperature"))
        .alias("sd_temperature"),
    ]
    # A non-skewed device-day is small enough for Spark's built-in median, which buffers its values in memory.
    skew = measure_skew(df, DEVICE_DAY_KEYS, beyond_tasks=1)
    non_skewed_groups = (
        skew.ordinary(df).repartition(*DEVICE_DAY_KEYS).groupBy(*DEVICE_DAY_KEYS)
    )
    summaries = non_skewed_groups.agg(
        *agg_exprs, median("humidity").alias("median_humidity")
    )
    if not skew:
        return summaries
    medians = exact_median(
        skew.hot(df), DEVICE_DAY_KEYS, "humidity", "median_humidity", skew
    )
    return summaries.unionByName(
        skew.hot(df)
        .groupBy(*DEVICE_DAY_KEYS)
        .agg(*agg_exprs)
        .join(medians, DEVICE_DAY_KEYS)
    )


def store_daily_summary(
    readings: DataFrame, output: str, dates: Dates = None
) -> DataFrame:
    """Write the daily summary, overwriting the date partitions covered by ``readings``, and return the table."""
    return overwrite_date_partitions(
        summarise_days(readings), output, "reading_date", covered_dates(readings, dates)
    )


def device_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary table per device."""
    return store_daily_summary(
        FleetDataset(spark, data_dir).readings(), scratch_folder(spark, "daily").path
    )


def percentiles_by_type(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Compute exact all-time percentiles of both metrics, per type (scope 'type') and fleet-wide (scope 'all')."""
    # Count each value in a single pass over the archive, then compute both scopes from these counts.
    value_counts = materialize(
        enrich_readings(identified(readings), device_types)
        .unpivot("type_name", list(METRICS), "metric", "value")
        .where(col("value").isNotNull())
        .groupBy("type_name", "metric", "value")
        .count()
    )
    fleet_counts = value_counts.withColumns(
        {"scope": lit("all"), "type_name": lit(None).cast("string")}
    )
    scoped_counts = value_counts.withColumn("scope", lit("type")).unionByName(
        fleet_counts
    )
    return exact_quantiles(
        scoped_counts,
        ["scope", "type_name", "metric"],
        "value",
        PERCENTILES,
        weight="count",
    )


def type_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and humidity percentiles for groups too large to fit on one machine."""
    fleet = FleetDataset(spark, data_dir)
    return percentiles_by_type(fleet.readings(), fleet.device_types())


def compute_hour_of_day_profile(
    readings: DataFrame, device_types: DataFrame
) -> DataFrame:
    """Compute the mean of device mean temperatures and median of device median humidities per type and hour of day."""
    partial_aggs = to_partial_aggregates(identified(readings)).withColumn(
        "hour_of_day", hour_of_day("event_time")
    )
    # Aggregate per device first, so each device counts as a single reading of its type.
    device_profiles = summarise_histograms(partial_aggs, ["id", "hour_of_day"]).select(
        "id",
        "hour_of_day",
        col("avg_temperature").alias("temperature"),
        col("median_humidity").alias("humidity"),
    )
    enriched_profiles = materialize(enrich_summaries(device_profiles, device_types))
    return (
        summarise_histograms(
            to_partial_aggregates(enriched_profiles), ["type_name", "hour_of_day"]
        )
        .withColumnRenamed("reading_count", "device_count")
        .drop("temperature_count")
    )


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's hour-of-day profile, weighting devices equally regardless of reporting frequency."""
    fleet = FleetDataset(spark, data_dir)
    return compute_hour_of_day_profile(fleet.readings(), fleet.device_types())


def rank_warmest(
    readings: DataFrame, device_types: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` devices per type and date by rounded mean temperature, breaking ties by lowest ID."""
    daily_means = (
        with_reading_date(measured(readings))
        .groupBy(*DEVICE_DAY_KEYS)
        .agg(
            round_half_up(avg("temperature"), count("*")).alias("avg_temperature"),
            count("*").alias("reading_count"),
        )
    )
    # Spark applies the row_number limit in each task before the shuffle, so no task receives all rows of a type.
    rank_window = Window.partitionBy("type_name", "reading_date").orderBy(
        desc("avg_temperature"), "id"
    )
    return (
        enrich_summaries(daily_means, device_types)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "type_name",
            "reading_date",
            "place",
            "id",
            "avg_temperature",
            "reading_count",
        )
    )


def warmest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warmest devices per type and day, for planning site visits."""
    fleet = FleetDataset(spark, data_dir)
    return rank_warmest(fleet.readings(), fleet.device_types())


def daily_trends(
    readings: DataFrame, min_readings: int = 10, min_span: int = HOUR
) -> DataFrame:
    """Compute temperature's least-squares slope per hour and its correlation with humidity, per device and date."""
    hours_since_midnight = (
        elapsed_micros(window_start("event_time", DAY), "event_time") / HOUR
    )
    paired_temp = when(col("humidity").isNotNull(), col("temperature"))
    has_variance = (F.min(paired_temp) < F.max(paired_temp)) & (
        F.min("humidity") < F.max("humidity")
    )
    correlation = try_divide(
        covar_pop(paired_temp, "humidity"),
        stddev_pop(paired_temp) * stddev_pop("humidity"),
    )
    return (
        with_reading_date(measured(readings))
        .groupBy(*DEVICE_DAY_KEYS)
        .agg(
            count("*").alias("reading_count"),
            denoised(regr_slope("temperature", hours_since_midnight)).alias(
                "slope_per_hour"
            ),
            count("humidity").alias("pair_count"),
            when(has_variance & (count("humidity") >= 3), denoised(correlation)).alias(
                "correlation"
            ),
            elapsed_micros(F.min("event_time"), F.max("event_time")).alias("span"),
        )
        .where((col("reading_count") >= min_readings) & (col("span") >= min_span))
        .drop("span")
    )


def device_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trends for detecting sensor drift and loss of correlation between humidity and temperature."""
    return daily_trends(FleetDataset(spark, data_dir).readings())
