"""Stored sketches for approximate long-range queries without scanning the archive, and stratified sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    grouping,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    pmod,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from dewline.functions.clock import DAY, HOUR, SECOND, utc_date, window_start
from dewline.operators.cleaning import METRICS, identified, measured
from dewline.operators.enrichment import enrich_readings
from dewline.operators.joins import lookup_join
from dewline.operators.metrics import with_reading_date
from dewline.operators.ordered import in_order, sum_before
from dewline.operators.skew import measure_skew
from dewline.schemas import BIGINT, BINARY, DATE, STRING, TIMESTAMP, columns
from dewline.session import materialize, scratch_folder
from dewline.sources.tables import (
    Dates,
    FleetDataset,
    covered_dates,
    overwrite_date_partitions,
)

TYPE_DAY = ["type_name", "reading_date"]
ESTIMATED_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
HUMIDITY_SKETCHES = columns(
    type_name=STRING, reading_date=DATE, value_count=BIGINT, sketch=BINARY
)
DEVICE_SKETCHES = columns(
    hour=TIMESTAMP, reading_count=BIGINT, sketch=BINARY, reading_date=DATE
)

# A KLL sketch of this size takes about 25 KB and has a rank error below 0.3 percent.
QUANTILE_SKETCH_SIZE = 1000
# A theta sketch keeps the 2 ** 14 smallest hashes: 128 KB, 0.8 percent standard error, independent of input order.
DISTINCT_SKETCH_BITS = 14


def store_humidity_sketches(
    readings: DataFrame, device_types: DataFrame, output: str, dates: Dates = None
) -> DataFrame:
    """Write one humidity quantile sketch per device type and date, and return the table."""
    sketches = (
        with_reading_date(enrich_readings(measured(readings, "humidity"), device_types))
        .groupBy(*TYPE_DAY)
        .agg(
            count("*").alias("value_count"),
            kll_sketch_agg_double("humidity", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    return overwrite_date_partitions(
        sketches, output, "reading_date", covered_dates(readings, dates)
    )


def percentiles_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate percentiles per device type and date, and per type across all dates (null ``reading_date``)."""
    merged = sketches.groupBy("type_name").agg(
        F.sum("value_count").alias("value_count"),
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = [
        kll_sketch_get_quantile_double("sketch", lit(quantile)).alias(name)
        for name, quantile in ESTIMATED_PERCENTILES.items()
    ]
    return sketches.unionByName(merged, allowMissingColumns=True).select(
        *TYPE_DAY, "value_count", *estimates
    )


def approx_percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall humidity percentiles per device type from stored daily sketches."""
    fleet = FleetDataset(spark, data_dir)
    temp_dir = scratch_folder(spark, "humidity-sketches")
    return percentiles_from_sketches(
        store_humidity_sketches(fleet.readings(), fleet.device_types(), temp_dir.path)
    )


def store_device_sketches(
    readings: DataFrame, output: str, dates: Dates = None
) -> DataFrame:
    """Write one theta sketch of active device IDs per hour, partitioned by date, and return the table."""
    sketches = (
        identified(readings)
        .groupBy(window_start("event_time", HOUR).alias("hour"))
        .agg(
            count("*").alias("reading_count"),
            theta_sketch_agg("id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    sketches = sketches.withColumn("reading_date", utc_date("hour"))
    return overwrite_date_partitions(
        sketches, output, "reading_date", covered_dates(readings, dates)
    )


def active_devices_from_sketches(sketches: DataFrame) -> DataFrame:
    """Return approximate distinct device counts and exact reading counts per hour, per day and overall."""
    grain = (
        when(grouping("hour") == 0, "hour")
        .when(grouping("day") == 0, "day")
        .otherwise("all")
    )
    return (
        sketches.withColumn("day", window_start("hour", DAY))
        .rollup("day", "hour")
        .agg(
            grain.alias("grain"),
            F.sum("reading_count").alias("reading_count"),
            theta_sketch_estimate(
                theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
            ).alias("active_devices"),
        )
        .select(
            "grain",
            coalesce("hour", "day").alias("period_start"),
            "reading_count",
            "active_devices",
        )
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active device counts from stored hourly sketches."""
    temp_dir = scratch_folder(spark, "device-sketches")
    return active_devices_from_sketches(
        store_device_sketches(FleetDataset(spark, data_dir).readings(), temp_dir.path)
    )


def sample_strata(
    readings: DataFrame, device_types: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample ``size`` readings per device type and date with equal probability, deterministically for a given seed.

    Per-second counts within each stratum identify the second that contains each sampled rank. Only readings in those
    seconds are shuffled and ranked by their column values. Each duplicate row gets its own rank.
    """
    value_cols = ["id", "event_time", *METRICS]
    keys = ["type_key", "second"]
    df = with_reading_date(
        enrich_readings(readings.dropna(subset=["id", "event_time"]), device_types)
    ).withColumns(
        {"type_key": _type_key(), "second": window_start("event_time", SECOND)}
    )
    sampled_ranks = materialize(
        _sample_ranks(df.groupBy(*TYPE_DAY, "second").count(), size, seed)
    )
    candidates = (
        lookup_join(df, sampled_ranks.select(*keys).distinct(), keys)
        .groupBy(*keys, *value_cols)
        .count()
    )
    candidates = materialize(
        candidates.withColumn("lot", xxhash64(lit(seed), *value_cols))
    )
    ranked = in_order(
        candidates, keys, ["lot", *value_cols], measure_skew(candidates, keys)
    )
    return (
        ranked.scan(before=sum_before(col("count")))
        .to_frame()
        .join(sampled_ranks, keys)
        .where("rank >= before AND rank < before + count")
        .select(*TYPE_DAY, "stratum_count", *value_cols)
    )


def _sample_ranks(seconds: DataFrame, size: int, seed: int) -> DataFrame:
    """Given each stratum's ``count`` per ``second``, return one row per sample with its ``rank`` within that second.

    Each stratum's ranks are circularly shifted by a random offset and split into ``size`` buckets (the ``arc``
    column). One rank is sampled from each bucket.
    """
    stratum_window = Window.partitionBy(*TYPE_DAY)
    total = col("stratum_count")
    bucket = col("arc")
    buckets = least(total, lit(size))
    first = col("first")
    preceding_count = F.sum("count").over(stratum_window.orderBy("second")) - col(
        "count"
    )

    def scale(value: Column, multiplier: Column, divisor: Column) -> Column:
        return call_function("div", value * multiplier, divisor)

    bucket_start = scale(bucket, total, buckets)
    bucket_end = scale(bucket + 1, total, buckets)
    position = bucket_start + pmod(
        xxhash64(lit(seed), bucket % buckets, *TYPE_DAY), bucket_end - bucket_start
    )
    return (
        seconds.withColumn("stratum_count", F.sum("count").over(stratum_window))
        .withColumn(
            "first", preceding_count + pmod(xxhash64(lit(seed), *TYPE_DAY), total)
        )
        .withColumn("last", first + col("count"))
        .withColumn(
            "arc",
            explode(
                sequence(
                    scale(first, buckets, total), scale(col("last"), buckets, total)
                )
            ),
        )
        .withColumn("rank", position - first)
        .where("rank >= 0 AND rank < count")
        .select(*TYPE_DAY, "stratum_count", _type_key(), "second", "rank")
    )


def _type_key() -> Column:
    """Build a null-safe join key from the device type, so devices without a type also match."""
    return coalesce(concat(lit("="), "type_name"), lit("")).alias("type_key")


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 raw readings per device type and day, so rare types are represented in charts and spot checks."""
    fleet = FleetDataset(spark, data_dir)
    return sample_strata(fleet.readings(), fleet.device_types())
