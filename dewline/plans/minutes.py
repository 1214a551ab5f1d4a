"""Batch per-minute metrics and the reports derived from their partial aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
)

from dewline import schemas
from dewline.functions.clock import (
    HOUR,
    MINUTE,
    minute_of_hour,
    add_micros,
    window_date,
    window_end,
)
from dewline.operators.cleaning import identified, zero_filled
from dewline.operators.joins import fits_broadcast
from dewline.operators.metrics import (
    DEVICE_WINDOW_KEYS,
    PARTIAL_AGG_MEASURES,
    to_partial_aggregates,
    build_dated_histograms,
    with_window_end,
    merge_histograms,
    summarise_histograms,
    compute_window_metrics,
)
from dewline.operators.quantiles import exact_quantiles
from dewline.operators.skew import repartition_evenly, measure_skew
from dewline.session import scratch_folder
from dewline.sources.tables import (
    Dates,
    FleetDataset,
    repartition_by_arrival_date,
    covered_dates,
    overwrite_date_partitions,
)
from dewline.variants import NULLABLE, STANDARD, Variant


def compute_labelled_minutes(
    readings: DataFrame, device_types: DataFrame, variant: Variant = STANDARD
) -> DataFrame:
    """Compute rounded metrics per device-minute, enriched with the window label and device type.

    If the registry is too large to broadcast, the join's partition count is based on the number of readings. The
    join has no hot keys, since each device has at most 1,440 rows per day.
    """
    minute_metrics = compute_window_metrics(variant.clean(readings))
    if fits_broadcast(device_types):
        return variant.labelled(minute_metrics, broadcast(device_types))
    return variant.labelled(
        repartition_evenly(minute_metrics, ["id"], readings.count()), device_types
    )


def backfill(
    readings: DataFrame,
    device_types: DataFrame,
    output_path: str,
    untimed_path: str,
    variant: Variant = STANDARD,
    dates: Dates = None,
) -> DataFrame:
    """Recompute the published rows from archived readings, without dropping late data, and return the results table.

    Results are written to ``output_path`` by result date, and readings with no event time to ``untimed_path`` by
    arrival date. In both, a rerun overwrites only the covered partitions, even if they end up empty: the ``dates``
    range used to select the readings, or by default the readings' own dates. Schemas are validated before any write.
    """
    readings = schemas.enforce_schema(readings, schemas.READINGS, "readings")
    device_types = schemas.enforce_schema(
        device_types, schemas.DEVICE_TYPES, "device_types"
    )
    partition_dates = covered_dates(readings, dates)
    overwrite_date_partitions(
        repartition_by_arrival_date(readings.where(col("event_time").isNull())),
        untimed_path,
        "arrival_date",
        partition_dates,
    )
    results = compute_labelled_minutes(readings, device_types, variant).select(
        *DEVICE_WINDOW_KEYS,
        window_date("window_end").alias("result_date"),
        *variant.published_schema.names,
    )
    return overwrite_date_partitions(
        results, output_path, "result_date", partition_dates
    )


def minute_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the published per-minute metrics for the whole archive in one batch."""
    return _backfill_recorded(FleetDataset(spark, data_dir), STANDARD)


def minute_metrics_nullable_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill with the nullable variant, which skips nulls and keeps unregistered devices with a null type."""
    return _backfill_recorded(FleetDataset(spark, data_dir), NULLABLE)


def _backfill_recorded(fleet: FleetDataset, variant: Variant) -> DataFrame:
    folder = scratch_folder(fleet.spark, "backfill")
    output_path = (folder / "minutes").path
    untimed_path = (folder / "untimed").path
    return backfill(
        fleet.readings(), fleet.device_types(), output_path, untimed_path, variant
    )


def build_minute_accumulators(readings: DataFrame) -> DataFrame:
    """Compute the reading count, temperature sum and sorted humidity values per device-minute.

    Row size grows with the reading count. Hot keys are shuffled as histograms and only expanded to arrays at the
    end. This output is meant for auditing; for merging, ``store_partials`` writes the same data as fixed-size rows.
    """
    partials = to_partial_aggregates(with_window_end(zero_filled(readings)))
    if skew := measure_skew(partials, DEVICE_WINDOW_KEYS):
        hot_partials = merge_histograms(skew.hot(partials), DEVICE_WINDOW_KEYS)
        partials = (
            skew.ordinary(partials)
            .select(*hot_partials.columns)
            .unionByName(hot_partials)
        )
    sorted_buckets = sort_array(
        collect_list(
            struct("humidity", col("reading_count").cast("int").alias("times"))
        )
    )
    humidity_arrays = transform(
        sorted_buckets, lambda bucket: array_repeat(bucket["humidity"], bucket["times"])
    )
    return partials.groupBy(
        "id", add_micros("window_end", -MINUTE).alias("window_start"), "window_end"
    ).agg(
        F.sum("reading_count").alias("reading_count"),
        F.sum("temperature_sum").alias("temperature_sum"),
        flatten(humidity_arrays).alias("humidities"),
    )


def window_accumulators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accumulators for each device-minute, for tracing a published metric back to its inputs."""
    return build_minute_accumulators(FleetDataset(spark, data_dir).readings())


def store_partials(
    readings: DataFrame, output_path: str, dates: Dates = None
) -> DataFrame:
    """Write partial aggregates per device-minute, partitioned by date, and return the table."""
    return overwrite_date_partitions(
        build_dated_histograms(zero_filled(readings)),
        output_path,
        "result_date",
        covered_dates(readings, dates),
    )


def merge_partials_by_hour(partials: DataFrame) -> DataFrame:
    """Roll up per-minute partial aggregates into rounded hourly metrics that match those from the raw readings."""
    minute_start = add_micros("window_end", -MINUTE)
    hourly = partials.withColumns(
        {
            "window_end": window_end(minute_start, HOUR),
            "minutes": call_function(
                "shiftleft", lit(1).cast("bigint"), minute_of_hour(minute_start)
            ),
        }
    )
    return STANDARD.rounded(
        summarise_histograms(hourly, DEVICE_WINDOW_KEYS, {"minutes": bit_or})
    ).select(
        *DEVICE_WINDOW_KEYS,
        bit_count("minutes").alias("minute_count"),
        "reading_count",
        "avg_temperature",
        "median_humidity",
    )


def hourly_metrics_from_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean and exact median per device using only stored per-minute partial aggregates."""
    partials = store_partials(
        FleetDataset(spark, data_dir).readings(), scratch_folder(spark, "partials").path
    )
    return merge_partials_by_hour(partials)


def compare_variants(readings: DataFrame) -> DataFrame:
    """Return the device-minutes whose metrics differ between the two variants due to null handling or rounding."""
    partials = to_partial_aggregates(with_window_end(identified(readings))).withColumns(
        {
            "zeroed": coalesce("humidity", lit(0.0)),
            "has_missing": col("temperature").isNull() | col("humidity").isNull(),
        }
    )
    minute_metrics = exact_quantiles(
        partials,
        DEVICE_WINDOW_KEYS,
        "zeroed",
        {"median_zeroed": 0.5, "median_skipped": 0.5},
        among={"median_skipped": col("humidity").isNotNull()},
        measures={**PARTIAL_AGG_MEASURES, "has_missing": F.max},
    )
    return minute_metrics.select(
        *DEVICE_WINDOW_KEYS,
        STANDARD.rounded_mean("temperature_sum", "reading_count").alias("avg_zeroed"),
        NULLABLE.rounded_mean("temperature_sum", "temperature_count").alias(
            "avg_skipped"
        ),
        STANDARD.rounded_median("median_zeroed").alias("median_zeroed"),
        NULLABLE.rounded_median("median_skipped").alias("median_skipped"),
        "has_missing",
    ).where("avg_zeroed != avg_skipped OR median_zeroed != median_skipped")


def variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the metrics that would change for downstream consumers if the job switched variants."""
    return compare_variants(FleetDataset(spark, data_dir).readings())
