"""Data quality checks for duplicate, missing and out-of-range readings, and heavy-hitter detection."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from dewline.functions.clock import DAY, elapsed_micros, utc_date
from dewline.functions.numbers import finite
from dewline.operators.cleaning import METRICS, NOMINAL_RANGES, identified
from dewline.operators.joins import lookup_join
from dewline.operators.metrics import with_reading_date
from dewline.operators.ordered import in_order, total
from dewline.operators.skew import measure_skew
from dewline.session import materialize, scratch_folder
from dewline.sources.tables import (
    Dates,
    FleetDataset,
    covered_dates,
    overwrite_date_partitions,
)

STALE_AFTER = 7 * DAY


def deduplicate(readings: DataFrame) -> DataFrame:
    """Return one row per distinct reading, with its earliest arrival time and occurrence count (``copies``).

    ``variants`` counts the distinct readings per device and event time; more than 1 indicates conflicting values.
    """
    event_keys = ["id", "event_time"]
    identified_readings = identified(readings)

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*event_keys, *METRICS).agg(
            F.min("arrived_at").alias("first_arrived_at"), count("*").alias("copies")
        )

    deduplicated = in_order(
        identified_readings,
        event_keys,
        METRICS,
        measure_skew(identified_readings, event_keys),
        aggregate_duplicates,
    )
    return deduplicated.scan(variants=total(lit(1))).to_frame()


def store_deduplicated(
    readings: DataFrame, output_path: str, dates: Dates = None
) -> DataFrame:
    """Write deduplicated readings, partitioned by date, and return the table."""
    table = overwrite_date_partitions(
        with_reading_date(deduplicate(readings)),
        output_path,
        "reading_date",
        covered_dates(readings, dates),
    )
    return table.drop("reading_date")


def readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archived readings and flag conflicting values."""
    return store_deduplicated(
        FleetDataset(spark, data_dir).readings(), scratch_folder(spark, "cleaned").path
    )


def count_defects(readings: DataFrame) -> DataFrame:
    """Count the rows failing each quality check, and the rows passing all of them, per device and arrival date."""
    defect_conditions = {
        "no_time": col("event_time").isNull(),
        "stale_time": elapsed_micros("event_time", "arrived_at") > STALE_AFTER,
        **{f"no_{metric}": finite(metric).isNull() for metric in METRICS},
        **{
            f"{metric}_outside": ~finite(metric).between(*NOMINAL_RANGES[metric])
            for metric in METRICS
        },
    }
    return readings.groupBy("id", utc_date("arrived_at").alias("arrival_date")).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ),
        count_if(~reduce(or_, defect_conditions.values())).alias("clean_count"),
    )


def device_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing values, out-of-range values and bad timestamps that distort each device's metrics."""
    return count_defects(FleetDataset(spark, data_dir).readings())


def find_heavy_hitters(readings: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find ids with at least ``min_percent`` of a day's arrivals, using exact counts with map-side aggregation."""
    arrivals = readings.where(col("id").isNotNull()).select(
        utc_date("arrived_at").alias("arrival_date"), "id"
    )
    device_counts = materialize(
        arrivals.groupBy("arrival_date", "id").agg(count("*").alias("estimated_count"))
    )
    daily_totals = device_counts.groupBy("arrival_date").agg(
        F.sum("estimated_count").alias("day_count")
    )
    is_heavy_hitter = col("estimated_count") * 100 >= col("day_count") * min_percent
    return lookup_join(device_counts, daily_totals, ["arrival_date"]).where(
        is_heavy_hitter
    )


def heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that account for at least 1% of a day's readings."""
    return find_heavy_hitters(FleetDataset(spark, data_dir).readings())
