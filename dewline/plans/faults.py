"""Rules that detect outages and faulty sensors from each device's time-ordered readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, greatest, least, when

from dewline.functions.clock import MINUTE, elapsed_micros
from dewline.operators.cleaning import METRICS, NOMINAL_RANGES, identified, measured
from dewline.operators.ordered import (
    OrderedRows,
    in_order,
    next_row,
    assign_run_ids,
    previous_row,
)
from dewline.operators.quantiles import exact_median, with_median
from dewline.operators.skew import measure_skew
from dewline.sources.tables import FleetDataset

# Consecutive readings farther apart than this are treated as unrelated.
MAX_NEIGHBOUR_GAP = 10 * MINUTE


def find_gaps(
    readings: DataFrame, shortest: int = MINUTE, factor: float = 10
) -> DataFrame:
    """Find gaps longer than both ``shortest`` and ``factor`` times the device's median interval, ``usual_us``."""
    event_times = identified(readings).select("id", "event_time")
    skew = measure_skew(event_times, ["id"])
    ordered = in_order(
        event_times, ["id"], ["event_time"], skew, merge_ties=lambda df: df.distinct()
    )
    ordered = ordered.scan(before=previous_row("event_time"))
    intervals = with_median(_intervals(ordered.ordinary), ["id"], "gap_us", "usual_us")
    if skew:
        hot_intervals = _intervals(ordered.sliced)
        # Safe to broadcast: the number of hot devices is bounded, and each has one median.
        hot_medians = broadcast(
            exact_median(hot_intervals, ["id"], "gap_us", "usual_us", skew)
        )
        intervals = intervals.unionByName(hot_intervals.join(hot_medians, "id"))
    return intervals.where(
        (col("gap_us") > shortest) & (col("gap_us") > factor * col("usual_us"))
    )


def _intervals(df: DataFrame) -> DataFrame:
    bounds = df.select(
        "id",
        col("before.event_time").alias("gap_start"),
        col("event_time").alias("gap_end"),
    )
    return bounds.withColumn("gap_us", elapsed_micros("gap_start", "gap_end"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: gaps that are long relative to the device's median reporting interval."""
    return find_gaps(FleetDataset(spark, data_dir).readings())


def find_excursions(readings: DataFrame, min_readings: int = 3) -> DataFrame:
    """Find runs of consecutive values on one side of a metric's nominal range, with their length and worst value."""
    device_readings = identified(readings)
    metric = col("metric")
    value = col("value")
    side = col("side")
    excursion_side = coalesce(
        *(
            when(metric == name, when(value < low, "low").when(value > high, "high"))
            for name, (low, high) in NOMINAL_RANGES.items()
        )
    )
    unpivoted = device_readings.unpivot(
        ["id", "event_time"], list(METRICS), "metric", "value"
    ).where(value.isNotNull())
    ordered = in_order(
        unpivoted,
        ["id", "metric"],
        ["event_time", "value"],
        measure_skew(device_readings, ["id"]),
        merge_ties=lambda df: df.groupBy(*unpivoted.columns)
        .count()
        .withColumn("side", excursion_side),
    )
    continues_run = (col("before.side") == side) & (
        elapsed_micros("before.event_time", "event_time") <= MAX_NEIGHBOUR_GAP
    )
    return (
        assign_run_ids(
            ordered.scan(before=previous_row("event_time", "side")).where(
                side.isNotNull()
            ),
            continues_run,
        )
        .groupBy("id", "metric", "side", "run")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.sum("count").alias("reading_count"),
            when(side == "low", F.min(value))
            .otherwise(F.max(value))
            .alias("worst_value"),
        )
        .where(col("reading_count") >= min_readings)
        .drop("run")
    )


def excursion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a device stayed outside the nominal temperature or humidity range."""
    return find_excursions(FleetDataset(spark, data_dir).readings())


def find_stuck(
    readings: DataFrame, min_readings: int = 10, min_duration: int = 5 * MINUTE
) -> DataFrame:
    """Find runs of two or more consecutive deduplicated readings with the same temperature."""
    ordered = _temperatures_in_order(readings).scan(
        before=previous_row("temperature"), after=next_row("temperature")
    )
    equals_prev, equals_next = (
        col(f"{side}.temperature") == col("temperature") for side in ("before", "after")
    )
    return (
        assign_run_ids(ordered.where(equals_prev | equals_next), equals_prev)
        .groupBy("id", "run")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.min("temperature").alias("temperature"),
            count("*").alias("reading_count"),
        )
        .where(
            (col("reading_count") >= min_readings)
            & (elapsed_micros("start_time", "end_time") >= min_duration)
        )
        .drop("run")
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors stuck at one temperature, whose per-minute averages look plausible but are wrong."""
    return find_stuck(FleetDataset(spark, data_dir).readings())


def find_spikes(readings: DataFrame, jump: float = 5.0) -> DataFrame:
    """Find deduplicated readings more than ``jump`` degrees above both neighbours, or below both.

    Both neighbours must be within ``MAX_NEIGHBOUR_GAP`` of the reading.
    """
    deltas = [
        col("temperature") - col(f"{neighbour}.temperature")
        for neighbour in ("before", "after")
    ]
    return (
        _temperatures_in_order(readings)
        .scan(
            before=previous_row("event_time", "temperature"),
            after=next_row("event_time", "temperature"),
        )
        .to_frame()
        .where(elapsed_micros("before.event_time", "event_time") <= MAX_NEIGHBOUR_GAP)
        .where(elapsed_micros("event_time", "after.event_time") <= MAX_NEIGHBOUR_GAP)
        .where((least(*deltas) > jump) | (greatest(*deltas) < -jump))
        .select(
            "id",
            "event_time",
            "temperature",
            col("before.temperature").alias("previous_temperature"),
            col("after.temperature").alias("next_temperature"),
        )
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated temperature spikes that would distort a per-minute average."""
    return find_spikes(FleetDataset(spark, data_dir).readings())


def _temperatures_in_order(readings: DataFrame) -> OrderedRows:
    temperatures = measured(readings).select("id", "event_time", "temperature")
    skew = measure_skew(temperatures, ["id"])
    return in_order(
        temperatures,
        ["id"],
        ["event_time", "temperature"],
        skew,
        merge_ties=lambda df: df.distinct(),
    )
