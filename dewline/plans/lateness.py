"""Late data analysis: use archived arrival times to find which readings a streaming watermark would drop, and when."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
    unix_micros,
    when,
)

from dewline.functions.clock import (
    MINUTE,
    SECOND,
    elapsed_micros,
    add_micros,
    window_end,
    window_start,
)
from dewline.operators.cleaning import identified, timed, zero_filled
from dewline.operators.decoding import get_valid_readings, decode
from dewline.operators.joins import lookup_join
from dewline.operators.metrics import (
    DEVICE_WINDOW_KEYS,
    to_partial_aggregates,
    with_window_end,
)
from dewline.operators.ordered import in_order, max_before, min_before
from dewline.operators.quantiles import exact_quantiles
from dewline.operators.skew import measure_skew
from dewline.session import materialize
from dewline.sources.tables import FleetDataset
from dewline.variants import WATERMARK_DELAY, STANDARD

CANDIDATE_DELAY_SECONDS = (0, 5, 15, 30, 60, 300, 3600, 86400)


def find_late_readings(readings: DataFrame, delay: int = WATERMARK_DELAY) -> DataFrame:
    """Find readings that arrived after their window closed, along with the watermark at arrival.

    Each arrival minute is replayed independently, starting from the maximum event time of all earlier minutes. Only
    two kinds of row are replayed: arrivals that advance that maximum, and readings whose window is closed by the end
    of the arrival minute.
    """
    arrivals = timed(readings).select(
        "id", "event_time", "arrived_at", window_start("arrived_at").alias("minute")
    )
    max_event_times = materialize(
        arrivals.groupBy("minute").agg(F.max("event_time").alias("newest"))
    )
    initial_states = (
        in_order(max_event_times, [], ["minute"], measure_skew(max_event_times, []))
        .scan(newest_at_start=max_before(col("newest")))
        .to_frame()
    )
    joined = with_window_end(
        lookup_join(arrivals, materialize(initial_states), ["minute"])
    )
    candidates = joined.where(
        col("window_end") <= add_micros(greatest("newest_at_start", "newest"), -delay)
    )
    advances = (
        joined.where(
            isnull("newest_at_start") | (col("event_time") > col("newest_at_start"))
        )
        .groupBy("minute", "arrived_at")
        .agg(F.max("event_time").alias("reached"))
    )
    # Candidates have a null ``reached``, so they sort before a watermark advance with the same arrival time. The
    # unique ID lets a large group of duplicates be split across slices.
    events = candidates.withColumn("copy", monotonically_increasing_id()).unionByName(
        advances, allowMissingColumns=True
    )
    watermark = add_micros(greatest("newest_at_start", "newest_since"), -delay)
    return (
        in_order(
            events,
            ["minute"],
            ["arrived_at", "reached", "copy"],
            measure_skew(arrivals, ["minute"]),
        )
        .scan(newest_since=max_before(col("reached")))
        .to_frame()
        .select(
            "id", "event_time", "arrived_at", "window_end", watermark.alias("watermark")
        )
        .where(col("window_end") <= col("watermark"))
    )


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late readings that the streaming job silently drops."""
    return find_late_readings(FleetDataset(spark, data_dir).readings())


def compute_close_times(readings: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Compute the close time of each non-empty minute window, as one ``closed_after_<delay>`` column per delay.

    A window closes on the first arrival whose event time is at least the delay past the window end. Readings are
    pre-aggregated to a few rows per minute before sorting.
    """
    offset_us = elapsed_micros(window_start("event_time"), "event_time")
    thresholds = sorted({0, *(delay % MINUTE for delay in delays)})
    bucket_offset = array_max(
        array(*(when(offset_us >= threshold, threshold) for threshold in thresholds))
    )
    first_arrivals = materialize(
        readings.where(col("event_time").isNotNull())
        .groupBy(add_micros(window_start("event_time"), bucket_offset).alias("time"))
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    cutoffs = (
        first_arrivals.select(window_end("time").alias("window_end"))
        .distinct()
        .withColumn(
            "delay", explode(array(*(lit(delay).cast("bigint") for delay in delays)))
        )
        .withColumn("time", add_micros("window_end", col("delay")))
    )
    # Sort by time descending. Arrivals have a null delay and sort first, so one exactly on the cutoff is included.
    timeline = first_arrivals.unionByName(cutoffs, allowMissingColumns=True).withColumn(
        "age", -unix_micros("time")
    )
    ordered = in_order(timeline, [], ["age", "delay"], measure_skew(timeline, []))
    return materialize(
        ordered.scan(closed_at=min_before(col("arrived_at")))
        .to_frame()
        .where(col("delay").isNotNull())
        .groupBy("window_end")
        .agg(
            *(
                F.max(when(col("delay") == delay, col("closed_at"))).alias(
                    _close_time_column_name(delay)
                )
                for delay in delays
            )
        )
    )


def _close_time_column_name(delay: int) -> str:
    return f"closed_after_{delay}"


def _is_late(delay: int) -> Column:
    return coalesce(col("arrived_at") > col(_close_time_column_name(delay)), lit(False))


def count_losses_by_delay(
    readings: DataFrame, delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """Count dropped readings, affected device-minutes and fully lost device-minutes for each watermark delay."""
    close_times = compute_close_times(
        readings, [seconds * SECOND for seconds in delay_seconds]
    )
    late_counts = [
        count_if(_is_late(seconds * SECOND)).alias(f"late_{seconds}")
        for seconds in delay_seconds
    ]
    window_counts = (
        lookup_join(with_window_end(zero_filled(readings)), close_times, ["window_end"])
        .groupBy(*DEVICE_WINDOW_KEYS)
        .agg(count("*").alias("readings"), *late_counts)
    )

    def aggregate_losses(seconds: int) -> Column:
        late_count = col(f"late_{seconds}")
        return struct(
            lit(seconds).alias("delay_seconds"),
            coalesce(F.sum("readings"), lit(0)).alias("reading_count"),
            coalesce(F.sum(late_count), lit(0)).alias("late_count"),
            count_if(late_count > 0).alias("affected_minutes"),
            count_if(late_count == col("readings")).alias("lost_minutes"),
        )

    return window_counts.agg(
        array(*map(aggregate_losses, delay_seconds)).alias("losses")
    ).select(inline("losses"))


def watermark_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data loss for each candidate watermark delay, from zero to one day."""
    return count_losses_by_delay(FleetDataset(spark, data_dir).readings())


def compute_close_latencies(
    readings: DataFrame, delay: int = WATERMARK_DELAY
) -> DataFrame:
    """Compute each minute window's close time and latency, with its on-time and late reading counts."""
    return (
        lookup_join(
            with_window_end(timed(readings)),
            compute_close_times(readings, [delay]),
            ["window_end"],
        )
        .groupBy("window_end", col(_close_time_column_name(delay)).alias("closed_at"))
        .agg(
            count("*").alias("readings"), count_if(_is_late(delay)).alias("late_count")
        )
        .select(
            "window_end",
            "closed_at",
            elapsed_micros("window_end", "closed_at").alias("latency_us"),
            (col("readings") - col("late_count")).alias("on_time_count"),
            "late_count",
        )
    )


def window_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report window close latency, to reveal feed stalls and windows closed early by a clock running ahead."""
    return compute_close_latencies(FleetDataset(spark, data_dir).readings())


def compare_with_complete(
    readings: DataFrame, delay: int = WATERMARK_DELAY
) -> DataFrame:
    """Compare rounded metrics with and without (``live_*``) late readings, for each affected device-minute."""
    windowed = with_window_end(zero_filled(readings))
    is_on_time = ~_is_late(delay)
    live_cols = {
        "live_count": is_on_time.cast("bigint"),
        "live_sum": when(is_on_time, col("temperature")),
    }
    window_metrics = exact_quantiles(
        to_partial_aggregates(
            lookup_join(
                windowed, compute_close_times(readings, [delay]), ["window_end"]
            )
        ).withColumns(live_cols),
        DEVICE_WINDOW_KEYS,
        "humidity",
        {"median": 0.5, "live_median": 0.5},
        among={"live_median": is_on_time},
        measures=dict.fromkeys(["reading_count", "temperature_sum", *live_cols], F.sum),
        skew=measure_skew(windowed, DEVICE_WINDOW_KEYS),
    )
    is_published = col("live_count") > 0
    return window_metrics.where("live_count < reading_count").select(
        *DEVICE_WINDOW_KEYS,
        "reading_count",
        (col("reading_count") - col("live_count")).alias("late_count"),
        STANDARD.rounded_mean("temperature_sum", "reading_count").alias(
            "avg_temperature"
        ),
        STANDARD.rounded_median("median").alias("median_humidity"),
        when(is_published, STANDARD.rounded_mean("live_sum", "live_count")).alias(
            "live_avg_temperature"
        ),
        when(is_published, STANDARD.rounded_median("live_median")).alias(
            "live_median_humidity"
        ),
    )


def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how dropped readings affect published metrics; ``live_*`` values are null if nothing was published."""
    return compare_with_complete(FleetDataset(spark, data_dir).readings())


def compute_partition_close_times(
    messages: DataFrame, delay: int = WATERMARK_DELAY
) -> DataFrame:
    """Compute when the first and last partitions passed each window end by ``delay``, and which one was slowest.

    Spark closes a window at the first of these times. ``all_passed_at`` is null until every partition has passed it.
    """
    passed_window_end = window_start(add_micros("event_time", -delay)).alias("passed")
    progress = materialize(
        with_window_end(get_valid_readings(decode(messages)))
        .groupBy("partition_id", "window_end", passed_window_end)
        .agg(
            F.max("event_time").alias("event_time"),
            F.min("arrived_at").alias("arrived_at"),
        )
    )
    close_times = compute_close_times(progress, [delay]).withColumn(
        "time", col("window_end")
    )
    timeline = materialize(
        close_times.unionByName(_partition_steps(progress), allowMissingColumns=True)
    )
    # ``passed_at`` never decreases within a partition, so the running maximum of the steps gives the slowest partition.
    return (
        in_order(timeline, [], ["time"], measure_skew(timeline, []))
        .scan(slowest=max_before(col("step")))
        .to_frame()
        .where(col("window_end").isNotNull())
        .select(
            "window_end",
            col(_close_time_column_name(delay)).alias("first_passed_at"),
            col("slowest.passed_at").alias("all_passed_at"),
            elapsed_micros(_close_time_column_name(delay), "slowest.passed_at").alias(
                "holdup_us"
            ),
            col("slowest.partition_id").alias("slowest_partition"),
        )
    )


def _partition_steps(progress: DataFrame) -> DataFrame:
    """Build a step function of per-partition watermark progress.

    From ``time`` until its next step, a partition passes window ends at ``step.passed_at``. If it never passes them,
    ``step.never`` is true.
    """
    asc_window = Window.partitionBy("partition_id").orderBy("passed")
    desc_window = Window.partitionBy("partition_id").orderBy(desc("passed"))
    first_arrivals = progress.groupBy("partition_id", "passed").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    steps = first_arrivals.select(
        "partition_id",
        lag("passed").over(asc_window).alias("after"),
        F.min("arrived_at").over(desc_window).alias("passed_at"),
    )
    final_steps = first_arrivals.groupBy("partition_id").agg(
        F.max("passed").alias("after")
    )
    step = struct(col("passed_at").isNull().alias("never"), "passed_at", "partition_id")
    return (
        steps.unionByName(final_steps, allowMissingColumns=True)
        .groupBy(add_micros("after", 1).alias("time"))
        .agg(F.max(step).alias("step"))
    )


def partition_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each window's slowest partition and the latency that waiting for every partition would add."""
    return compute_partition_close_times(
        FleetDataset(spark, data_dir).messages_to_decode()
    )


def delay_profiles(readings: DataFrame) -> DataFrame:
    """Compute arrival delay statistics and the number of out-of-order readings per device."""
    arrivals = identified(readings).select("id", "arrived_at", "event_time")
    skew = measure_skew(arrivals, ["id"])
    # Break arrival time ties by event time, so readings that arrive together are not out of order with each other.
    ordered = in_order(
        arrivals,
        ["id"],
        ["arrived_at", "event_time"],
        skew,
        merge_ties=lambda df: df.groupBy(*arrivals.columns).agg(
            count("*").alias("copies")
        ),
    )
    delay = elapsed_micros("event_time", "arrived_at")
    is_out_of_order = col("newest_before") > col("event_time")
    delays = (
        ordered.scan(newest_before=max_before(col("event_time")))
        .to_frame()
        .withColumns(
            {
                **dict.fromkeys(["delay", "min_delay_us", "max_delay_us"], delay),
                "ahead_count": when(delay < 0, col("copies")).otherwise(0),
                "out_of_order_count": when(is_out_of_order, col("copies")).otherwise(0),
            }
        )
    )
    measures = {
        "min_delay_us": F.min,
        "max_delay_us": F.max,
        "ahead_count": F.sum,
        "out_of_order_count": F.sum,
    }
    return exact_quantiles(
        delays,
        ["id"],
        "delay",
        {"median_delay_us": 0.5},
        weight="copies",
        measures=measures,
        skew=skew,
    ).select(
        "id",
        col("value_count").alias("reading_count"),
        "min_delay_us",
        "median_delay_us",
        "max_delay_us",
        "ahead_count",
        "out_of_order_count",
    )


def device_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per device, to reveal clock skew and buffering that makes readings miss the watermark."""
    return delay_profiles(FleetDataset(spark, data_dir).readings())
