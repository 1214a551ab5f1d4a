"""Session windows and early hourly results: aggregations that need a median from a single state row per group.

Each state row holds a KLL quantile sketch, which is bounded in size and exact up to its capacity. For groups that
exceed the capacity, the exact median is computed in a distributed job over the archive that the stream reads.
"""

import datetime
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    session_window,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.clock import (
    HOUR,
    MINUTE,
    add_micros,
    utc_date,
    window_date,
    window_start,
)
from dewline.operators.cleaning import identified, zero_filled
from dewline.operators.joins import lookup_join
from dewline.operators.metrics import DEVICE_WINDOW_KEYS
from dewline.operators.quantiles import exact_median
from dewline.schemas import BIGINT, TIMESTAMP, columns
from dewline.session import configured, materialize
from dewline.sources.stores import BatchFolder, KeyedTable
from dewline.sources.tables import FleetDataset
from dewline.streaming.event_time import CLOCK_OFFSET, interval, with_watermark
from dewline.streaming.feeds import daily_feed
from dewline.streaming.running import ReadingsJob, Run
from dewline.streaming.windows import FIGURES
from dewline.variants import WATERMARK_DELAY

SESSIONS = columns(
    id=BIGINT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    reading_count=BIGINT,
    **FIGURES
)
RUNNING_HOURS = columns(
    id=BIGINT,
    window_end=TIMESTAMP,
    reading_count=BIGINT,
    **FIGURES,
    last_time=TIMESTAMP
)

# Merge sessions within each partition before the shuffle, so a hot device's readings do not all go to one task.
_LOCAL_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# Every reading starts as its own session, so hash aggregation falls back to sorting, and the session merge then sorts
# the rows again, each now carrying a sketch. Sort-based aggregation in merge order (id, then window) needs only one
# sort of the raw readings.
_SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}
# That sort buffers the task's entire input split, at about ten times its Parquet size.
SPLIT_BYTES = 8 * 1024 * 1024
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@dataclass(frozen=True)
class GroupJob(ReadingsJob):
    """Base class for jobs that compute medians from a sketch and fall back to the archive for large groups.

    ``archive`` must return at least the stream's readings for an inclusive date range. It is only read for groups
    with more than ``state_values`` humidity values. ``state_values`` must be between 8 and 65,535.
    """

    archive: Callable[[datetime.date, datetime.date], DataFrame]
    state_values: int = 1000

    def _groups(self, readings: DataFrame, *keys: Column | str) -> DataFrame:
        """Aggregate by ``keys`` (id and a window). Groups over sketch capacity are ``outgrown``, with a null median."""
        sketch = kll_sketch_agg_double("humidity", self.state_values)
        value_count = count("humidity")
        lower, upper = (
            kll_sketch_get_quantile_double(sketch, lit(rank))
            for rank in (0.5, 0.500001)
        )
        return (
            with_watermark(readings, "event_time", WATERMARK_DELAY)
            .groupBy(*keys)
            .agg(
                count("*").alias("reading_count"),
                avg("temperature").alias("avg_temperature"),
                when(
                    value_count.between(1, self.state_values), lower / 2 + upper / 2
                ).alias("median_humidity"),
                (value_count > self.state_values).alias("outgrown"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
                F.max("arrived_at").alias("last_arrival"),
            )
        )

    def _with_all_medians(
        self, groups: DataFrame, clean: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        overflow_df = groups.where("outgrown")
        group_keys = ["id", "first_time"]
        first = F.min("first_time")
        last = F.max("last_time")
        *dates, start, end = overflow_df.agg(
            *map(utc_date, (first, last)), *map(unix_micros, (first, last))
        ).first()
        if start is None:
            return groups
        # A plan that references the batch twice hits the cache only once, and recomputes it from the state store.
        overflow_df = materialize(overflow_df.drop("median_humidity"))
        # Each (device, minute) join key matches at most one group.
        minutes = explode(
            sequence(_minute("first_time"), _minute("last_time"), lit(MINUTE))
        ).alias("minute")
        lookup_df = overflow_df.select(
            *group_keys, "last_time", "last_arrival", minutes
        )
        in_range = col("event_time").between(
            timestamp_micros(lit(start)), timestamp_micros(lit(end))
        )
        readings = clean(self.archive(*dates).where(in_range)).withColumn(
            "minute", _minute("event_time")
        )
        matched_df = lookup_join(readings, lookup_df, ["id", "minute"]).where(
            "event_time BETWEEN first_time AND last_time AND arrived_at <= last_arrival"
        )
        medians_df = exact_median(matched_df, group_keys, "humidity", "median_humidity")
        return groups.where("NOT outgrown").unionByName(
            overflow_df.join(medians_df, group_keys, "left")
        )


def _minute(time_col: str) -> Column:
    return unix_micros(window_start(time_col))


@dataclass(frozen=True)
class DeviceSessionsJob(GroupJob):
    """Appends one row per device session once inactivity exceeds ``gap``, which must be at least one minute.

    An out-of-order reading is merged into its session while that session is open. It is dropped and counted as late
    only if it is a full gap behind the watermark.
    """

    gap: int = 5 * MINUTE

    def read(self) -> DataFrame:
        return self._store.read()

    def run(self, readings: DataFrame, interval: str | None = None) -> None:
        """Cap input splits at ``SPLIT_BYTES`` for the whole run, as Spark rereads the setting every micro-batch."""
        spark = readings.sparkSession
        max_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                spark.conf.get(_SPLIT_SETTING)
            )
        )
        with configured(spark, {_SPLIT_SETTING: str(min(max_bytes, SPLIT_BYTES))}):
            super().run(readings, interval)

    def _start(self, readings: DataFrame, run: Run) -> StreamingQuery:
        sessions = self._groups(
            identified(readings), "id", session_window("clock", interval(self.gap))
        )
        # Derive both timestamps from the session window to avoid also sorting, shuffling and storing the event time.
        time_cols = {
            "first_time": add_micros("session_window.start", -CLOCK_OFFSET),
            "last_time": add_micros("session_window.end", -CLOCK_OFFSET - self.gap),
        }
        # Spark 4.1 fails to cache a batch that is sorted by a source column, unless that column is renamed.
        closed_df = (
            sessions.withColumns(time_cols)
            .drop("session_window")
            .withColumnRenamed("id", "device")
        )
        with configured(
            readings.sparkSession, _LOCAL_MERGE_SETTINGS | _SORT_AGGREGATE_SETTINGS
        ):
            return run.each_result(closed_df, self._append)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        closed_df = batch_df.withColumnRenamed("device", "id")
        bounds = {
            "session_start": col("first_time"),
            "session_end": add_micros("last_time", self.gap),
        }
        self._store.append(
            batch_id, self._with_all_medians(closed_df, identified).withColumns(bounds)
        )

    @property
    def _store(self) -> BatchFolder:
        return BatchFolder(self.output, SESSIONS)


def device_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per activity session, for sensors that report intermittently."""
    fleet = FleetDataset(spark, data_dir)
    return DeviceSessionsJob.in_scratch(spark, archive=fleet.readings_of).drain(
        fleet.stream_readings()
    )


@dataclass(frozen=True)
class RunningHoursJob(GroupJob):
    """Maintains hourly metrics per device. Each micro-batch upserts changed windows; closed windows are immutable."""

    def read(self) -> DataFrame:
        """Return the hourly metrics, with ``is_final`` set for windows that the watermark has closed."""
        hourly_df = self._table.read()
        max_ts = hourly_df.agg(F.max("last_time")).scalar()
        return hourly_df.withColumn(
            "is_final", add_micros("window_end", WATERMARK_DELAY) <= max_ts
        ).drop("last_time")

    def _start(self, readings: DataFrame, run: Run) -> StreamingQuery:
        hourly_df = self._groups(
            zero_filled(readings), window("clock", interval(HOUR)), "id"
        )
        hourly_df = hourly_df.withColumn(
            "window_end", add_micros("window.end", -CLOCK_OFFSET)
        ).drop("window")
        return run.each_result(hourly_df, self._upsert, mode="update")

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_id, self._with_all_medians(updates_df, zero_filled))

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.output, RUNNING_HOURS, DEVICE_WINDOW_KEYS, window_date("window_end")
        )


def early_results_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings day by day and return running hourly metrics, marked final once their window closes."""
    feed = daily_feed(FleetDataset(spark, data_dir).readings())
    return feed.play(
        RunningHoursJob.in_scratch(
            spark, archive=lambda start_date, end_date: feed.so_far()
        )
    )
