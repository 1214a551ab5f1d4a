"""Windowed metrics over a stream of typed readings. Each window is appended once, when it closes."""

import datetime
from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    percentile_approx,
    sort_array,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from dewline.functions.clock import HOUR, MINUTE, add_micros, utc_date, window_end
from dewline.operators.cleaning import METRICS, zero_filled
from dewline.operators.enrichment import apply_registry_changes, enrich_summaries
from dewline.operators.metrics import (
    DEVICE_WINDOW_KEYS,
    to_partial_aggregates,
    summarise_histograms,
    compute_window_metrics,
)
from dewline.operators.skew import measure_skew
from dewline.operators.sliding import compute_sliding_summaries
from dewline.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, columns
from dewline.session import configured
from dewline.sources.registry import RegistryFile
from dewline.sources.stores import BatchFolder
from dewline.sources.tables import FleetDataset, read_output_table
from dewline.streaming.blocks import (
    block_settings,
    emit_closed_blocks,
    get_latest_marker_end,
    unpack_blocks,
)
from dewline.streaming.event_time import (
    aggregate_closed_histograms,
    aggregate_closed_windows,
)
from dewline.streaming.feeds import daily_feed
from dewline.streaming.running import ReadingsJob, Run
from dewline.variants import WATERMARK_DELAY, STANDARD

FIGURES = {"avg_temperature": DOUBLE, "median_humidity": DOUBLE}
DEVICE_METRICS = columns(
    id=BIGINT, window_end=TIMESTAMP, reading_count=BIGINT, **FIGURES
)

# Takes a DataFrame with an ``id`` column and returns at least its current registry entries, e.g. a registry's ``find``.
Lookup = Callable[[DataFrame], DataFrame]


def utc_today() -> datetime.date:
    """Return the current date in UTC."""
    return datetime.datetime.now(datetime.UTC).date()


@dataclass(frozen=True)
class WindowJob(ReadingsJob):
    """Keeps compact state rows until their window closes, then finalises them as a batch. Missing fields count as 0."""

    schema: ClassVar[StructType] = DEVICE_METRICS

    def read(self) -> DataFrame:
        return self._store.read()

    @abstractmethod
    def _close(self, readings: DataFrame) -> DataFrame:
        """Build the stateful stream that emits histograms per device and window when the window closes."""

    def _finish(self, summaries: DataFrame) -> DataFrame:
        """Convert one micro-batch of window summaries to output rows."""
        return STANDARD.rounded(summaries)

    def _append(self, summaries: DataFrame, batch_id: int) -> None:
        self._store.append(batch_id, self._finish(summaries))

    def _start(self, readings: DataFrame, run: Run) -> StreamingQuery:
        return run.each_summary(self._close(zero_filled(readings)), self._append)

    @property
    def _store(self) -> BatchFolder:
        return BatchFolder(self.output, self.schema)


@dataclass(frozen=True)
class MinuteMetricsJob(WindowJob):
    """Computes the same rounded metrics per device and minute as the main job."""

    def _close(self, readings: DataFrame) -> DataFrame:
        return aggregate_closed_histograms(readings)


def minute_metrics_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute metrics from a feed replayed one day at a time, dropping late readings."""
    return daily_feed(FleetDataset(spark, data_dir).readings()).play(
        MinuteMetricsJob.in_scratch(spark)
    )


@dataclass(frozen=True)
class LabelledMinutesJob(MinuteMetricsJob):
    """Enriches unrounded per-minute metrics with the emission date and the device types registered at that time."""

    registry: Lookup
    today: Callable[[], datetime.date] = utc_today
    schema = columns(
        id=BIGINT, window_end=TIMESTAMP, emitted_on=DATE, type_name=STRING, **FIGURES
    )

    def _finish(self, summaries: DataFrame) -> DataFrame:
        return summaries.join(self.registry(summaries), "id").withColumn(
            "emitted_on", lit(self.today())
        )


def minute_metrics_live_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich per-minute metrics from a registry whose change log is applied while the stream runs."""
    fleet = FleetDataset(spark, data_dir)
    feed = daily_feed(fleet.readings())
    device_types = fleet.device_types()
    changes = fleet.device_type_changes()

    def get_current_registry(minute_metrics: DataFrame) -> DataFrame:
        return apply_registry_changes(
            device_types, changes.where(utc_date("changed_at") <= feed.today())
        )

    return feed.play(
        LabelledMinutesJob.in_scratch(
            spark, registry=get_current_registry, today=feed.today
        )
    )


@dataclass(frozen=True)
class LookupLogJob(ReadingsJob):
    """Logs each micro-batch's registry lookup results for exactly the devices whose minute windows closed in it."""

    registry: Lookup
    today: Callable[[], datetime.date] = utc_today

    def read(self) -> DataFrame:
        return self._store.read()

    def _start(self, readings: DataFrame, run: Run) -> StreamingQuery:
        return run.each_result(
            aggregate_closed_windows(zero_filled(readings), ["id"], [count("*")]),
            self._look_up,
        )

    def _look_up(self, closed_windows: DataFrame, batch_id: int) -> None:
        registry_entries = self.registry(closed_windows).withColumn("match", lit(True))
        lookup_results = (
            closed_windows.groupBy("id")
            .agg(count("*").alias("minute_count"))
            .join(registry_entries, "id", "left")
            .groupBy("id", "minute_count")
            .agg(
                count("match").alias("match_count"),
                sort_array(collect_list("type_name")).alias("type_names"),
            )
        )
        self._store.append(
            batch_id, lookup_results.withColumn("looked_up_on", lit(self.today()))
        )

    @property
    def _store(self) -> BatchFolder:
        counts = {"minute_count": BIGINT, "match_count": BIGINT}
        return BatchFolder(
            self.output,
            columns(
                looked_up_on=DATE, id=BIGINT, **counts, type_names=ArrayType(STRING)
            ),
        )


def registry_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry lookup log for a feed replayed one day at a time."""
    fleet = FleetDataset(spark, data_dir)
    feed = daily_feed(fleet.readings())
    registry = RegistryFile(fleet.path("device_types"))
    return feed.play(
        LookupLogJob.in_scratch(spark, registry=registry.find, today=feed.today)
    )


@dataclass(frozen=True)
class BlockJob(WindowJob):
    """Packs readings into blocks to keep the number of state rows low, even with a large backlog."""

    def start(self, readings: DataFrame, interval: str | None = None) -> StreamingQuery:
        with configured(readings.sparkSession, block_settings(readings.sparkSession)):
            return super().start(readings, interval)

    @abstractmethod
    def _close(self, readings: DataFrame) -> DataFrame:
        """Build the stateful stream that emits blocks when their windows close."""

    @abstractmethod
    def _summarise(self, readings: DataFrame) -> DataFrame:
        """Summarise the readings unpacked from one micro-batch of closed blocks, per device and window."""

    def _emit(self, blocks: DataFrame, batch_id: int) -> None:
        self._append(self._summarise(unpack_blocks(blocks)), batch_id)

    def _start(self, readings: DataFrame, run: Run) -> StreamingQuery:
        return run.each_result(self._close(zero_filled(readings)), self._emit)


@dataclass(frozen=True)
class SlidingMetricsJob(BlockJob):
    """Computes rounded metrics per device over sliding windows of length ``minutes`` with a one-minute slide.

    A late reading contributes only to windows that are still open.
    """

    minutes: int = 5
    schema = columns(
        id=BIGINT,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        reading_count=BIGINT,
        **FIGURES
    )

    def _close(self, readings: DataFrame) -> DataFrame:
        return emit_closed_blocks(readings, self.minutes * MINUTE)

    def _summarise(self, readings: DataFrame) -> DataFrame:
        return compute_sliding_summaries(readings)

    def _finish(self, summaries: DataFrame) -> DataFrame:
        return STANDARD.rounded(summaries).withColumn(
            "window_start", add_micros("window_end", -self.minutes * MINUTE)
        )


def sliding_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed metrics per device over five-minute windows that slide every minute."""
    return SlidingMetricsJob.in_scratch(spark).drain(
        FleetDataset(spark, data_dir).stream_readings()
    )


@dataclass(frozen=True)
class DistinctMinuteMetricsJob(BlockJob):
    """Computes rounded metrics per device and minute after deduplicating redelivered readings."""

    def _close(self, readings: DataFrame) -> DataFrame:
        return emit_closed_blocks(readings)

    def _summarise(self, readings: DataFrame) -> DataFrame:
        # All duplicates of a reading are emitted in the same micro-batch. Hot keys are deduplicated before the shuffle.
        windowed_df = readings.select(
            "id", "event_time", *METRICS, col("last_end").alias("window_end")
        )
        skew = measure_skew(windowed_df, DEVICE_WINDOW_KEYS)
        deduplicated_df = skew.dealt(windowed_df, DEVICE_WINDOW_KEYS).distinct()
        if skew:
            deduplicated_df = deduplicated_df.union(skew.hot(windowed_df).distinct())
        return summarise_histograms(
            to_partial_aggregates(deduplicated_df), DEVICE_WINDOW_KEYS, skew=skew
        )


def dedup_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute metrics from deduplicated readings so that retries do not bias the results."""
    return DistinctMinuteMetricsJob.in_scratch(spark).drain(
        FleetDataset(spark, data_dir).stream_readings()
    )


@dataclass(frozen=True)
class HourlyRollupJob(BlockJob):
    """Rolls up per-device minute metrics by device type and hour: the mean of the means and the maximum median.

    Only open minute windows are kept in state. Closed ones are stored as partial aggregates (count, sum and maximum)
    per type and merged when their hour closes. A marker row with no readings, held until the hour ends, signals this.
    """

    registry: Lookup
    schema = columns(
        type_name=STRING,
        window_end=TIMESTAMP,
        device_minutes=BIGINT,
        avg_temperature=DOUBLE,
        max_median_humidity=DOUBLE,
    )

    def _close(self, readings: DataFrame) -> DataFrame:
        return emit_closed_blocks(readings, marked=HOUR)

    def _summarise(self, readings: DataFrame) -> DataFrame:
        return compute_window_metrics(readings)

    def _emit(self, blocks: DataFrame, batch_id: int) -> None:
        group_keys = ["type_name", "window_end"]
        readings = unpack_blocks(blocks)
        partial_aggregates = (
            enrich_summaries(self._summarise(readings), self.registry(readings))
            .withColumn(
                "window_end", window_end(add_micros("window_end", -MINUTE), HOUR)
            )
            .groupBy(*group_keys)
            .agg(count("*"), F.sum("avg_temperature"), F.max("median_humidity"))
            .toDF(*group_keys, "minutes", "means", "median")
        )
        partial_store = BatchFolder(self.output / "_partial", partial_aggregates.schema)
        partial_store.append(batch_id, partial_aggregates)
        closed_until = get_latest_marker_end(blocks)
        if closed_until is None:
            return
        # Older batches can be skipped: no minute in these hours can have closed before the previous hours did.
        previous_ids = [
            stored_id for stored_id in self._store.numbers() if stored_id < batch_id
        ][-1:]
        hourly_metrics = (
            partial_store.read(
                batch
                for batch in partial_store.numbers()
                if batch >= max(previous_ids, default=0)
            )
            .where(unix_micros("window_end") <= closed_until)
            .join(self._store.read(previous_ids), "window_end", "left_anti")
            .groupBy(*group_keys)
            .agg(F.sum("minutes"), F.sum("means") / F.sum("minutes"), F.max("median"))
        )
        self._store.append(batch_id, hourly_metrics.toDF(*self.schema.names))


def hourly_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up per-minute results into hourly metrics per device type in a single streaming query."""
    fleet = FleetDataset(spark, data_dir)
    registry = RegistryFile(fleet.path("device_types"))
    return HourlyRollupJob.in_scratch(spark, registry=registry.find).drain(
        fleet.stream_readings()
    )


@dataclass(frozen=True)
class ApproximateHoursJob(ReadingsJob):
    """Computes hourly metrics per device, approximating the median with a bounded-size sketch.

    The median's relative rank error is at most 1 / ``accuracy``.
    """

    accuracy: int = 1000

    def read(self) -> DataFrame:
        return read_output_table(self.output.spark, self.output.path, DEVICE_METRICS)

    def _start(self, readings: DataFrame, run: Run) -> StreamingQuery:
        agg_exprs = [
            count("*").alias("reading_count"),
            avg("temperature").alias("avg_temperature"),
            percentile_approx("humidity", 0.5, self.accuracy).alias("median_humidity"),
        ]
        return run.to_table(
            aggregate_closed_windows(zero_filled(readings), ["id"], agg_exprs, HOUR),
            self.output.path,
        )


def approx_median_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics with an approximate median, keeping state bounded regardless of a device's volume."""
    return ApproximateHoursJob.in_scratch(spark).drain(
        FleetDataset(spark, data_dir).stream_readings()
    )
