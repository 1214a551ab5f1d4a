"""The main job: aggregate JSON sensor messages into mean temperature and median humidity per device and minute."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dewline import schemas
from dewline.functions.payloads import to_json_message
from dewline.operators.decoding import get_valid_readings, decode, fail_on_invalid
from dewline.session import scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.registry import Registry, RegistryFile
from dewline.sources.stores import BatchFolder
from dewline.sources.tables import FleetDataset, stream_table
from dewline.sources.topics import (
    JsonFolder,
    MessageSink,
    MessageSource,
    check_no_batch_limit,
)
from dewline.streaming.event_time import aggregate_closed_histograms, interval
from dewline.streaming.feeds import midpoint_split_feed
from dewline.streaming.ingest import recorded_topic, start_rejects_query
from dewline.streaming.running import Run, await_queries
from dewline.variants import NULLABLE, STANDARD, Variant


@dataclass(frozen=True)
class Publication:
    """The registry that enriches closed minute windows with device types, and the sink they are published to.

    If a SQL ``statement`` is set, its result replaces the default messages. It runs on each micro-batch, and can query
    the batch's rounded metrics as ``closed_minutes`` and the current registry snapshot as ``device_types``.
    """

    registry: Registry
    sink: MessageSink
    statement: str | None = None

    def messages(self, metrics_df: DataFrame, variant: Variant) -> DataFrame:
        """Serialize each output row to a JSON ``value``.

        The registry is read here, per batch, because a streaming query would list its files only once.
        """
        spark = metrics_df.sparkSession
        if self.statement:
            variant.rounded(metrics_df).createOrReplaceTempView("closed_minutes")
            self.registry.load(spark).createOrReplaceTempView("device_types")
            df = spark.sql(self.statement)
        else:
            df = variant.labelled(metrics_df, self.registry.find(metrics_df)).select(
                *variant.published_schema.names
            )
        return df.select(to_json_message("*").alias("value"))


@dataclass(frozen=True)
class MinuteJob:
    """Writes closed one-minute event-time windows to ``minutes``, and publishes them if ``publication`` is set.

    Published messages omit the device id and date; the stored windows provide traceability.
    Invalid messages go to ``rejects``. If that path is not set, the job fails on the first invalid message.
    """

    source: MessageSource
    checkpoint: str
    minutes: str
    rejects: str | None
    publication: Publication | None = None
    variant: Variant = STANDARD
    from_latest: bool = False
    interval: str | None = None

    def start(self, spark: SparkSession) -> list[StreamingQuery]:
        """Start or resume the queries, and register the streaming views ``sensor_readings`` and ``closed_minutes``."""
        check_no_batch_limit(self.source)
        run = Run(Folder(spark, self.checkpoint), self.interval)
        run.check_outputs(*self._output_folders())
        messages = self.source.stream(spark, run.checkpoint, self.from_latest)
        decoded_df = decode(messages, self.variant.allow_fraction)
        readings = self.variant.clean(
            get_valid_readings(
                decoded_df if self.rejects else fail_on_invalid(decoded_df)
            )
        )
        self._register_tables(readings)
        queries = (
            [
                start_rejects_query(
                    messages, self.variant.allow_fraction, self.rejects, run
                )
            ]
            if self.rejects
            else []
        )
        histograms = aggregate_closed_histograms(
            readings, delay=self.variant.allowed_disorder
        )
        return [*queries, run.part("minutes").each_summary(histograms, self._emit)]

    def run(self, spark: SparkSession) -> None:
        """Start the job and await termination."""
        await_queries(*self.start(spark))

    def closed_minutes(self, spark: SparkSession) -> DataFrame:
        """Return the unrounded metrics for all minute windows closed so far."""
        return self._store(spark).read().drop("temperature_count")

    def _emit(self, metrics_df: DataFrame, batch_id: int) -> None:
        spark = metrics_df.sparkSession
        store = self._store(spark)
        store.append(batch_id, metrics_df)
        if self.publication:
            messages = self.publication.messages(store.read([batch_id]), self.variant)
            self.publication.sink.publish(
                messages, batch_id, Folder(spark, self.checkpoint)
            )

    def _output_folders(self) -> list[str]:
        folders = [self.minutes, self.rejects] if self.rejects else [self.minutes]
        if self.publication and isinstance(self.publication.sink, JsonFolder):
            folders.append(self.publication.sink.path)
        return folders

    def _register_tables(self, readings: DataFrame) -> None:
        spark = readings.sparkSession
        Folder(spark, self.minutes).create()
        register_feed(readings, self.variant.allowed_disorder)
        stream_table(
            spark, self.minutes, schemas.WINDOW_RESULTS
        ).createOrReplaceTempView("closed_minutes")

    def _store(self, spark: SparkSession) -> BatchFolder:
        return BatchFolder(Folder(spark, self.minutes), schemas.WINDOW_RESULTS)


def register_feed(readings: DataFrame, watermark_delay: int) -> None:
    """Register a stream as the ``sensor_readings`` temp view, watermarked on its original, unshifted event times."""
    feed_df = schemas.enforce_schema(readings, schemas.READINGS, "sensor_readings")
    feed_df.withWatermark(
        "event_time", interval(watermark_delay)
    ).createOrReplaceTempView("sensor_readings")


def minute_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the recorded topic and return the published messages."""
    return _publish_recorded(FleetDataset(spark, data_dir), STANDARD)


def minute_metrics_nullable_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with no watermark delay, ignoring null values and keeping unregistered devices."""
    return _publish_recorded(FleetDataset(spark, data_dir), NULLABLE)


def minute_metrics_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the job halfway through the recording. Open windows are recovered and no duplicates are emitted."""
    fleet = FleetDataset(spark, data_dir)
    feed = midpoint_split_feed(fleet.messages())
    job = scratch_job(spark, recorded_topic(fleet, feed.path))
    for partition in ("before", "after"):
        feed.deliver(partition)
        job.run(spark)
    return job.closed_minutes(spark)


def minute_metrics_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the job from the latest offsets halfway through the recording, skipping earlier messages."""
    fleet = FleetDataset(spark, data_dir)
    feed = midpoint_split_feed(fleet.messages())
    job = scratch_job(spark, recorded_topic(fleet, feed.path), from_latest=True)
    for partition in ("before", "after"):
        feed.deliver(partition)
        job.run(spark)
    return job.closed_minutes(spark)


def _publish_recorded(fleet: FleetDataset, variant: Variant) -> DataFrame:
    sink = JsonFolder(scratch_folder(fleet.spark, "published").path)
    publish_config = Publication(RegistryFile(fleet.path("device_types")), sink)
    scratch_job(
        fleet.spark, recorded_topic(fleet), publication=publish_config, variant=variant
    ).run(fleet.spark)
    return sink.read(fleet.spark, variant.published_schema)


def scratch_job(
    spark: SparkSession, source: MessageSource, **job_options: object
) -> MinuteJob:
    folder = scratch_folder(spark, "minute-job")
    paths = {
        name: (folder / name).path for name in ("checkpoint", "minutes", "rejects")
    }
    return MinuteJob(source, **paths, **job_options)
