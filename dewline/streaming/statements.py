"""Run user-supplied SQL on a stream, either as a windowed query over the raw feed or on each minute as it closes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dewline.operators.decoding import get_valid_readings, decode
from dewline.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, columns
from dewline.session import scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.registry import RegistryFile
from dewline.sources.tables import FleetDataset, check_schema_matches, read_output_table
from dewline.sources.topics import JsonFolder, MessageSource, check_no_batch_limit
from dewline.streaming.ingest import recorded_topic, start_rejects_query
from dewline.streaming.minute_job import Publication, register_feed, scratch_job
from dewline.streaming.running import Run, await_queries
from dewline.variants import WATERMARK_DELAY

FEED_MONITOR = """
SELECT window.start AS window_start,
       window.end   AS window_end,
       count(*)     AS reading_count,
       count_if(id IS NULL OR temperature IS NULL OR humidity IS NULL) AS incomplete_count,
       max(event_time)  AS last_event_time,
       min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM sensor_readings
GROUP BY window(event_time, '1 minute')
"""

OUT_OF_RANGE_MINUTES = """
SELECT id, window_end, type_name, avg_temperature, median_humidity
FROM closed_minutes JOIN device_types USING (id)
WHERE avg_temperature NOT BETWEEN 15 AND 32 OR median_humidity NOT BETWEEN 40 AND 85
"""


@dataclass(frozen=True)
class FeedSqlJob:
    """Runs ``statement`` against the ``sensor_readings`` stream and appends the results to the ``output`` table.

    The stream has one row per valid message, with missing values left null, and a watermark on ``event_time``. Each
    window is therefore appended once, when it closes, and late readings are dropped. Spark's watermark starts at the
    Unix epoch, so windows that end at or before it are treated as closed. At most one stateful operator is supported.
    """

    source: MessageSource
    statement: str
    output: str
    rejects: str
    checkpoint: str
    from_latest: bool = False
    interval: str | None = None

    def start(self, spark: SparkSession) -> list[StreamingQuery]:
        """Start or resume the rejects and results queries. Fail if the statement's schema differs from the output's."""
        check_no_batch_limit(self.source)
        run = Run(Folder(spark, self.checkpoint), self.interval)
        run.check_outputs(self.output, self.rejects)
        messages = self.source.stream(spark, run.checkpoint, self.from_latest)
        allow_fraction = True
        register_feed(
            get_valid_readings(decode(messages, allow_fraction)), WATERMARK_DELAY
        )
        results_df = spark.sql(self.statement)
        check_schema_matches(results_df, self.output)
        results_query = run.part("statement").to_table(results_df, self.output)
        return [
            start_rejects_query(messages, allow_fraction, self.rejects, run),
            results_query,
        ]

    def run(self, spark: SparkSession) -> DataFrame:
        """Start the job, wait for it to terminate, and return the output table."""
        await_queries(*self.start(spark))
        return read_output_table(spark, self.output, spark.sql(self.statement).schema)


def sql_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute monitoring metrics for the whole feed with a windowed SQL query."""
    folder = scratch_folder(spark, "feed-monitor")
    paths = {name: (folder / name).path for name in ("output", "rejects", "checkpoint")}
    return FeedSqlJob(
        recorded_topic(FleetDataset(spark, data_dir)), FEED_MONITOR, **paths
    ).run(spark)


def sql_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-minute metrics outside the nominal ranges, using SQL over the streaming results and the registry."""
    fleet = FleetDataset(spark, data_dir)
    sink = JsonFolder(scratch_folder(spark, "out-of-range").path)
    publish_config = Publication(
        RegistryFile(fleet.path("device_types")), sink, OUT_OF_RANGE_MINUTES
    )
    scratch_job(spark, recorded_topic(fleet), publication=publish_config).run(spark)
    schema = columns(
        id=BIGINT,
        window_end=TIMESTAMP,
        type_name=STRING,
        avg_temperature=DOUBLE,
        median_humidity=DOUBLE,
    )
    return sink.read(spark, schema)
