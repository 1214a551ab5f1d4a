"""Ingest the input topic into a typed archive and route invalid messages to a rejects (dead-letter) table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.clock import utc_date
from dewline.operators.decoding import get_valid_readings, decode, find_rejects
from dewline.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, columns
from dewline.session import scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.tables import FleetDataset, decoding_tasks, read_output_table
from dewline.sources.topics import MessageFolder, MessageSource
from dewline.streaming.running import Run, await_queries

ARCHIVE = columns(
    partition_id=BIGINT,
    msg_offset=BIGINT,
    arrived_at=TIMESTAMP,
    id=BIGINT,
    event_time=TIMESTAMP,
    temperature=DOUBLE,
    humidity=DOUBLE,
    event_date=DATE,
)


def start_rejects_query(
    messages: DataFrame, allow_fraction: bool, path: str, run: Run
) -> StreamingQuery:
    """Start a query within ``run`` that appends invalid messages to a table partitioned by arrival date."""
    rejects = find_rejects(messages, allow_fraction).withColumn(
        "arrival_date", utc_date("arrived_at")
    )
    return run.part("rejects").to_table(rejects, path, ["arrival_date"])


@dataclass(frozen=True)
class IngestJob:
    """Writes each message exactly once to ``archive`` or ``rejects``.

    The archive is partitioned by event date. No message is dropped as late.
    """

    source: MessageSource
    archive: str
    rejects: str
    checkpoint: str
    from_latest: bool = False
    interval: str | None = None

    def start(self, spark: SparkSession) -> list[StreamingQuery]:
        """Start or resume the rejects and archive queries."""
        run = Run(Folder(spark, self.checkpoint), self.interval)
        run.check_outputs(self.archive, self.rejects)
        messages = self.source.stream(spark, run.checkpoint, self.from_latest)
        allow_fraction = True
        readings = get_valid_readings(decode(messages, allow_fraction)).withColumn(
            "event_date", utc_date("event_time")
        )
        return [
            start_rejects_query(messages, allow_fraction, self.rejects, run),
            run.part("archive").to_table(readings, self.archive, ["event_date"]),
        ]

    def run(self, spark: SparkSession) -> None:
        """Start the job and await termination."""
        await_queries(*self.start(spark))

    def archived(self, spark: SparkSession) -> DataFrame:
        """Return the archived readings, which are valid input for every other job."""
        return read_output_table(spark, self.archive, ARCHIVE)


def recorded_topic(fleet: FleetDataset, path: str | None = None) -> MessageFolder:
    """Return a source for the fleet's recorded messages, read from their table or from a replay feed at ``path``."""
    return MessageFolder(
        path or fleet.path("raw_messages"),
        decoding_tasks=decoding_tasks(fleet.messages()),
    )


def ingest_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded topic and return the typed, date-partitioned archive. Missing values stay null."""
    folder = scratch_folder(spark, "ingest")
    paths = {
        name: (folder / name).path for name in ("archive", "rejects", "checkpoint")
    }
    job = IngestJob(recorded_topic(FleetDataset(spark, data_dir)), **paths)
    job.run(spark)
    return job.archived(spark)
