"""Message sources and sinks backed by a Kafka topic or a folder of files."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from dewline import schemas
from dewline.operators.joins import fits_broadcast
from dewline.sources.folders import Folder
from dewline.sources.stores import BatchFolder
from dewline.sources.tables import repartition_for_decoding, stream_table

_OFFSETS = schemas.columns(partition_id=schemas.BIGINT, start_after=schemas.BIGINT)
_LINES = schemas.columns(value=schemas.STRING)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options``, such as credentials or ``groupIdPrefix``, are passed to Spark's Kafka connector."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, from_latest: bool = False) -> dict[str, str]:
        """Return the connector options for reading."""
        return {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "latest" if from_latest else "earliest",
        }

    def write_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
        }

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the topic as a batch."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(
        self, spark: SparkSession, state_dir: Folder, from_latest: bool
    ) -> DataFrame:
        """Stream the topic. Spark checkpoints the starting offsets, so ``from_latest`` only affects the first run."""
        options = self.read_options(from_latest) | (
            self.start_options(state_dir) if from_latest else {}
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def start_options(self, state_dir: Folder) -> dict[str, str]:
        """Pin 'latest' to the time of the first call, so that all of a job's queries start at the same offsets."""
        if not state_dir.partition_values("started"):
            (state_dir / f"started={time.time_ns() // 1_000_000}").create()
        start_timestamp = state_dir.partition_values("started")[0]
        return {
            "startingTimestamp": start_timestamp,
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def publish(self, lines: DataFrame, batch_id: int, state_dir: Folder) -> None:
        """Publish a batch of values without keys, skipping batches that were already sent.

        Kafka batch writes are not atomic: retrying after a partial failure duplicates the messages already sent.
        """
        BatchFolder(state_dir / "sent", _LINES).commit(
            batch_id, lambda marker_path: self._send(lines, marker_path)
        )

    def _send(self, lines: DataFrame, marker_path: str) -> None:
        lines.write.format("kafka").options(**self.write_options()).save()
        Folder(lines.sparkSession, marker_path).create()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema, dropping keys and headers."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class MessageFolder:
    """A message source backed by Parquet files arriving in a folder.

    ``bytes_per_batch`` limits the ingest job's micro-batch size. ``decoding_tasks`` repartitions a small input across
    that many tasks.
    """

    path: str
    bytes_per_batch: int | None = None
    decoding_tasks: int = 0

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the folder as a batch."""
        return spark.read.schema(schemas.MESSAGES).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(
        self, spark: SparkSession, state_dir: Folder, from_latest: bool
    ) -> DataFrame:
        """Stream the folder. With ``from_latest``, start after the latest offsets present on the first run."""
        messages = stream_table(
            spark, self.path, schemas.MESSAGES, self.bytes_per_batch
        )
        if from_latest:
            offsets = self.start_positions(spark, state_dir)
            is_new = col("start_after").isNull() | (
                col("msg_offset") > col("start_after")
            )
            offsets = broadcast(offsets) if fits_broadcast(offsets) else offsets
            messages = (
                messages.join(offsets, "partition_id", "left")
                .where(is_new)
                .drop("start_after")
            )
        return repartition_for_decoding(messages, self.decoding_tasks)

    def start_positions(self, spark: SparkSession, state_dir: Folder) -> DataFrame:
        """Return each partition's latest offset as of the first call, persisted under ``state_dir`` for later calls."""
        store = BatchFolder(state_dir / "start_positions", _OFFSETS)
        if not store.has(0):
            store.append(
                0,
                self.load(spark)
                .groupBy("partition_id")
                .agg(F.max("msg_offset").alias("start_after")),
            )
        return store.read()


@dataclass(frozen=True)
class JsonFolder:
    """Text files with one JSON message per line.

    The sink writes one subfolder per batch. The source has no offsets and uses file modification time as arrival time.
    """

    path: str

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the folder as a batch."""
        return _from_lines(spark.read.text(self.path, recursiveFileLookup=True))

    def stream(
        self, spark: SparkSession, state_dir: Folder, from_latest: bool
    ) -> DataFrame:
        """Stream the folder from its first file."""
        if from_latest:
            raise ValueError(
                "lines of text have no offsets, so there is no latest one to start from"
            )
        return _from_lines(stream_table(spark, self.path, _LINES, file_format="text"))

    def publish(self, lines: DataFrame, batch_id: int, state_dir: Folder) -> None:
        """Write a batch of values exactly once."""
        BatchFolder(Folder(lines.sparkSession, self.path), _LINES).commit(
            batch_id, lines.write.text
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all messages published so far."""
        Folder(spark, self.path).create()
        return spark.read.schema(schema).json(
            self.path, mode="FAILFAST", recursiveFileLookup=True
        )


def _from_lines(lines: DataFrame) -> DataFrame:
    null_bigint = lit(None).cast("bigint")
    return lines.select(
        null_bigint, null_bigint, "_metadata.file_modification_time", "value"
    ).toDF(*schemas.MESSAGES.names)


MessageSource = KafkaTopic | MessageFolder | JsonFolder
MessageSink = KafkaTopic | JsonFolder


class BatchLimit(ValueError):
    """Raised when a watermarked job is given a source that limits its micro-batch size."""


def check_no_batch_limit(source: MessageSource) -> None:
    """Reject rate-limited sources: one micro-batch of a backlog could close windows that the next has rows for."""
    has_kafka_limit = isinstance(source, KafkaTopic) and "maxoffsetspertrigger" in map(
        str.lower, source.options
    )
    if has_kafka_limit or (
        isinstance(source, MessageFolder) and source.bytes_per_batch
    ):
        raise BatchLimit(
            "a job that closes windows would drop rows under bytes_per_batch or maxOffsetsPerTrigger"
        )
