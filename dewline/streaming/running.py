"""Helpers for starting and awaiting streaming queries, and the base class for jobs that consume readings."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dewline.operators.metrics import DEVICE_WINDOW_KEYS, summarise_histograms
from dewline.operators.skew import count_with_skew
from dewline.session import cached, configured, is_local_mode, scratch_folder
from dewline.sources.folders import Folder

BatchHandler = Callable[[DataFrame, int], None]

_ADAPTIVE = "spark.sql.adaptive.enabled"

# Every query here has a single stateful operator. Declaring this makes Spark treat a row as late as soon as its window
# has closed. By default it allows one extra micro-batch to support downstream stateful operators.
_SINGLE_OPERATOR = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

# On a local file system Hadoop already writes checksums, and Spark's default file rename spawns several processes.
_LOCAL_DISK = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger configuration for a streaming query.

    With an ``interval`` such as ``"5 seconds"``, the query runs until stopped. Otherwise it processes all available
    data and terminates.
    """

    checkpoint: Folder
    interval: str | None = None

    def part(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=self.checkpoint / name)

    def check_outputs(self, *paths: str) -> None:
        """Reject non-empty outputs on a first start, because the sinks would skip the new batches as duplicates."""
        if not self.checkpoint.names():
            for path in paths:
                if Folder(self.checkpoint.spark, path).names():
                    raise FileExistsError(
                        f"{path} is not empty, but there is no checkpoint at {self.checkpoint.path}"
                    )

    def state_partitions(self) -> int:
        """Return the number of state partitions, which is fixed on first start and recorded in the checkpoint."""
        if not self.checkpoint.names():
            partitions_key = "spark.sql.shuffle.partitions"
            num_partitions = self._settings().get(
                partitions_key
            ) or self.checkpoint.spark.conf.get(partitions_key)
            (self.checkpoint / f"partitions={num_partitions}").create()
        if not (stored_counts := self.checkpoint.partition_values("partitions")):
            raise ValueError(
                f"cannot resume from {self.checkpoint.path}, which has no folder partitions=N"
            )
        return int(stored_counts[0])

    def to_table(
        self, stream_df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append the stream to a Parquet table with exactly-once semantics."""
        writer = stream_df.writeStream.format("parquet").option("path", path)
        return self._start(
            writer.partitionBy(*partition_by) if partition_by else writer
        )

    def each_batch(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its batch ID.

        State is only committed when a batch is evaluated, so for a stateful stream ``handler`` must always evaluate it.
        """
        return self._start(stream_df.writeStream.outputMode(mode).foreachBatch(handler))

    def each_result(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Cache and evaluate each micro-batch of a stateful stream, then call ``handler`` if it is not empty."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                if batch_df.count():
                    with self._adaptive(batch_df):
                        handler(batch_df, batch_id)

        return self.each_batch(stream_df, process_batch, mode)

    def each_summary(
        self, histograms: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Like ``each_result``, but pass ``handler`` closed-window histograms summarised per device and window."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                row_count, skew = count_with_skew(batch_df, DEVICE_WINDOW_KEYS)
                if row_count:
                    with self._adaptive(batch_df):
                        handler(
                            summarise_histograms(
                                batch_df, DEVICE_WINDOW_KEYS, skew=skew
                            ),
                            batch_id,
                        )

        return self.each_batch(histograms, process_batch)

    def _adaptive(self, batch_df: DataFrame) -> AbstractContextManager:
        """Restore the AQE setting: stateful streams disable it, but downstream joins and writes still need it."""
        return configured(
            batch_df.sparkSession,
            {_ADAPTIVE: self.checkpoint.spark.conf.get(_ADAPTIVE)},
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with configured(self.checkpoint.spark, self._settings()):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint.path)
                .start()
            )

    def _settings(self) -> dict[str, str]:
        spark = self.checkpoint.spark
        partitions_key = "spark.sql.shuffle.partitions"
        if not (is_local_mode(spark) and self.checkpoint.is_local()):
            return _SINGLE_OPERATOR
        # Each state partition writes a file per micro-batch, so Spark's default of 200 is too high for one machine.
        num_partitions = spark.conf.get(partitions_key, None) or str(
            spark.sparkContext.defaultParallelism
        )
        return {**_SINGLE_OPERATOR, **_LOCAL_DISK, partitions_key: num_partitions}


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@dataclass(frozen=True)
class ReadingsJob(ABC):
    """Base class for jobs that process a stream of readings into an output table."""

    output: Folder
    checkpoint: Folder

    @classmethod
    def in_scratch(cls, spark: SparkSession, **settings: object) -> Self:
        """Create a job with temporary output and checkpoint directories that last until the application exits."""
        folder = scratch_folder(spark, cls.__name__)
        return cls(folder / "output", folder / "checkpoint", **settings)

    def start(self, readings: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job. See ``Run`` for the meaning of ``interval``."""
        run = Run(self.checkpoint, interval)
        run.check_outputs(self.output.path)
        return self._start(readings, run)

    def run(self, readings: DataFrame, interval: str | None = None) -> None:
        """Start or resume the job and wait for it to terminate."""
        await_queries(self.start(readings, interval))

    def drain(self, readings: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        self.run(readings)
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table."""

    @abstractmethod
    def _start(self, readings: DataFrame, run: Run) -> StreamingQuery:
        """Build and start the streaming query."""
