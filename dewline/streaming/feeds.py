"""Replay a recorded table to a streaming job in batches, based on the original arrival times."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros, when

from dewline.functions.clock import utc_date
from dewline.session import scratch_folder
from dewline.sources.tables import read_folders, stream_table
from dewline.streaming.running import ReadingsJob


class RecordedFeed:
    """A streaming source directory at ``path`` that receives a table's rows unchanged, one partition at a time."""

    def __init__(self, rows: DataFrame, partition_col: Column) -> None:
        folder = scratch_folder(rows.sparkSession, "feed")
        self._schema = rows.schema
        self._waiting = folder / "waiting"
        self._delivered = folder / "delivered"
        rows.withColumn("portion", partition_col).write.partitionBy("portion").parquet(
            self._waiting.path
        )
        self._delivered.create()
        self.path = self._delivered.path
        self.portions = self._waiting.partition_values("portion")
        self.current: str | None = None

    def deliver(self, partition: str) -> None:
        """Make a partition current and move all of its rows, if any, into the source directory at once."""
        self.current = partition
        if partition in self.portions:
            (self._waiting / f"portion={partition}").move_to(
                self._delivered / partition
            )

    def so_far(self) -> DataFrame:
        """Return all rows delivered so far."""
        return read_folders(self._delivered.spark, [self._delivered], self._schema)

    def today(self) -> datetime.date:
        """Return the date of the most recently delivered partition of a daily feed."""
        return datetime.date.fromisoformat(self.current)

    def play(self, job: ReadingsJob) -> DataFrame:
        """Run ``job``, delivering each partition once the previous one is processed, and return its output."""
        query = job.start(
            stream_table(self._delivered.spark, self.path, self._schema),
            interval="0 seconds",
        )
        try:
            for partition in self.portions:
                self.deliver(partition)
                query.processAllAvailable()
        finally:
            query.stop()
        return job.read()


def daily_feed(rows: DataFrame) -> RecordedFeed:
    """Create a feed partitioned by arrival date (``yyyy-MM-dd``)."""
    return RecordedFeed(rows, utc_date("arrived_at"))


def midpoint_split_feed(rows: DataFrame) -> RecordedFeed:
    """Create a feed split into ``before`` and ``after`` partitions at the midpoint of the arrival time range."""
    arrival_micros = unix_micros("arrived_at")
    twice_midpoint = rows.agg(F.min(arrival_micros) + F.max(arrival_micros)).first()[0]
    return RecordedFeed(
        rows,
        when(arrival_micros * 2 < lit(twice_midpoint), "before").otherwise("after"),
    )
