"""Maintain a table with the latest reading for each device."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from dewline.operators.cleaning import METRICS, identified
from dewline.schemas import BIGINT, DOUBLE, TIMESTAMP, columns
from dewline.sources.stores import KeyedTable
from dewline.sources.tables import FleetDataset
from dewline.streaming.running import ReadingsJob, Run

LATEST_STATE = columns(
    id=BIGINT,
    event_time=TIMESTAMP,
    arrived_at=TIMESTAMP,
    temperature=DOUBLE,
    humidity=DOUBLE,
    reading_count=BIGINT,
)


@dataclass(frozen=True)
class LatestStateJob(ReadingsJob):
    """Tracks each device's reading count and latest reading, ordered by event time, arrival time, then metric values.

    Running totals are kept in Spark's state store and upserted as absolute values, so replaying a batch is idempotent.
    """

    def read(self) -> DataFrame:
        return self._table.read()

    def _start(self, readings: DataFrame, run: Run) -> StreamingQuery:
        latest_reading = F.max(struct("event_time", "arrived_at", *METRICS)).alias(
            "newest"
        )
        latest_df = (
            identified(readings)
            .groupBy("id")
            .agg(latest_reading, count("*").alias("reading_count"))
        )
        return run.each_batch(
            latest_df.select("id", "newest.*", "reading_count"),
            self._upsert,
            mode="update",
        )

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            # A replayed batch is already in the table, but must still be evaluated to update the state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            self._table.upsert(batch_id, updates_df)

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.output, LATEST_STATE, ["id"])


def device_latest_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device."""
    return LatestStateJob.in_scratch(spark).drain(
        FleetDataset(spark, data_dir).stream_readings()
    )
