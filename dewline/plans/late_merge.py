"""A per-minute metrics table maintained by daily incremental loads that merge in arbitrarily late readings."""

import datetime
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    lit,
    unix_micros,
)

from dewline.functions.clock import in_date_range, utc_date, window_date
from dewline.operators.cleaning import zero_filled
from dewline.operators.joins import lookup_join
from dewline.operators.metrics import (
    DATED_PARTIAL_AGG_SCHEMA,
    DEVICE_WINDOW_KEYS,
    build_dated_histograms,
    summarise_histograms,
)
from dewline.schemas import BIGINT, DATE, DOUBLE, INT, TIMESTAMP, columns
from dewline.session import materialize, scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.stores import BATCH, BatchFolder, KeyedTable
from dewline.sources.tables import FleetDataset

MERGED_MINUTES = columns(
    id=BIGINT,
    window_end=TIMESTAMP,
    reading_count=BIGINT,
    avg_temperature=DOUBLE,
    median_humidity=DOUBLE,
    revisions=INT,
    last_loaded_on=DATE,
)
# Greater than any date ordinal, so a batch ID can encode both a sequence number and a date.
_DAYS = 10**7


@dataclass(frozen=True)
class LateMergeTable:
    """Metrics stored with each batch's partial aggregates, so windows can be recomputed without reading the archive."""

    folder: Folder
    recheck_days: int = 2

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._results.read()

    def catch_up(self, readings: DataFrame) -> None:
        """Load arrival dates that are new or have gained readings since they were last loaded, oldest first.

        Only arrivals from ``recheck_days`` before the latest loaded date onwards are read. The archive must not lag
        behind the broker by more than this lookback period.
        """
        self._finish_last_load()
        arrivals = readings.where(col("event_time").isNotNull())
        if lookback_start := self._first_open_day():
            arrivals = arrivals.where(
                in_date_range("arrived_at", lookback_start, datetime.date.max)
            )
        for day, row_count in sorted(
            arrivals.groupBy(utc_date("arrived_at")).count().collect()
        ):
            self._load(
                day, arrivals.where(in_date_range("arrived_at", day, day)), row_count
            )

    def load(self, day: datetime.date, arrivals: DataFrame) -> None:
        """Upsert the windows affected by one day's complete set of arrivals. Loads are idempotent."""
        self._finish_last_load()
        if day not in self._loads() and day < (self._first_open_day() or day):
            raise ValueError(
                f"days must be loaded in order, and {day} lies long before one that has been loaded"
            )
        self._load(day, arrivals, zero_filled(arrivals).count())

    def _load(self, day: datetime.date, arrivals: DataFrame, row_count: int) -> None:
        """Write a batch that supersedes the day's earlier batches, skipping reloads that add no readings.

        The batch ID holds a sequence number in its high digits and the date ordinal in its low digits.
        """
        if previous_batch_id := self._loads().get(day):
            if row_count <= (
                self._tallies.read([previous_batch_id])
                .agg(F.sum("reading_count"))
                .first()[0]
                or 0
            ):
                return
        batch_id = len(self._tallies.numbers()) * _DAYS + day.toordinal()
        self._tallies.append(
            batch_id, build_dated_histograms(zero_filled(arrivals)), ["result_date"]
        )
        self._finish_last_load()

    def _finish_last_load(self) -> None:
        for batch_id in self._tallies.numbers()[-1:]:
            if not self._results.has(batch_id):
                self._results.upsert(batch_id, self._touched_minutes(batch_id))

    def _loads(self) -> dict[datetime.date, int]:
        """Return the latest batch ID for each loaded date."""
        return {
            datetime.date.fromordinal(batch_id % _DAYS): batch_id
            for batch_id in self._tallies.numbers()
        }

    def _first_open_day(self) -> datetime.date | None:
        return max(
            (day - datetime.timedelta(self.recheck_days) for day in self._loads()),
            default=None,
        )

    def _touched_minutes(self, batch_id: int) -> DataFrame:
        new_aggs = self._tallies.read([batch_id], numbered=True)
        existing_aggs = self._other_tallies(batch_id, new_aggs)
        batch_counts = existing_aggs.groupBy(*DEVICE_WINDOW_KEYS).agg(
            count_distinct(BATCH).alias("other_loads")
        )
        loaded_on = date_add(
            lit("0001-01-01").cast(DATE), (col(BATCH) % _DAYS - 1).cast("int")
        )
        combined_aggs = new_aggs.unionByName(existing_aggs).withColumn(
            "last_loaded_on", loaded_on
        )
        return (
            summarise_histograms(
                combined_aggs, DEVICE_WINDOW_KEYS, {"last_loaded_on": F.max}
            )
            .join(batch_counts, DEVICE_WINDOW_KEYS, "left")
            .withColumn("revisions", (coalesce("other_loads", lit(0)) + 1).cast("int"))
        )

    def _other_tallies(self, batch_id: int, new_aggs: DataFrame) -> DataFrame:
        """Read other days' partial aggregates for this batch's windows, scanning only the affected date partitions."""
        dates = self._tallies.location(batch_id).partition_values("result_date")
        other_batch_ids = [
            other_id for other_id in self._loads().values() if other_id != batch_id
        ]
        existing_aggs = self._tallies.read(other_batch_ids, numbered=True).where(
            col("result_date").isin(dates)
        )
        max_end_us = existing_aggs.agg(F.max(unix_micros("window_end"))).first()[0]
        if max_end_us is None:
            return existing_aggs
        # Most of a batch is newer than any stored window, so there are usually few keys to look up.
        lookup_keys = (
            new_aggs.where(unix_micros("window_end") <= max_end_us)
            .select(*DEVICE_WINDOW_KEYS)
            .distinct()
        )
        return materialize(lookup_join(existing_aggs, lookup_keys, DEVICE_WINDOW_KEYS))

    @cached_property
    def _results(self) -> KeyedTable:
        return KeyedTable(
            self.folder / "results",
            MERGED_MINUTES,
            DEVICE_WINDOW_KEYS,
            window_date("window_end"),
        )

    @property
    def _tallies(self) -> BatchFolder:
        return BatchFolder(self.folder / "tallies", DATED_PARTIAL_AGG_SCHEMA)


def minute_metrics_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-minute metrics from daily loads, including late readings that the streaming job would drop."""
    table = LateMergeTable(scratch_folder(spark, "late-merge"))
    table.catch_up(FleetDataset(spark, data_dir).readings())
    return table.read()
