"""A tiered archive that stores recent dates as raw readings and older ones as hourly summaries, and reports on both."""

import datetime
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, try_divide, when
from pyspark.sql.types import StructType

from dewline import schemas
from dewline.functions.clock import HOUR, utc_date, window_start
from dewline.functions.numbers import denoised
from dewline.operators.cleaning import METRICS, timed
from dewline.schemas import BIGINT, DOUBLE, TIMESTAMP, columns
from dewline.session import scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.stores import BatchFolder
from dewline.sources.tables import FleetDataset, read_folders

LANDED = "landed"
RAW = "raw"
SUMMARY = "summary"
UNTIMED = "untimed"

# Maps each hourly summary measure to its data type and the aggregate function used to merge it.
_MEASURES = {
    "reading_count": (BIGINT, F.sum),
    "min_temperature": (DOUBLE, F.min),
    "max_temperature": (DOUBLE, F.max),
    **{f"{metric}_count": (BIGINT, F.sum) for metric in METRICS},
    **{f"{metric}_sum": (DOUBLE, F.sum) for metric in METRICS},
    "arrived_at": (TIMESTAMP, F.max),
}
HOURLY_SUMMARIES = columns(
    id=BIGINT,
    event_time=TIMESTAMP,
    **{name: dtype for name, (dtype, _) in _MEASURES.items()},
)


class _PartitionFolder(NamedTuple):
    """The folder of a single tier and date partition within an archive batch."""

    tier: str
    date: str
    folder: Folder


@dataclass(frozen=True)
class TieredArchive:
    """An archive that commits each change as an atomic, numbered batch, so a crash never loses or duplicates data.

    A raw or summary partition supersedes all earlier partitions for the same date. Superseded partitions written by
    this instance are deleted immediately. Those from earlier runs are never read again, and ``superseded`` lists them
    for deletion.
    """

    folder: Folder
    _written: set[int] = field(default_factory=set, repr=False)

    def land(self, delivery_id: int, readings: DataFrame) -> None:
        """Ingest a delivery of readings, storing those with no event time separately. Idempotent on ``delivery_id``."""
        if 2 * delivery_id < max(
            self._batches.numbers(), default=0
        ) and not self._batches.has(2 * delivery_id):
            raise ValueError(
                f"deliveries must land in order, and {delivery_id} lies before one that has landed"
            )
        df = schemas.enforce_schema(readings, schemas.READINGS, "readings")
        tier = when(isnull("event_time"), UNTIMED).otherwise(LANDED)
        self._commit(2 * delivery_id, lambda path: _write(df, tier, path))

    def retain(self, days: int = 2) -> None:
        """Compact the last ``days`` dates, counted from the latest arrival, and roll up older ones by hour.

        The rewrite runs at most once per delivery.
        """
        partitions = self._current()
        max_date = (
            _read(self.folder, partitions, columns(arrived_at=TIMESTAMP))
            .agg(F.max(utc_date("arrived_at")))
            .first()[0]
        )
        if max_date is None:
            return
        cutoff = (max_date - datetime.timedelta(days - 1)).isoformat()
        partitions = [p for p in partitions if p.tier != UNTIMED]
        expired = {p.date for p in partitions if p.date < cutoff or p.tier == SUMMARY}
        pending = {
            p.date
            for p in partitions
            if p.tier != (SUMMARY if p.date in expired else RAW)
        }
        to_roll_up, to_compact = (
            [p for p in partitions if p.date in dates]
            for dates in (pending & expired, pending - expired)
        )

        def rewrite(path: str) -> None:
            agg_exprs = (
                agg_fn(name).alias(name) for name, (_, agg_fn) in _MEASURES.items()
            )
            _write(
                self._as_summaries(to_roll_up)
                .groupBy("id", "event_time")
                .agg(*agg_exprs),
                lit(SUMMARY),
                path,
            )
            _write(_read(self.folder, to_compact, schemas.READINGS), lit(RAW), path)
            if self._counts(_pieces(Folder(self.folder.spark, path))) != self._counts(
                to_roll_up + to_compact
            ):
                raise OSError(
                    f"{path} does not account for all readings, so the archive stays as it was"
                )

        if pending:
            self._commit(max(self._batches.numbers()) | 1, rewrite)
        active_partitions = self._current()
        for batch_id in self._written:
            for partition in _pieces(self._batches.location(batch_id)):
                if partition not in active_partitions:
                    partition.folder.remove()

    def report(self) -> DataFrame:
        """Return the tier, stored row count, reading count, temperature range and metric means per device and date."""
        means = (
            denoised(try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")))
            for name in METRICS
        )
        return (
            self._as_summaries([p for p in self._current() if p.tier != UNTIMED])
            .groupBy("id", utc_date("event_time").alias("event_date"), "tier")
            .agg(
                count("*").alias("stored_rows"),
                F.sum("reading_count").alias("reading_count"),
                F.min("min_temperature").alias("min_temperature"),
                F.max("max_temperature").alias("max_temperature"),
                *(mean.alias(f"avg_{name}") for name, mean in zip(METRICS, means)),
            )
        )

    def superseded(self) -> list[str]:
        """Return the paths of superseded partitions, which are no longer read."""
        return sorted(
            {p.folder.path for p in self._all()}
            - {p.folder.path for p in self._current()}
        )

    def _current(self) -> list[_PartitionFolder]:
        by_date = defaultdict(list)
        for partition in self._all():
            active = by_date[None if partition.tier == UNTIMED else partition.date]
            active[:] = (
                [partition]
                if partition.tier in (RAW, SUMMARY)
                else [*active, partition]
            )
        return [p for active in by_date.values() for p in active]

    def _all(self) -> list[_PartitionFolder]:
        return [
            p
            for batch_id in self._batches.numbers()
            for p in _pieces(self._batches.location(batch_id))
        ]

    def _as_summaries(self, partitions: list[_PartitionFolder]) -> DataFrame:
        """Read partitions as summary rows with a ``tier`` column, treating each raw row as a single-reading summary."""
        summaries = _read(
            self.folder, (p for p in partitions if p.tier == SUMMARY), HOURLY_SUMMARIES
        )
        readings = timed(
            _read(
                self.folder,
                (p for p in partitions if p.tier != SUMMARY),
                schemas.READINGS,
            )
        )
        summary_cols = {
            "event_time": window_start("event_time", HOUR),
            "reading_count": lit(1),
            **dict.fromkeys(("min_temperature", "max_temperature"), col("temperature")),
            **{
                f"{metric}_count": col(metric).isNotNull().cast("int")
                for metric in METRICS
            },
            **{f"{metric}_sum": col(metric) for metric in METRICS},
        }
        raw_summaries = readings.withColumns(summary_cols).select(
            *HOURLY_SUMMARIES.names, lit(RAW)
        )
        return summaries.withColumn("tier", lit(SUMMARY)).union(raw_summaries)

    def _counts(self, partitions: list[_PartitionFolder]) -> dict[datetime.date, int]:
        return dict(
            self._as_summaries(partitions)
            .groupBy(utc_date("event_time"))
            .sum("reading_count")
            .collect()
        )

    def _commit(self, batch_id: int, write_fn: Callable[[str], None]) -> None:
        """Commit a batch unless it exists. Deliveries use even IDs, and the rewrite after each uses the next odd ID."""
        if not self._batches.has(batch_id):
            self._batches.commit(batch_id, write_fn)
            self._written.add(batch_id)

    @property
    def _batches(self) -> BatchFolder:
        return BatchFolder(self.folder, schemas.READINGS)


def _write(df: DataFrame, tier: Column, path: str) -> None:
    """Append rows partitioned by tier and date. Rebalancing keeps file sizes reasonable and splits up large dates."""
    output_df = df.withColumns(
        {"tier": tier, "event_date": utc_date(coalesce("event_time", "arrived_at"))}
    )
    output_df.hint("rebalance", "event_date").write.partitionBy(
        "tier", "event_date"
    ).parquet(path, mode="append")


def _pieces(batch: Folder) -> list[_PartitionFolder]:
    return [
        _PartitionFolder(tier, date, batch / f"tier={tier}" / f"event_date={date}")
        for tier in batch.partition_values("tier")
        for date in (batch / f"tier={tier}").partition_values("event_date")
    ]


def _read(
    archive: Folder, partitions: Iterable[_PartitionFolder], schema: StructType
) -> DataFrame:
    return read_folders(archive.spark, [p.folder for p in partitions], schema)


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics per device over all history, from an archive that retains two days of raw readings."""
    archive = TieredArchive(scratch_folder(spark, "tiered-archive"))
    archive.land(0, FleetDataset(spark, data_dir).readings())
    archive.retain(days=2)
    return archive.report()
