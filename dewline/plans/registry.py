"""Audit the device registry, maintain a replica from its change log, and query its history."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    last,
    lit,
    struct,
    trim,
    when,
)

from dewline.functions.clock import add_micros, window_end, window_start
from dewline.operators.cleaning import identified, zero_filled
from dewline.operators.enrichment import get_latest_changes, deduplicate_device_types
from dewline.operators.metrics import DEVICE_WINDOW_KEYS, compute_window_metrics
from dewline.operators.ordered import in_order, next_row, previous_row
from dewline.operators.skew import measure_skew
from dewline.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, columns
from dewline.session import scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.registry import RegistryFile
from dewline.sources.stores import KeyedTable
from dewline.sources.tables import FleetDataset, write_new_table

_ENTRIES = columns(
    id=BIGINT, type_name=STRING, change_id=BIGINT, changed_at=TIMESTAMP, present=BOOLEAN
)


def audit_registry(device_types: DataFrame) -> DataFrame:
    """Return one row per id with its row count, distinct type name count and first failed check."""
    status = (
        when(col("id").isNull(), "null_id")
        .when(col("name_count") > 1, "conflict")
        .when(col("row_count") > 1, "repeated")
        .when(col("type_name").isNull() | (trim("type_name") == ""), "unnamed")
        .otherwise("ok")
    )
    return (
        device_types.groupBy("id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("type_name").alias("name_count"),
            F.min("type_name").alias("type_name"),
        )
        .withColumn("status", status)
    )


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate ids, which fan out published rows, and blank type names, which mislabel them."""
    return audit_registry(
        RegistryFile(FleetDataset(spark, data_dir).path("device_types")).load(spark)
    )


def compute_registry_coverage(
    readings: DataFrame, device_types: DataFrame
) -> DataFrame:
    """Return one row per id in the readings or registry, with the number of rows the main job publishes for it."""
    reading_stats = (
        identified(readings)
        .groupBy("id")
        .agg(
            count("*").alias("reading_count"),
            count_distinct(window_start("event_time")).alias("minute_count"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    registry_counts = (
        device_types.where(col("id").isNotNull())
        .groupBy("id")
        .agg(count("*").alias("registry_rows"))
    )
    status = when(col("registry_rows") == 0, "unregistered").when(
        col("reading_count") == 0, "silent"
    )
    return (
        reading_stats.join(registry_counts, "id", "full")
        .fillna(0, ["reading_count", "minute_count", "registry_rows"])
        .select(
            "id",
            status.otherwise("active").alias("status"),
            "reading_count",
            "minute_count",
            "last_event_time",
            "registry_rows",
            (col("minute_count") * col("registry_rows")).alias("published_rows"),
        )
    )


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per device to find unregistered devices, devices with no readings and duplicate entries."""
    fleet = FleetDataset(spark, data_dir)
    return compute_registry_coverage(fleet.readings(), fleet.device_types())


@dataclass(frozen=True)
class RegistryReplica:
    """A persisted registry keyed by id. Deleted ids are kept as tombstones so older changes cannot restore them."""

    folder: Folder

    def seed(self, device_types: DataFrame) -> None:
        """Load the registry snapshot that precedes the first change. No-op if the replica is already seeded."""
        null_change_columns = {
            "change_id": lit(None).cast(BIGINT),
            "changed_at": lit(None).cast(TIMESTAMP),
        }
        self._entries.upsert(
            0, _initial_states(device_types).withColumns(null_change_columns)
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert only changes newer than the stored entry, so merges are idempotent and order-independent."""
        sequence_key = struct("changed_at", "change_id")
        stored = self._entries.read().select("id", sequence_key.alias("stored_age"))
        updates = get_latest_changes(changes).join(stored, "id", "left")
        updates = updates.where(
            col("stored_age").isNull() | (sequence_key > col("stored_age"))
        )
        self._entries.upsert((self._entries.last_version() or 0) + 1, updates)

    def read(self) -> DataFrame:
        """Return the current entries, each with the id and timestamp of its latest change."""
        entries = self._entries.read().where("present")
        return entries.select(
            "id", "type_name", col("change_id").alias("last_change_id"), "changed_at"
        )

    @cached_property
    def _entries(self) -> KeyedTable:
        return KeyedTable(self.folder, _ENTRIES, ["id"])


def registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after applying all inserts, updates and deletes from its change log."""
    fleet = FleetDataset(spark, data_dir)
    replica = RegistryReplica(scratch_folder(spark, "registry"))
    replica.seed(fleet.device_types())
    replica.merge(fleet.device_type_changes())
    return replica.read()


def build_validity_periods(device_types: DataFrame, changes: DataFrame) -> DataFrame:
    """Build maximal ``[valid_from, valid_to)`` periods of unchanged type name per id; a null bound is open-ended."""
    latest_changes = get_latest_changes(
        changes.withColumn("valid_from", col("changed_at")), "valid_from"
    )
    states = (
        _initial_states(device_types)
        .unionByName(latest_changes, allowMissingColumns=True)
        .select("id", "valid_from", "present", "type_name")
    )
    was_present = coalesce(col("before.present"), lit(False))
    type_changed = col("present") & ~col("type_name").eqNullSafe(
        col("before.type_name")
    )
    return (
        in_order(states, ["id"], ["valid_from"], measure_skew(changes, ["id"]))
        .scan(before=previous_row("present", "type_name"))
        .where((col("present") != was_present) | type_changed)
        .scan(after=next_row("valid_from"))
        .to_frame()
        .where("present")
        .select(
            "id", "valid_from", col("after.valid_from").alias("valid_to"), "type_name"
        )
    )


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history table for point-in-time lookups of device types."""
    fleet = FleetDataset(spark, data_dir)
    periods = build_validity_periods(fleet.device_types(), fleet.device_type_changes())
    return write_new_table(
        periods, (scratch_folder(spark, "registry") / "history").path
    )


def label_as_of(
    results: DataFrame, device_types: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the device type as of the window end to per-minute results, dropping those not registered at that time.

    Results and changes are unioned and ordered per device, so each result matches at most one change. Only the
    latest change in each minute is needed, which leaves at most two rows per device-minute.
    """
    effective_window_end = window_end(add_micros("changed_at", -1))
    latest_changes = get_latest_changes(
        changes.withColumn("window_end", effective_window_end), "window_end"
    )
    states = (
        _initial_states(device_types)
        .unionByName(latest_changes, allowMissingColumns=True)
        .select(*DEVICE_WINDOW_KEYS, struct("present", "type_name").alias("state"))
    )
    is_result = col("state").isNull()
    as_of_window = (
        Window.partitionBy("id")
        .orderBy("window_end", is_result)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        results.unionByName(states, allowMissingColumns=True)
        .withColumn("in_force", last("state", ignorenulls=True).over(as_of_window))
        .where(is_result & col("in_force.present"))
        .select(*results.columns, "in_force.type_name")
    )


def minutes_as_of(
    readings: DataFrame, device_types: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute unrounded metrics per device-minute, with the device type as of the window end."""
    labelled = label_as_of(
        compute_window_metrics(zero_filled(readings)), device_types, changes
    )
    return labelled.select(
        *DEVICE_WINDOW_KEYS, "type_name", "avg_temperature", "median_humidity"
    )


def metrics_by_type_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical per-minute metrics with each device's point-in-time type rather than its current one."""
    fleet = FleetDataset(spark, data_dir)
    return minutes_as_of(
        fleet.readings(), fleet.device_types(), fleet.device_type_changes()
    )


def _initial_states(device_types: DataFrame) -> DataFrame:
    return deduplicate_device_types(device_types).withColumn("present", lit(True))
