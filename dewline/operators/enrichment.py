"""Look up device types in the registry, whose primary key is declared but not enforced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from dewline.operators.joins import lookup_join


def deduplicate_device_types(device_types: DataFrame) -> DataFrame:
    """Return one row per non-null id, keeping the minimum ``type_name``, so that duplicates cause no join fan-out."""
    return (
        device_types.where(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("type_name").alias("type_name"))
    )


def enrich_readings(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Add ``type_name`` to raw readings using a skew-tolerant join. It is null for unregistered devices."""
    return lookup_join(readings, deduplicate_device_types(device_types), ["id"], "left")


def enrich_summaries(summaries: DataFrame, device_types: DataFrame) -> DataFrame:
    """Add ``type_name`` to rows already aggregated per device and period, which need no skew handling."""
    return summaries.join(deduplicate_device_types(device_types), "id", "left")


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change per id and any ``extra_keys``, breaking ties by the highest ``change_id``."""
    latest_change = F.max(
        struct("changed_at", "change_id", "change_kind", "type_name")
    ).alias("edit")
    return (
        changes.where(col("id").isNotNull())
        .groupBy("id", *extra_keys)
        .agg(latest_change)
        .select(
            "id",
            *extra_keys,
            "edit.changed_at",
            "edit.change_id",
            (col("edit.change_kind") != "delete").alias("present"),
            "edit.type_name",
        )
    )


def apply_registry_changes(device_types: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the registry. Rows without a matching change are preserved, including duplicates."""
    latest_changes = get_latest_changes(changes)
    unchanged_df = device_types.join(latest_changes, "id", "left_anti")
    return unchanged_df.unionByName(
        latest_changes.where("present").select("id", "type_name")
    )
