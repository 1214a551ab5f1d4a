"""Repair rejected messages with unambiguous formatting errors so they can be replayed through the main job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, translate, when

from dewline.functions.payloads import FIELDS, encode_reading
from dewline.operators.decoding import POSITION_COLUMNS, decode, find_rejects
from dewline.sources.tables import FleetDataset

# Known firmware formatting errors, each mapped to a (regex pattern, replacement) pair.
_CORRECTIONS = {
    "a message wrapped in an array": (r"(?s)\A\s*\[(.*)\]\s*\z", "$1"),
    "a number in quotes": (
        r'("(?:id|temperature|humidity)"\s*:\s*)"(-?\d[-+.\deE]*)"',
        "$1$2",
    ),
    "an id with a zero fraction": (r'("id"\s*:\s*-?\d+)\.0+(?=\s*[,}])', "$1"),
    "a UTC time with outer spaces, slashes, T, Z or a fraction": (
        r'("event_time"\s*:\s*)" *(\d{4})[-/](\d\d)[-/](\d\d)[ T](\d\d:\d\d:\d\d)(?:\.\d+)?Z? *"',
        '$1"$2-$3-$4 $5"',
    ),
}


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """Return repaired rejects with their partition, offset, original ``reason``, decoded fields and new ``payload``.

    Only known errors are fixed. Messages that are truncated, lack an event time or have values like ``"n/a"`` are
    dropped. So are those with NaN or Infinity, which could only become null and be counted as 0 by the main job.
    """
    corrected = rejects.select(
        *POSITION_COLUMNS,
        col("reason").alias("rejected_as"),
        _apply_corrections(col("payload"))
    )
    return (
        decode(corrected)
        .where(col("reason").isNull())
        .select(
            *POSITION_COLUMNS,
            col("rejected_as").alias("reason"),
            *FIELDS,
            encode_reading().alias("payload")
        )
    )


def _apply_corrections(payload: Column) -> Column:
    corrected = when(payload.contains('"'), payload).otherwise(
        translate(payload, "'", '"')
    )
    for pattern, replacement in _CORRECTIONS.values():
        corrected = regexp_replace(corrected, pattern, replacement)
    return corrected.alias("payload")


def repaired_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected messages that can be repaired unambiguously, ready for replay."""
    return repair_rejects(
        find_rejects(FleetDataset(spark, data_dir).messages_to_decode())
    )
