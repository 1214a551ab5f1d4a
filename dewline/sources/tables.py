"""Read and write Parquet tables, and locate the fleet's tables in a data folder."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import StructType

from dewline import schemas
from dewline.functions.clock import in_date_range, utc_date
from dewline.sources.folders import Folder

# The inclusive start and end dates for a job, or None to derive the dates from its input.
Dates = Sequence[datetime.date] | None


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder and validate it against its declared schema."""
    return schemas.enforce_schema(_read_as_utc(spark, path), schema, path)


def read_days(
    spark: SparkSession, path: str, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Load readings from ``start`` to ``end`` inclusive, falling back to arrival time if the event time is null.

    If the archive is partitioned by ``event_date``, partitions outside the range are pruned.
    """
    df = _read_as_utc(spark, path)
    if "event_date" in df.columns:
        df = df.where(
            col("event_date").isNull() | col("event_date").between(start, end)
        )
    fallback = col("event_time").isNull() & in_date_range("arrived_at", start, end)
    return schemas.enforce_schema(df, schemas.READINGS, path).where(
        in_date_range("event_time", start, end) | fallback
    )


def _read_as_utc(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, interpreting timestamps without a time zone as UTC."""
    df = spark.read.parquet(path)
    stored_types = {field.name: field.dataType for field in df.schema}
    ntz_overrides = {
        name: schemas.TIMESTAMP for name, dtype in df.dtypes if dtype == "timestamp_ntz"
    }
    return (
        spark.read.schema(schemas.columns(**stored_types | ntz_overrides)).parquet(path)
        if ntz_overrides
        else df
    )


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream a single file, or the files in a folder as they arrive."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob pattern.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.load(path, file_format)


def read_output_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job's output table with the given schema, even if it has no files yet."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a path that must not exist yet, and read it back."""
    df.write.parquet(path)
    return read_output_table(df.sparkSession, path, df.schema)


def read_folders(
    spark: SparkSession, folders: Sequence[Folder], schema: StructType
) -> DataFrame:
    """Read the given Parquet folders, returning an empty DataFrame if there are none."""
    if not folders:
        return spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    return spark.read.schema(schema).parquet(
        *(folder.path for folder in folders), recursiveFileLookup=True
    )


def check_schema_matches(df: DataFrame, path: str) -> None:
    """Raise ``SchemaMismatch`` if the column names or types of ``df`` differ from the table's existing files."""
    if any(name.endswith(".parquet") for name in Folder(df.sparkSession, path).names()):
        existing_df = df.sparkSession.read.parquet(f"{path}/*.parquet")
        if existing_df.dtypes != df.dtypes:
            expected = existing_df.schema.simpleString()
            actual = df.schema.simpleString()
            raise schemas.SchemaMismatch(
                f"{path} holds {expected}, but the statement gives {actual}"
            )


def covered_dates(readings: DataFrame, dates: Dates = None) -> DataFrame:
    """Return the dates a job computes: the requested range if given, otherwise the distinct event dates."""
    if dates:
        return readings.sparkSession.range(1).select(
            explode(sequence(lit(min(dates)), lit(max(dates))))
        )
    return readings.select(utc_date("event_time")).distinct()


def overwrite_date_partitions(
    df: DataFrame, path: str, date_column: str, dates_df: DataFrame | None = None
) -> DataFrame:
    """Overwrite date partitions and return the full table.

    Only dates in ``df`` or ``dates_df`` are replaced. Partitions in ``dates_df`` that get no new rows are emptied.
    """
    table = Folder(df.sparkSession, path)
    existing = set(table.partition_values(date_column))
    to_replace = (
        existing & {str(date) for (date,) in dates_df.collect()}
        if existing and dates_df is not None
        else ()
    )
    files_before = {
        folder: folder.names()
        for folder in (table / f"{date_column}={date}" for date in to_replace)
    }
    df.write.partitionBy(date_column).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite")
    for folder, files in files_before.items():
        if folder.names() == files:
            df.drop(date_column).limit(0).write.parquet(folder.path, mode="overwrite")
    return read_output_table(df.sparkSession, path, df.schema)


def repartition_by_arrival_date(df: DataFrame) -> DataFrame:
    """Add ``arrival_date`` to invalid rows that will be quarantined, and rebalance by it.

    Each input file usually contributes only a few such rows, so rebalancing avoids writing many small files.
    """
    return df.withColumn("arrival_date", utc_date("arrived_at")).hint(
        "rebalance", "arrival_date"
    )


def decoding_tasks(messages: DataFrame) -> int:
    """Return the number of cores if the stored messages have fewer partitions than that, otherwise 0."""
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return cores if messages.rdd.getNumPartitions() < cores else 0


def repartition_for_decoding(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition messages so that a small input is decoded on all cores. No-op if ``num_partitions`` is 0."""
    return (
        messages.repartition(num_partitions, "partition_id", "msg_offset")
        if num_partitions
        else messages
    )


@dataclass(frozen=True)
class FleetDataset:
    """A data folder containing the fleet's tables, each stored as ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return (Folder(self.spark, self.data_dir) / f"{name}.parquet").path

    def readings(self) -> DataFrame:
        """Load the typed sensor feed, with one row per delivered reading."""
        return read_table(self.spark, self.path("readings"), schemas.READINGS)

    def readings_of(self, start: datetime.date, end: datetime.date) -> DataFrame:
        """Load the readings for an inclusive date range."""
        return read_days(self.spark, self.path("readings"), start, end)

    def stream_readings(self) -> DataFrame:
        """Stream all readings."""
        return stream_table(self.spark, self.path("readings"), schemas.READINGS)

    def messages(self) -> DataFrame:
        """Load the raw messages recorded from the input topic."""
        return read_table(self.spark, self.path("raw_messages"), schemas.MESSAGES)

    def messages_to_decode(self) -> DataFrame:
        """Load the raw messages, repartitioned if needed to use all cores."""
        messages = self.messages()
        return repartition_for_decoding(messages, decoding_tasks(messages))

    def device_types(self) -> DataFrame:
        """Load the initial registry snapshot, before any changes."""
        return read_table(self.spark, self.path("device_types"), schemas.DEVICE_TYPES)

    def device_type_changes(self) -> DataFrame:
        """Load the registry's change log."""
        return read_table(
            self.spark, self.path("device_type_changes"), schemas.DEVICE_TYPE_CHANGES
        )

    def inspections(self) -> DataFrame:
        """Load the results of technicians' sensor inspections."""
        return read_table(self.spark, self.path("inspections"), schemas.INSPECTIONS)
