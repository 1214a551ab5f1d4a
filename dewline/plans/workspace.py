"""Temporary views and catalog tables for analysts who work in SQL."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from dewline import schemas
from dewline.operators.cleaning import zero_filled
from dewline.operators.metrics import compute_window_metrics
from dewline.session import scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.tables import FleetDataset, check_schema_matches

DAILY_TYPE_REPORT = """
SELECT type_name,
       result_date,
       count(*)             AS result_count,
       count(DISTINCT id)   AS device_count,
       max(avg_temperature) AS highest_avg_temperature,
       min(median_humidity) AS lowest_median_humidity
FROM (SELECT *, date_from_unix_date(CAST(floor((unix_seconds(window_end) - 60) / 86400) AS INT)) AS result_date
      FROM minute_results)
JOIN device_types USING (id)
GROUP BY type_name, result_date
"""


def register_tables(
    readings: DataFrame, device_types: DataFrame, query: str | None = None
) -> None:
    """Register ``readings``, ``minute_results`` and ``device_types`` as temporary views with their declared schemas.

    Planning ``minute_results`` scans the archive, so it is skipped if the given ``query`` does not reference it.
    """
    tables = {
        "readings": (readings, schemas.READINGS),
        "device_types": (device_types, schemas.DEVICE_TYPES),
    }
    if query is None or "minute_results" in query.lower():
        tables["minute_results"] = (
            compute_window_metrics(zero_filled(readings)),
            schemas.WINDOW_RESULTS,
        )
    for name, (df, schema) in tables.items():
        schemas.enforce_schema(df, schema, name).createOrReplaceTempView(name)


def insert_into(
    spark: SparkSession, table: str, query: str, location: str
) -> DataFrame:
    """Append the result of a SQL query to a table, and return the table.

    If the table is not in the catalog, it is created as an external table at ``location``, preserving existing data.
    The query is rejected if its schema does not match the data stored there.
    """
    df = spark.sql(query)
    check_schema_matches(df, location)
    if not spark.catalog.tableExists(table):
        Folder(spark, location).create()
        spark.catalog.createTable(table, location, source="parquet", schema=df.schema)
    df.write.saveAsTable(table, mode="append")
    return spark.table(table)


def sql_over_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily report per device type by running SQL against the registered views."""
    fleet = FleetDataset(spark, data_dir)
    register_tables(fleet.readings(), fleet.device_types())
    table = f"daily_type_report_{uuid.uuid4().hex}"
    return insert_into(
        spark, table, DAILY_TYPE_REPORT, scratch_folder(spark, "report").path
    )
