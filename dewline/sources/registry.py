"""Device registry sources. Every call re-reads the registry, so a running stream picks up changes."""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx

from dewline import schemas
from dewline.sources.tables import read_table

# Up to this many ids are queried with IN lists small enough for any database. Larger sets use range predicates.
MAX_LISTED_IDS, _IDS_PER_LIST = 8000, 1000


@dataclass(frozen=True)
class RegistryFile:
    """A registry stored as a Parquet file or folder."""

    path: str

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the registry."""
        return read_table(spark, self.path, schemas.DEVICE_TYPES)

    def find(self, devices: DataFrame) -> DataFrame:
        """Return a superset of the entries for the ``id`` values in ``devices``, pushing the filter into the scan."""
        return self.load(devices.sparkSession).where(
            reduce(or_, _build_jdbc_predicates(devices, 1))
        )


@dataclass(frozen=True)
class RegistryDatabase:
    """A registry stored in a database table and read with up to ``connections`` parallel connections.

    ``options``, such as credentials, are passed to Spark's JDBC source.
    """

    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the registry, partitioned by id range."""
        key = next(
            (name for name in self._open(spark).columns if name.lower() == "id"), "id"
        )
        quoted_key = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(key)
        bounds_query = f"(SELECT MIN({quoted_key}) AS low, MAX({quoted_key}) AS high FROM {self.table}) bounds"
        low, high = (
            str(bound or 0) for bound in self._open(spark, dbtable=bounds_query).first()
        )
        options = {
            "partitionColumn": key,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return schemas.enforce_schema(
            self._open(spark, **options), schemas.DEVICE_TYPES, self.table
        )

    def find(self, devices: DataFrame) -> DataFrame:
        """Return a superset of the entries for the ``id`` values in ``devices``, using JDBC predicate pushdown."""
        entries = self._open(devices.sparkSession)
        matched = reduce(
            DataFrame.union,
            map(entries.where, _build_jdbc_predicates(devices, self.connections)),
        )
        return schemas.enforce_schema(
            matched.coalesce(self.connections), schemas.DEVICE_TYPES, self.table
        )

    def _open(self, spark: SparkSession, **overrides: object) -> DataFrame:
        options = {
            "fetchsize": "10000",
            **self.options,
            "url": self.url,
            "dbtable": self.table,
            **overrides,
        }
        return spark.read.format("jdbc").options(**options).load()


Registry = RegistryFile | RegistryDatabase


def _build_jdbc_predicates(devices: DataFrame, num_ranges: int) -> list[Column]:
    """Build disjoint ``id`` predicates covering the devices: IN lists for small sets, otherwise quantile ranges."""
    ids = devices.select("id").dropna().distinct()
    id_list = sorted(row.id for row in ids.orderBy("id").take(MAX_LISTED_IDS + 1))
    if len(id_list) <= MAX_LISTED_IDS:
        # Build SQL strings so that a long list is sent to the JVM in a single call.
        in_lists = (
            ", ".join(f"{value}L" for value in chunk)
            for chunk in itertools.batched(id_list, _IDS_PER_LIST)
        )
        return [expr(f"id IN ({values})") for values in in_lists] or [lit(False)]
    quantiles = percentile_approx(
        "id", [(i + 1) / num_ranges for i in range(num_ranges)]
    )
    split_points, max_id = ids.agg(quantiles, F.max("id")).first()
    ends = sorted({*split_points[:-1], max_id})
    return [
        col("id").between(start, end)
        for start, end in zip([id_list[0], *(end + 1 for end in ends)], ends)
    ]
