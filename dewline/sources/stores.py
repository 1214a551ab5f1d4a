"""Idempotent sinks that write each batch id exactly once, so a batch can be safely retried after a failure.

They require only Parquet and a file system with atomic directory renames, which streaming checkpoints also require.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructField, StructType

from dewline.schemas import BIGINT
from dewline.sources.folders import Folder
from dewline.sources.tables import read_folders

BATCH = "batch"
_SNAPSHOT = "-snapshot"


@dataclass(frozen=True)
class BatchFolder:
    """A folder with one atomically committed ``batch=<id>`` subfolder per batch."""

    folder: Folder
    schema: StructType

    def numbers(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return sorted(int(batch_id) for batch_id in self.folder.partition_values(BATCH))

    def location(self, batch_id: int) -> Folder:
        """Return the folder for a batch."""
        return self.folder / f"{BATCH}={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return self.location(batch_id).exists()

    def commit(self, batch_id: int, write: Callable[[str], None]) -> None:
        """Have ``write`` fill a hidden folder and publish it as the batch, unless that batch exists already."""
        if not self.has(batch_id):
            staging = _staging_folder(self.folder)
            write(staging.path)
            staging.move_to(self.location(batch_id))

    def append(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``rows`` as a batch of Parquet files, unless that batch exists already."""
        self.commit(
            batch_id,
            df.select(*self.schema.names).write.partitionBy(*partition_by).parquet,
        )

    def read(
        self, batch_ids: Iterable[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column if ``numbered`` is set."""
        spark = self.folder.spark
        schema = StructType([*self.schema, StructField(BATCH, BIGINT)])
        paths = [
            self.location(batch_id).path
            for batch_id in (self.numbers() if batch_ids is None else batch_ids)
        ]
        if paths:
            df = (
                spark.read.schema(schema)
                .option("basePath", self.folder.path)
                .parquet(*paths)
            )
        else:
            df = read_folders(spark, [], schema)
        return df.select(*(schema if numbered else self.schema).names)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, partitioned by a ``part`` expression derived from the key.

    An upsert writes only its own rows, and reads return the latest row per key. A partition is compacted into a
    snapshot after ``snapshot_every`` upserts; other partitions are untouched. Compaction deletes only files that this
    instance wrote and the previous snapshot superseded, so a recently started reader can still find its files.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]
    part: Column | None = None
    snapshot_every: int = 32
    _written: set[Folder] = field(default_factory=set, repr=False)

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self._commits.numbers(), default=None)

    def has(self, version: int) -> bool:
        """Return whether this version has been committed."""
        return self._commits.has(version)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Upsert ``df``, which must be unique by key. Reapplying a committed version is a no-op."""
        if self.has(version):
            return
        if (latest := self.last_version()) is not None:
            if version < latest:
                raise ValueError(
                    f"{self.folder.path} is at {latest} and cannot take the earlier version {version}"
                )
            self._hand_out(latest)
        metadata = {
            BATCH: lit(version).cast(BIGINT),
            "part": lit("all") if self.part is None else self.part,
        }
        versioned_df = df.select(*self.schema.names).withColumns(metadata)
        self._commits.commit(version, versioned_df.write.partitionBy("part").parquet)
        self._written.add(self._commits.location(version))
        self._hand_out(version)

    def read(self) -> DataFrame:
        """Read the current table. Only partitions with multiple versions are shuffled."""
        sources = {
            partition: self._versions(partition)
            for partition in self.folder.partition_values("part")
        }
        if (latest := self.last_version()) is not None:
            commit_folder = self._commits.location(latest)
            for partition in commit_folder.partition_values("part"):
                sources.setdefault(partition, []).append(
                    commit_folder / f"part={partition}"
                )
        single_version_df = self._rows(
            [folders[0] for folders in sources.values() if len(folders) == 1]
        )
        merged_df = self._newest(
            [
                folder
                for folders in sources.values()
                if len(folders) > 1
                for folder in folders
            ]
        )
        return single_version_df.union(merged_df).drop(BATCH)

    def _hand_out(self, version: int) -> None:
        """Move a committed upsert's files into their partitions. If interrupted, the next upsert finishes the move."""
        commit_folder = self._commits.location(version)
        for partition in commit_folder.partition_values("part"):
            target = self.folder / f"part={partition}" / f"{version:020d}"
            (commit_folder / f"part={partition}").move_to(target)
            if commit_folder in self._written:
                self._written.add(target)
            if len(versions := self._versions(partition)) > self.snapshot_every:
                self._snapshot(partition, versions)
        self._written.discard(commit_folder)

    def _snapshot(self, partition: str, versions: list[Folder]) -> None:
        staging = _staging_folder(self.folder)
        snapshot = Folder(self.folder.spark, versions[-1].path + _SNAPSHOT)
        self._newest(versions).write.parquet(staging.path)
        staging.move_to(snapshot)
        self._written.add(snapshot)
        for folder in self._written.intersection(self._stored(partition)) - {
            *versions,
            snapshot,
        }:
            folder.remove()
            self._written.remove(folder)

    def _versions(self, partition: str) -> list[Folder]:
        """Return the partition's latest snapshot, if any, and all subsequent upserts."""
        folders = self._stored(partition)
        return folders[
            max(
                (
                    i
                    for i, folder in enumerate(folders)
                    if folder.path.endswith(_SNAPSHOT)
                ),
                default=0,
            ) :
        ]

    def _stored(self, partition: str) -> list[Folder]:
        return [
            self.folder / f"part={partition}" / name
            for name in (self.folder / f"part={partition}").names()
        ]

    def _rows(self, folders: list[Folder]) -> DataFrame:
        return read_folders(
            self.folder.spark,
            folders,
            StructType([*self.schema, StructField(BATCH, BIGINT)]),
        )

    def _newest(self, folders: list[Folder]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(BATCH))
        )
        return (
            self._rows(folders)
            .withColumn("_age", row_number)
            .where(col("_age") == 1)
            .drop("_age")
        )

    @property
    def _commits(self) -> BatchFolder:
        return BatchFolder(self.folder / "commits", self.schema)


def _staging_folder(folder: Folder) -> Folder:
    return folder / f"_attempt-{uuid.uuid4().hex}"
