"""A persistent, incremental suffix-array index, stored as LSM-style levels.

Each batch gets its own suffix arrays, is merge-scanned against all levels, and becomes a level of size one. Levels of
equal size are merged, as in a binary counter. After n batches there are at most log2(n) + 1 levels, and each fragment
has been rewritten at most that many times. Levels are bucketed by shard, so only the new batch is ever shuffled.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import astuple, dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, xxhash64

from dewline.llm.blocks import TextBuffer, iter_blocks, map_batches
from dewline.llm.fragments import Fragmenter, hash_rows
from dewline.llm.suffix_shards import LEVEL, SHUFFLE_SCHEMA, REPEATS, Sharding
from dewline.session import configured, scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.stores import BatchFolder

# Caps the anchors collected and sent to tasks, at four bytes each. An omitted hot anchor only makes its shard larger.
MAX_HOT_ANCHORS = 1 << 21
_SAMPLES_PER_HOT_ANCHOR = 200
_SHARDS_PER_BUCKET = 64

# Rows are megabytes each, and a batch's shuffle files are no longer needed once the batch is written.
_JOB_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "2",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_FILE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class SuffixIndex:
    """A suffix index stored in ``folder``. Documents are ordered by batch, then by id within a batch.

    Documents without a ``doc_id`` or text are skipped. Use ``suffix_dedup.remove_repeated_spans`` to apply the results.
    Inputs should be stored tables, so that row order is deterministic when a failed task is retried.
    """

    folder: Folder
    sharding: Sharding
    buckets: int
    _written: set[int] = field(default_factory=set, repr=False)

    @classmethod
    def create(
        cls,
        folder: Folder,
        documents: DataFrame,
        fragmenter: Fragmenter = Fragmenter(),
        growth: float = 1,
        shard_bytes: int = 4 << 20,
    ) -> Self:
        """Create an empty index sized for ``growth`` times the text in ``documents``, at ``shard_bytes`` per shard.

        Extra text, or frequent phrases absent from these documents, make shards larger but do not affect results.
        """
        spark = documents.sparkSession
        expected_bytes = growth * (
            documents.agg(F.sum(octet_length("text"))).first()[0] or 0
        )
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        shards = max(
            math.ceil(expected_bytes / shard_bytes),
            min(spark.sparkContext.defaultParallelism, partitions),
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = min(
            max(partitions, shards // _SHARDS_PER_BUCKET), shards, max_buckets
        )
        # A fragment has about lead / 2 windows, so an anchor counts as hot once it fills half a shard.
        hot_anchors = _find_hot_anchors(
            documents, fragmenter, shard_bytes / (fragmenter.lead + 2) / growth
        )
        fragmenter = replace(fragmenter, hot_anchors=hot_anchors)
        layout = spark.range(1, numPartitions=1).select(
            *map(lit, (*astuple(fragmenter), shards, buckets))
        )
        layout.toDF(*vars(fragmenter), "shards", "buckets").write.parquet(
            (folder / "layout").path
        )
        return cls(folder, Sharding(fragmenter, shards), buckets)

    @classmethod
    def open(cls, folder: Folder) -> Self:
        """Open an index created by an earlier run."""
        *fragmenter_args, shards, buckets = folder.spark.read.parquet(
            (folder / "layout").path
        ).first()
        return cls(folder, Sharding(Fragmenter(*fragmenter_args), shards), buckets)

    def levels(self) -> dict[int, int]:
        """Return the current levels, newest first, mapping the batch that wrote each to its size in batches."""
        levels = {}
        remaining = len(self._batches.numbers())
        while remaining:
            size = remaining & -remaining
            levels[remaining - 1] = size
            remaining -= size
        return levels

    def add(self, batch_id: int, documents: DataFrame) -> DataFrame:
        """Index batch ``batch_id`` (zero-based) and return its repeats. Re-adding a batch leaves the index unchanged.

        Levels written by this instance are deleted once merged; those from earlier runs remain in storage, unused.
        """
        if batch_id > len(self._batches.numbers()):
            raise ValueError(
                f"{self.folder.path} has not yet received batch {batch_id - 1}"
            )
        levels_to_merge = (batch_id ^ (batch_id + 1)).bit_length() - 1
        if not self._batches.has(batch_id):
            self._batches.commit(
                batch_id, lambda path: self._scan(documents, levels_to_merge, path)
            )
            self._written.add(batch_id)
            self._remove(self._written - self.levels().keys())
        return self._repeats(self._batches.location(batch_id))

    def search(self, documents: DataFrame) -> DataFrame:
        """Return the repeats that ``add`` would return, without modifying the index."""
        output_folder = scratch_folder(self.folder.spark, "repeats") / "found"
        self._scan(documents, None, output_folder.path)
        return self._repeats(output_folder)

    def abandon(self) -> None:
        """Delete the levels written by this instance. Repeats stay readable, but the index cannot be used again."""
        self._remove(set(self._written))

    def _scan(
        self, documents: DataFrame, levels_to_merge: int | None, path: str
    ) -> None:
        spark, sharding = self.folder.spark, self.sharding
        texts = documents.where(col("doc_id").isNotNull()).select(
            *document_key(), "text"
        )
        with configured(spark, _JOB_SETTINGS), ExitStack() as cleanup:
            updated = (
                map_batches(texts, sharding.deal, SHUFFLE_SCHEMA)
                .groupBy("shard")
                .cogroup(self._stored_levels(cleanup).groupBy("shard"))
                .applyInArrow(
                    lambda records, levels: sharding.update(
                        records, levels, levels_to_merge
                    ),
                    SHUFFLE_SCHEMA,
                )
            )
            writer = updated.write.format("parquet").options(**_FILE_OPTIONS, path=path)
            writer.partitionBy("kind").bucketBy(self.buckets, "shard").saveAsTable(
                self._table_name(cleanup)
            )

    def _stored_levels(self, cleanup: ExitStack) -> DataFrame:
        """Register the levels as an external table for one job, since Spark only reads bucketing from the catalog."""
        spark = self.folder.spark
        name = self._table_name(cleanup)
        spark.sql(
            f"CREATE TABLE {name} (shard INT, rows BINARY, places BINARY, age INT) USING parquet PARTITIONED BY (age) "
            f"CLUSTERED BY (shard) INTO {self.buckets} BUCKETS LOCATION {_quote_path(self.folder)}"
        )
        for age, batch_id in enumerate(self.levels()):
            spark.sql(
                f"ALTER TABLE {name} ADD PARTITION (age = {age}) LOCATION {_quote_path(self._level_folder(batch_id))}"
            )
        return spark.table(name)

    def _table_name(self, cleanup: ExitStack) -> str:
        name = f"suffix_level_{uuid.uuid4().hex}"
        cleanup.callback(self.folder.spark.sql, f"DROP TABLE IF EXISTS {name}")
        return name

    def _repeats(self, location: Folder) -> DataFrame:
        records = self.folder.spark.read.schema(SHUFFLE_SCHEMA).parquet(location.path)
        return records.where(col("kind") == REPEATS).select(
            "doc_id", "variant", col("places").alias("runs")
        )

    def _remove(self, batch_ids: set[int]) -> None:
        for batch_id in batch_ids:
            self._level_folder(batch_id).remove()
            self._written.remove(batch_id)

    def _level_folder(self, batch_id: int) -> Folder:
        return self._batches.location(batch_id) / f"kind={LEVEL}"

    @property
    def _batches(self) -> BatchFolder:
        return BatchFolder(self.folder, SHUFFLE_SCHEMA)


def document_key() -> list[Column]:
    """Return the composite key ``doc_id`` and ``variant``, a text hash that distinguishes documents sharing an id."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("variant"),
    ]


def _quote_path(folder: Folder) -> str:
    return "'" + folder.path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _find_hot_anchors(
    documents: DataFrame, fragmenter: Fragmenter, threshold: float
) -> bytes:
    """Return the sorted hashes of anchors with more than ``threshold`` distinct fragments, estimated from a sample."""

    def hash_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text"):
            for rows, anchors, _ in fragmenter.cut(TextBuffer.of(block["text"])):
                yield pa.record_batch(
                    {
                        "anchor": anchors.view(np.int64),
                        "fragment": hash_rows(rows).view(np.int64),
                    }
                )

    fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / threshold)
    sampled = map_batches(
        documents.select("text").sample(fraction, seed=0),
        hash_fragments,
        "anchor long, fragment long",
    )
    counts = sampled.distinct().groupBy("anchor").count()
    hot_anchors = (
        counts.where(col("count") > fraction * threshold)
        .orderBy(desc("count"))
        .limit(MAX_HOT_ANCHORS)
    )
    return (
        np.sort(hot_anchors.select("anchor").toArrow()["anchor"].to_numpy())
        .astype("<u4")
        .tobytes()
    )
