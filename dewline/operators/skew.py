"""Detect hot keys, which have too many rows for one task, so that operators can spread them across tasks.

A skew profile only selects which of two exact code paths processes a row. It never changes the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, isnull, rand, when

TASK_ROWS_SETTING = "spark.dewline.taskRows"
DEFAULT_TASK_ROWS = 100_000

# Limits how many keys are collected and broadcast. Any key cut off holds less than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 65_536
# A few slices per shuffle partition balance the load. More are added only to stay within the target task size.
_SLICES_PER_PARTITION = 4
# In multiples of ``spark.dewline.taskRows``: the target task size, and the threshold at which a key is always hot.
_TASK_LOAD, _ALWAYS_HOT = 4, 10
_SAMPLED_PER_TASK = 50
# Sentinel hash used to count rows outside the sample.
_UNSAMPLED = 0


@dataclass(frozen=True)
class SkewProfile:
    """The hot values of ``keys`` as 64-bit hashes, and the total number of slices (range partitions) they need.

    ``tasks`` is the number of tasks needed for all other rows, or 0 if there are so few that any number will do.
    """

    keys: tuple[str, ...]
    fingerprints: tuple[int, ...] = ()
    slices: int = 0
    tasks: int = 0

    def __bool__(self) -> bool:
        return bool(self.fingerprints)

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return df.where(~self._is_hot()) if self else df

    def dealt(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition the non-hot rows by ``keys`` so that partition size does not grow with the table.

        By default, Spark sizes partitions by compressed bytes, which puts millions of narrow rows in each task.
        """
        non_hot_df = self.ordinary(df)
        return (
            non_hot_df.repartition(self.tasks, *keys)
            if self.tasks
            else non_hot_df.repartition(*keys)
        )

    def hot(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return df.where(self._is_hot())

    def _is_hot(self) -> Column:
        # Build the IN list as SQL text so that it reaches the JVM in one call, however long it is.
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.fingerprints)
        return expr(f"{_hash_sql(self.keys)} IN ({hash_literals})" if self else "false")


def measure_skew(
    df: DataFrame, keys: Sequence[str], beyond_tasks: int | None = None
) -> SkewProfile:
    """Estimate which values of ``keys`` are hot from a small sample. With no keys, all rows form one group.

    A key is hot if its row count exceeds both ``spark.dewline.taskRows`` and the average shuffle partition size, with
    the threshold capped at ten times that setting. Callers that hold a key's rows in memory can set their own
    threshold with ``beyond_tasks``, as a multiple of that setting.

    This triggers a job that reads the key columns, so pass a DataFrame from before any shuffle.
    """
    sample_df = df.sample(_sampling_params(df)[0], seed=0).select(
        fingerprint(keys).alias("fingerprint")
    )
    return _profile_fingerprints(sample_df, keys, beyond_tasks)[1]


def count_with_skew(df: DataFrame, keys: Sequence[str]) -> tuple[int, SkewProfile]:
    """Compute the row count and the skew profile (see ``measure_skew``) in a single job."""
    is_sampled = rand(seed=0) < _sampling_params(df)[0]
    return _profile_fingerprints(
        df.select(
            when(is_sampled, fingerprint(keys))
            .otherwise(_UNSAMPLED)
            .alias("fingerprint")
        ),
        keys,
    )


def repartition_evenly(
    df: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition like ``SkewProfile.dealt``, using a rough bound on the row count instead of a skew profile.

    Use this for data that has no hot keys and is expensive to profile. Data that fits in one task is not shuffled.
    """
    sample_fraction, samples_per_task = _sampling_params(df)
    num_tasks = _estimate_task_count(
        df, estimated_rows * sample_fraction / (_TASK_LOAD * samples_per_task)
    )
    return df.repartition(num_tasks, *keys) if num_tasks else df


def _estimate_task_count(df: DataFrame, tasks_needed: float) -> int:
    """Round ``tasks_needed`` up, to at least the number of usable cores. Return 0 if one task is enough."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, shuffle_partitions
    )
    return max(math.ceil(tasks_needed), parallelism) if tasks_needed > 1 else 0


def _sampling_params(df: DataFrame) -> tuple[float, int]:
    """Return the sampling fraction and the expected sample size per ``spark.dewline.taskRows`` rows."""
    task_rows = int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    samples_per_task = min(_SAMPLED_PER_TASK, task_rows)
    return samples_per_task / task_rows, samples_per_task


def _profile_fingerprints(
    fingerprints_df: DataFrame, keys: Sequence[str], beyond_tasks: int | None = None
) -> tuple[int, SkewProfile]:
    samples_per_task = _sampling_params(fingerprints_df)[1]
    key_counts = dict(
        fingerprints_df.rollup("fingerprint")
        .count()
        .where((col("count") > samples_per_task) | isnull("fingerprint"))
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    total_rows = key_counts.pop(None, 0)
    shuffle_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_size = total_rows - key_counts.pop(_UNSAMPLED, 0)
    default_threshold = min(
        sample_size / shuffle_partitions, _ALWAYS_HOT * samples_per_task
    )
    threshold = beyond_tasks * samples_per_task if beyond_tasks else default_threshold
    hot_counts = {
        key_hash: count for key_hash, count in key_counts.items() if count >= threshold
    }
    hot_sample_size = sum(hot_counts.values())
    task_capacity = _TASK_LOAD * samples_per_task
    max_slices = max(
        _SLICES_PER_PARTITION * shuffle_partitions,
        math.ceil(hot_sample_size / task_capacity),
    )
    num_slices = min(math.ceil(hot_sample_size / samples_per_task), max_slices)
    return total_rows, SkewProfile(
        tuple(keys),
        tuple(hot_counts),
        num_slices,
        _estimate_task_count(
            fingerprints_df, (sample_size - hot_sample_size) / task_capacity
        ),
    )


def fingerprint(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. ``keys`` may be empty."""
    return expr(_hash_sql(keys))


def _hash_sql(keys: Sequence[str]) -> str:
    quoted_keys = ", ".join(f"`{key}`" for key in keys)
    return f"xxhash64({quoted_keys or 0})"
