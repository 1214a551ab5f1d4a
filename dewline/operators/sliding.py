"""Sliding window aggregations that avoid shuffling a copy of each reading for every window."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from dewline.functions.clock import HOUR, MINUTE, window_start
from dewline.operators.cleaning import METRICS
from dewline.operators.metrics import (
    DEVICE_WINDOW_KEYS,
    to_partial_aggregates,
    summarise_histograms,
)
from dewline.operators.skew import measure_skew
from dewline.schemas import BIGINT, DOUBLE, columns

_DEVICE_HOUR = ["id", "hour"]
_COUNTS = {"reading_count": BIGINT, "temperature_count": BIGINT}
_SUMMARIES = columns(
    id=BIGINT,
    window_end=BIGINT,
    **_COUNTS,
    avg_temperature=DOUBLE,
    median_humidity=DOUBLE,
)
_BATCH_ROWS = 50_000


def compute_sliding_summaries(readings: DataFrame) -> DataFrame:
    """Compute the ``summarise_histograms`` metrics per device and sliding window, with a one-minute slide.

    Readings must be zero-filled. Each belongs to the windows ending from its ``first_end`` through its ``last_end``.
    All windows of a device that end in the same hour are processed in one task, unless that device-hour is a hot key.
    """
    hour = col("hour")
    hour_starts = sequence(
        *(
            unix_micros(window_start(end_col, HOUR))
            for end_col in ("first_end", "last_end")
        ),
        lit(HOUR),
    )
    bucketed_df = readings.withColumn("hour", explode(hour_starts)).select(
        *_DEVICE_HOUR,
        *METRICS,
        greatest(unix_micros("first_end"), hour).alias("first_end"),
        least(unix_micros("last_end"), hour + (HOUR - MINUTE)).alias("last_end"),
    )
    skew = measure_skew(bucketed_df, _DEVICE_HOUR, beyond_tasks=1)
    window_end_ts = timestamp_micros("window_end")
    non_hot_df = (
        skew.dealt(bucketed_df, _DEVICE_HOUR)
        .mapInArrow(_summarise_partition, _SUMMARIES)
        .withColumn("window_end", window_end_ts)
    )
    if not skew:
        return non_hot_df
    hot_df = skew.hot(bucketed_df).withColumn(
        "window_end", explode(sequence("first_end", "last_end", lit(MINUTE)))
    )
    return non_hot_df.unionByName(
        summarise_histograms(
            to_partial_aggregates(hot_df.withColumn("window_end", window_end_ts)),
            DEVICE_WINDOW_KEYS,
        )
    )


def _summarise_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    ids, temperatures, humidities = (
        table[name].to_numpy() for name in ("id", *METRICS)
    )
    first_minutes, last_minutes = (
        table[name].to_numpy() // MINUTE for name in ("first_end", "last_end")
    )
    windows_per_reading = last_minutes - first_minutes + 1

    # Expand to one entry per (reading, window) pair, then sort by window and ascending humidity.
    humidity_order = np.argsort(humidities)
    repeats = windows_per_reading[humidity_order]
    ranks = np.repeat(np.arange(len(ids)), repeats)
    offsets = np.arange(len(ranks)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    first_window_idx = _encode_window_indices(
        ids, first_minutes, windows_per_reading.max()
    )
    window_idx, ranks = np.divmod(
        np.sort(
            (np.repeat(first_window_idx[humidity_order], repeats) + offsets) * len(ids)
            + ranks
        ),
        len(ids),
    )
    row_idx = humidity_order[ranks]

    group_starts = np.flatnonzero(np.diff(window_idx, prepend=-1))
    counts = np.diff(group_starts, append=len(window_idx))
    first_row_idx = row_idx[group_starts]
    window_ends = (
        first_minutes[first_row_idx]
        + window_idx[group_starts]
        - first_window_idx[first_row_idx]
    ) * MINUTE
    means = np.add.reduceat(temperatures[row_idx], group_starts) / counts
    lower, upper = (
        humidities[row_idx[group_starts + n // 2]] for n in (counts - 1, counts)
    )
    medians = np.where(lower == upper, lower, lower / 2 + upper / 2)
    yield from pa.table(
        [ids[first_row_idx], window_ends, counts, counts, means, medians],
        _SUMMARIES.names,
    ).to_batches(_BATCH_ROWS)


def _encode_window_indices(
    ids: np.ndarray, minutes: np.ndarray, max_span: int
) -> np.ndarray:
    """Encode (id, minute) pairs as compact indices that are consecutive for ``max_span`` minutes from each pair."""
    order = np.lexsort((minutes, ids))
    gaps = np.where(
        ids[order[1:]] == ids[order[:-1]],
        np.minimum(np.diff(minutes[order]), max_span),
        max_span,
    )
    indices = np.zeros(len(ids), np.int64)
    indices[order[1:]] = np.cumsum(gaps)
    return indices
