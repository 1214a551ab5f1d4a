"""Stateful per-device alert detection over one-minute windows in event-time order, with checkpointed state.

A device's state is handled by a single task, so shuffling all of its raw readings there would cause skew. Each input
partition first pre-aggregates its readings to one row per device and minute; only those rows are shuffled.

Passing a key and its state to Python costs Spark milliseconds, far longer than evaluating a rule for one device. The
devices in a state partition are therefore bucketed into a few groups, with one state key per group.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_micros, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

from dewline.functions.clock import MILLISECOND, window_end
from dewline.operators.cleaning import measured
from dewline.schemas import BIGINT, TIMESTAMP, columns
from dewline.streaming.event_time import CLOCK_OFFSET, with_clock, with_watermark
from dewline.variants import WATERMARK_DELAY

# Equal-length arrays keyed by column name. Timestamps are epoch microseconds.
Arrays = dict[str, np.ndarray]
# Detector state keyed by device id.
DeviceStates = dict[int, tuple]

GROUPS_PER_PARTITION = 32

_UFUNCS = {"min": np.minimum, "max": np.maximum, "sum": np.add}
_ROWS_PER_FLUSH = 1_000_000


class Detector(ABC):
    """A rule that processes one device's minute windows in order, keeps a small state tuple, and emits alerts."""

    alert_schema: ClassVar[StructType]
    memory_schema: ClassVar[StructType]
    first_memory: ClassVar[tuple]

    # Selects the readings that the rule evaluates.
    clean = staticmethod(measured)
    # The timestamp column that the watermark must reach before a window is due for evaluation.
    due: ClassVar[str] = "window_end"

    @abstractmethod
    def measures(self) -> Mapping[str, tuple[Column, str]]:
        """Return the aggregates needed besides ``window_end``, as name -> (expression, "min", "max" or "sum")."""

    @abstractmethod
    def assess(
        self, windows: Arrays, state: tuple, watermark: int
    ) -> tuple[Arrays, tuple]:
        """Evaluate the due windows, which may be empty, and return the alerts (without ``id``) and the new state."""

    def wake_at(self, state: tuple) -> int | None:
        """Return the event-time timeout, if any, at which ``assess`` must run even when no window is due."""
        return None

    def continues(self, windows: Arrays) -> np.ndarray:
        """Return whether each row after the first can be merged into the previous row, assuming the same device."""
        return windows["window_end"][1:] == windows["window_end"][:-1]


def detect_alerts(
    readings: DataFrame, detector: Detector, num_partitions: int
) -> DataFrame:
    """Return the detector's alert stream for all devices. Late readings for closed windows are dropped.

    ``num_partitions``, the state partition count, determines device grouping and must not change across restarts.
    """
    measures = {"last_time": (unix_micros("event_time"), "max"), **detector.measures()}
    agg_funcs = {name: agg_func for name, (_, agg_func) in measures.items()}
    measures_df = detector.clean(readings).select(
        "id",
        unix_micros(window_end("event_time")).alias("window_end"),
        *(expr.alias(name) for name, (expr, _) in measures.items()),
    )
    # ``last_time`` advances the watermark and is then dropped, unless the detector requests it.
    detector_aggs = {name: agg_funcs[name] for name in detector.measures()}
    processor = _GroupStateProcessor(
        detector, detector_aggs, measures_df.select("window_end", *detector_aggs).schema
    )
    partials_df = measures_df.mapInArrow(
        lambda batches: _combine(batches, agg_funcs), measures_df.schema
    )
    ts_cols = [
        field.name for field in detector.alert_schema if field.dataType == TIMESTAMP
    ]
    watermarked_df = with_watermark(
        partials_df, timestamp_micros("last_time"), WATERMARK_DELAY
    )
    # Spark drops a row and counts it as late once the watermark reaches its ``clock``, so set that to the window end.
    # It is passed as an integer because the shifted dates are outside the pandas timestamp range.
    alerts = (
        with_clock(watermarked_df, col("window_end") + CLOCK_OFFSET)
        .select(
            _device_group(readings.sparkSession, num_partitions).alias("group"),
            "id",
            "clock",
            *detector_aggs,
        )
        .groupBy("group")
        .applyInPandasWithState(
            processor.update,
            StructType(
                [
                    StructField(f.name, BIGINT if f.name in ts_cols else f.dataType)
                    for f in detector.alert_schema
                ]
            ),
            processor.state_schema(),
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return alerts.withColumns({name: timestamp_micros(name) for name in ts_cols})


def _device_group(spark: SparkSession, num_partitions: int) -> Column:
    """Return the group key for each ``id``: the smallest non-negative integer in the same hash bucket.

    Spark partitions by the same hash, so a group lands in its devices' partition and groups are evenly distributed.
    """
    num_groups = GROUPS_PER_PARTITION * num_partitions
    hash_bucket = pmod(F.hash("id"), lit(num_groups))
    # Generate enough candidates to cover every hash bucket.
    candidates = spark.range(50 * num_groups, numPartitions=1)
    group_keys = dict(candidates.groupBy(hash_bucket).agg(F.min("id")).collect())
    # Build the array as a SQL string so that it reaches the JVM in a single call.
    keys_sql = ", ".join(f"{group_keys[bucket]}L" for bucket in range(num_groups))
    return F.expr(f"array({keys_sql})")[hash_bucket]


def _combine(
    batches: Iterable[pa.RecordBatch], agg_funcs: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    def aggregate_buffer(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        aggregated = table.group_by(["id", "window_end"], use_threads=False).aggregate(
            list(agg_funcs.items())
        )
        renamed = aggregated.rename_columns(
            {f"{name}_{agg_func}": name for name, agg_func in agg_funcs.items()}
        )
        return renamed.select(table.column_names).cast(table.schema).to_batches()

    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= _ROWS_PER_FLUSH:
            yield from aggregate_buffer(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield from aggregate_buffer(buffer)


@dataclass(frozen=True)
class _GroupStateProcessor:
    """Buffers a group's minute windows in state until they are due, then runs the detector on each device.

    Windows are always sorted by ``id`` and ``window_end``.
    """

    detector: Detector
    merges: Mapping[str, str]
    minute_schema: StructType

    def state_schema(self) -> StructType:
        """Return the state schema: arrays of pending device ids and counts, pending windows, and detector states."""
        pending_fields = columns(waiting_id=BIGINT, waiting_minutes=BIGINT)
        id_fields = columns(known_id=BIGINT)
        fields = [
            *pending_fields,
            *self.minute_schema,
            *id_fields,
            *self.detector.memory_schema,
        ]
        return StructType(
            [StructField(field.name, ArrayType(field.dataType)) for field in fields]
        )

    def update(
        self, _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs() * MILLISECOND - CLOCK_OFFSET
        windows, device_states = self._load(state)
        if not state.hasTimedOut:
            windows = self._extended(windows, chunks)

        is_due = windows[self.detector.due] <= watermark
        alerts = self._assess(_rows(windows, is_due), device_states, watermark)
        self._save(state, _rows(windows, ~is_due), device_states)
        if alerts:
            yield pd.DataFrame(_concat_arrays(alerts))

    def _assess(
        self, due_windows: Arrays, states: DeviceStates, watermark: int
    ) -> list[Arrays]:
        """Return alerts for devices with due windows or expired timeouts, updating ``states`` in place."""
        timed_out_ids = (
            device_id
            for device_id, timeout in self._wake_times(states).items()
            if timeout <= watermark
        )
        device_ids = sorted({*np.unique(due_windows["id"]).tolist(), *timed_out_ids})
        starts, ends = (
            np.searchsorted(due_windows["id"], device_ids, side)
            for side in ("left", "right")
        )
        all_alerts = []
        for device_id, start, end in zip(device_ids, starts, ends):
            state = states.get(device_id, self.detector.first_memory)
            alerts, states[device_id] = self.detector.assess(
                _rows(due_windows, slice(start, end)), state, watermark
            )
            if num_alerts := max(map(len, alerts.values()), default=0):
                all_alerts.append({"id": np.full(num_alerts, device_id), **alerts})
        return all_alerts

    def _wake_times(self, states: DeviceStates) -> dict[int, int]:
        timeouts = {
            device_id: self.detector.wake_at(state)
            for device_id, state in states.items()
        }
        return {
            device_id: timeout
            for device_id, timeout in timeouts.items()
            if timeout is not None
        }

    def _load(self, state: GroupState) -> tuple[Arrays, DeviceStates]:
        pending_ids, counts, *arrays = (
            state.get if state.exists else [[]] * len(self.state_schema())
        )
        windows = {"id": np.repeat(np.array(pending_ids, np.int64), counts)}
        for field, values in zip(to_arrow_schema(self.minute_schema), arrays):
            windows[field.name] = np.array(values, field.type.to_pandas_dtype())
        known_ids, *state_cols = arrays[len(self.minute_schema) :]
        return windows, dict(zip(known_ids, zip(*state_cols)))

    def _save(
        self, state: GroupState, windows: Arrays, device_states: DeviceStates
    ) -> None:
        pending = [
            *np.unique(windows["id"], return_counts=True),
            *(windows[name] for name in self.minute_schema.names),
        ]
        state_cols = [
            [values[i] for values in device_states.values()]
            for i in range(len(self.detector.memory_schema))
        ]
        state.update(
            (*(column.tolist() for column in pending), list(device_states), *state_cols)
        )

        deadlines = list(self._wake_times(device_states).values())
        if len(windows["id"]):
            deadlines.append(int(windows[self.detector.due].min()))
        if deadlines:
            # A timeout fires only when the watermark, in whole milliseconds, is strictly greater than it.
            state.setTimeoutTimestamp(
                (min(deadlines) + CLOCK_OFFSET - 1) // MILLISECOND
            )

    def _extended(self, windows: Arrays, chunks: Iterable[pd.DataFrame]) -> Arrays:
        buffer, buffered_rows = [], 0
        for chunk in chunks:
            chunk_arrays = {
                name: chunk[name].to_numpy() for name in ("id", *self.merges)
            }
            buffer.append(
                {**chunk_arrays, "window_end": chunk["clock"].to_numpy() - CLOCK_OFFSET}
            )
            buffered_rows += len(chunk)
            # Merge often enough to keep partial aggregates from accumulating, without re-sorting for every chunk.
            if buffered_rows > len(windows["id"]):
                windows = self._merged([windows, *buffer])
                buffer = []
                buffered_rows = 0
        return self._merged([windows, *buffer]) if buffer else windows

    def _merged(self, partials: Sequence[Arrays]) -> Arrays:
        rows = _concat_arrays(partials)
        rows = _rows(rows, np.lexsort((rows["window_end"], rows["id"])))
        merge_with_previous = (
            rows["id"][1:] == rows["id"][:-1]
        ) & self.detector.continues(rows)
        starts = np.flatnonzero(np.append(True, ~merge_with_previous))
        aggregates = {
            name: _UFUNCS[agg_func].reduceat(rows[name], starts)
            for name, agg_func in self.merges.items()
        }
        return {
            "id": rows["id"][starts],
            "window_end": rows["window_end"][starts],
            **aggregates,
        }


def _rows(arrays: Arrays, indexer: np.ndarray | slice) -> Arrays:
    return {name: column[indexer] for name, column in arrays.items()}


def _concat_arrays(chunks: Sequence[Arrays]) -> Arrays:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
