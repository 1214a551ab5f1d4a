"""Buffer readings as packed blocks in Spark's state store until their windows close.

The watermark only advances between micro-batches, so an entire backlog passes through state, where every row adds time
and memory overhead. A block packs thousands of readings from any devices into one row, so device skew cannot inflate it.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dewline.functions.clock import MILLISECOND, MINUTE, window_end
from dewline.schemas import BIGINT, DOUBLE, columns
from dewline.session import DEPLOYMENT_SETTINGS
from dewline.streaming.event_time import CLOCK_OFFSET, with_clock, with_watermark
from dewline.variants import WATERMARK_DELAY

BLOCK_READINGS = 10_000
# Each chunk is sorted by event time, so a block spans few minutes even if the input is out of order.
_CHUNK_READINGS = 40 * BLOCK_READINGS
# Keep Arrow batches small, because each row may carry an entire block as its state.
_ARROW_ROWS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Times are in microseconds. A reading is buffered for the windows ending from ``first_end`` to ``last_end``.
_ROWS = columns(
    id=BIGINT,
    event_time=BIGINT,
    temperature=DOUBLE,
    humidity=DOUBLE,
    first_end=BIGINT,
    last_end=BIGINT,
)
_READING = np.dtype(
    [(field.name, "<f8" if field.dataType == DOUBLE else "<i8") for field in _ROWS]
)
# A block is shuffled as one fragment per minute, so Spark drops and counts late data per fragment.
_FRAGMENTS = "block string, newest bigint, last_end bigint, readings binary"
_BLOCKS = "readings binary, last_end bigint"


def block_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for a block stream. State is off-heap unless the session sets its own state store."""
    return {
        **_ARROW_ROWS,
        _STATE_STORE: spark.conf.get(_STATE_STORE, DEPLOYMENT_SETTINGS[_STATE_STORE]),
    }


def emit_closed_blocks(
    readings: DataFrame, duration: int = MINUTE, marked: int | None = None
) -> DataFrame:
    """Emit zero-filled readings in blocks as their windows close. Windows span ``duration`` and slide by one minute.

    An empty marker block signals the end of each period of length ``marked`` that contains readings.
    """
    end = unix_micros(window_end("event_time"))
    times = {
        "event_time": unix_micros("event_time"),
        "first_end": end,
        "last_end": end + (duration - MINUTE),
    }
    fragments = (
        readings.withColumns(times)
        .select(*_ROWS.names)
        .mapInArrow(partial(_pack, marked=marked), _FRAGMENTS)
    )
    watermarked = with_watermark(fragments, timestamp_micros("newest"), WATERMARK_DELAY)
    # A fragment is late once its last window has closed. The clock is numeric, as it exceeds pandas' timestamp range.
    return (
        with_clock(watermarked, col("last_end") + CLOCK_OFFSET)
        .groupBy("block")
        .applyInPandasWithState(
            _update_block_state,
            _BLOCKS,
            _BLOCKS,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .where(col("readings").isNotNull())
    )


def unpack_blocks(blocks: DataFrame) -> DataFrame:
    """Unpack closed blocks into individual readings.

    A reading appears once for all of its windows that close in a micro-batch: those ending from ``first_end`` to
    ``last_end``. Windows that closed before it arrived are excluded.
    """
    times = {
        name: timestamp_micros(name) for name in ("event_time", "first_end", "last_end")
    }
    return blocks.mapInArrow(_unpack, _ROWS).withColumns(times)


def get_latest_marker_end(blocks: DataFrame) -> int | None:
    """Return the latest period end among the marker blocks, in microseconds, or None if there are no markers."""
    return blocks.where(octet_length("readings") == 0).agg(F.max("last_end")).first()[0]


def _pack(
    batches: Iterable[pa.RecordBatch], marked: int | None
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for chunk_index, chunk in enumerate(_chunks(batches)):
        chunk = chunk.take(np.argsort(chunk["event_time"], kind="stable"))
        for start in range(0, len(chunk), BLOCK_READINGS):
            block = chunk[start : start + BLOCK_READINGS]
            split_points = np.flatnonzero(np.diff(block["first_end"])) + 1
            latest_readings = block[np.append(split_points, len(block)) - 1]
            # The checksum distinguishes blocks from different micro-batches and is stable across task retries.
            keys = [
                f"{partition_id}-{chunk_index}-{start}-{zlib.crc32(block.tobytes())}"
            ] * len(latest_readings)
            payloads = [
                fragment.tobytes() for fragment in np.split(block, split_points)
            ]
            yield _pieces(
                keys,
                latest_readings["event_time"],
                latest_readings["last_end"],
                payloads,
            )
        if marked:
            starts = np.unique(chunk["event_time"] // marked) * marked
            yield _pieces(
                [f"period-{start}" for start in starts],
                starts,
                starts + marked,
                [b""] * len(starts),
            )


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    def concat_batches(buffered: list[pa.RecordBatch]) -> np.ndarray:
        arrays = [
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        ]
        return np.asarray(np.rec.fromarrays(arrays, _READING))

    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _CHUNK_READINGS:
            yield concat_batches(buffered)
            buffered, num_rows = [], 0
    if num_rows:
        yield concat_batches(buffered)


def _pieces(
    keys: list[str],
    latest_times: np.ndarray,
    last_ends: np.ndarray,
    payloads: list[bytes],
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": keys,
            "newest": latest_times,
            "last_end": last_ends,
            "readings": payloads,
        }
    )


def _update_block_state(
    _: tuple, pieces: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a block's fragments into state, emit readings for closed windows, and retain those with open windows."""
    closed_end = (
        (state.getCurrentWatermarkMs() * MILLISECOND - CLOCK_OFFSET) // MINUTE * MINUTE
    )
    compressed, last_end = state.get if state.exists else (b"", closed_end)
    buffered = _decompress(compressed)
    for pdf in () if state.hasTimedOut else pieces:
        incoming = np.frombuffer(b"".join(pdf["readings"]), _READING)
        buffered = np.concatenate((buffered, _waiting(incoming, closed_end)))
        last_end = max(last_end, int(pdf["last_end"].max()))

    if last_end > closed_end:
        pending = _waiting(buffered, closed_end)
        state.update((_compress(pending), last_end))
        # A timeout fires only once the watermark is strictly past it.
        state.setTimeoutTimestamp(
            int(pending["first_end"].min(initial=last_end) + CLOCK_OFFSET)
            // MILLISECOND
            - 1
        )
    else:
        state.remove()

    ready = buffered.compress(buffered["first_end"] <= closed_end)
    ready["last_end"] = np.minimum(ready["last_end"], closed_end)
    # Python only flushes state updates along with output rows, so emit a placeholder row to stop them accumulating.
    payload = _compress(ready) if len(ready) or last_end <= closed_end else None
    yield pd.DataFrame({"readings": [payload], "last_end": [last_end]})


def _waiting(readings: np.ndarray, closed_end: int) -> np.ndarray:
    """Return readings with a window ending after ``closed_end``, advancing ``first_end`` to the first such window."""
    pending = readings.compress(readings["last_end"] > closed_end)
    pending["first_end"] = np.maximum(pending["first_end"], closed_end + MINUTE)
    return pending


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for compressed in batch["readings"]:
            if len(readings := _decompress(compressed.as_py())):
                yield pa.record_batch({name: readings[name] for name in _ROWS.names})


def _compress(readings: np.ndarray) -> bytes:
    return (
        pa.compress(readings.tobytes(), "zstd", asbytes=True) if len(readings) else b""
    )


def _decompress(compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.input_stream(pa.py_buffer(compressed), "zstd").read(), _READING
    )
