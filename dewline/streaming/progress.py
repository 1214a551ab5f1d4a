"""Log one line per micro-batch to surface stalled watermarks and dropped late readings."""

import datetime
import logging
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from dewline.streaming.event_time import CLOCK_OFFSET

log = logging.getLogger(__name__)


def format_progress(progress: StreamingQueryProgress) -> str:
    """Format a micro-batch's input row count, duration, watermark and number of partial aggregates dropped as late."""
    parts = [
        f"batch {progress.batchId}: {progress.numInputRows} rows in {progress.batchDuration} ms"
    ]
    shifted_watermark = progress.eventTime.get("watermark")
    # Before the first reading, Spark reports a watermark of 1970.
    if shifted_watermark and not shifted_watermark.startswith("1970"):
        watermark = datetime.datetime.fromisoformat(
            shifted_watermark
        ) - datetime.timedelta(microseconds=CLOCK_OFFSET)
        parts.append(f"watermark {watermark:%Y-%m-%d %H:%M:%S}")
    if late_count := sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    ):
        parts.append(f"{late_count} dropped as late")
    return ", ".join(parts)


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log the progress of the session's streaming queries for the duration of a ``with`` block."""
    listener = _ProgressListener()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        # Listener events are asynchronous, so wait for them before the process exits.
        for termination_event in listener.endings.values():
            termination_event.wait(timeout=10)
        spark.streams.removeListener(listener)


class _ProgressListener(StreamingQueryListener):
    def __init__(self) -> None:
        self.endings: dict[UUID, Event] = defaultdict(Event)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("query %s started", event.id)
        self.endings[event.runId].clear()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        log.info("query %s, %s", event.progress.id, format_progress(event.progress))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("query %s %s", event.id, "failed" if event.exception else "ended")
        self.endings[event.runId].set()
