"""Streaming per-device alerts for silence, overheating, and anomalies relative to the device's own history."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.clock import MILLISECOND, MINUTE
from dewline.operators.cleaning import identified
from dewline.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, columns
from dewline.sources.tables import FleetDataset, read_output_table
from dewline.streaming.device_state import Arrays, Detector, detect_alerts
from dewline.streaming.running import ReadingsJob, Run


@dataclass(frozen=True)
class AlertJob(ReadingsJob):
    """Appends each alert from ``detector`` to the output table exactly once."""

    detector: Detector

    def read(self) -> DataFrame:
        return read_output_table(
            self.output.spark, self.output.path, self.detector.alert_schema
        )

    def _start(self, readings: DataFrame, run: Run) -> StreamingQuery:
        return run.to_table(
            detect_alerts(readings, self.detector, run.state_partitions()),
            self.output.path,
        )


@dataclass(frozen=True)
class SilenceDetector(Detector):
    """Emits 'silent' when a device is inactive for ``limit`` (at least a minute), and 'back' on its next reading."""

    limit: int = 30 * MINUTE

    alert_schema = columns(
        id=BIGINT, alert=STRING, alert_time=TIMESTAMP, last_seen=TIMESTAMP
    )
    memory_schema = columns(last_seen=BIGINT, silent=BOOLEAN)
    first_memory = (None, False)
    clean = staticmethod(identified)
    due = "first_time"

    def measures(self) -> Mapping[str, tuple[Column, str]]:
        return {
            "last_time": (unix_micros("event_time"), "max"),
            "first_time": (unix_micros("event_time"), "min"),
        }

    def assess(
        self, minutes: Arrays, state: tuple, watermark: int
    ) -> tuple[Arrays, tuple]:
        last_seen, silent = state
        first_times = minutes["first_time"].astype(np.int64)
        if last_seen is None and not len(first_times):
            return {}, state
        # last_times[k] is the time of the last reading before minute k.
        initial_time = first_times[0] if last_seen is None else last_seen
        last_times = np.maximum.accumulate(
            np.append(initial_time, minutes["last_time"].astype(np.int64))
        )
        deadlines = last_times + self.limit
        already_alerted = np.arange(len(last_times)) < silent
        is_silent = (
            np.append(first_times > deadlines[:-1], deadlines[-1] <= watermark)
            | already_alerted
        )
        started = np.flatnonzero(is_silent & ~already_alerted)
        ended = np.flatnonzero(is_silent[:-1])
        # A late reading can end a silence that was just reported; ensure 'back' is still timestamped after 'silent'.
        back_times = np.where(
            first_times[ended] > deadlines[ended],
            first_times[ended],
            deadlines[ended] + MILLISECOND,
        )
        alerts = {
            "alert": np.repeat(["silent", "back"], [len(started), len(ended)]),
            "alert_time": np.concatenate([deadlines[started], back_times]),
            "last_seen": np.concatenate([last_times[started], last_times[ended]]),
        }
        return alerts, (int(last_times[-1]), bool(is_silent[-1]))

    def wake_at(self, state: tuple) -> int | None:
        last_seen, silent = state
        return None if silent or last_seen is None else last_seen + self.limit

    def continues(self, minutes: Arrays) -> np.ndarray:
        # New readings can only shorten a gap, so buffered minutes with no silence between them can be merged.
        return super().continues(minutes) | (
            minutes["first_time"][1:] <= minutes["last_time"][:-1] + self.limit
        )


def silence_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a device has been silent for 30 minutes, and another when it resumes reporting."""
    return AlertJob.in_scratch(spark, detector=SilenceDetector()).drain(
        FleetDataset(spark, data_dir).stream_readings()
    )


@dataclass(frozen=True)
class OverheatingDetector(Detector):
    """Emits overheating alerts with hysteresis.

    An alarm is 'raised' when a minute's minimum exceeds ``raise_above``, and 'cleared' only when a minute's maximum
    falls below ``clear_below``.
    """

    raise_above: float = 32.0
    clear_below: float = 31.0

    alert_schema = columns(
        id=BIGINT,
        window_end=TIMESTAMP,
        alert=STRING,
        min_temperature=DOUBLE,
        max_temperature=DOUBLE,
    )
    memory_schema = columns(alarm=BOOLEAN)
    first_memory = (False,)

    def measures(self) -> Mapping[str, tuple[Column, str]]:
        return {
            "min_temperature": (col("temperature"), "min"),
            "max_temperature": (col("temperature"), "max"),
        }

    def assess(
        self, minutes: Arrays, state: tuple, watermark: int
    ) -> tuple[Arrays, tuple]:
        is_hot = minutes["min_temperature"] > self.raise_above
        outside_deadband = np.flatnonzero(
            is_hot | (minutes["max_temperature"] < self.clear_below)
        )
        alarm = np.concatenate([state, is_hot[outside_deadband]])
        transitions = outside_deadband[alarm[1:] != alarm[:-1]]
        alerts = {
            name: minutes[name][transitions]
            for name in ("window_end", "min_temperature", "max_temperature")
        }
        return {
            **alerts,
            "alert": np.where(is_hot[transitions], "raised", "cleared"),
        }, (bool(alarm[-1]),)


def excursion_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit per-device overheating alerts, using hysteresis to avoid flapping around the threshold."""
    return AlertJob.in_scratch(spark, detector=OverheatingDetector()).drain(
        FleetDataset(spark, data_dir).stream_readings()
    )


@dataclass(frozen=True)
class AnomalyDetector(Detector):
    """Flags minute means whose absolute z-score against all of the device's earlier minute means exceeds ``limit``."""

    limit: float = 4.0
    min_history: int = 30
    min_deviation: float = 0.1

    alert_schema = columns(
        id=BIGINT,
        window_end=TIMESTAMP,
        avg_temperature=DOUBLE,
        history_count=BIGINT,
        history_mean=DOUBLE,
        score=DOUBLE,
    )
    memory_schema = columns(
        history_count=BIGINT, history_mean=DOUBLE, squared_distances=DOUBLE
    )
    first_memory = (0, 0.0, 0.0)

    def measures(self) -> Mapping[str, tuple[Column, str]]:
        return {
            "readings": (lit(1).cast(BIGINT), "sum"),
            "temperature_sum": (col("temperature"), "sum"),
        }

    def assess(
        self, minutes: Arrays, state: tuple, watermark: int
    ) -> tuple[Arrays, tuple]:
        means = minutes["temperature_sum"] / minutes["readings"]
        if not len(means):
            return {}, state
        prior_count, prior_mean, prior_sum_squares = state
        # Entry k describes the history before minute k. Sums are centred on a typical value for numerical stability.
        centre = prior_mean if prior_count else means[0]
        counts = prior_count + np.arange(len(means) + 1)
        sums = np.concatenate([[0.0], np.cumsum(means - centre)])
        mean_offsets = sums / np.maximum(counts, 1)
        batch_sum_squares = np.concatenate([[0.0], np.cumsum((means - centre) ** 2)])
        sum_squares = np.maximum(
            prior_sum_squares + batch_sum_squares - sums * mean_offsets, 0
        )
        stddevs = np.maximum(
            np.sqrt(sum_squares / np.maximum(counts - 1, 1)), self.min_deviation
        )
        history_means = centre + mean_offsets
        z_scores = (means - history_means[:-1]) / stddevs[:-1]
        flagged = np.flatnonzero(
            (counts[:-1] >= self.min_history) & (np.abs(z_scores) > self.limit)
        )
        alerts = {
            "window_end": minutes["window_end"][flagged],
            "avg_temperature": means[flagged],
            "history_count": counts[flagged],
            "history_mean": history_means[flagged],
            "score": z_scores[flagged],
        }
        return alerts, (
            int(counts[-1]),
            float(history_means[-1]),
            float(sum_squares[-1]),
        )


def online_anomaly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each device's anomalous one-minute windows as they close."""
    return AlertJob.in_scratch(spark, detector=AnomalyDetector()).drain(
        FleetDataset(spark, data_dir).stream_readings()
    )
