"""Deployment configuration: a fleet's input and output locations, so that jobs don't hard-code them.

The file is TOML; see ``examples/`` for cluster and laptop setups. ``${NAME}`` in a string expands to an environment
variable, which keeps credentials out of the file. A job only requires the sections and variables that it uses.
"""

import datetime
import os
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from dewline import schemas
from dewline.session import build_session
from dewline.sources.folders import Folder
from dewline.sources.registry import Registry, RegistryDatabase, RegistryFile
from dewline.sources.tables import read_days, read_table, stream_table
from dewline.sources.topics import (
    JsonFolder,
    KafkaTopic,
    MessageFolder,
    MessageSink,
    MessageSource,
)

_SOURCES = {"kafka": KafkaTopic, "parquet": MessageFolder, "json": JsonFolder}
_REGISTRIES = {"database": RegistryDatabase, "parquet": RegistryFile}
_OUTPUTS = {"kafka": KafkaTopic, "json": JsonFolder}


class ConfigurationError(ValueError):
    """Raised when a deployment setting that a job needs is missing or invalid."""


@dataclass(frozen=True)
class Deployment:
    """A parsed deployment file, the Spark session used to access its data, and the date range to process."""

    spark: SparkSession
    sections: Mapping[str, Mapping[str, Any]] = field(repr=False)
    dates: Sequence[datetime.date] | None = None

    @classmethod
    def open(cls, path: str, app_name: str = "dewline") -> Self:
        """Load the deployment file and start a Spark session configured from its ``[spark]`` section."""
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            build_session(app_name, _expand_env_vars(sections.get("spark", {}))),
            sections,
        )

    def source(self) -> MessageSource:
        """Return the source of sensor messages."""
        return self._endpoint("source", _SOURCES)

    def registry(self) -> Registry:
        """Return the registry used to look up device types."""
        return self._endpoint("registry", _REGISTRIES)

    def output(self) -> MessageSink:
        """Return the sink that per-minute metrics are published to."""
        return self._endpoint("output", _OUTPUTS)

    def result(self, name: str) -> Folder:
        """Return the location of the output table ``name``."""
        return Folder(self.spark, self._required("folders", "results")) / name

    def checkpoint(self, name: str) -> Folder:
        """Return the checkpoint location of the stream ``name``."""
        return Folder(self.spark, self._required("folders", "checkpoints")) / name

    @property
    def interval(self) -> str | None:
        """The micro-batch trigger interval. If unset, streams process their backlog and stop."""
        return self._section("streams").get("interval")

    @property
    def from_latest(self) -> bool:
        """Whether a job's first run skips the messages already in the source."""
        return self._section("streams").get("from_latest", False)

    def readings(self) -> DataFrame:
        """Read the archive of typed readings, limited to the inclusive ``dates`` range if set."""
        if self.dates:
            return self.readings_of(min(self.dates), max(self.dates))
        return read_table(
            self.spark, self._required("tables", "readings"), schemas.READINGS
        )

    def readings_of(
        self, start_date: datetime.date, end_date: datetime.date
    ) -> DataFrame:
        """Read the archived readings in an inclusive date range."""
        return read_days(
            self.spark, self._required("tables", "readings"), start_date, end_date
        )

    def stream_readings(self) -> DataFrame:
        """Read the archive as a stream that picks up newly appended data."""
        return stream_table(
            self.spark, self._required("tables", "readings"), schemas.READINGS
        )

    def messages(self) -> DataFrame:
        """Batch-read the messages currently in the source."""
        return self.source().load(self.spark)

    def positioned_messages(self) -> DataFrame:
        """Batch-read the messages, requiring a source that provides partitions and offsets."""
        if isinstance(self.source(), JsonFolder):
            raise ConfigurationError(
                "this job needs partitions and offsets, which a [source] of kind json lacks"
            )
        return self.messages()

    def device_types(self) -> DataFrame:
        """Read the current registry snapshot."""
        return self.registry().load(self.spark)

    def first_device_types(self) -> DataFrame:
        """Read the initial registry snapshot, as of the start of its change log."""
        return read_table(
            self.spark,
            self._required("tables", "first_device_types"),
            schemas.DEVICE_TYPES,
        )

    def device_type_changes(self) -> DataFrame:
        """Read the registry's change log."""
        return read_table(
            self.spark,
            self._required("tables", "device_type_changes"),
            schemas.DEVICE_TYPE_CHANGES,
        )

    def inspections(self) -> DataFrame:
        """Read the results of technicians' sensor inspections."""
        return read_table(
            self.spark, self._required("tables", "inspections"), schemas.INSPECTIONS
        )

    def _section(self, name: str) -> dict[str, Any]:
        return _expand_env_vars(self.sections.get(name, {}))

    def _required(self, section: str, key: str) -> str:
        try:
            return self._section(section)[key]
        except KeyError:
            raise ConfigurationError(f"[{section}] needs a value for {key}") from None

    def _endpoint(self, section: str, classes_by_kind: Mapping[str, type]) -> Any:
        settings = self._section(section)
        kind = settings.pop("kind", None)
        if kind not in classes_by_kind:
            raise ConfigurationError(
                f"[{section}] needs a kind, one of: {', '.join(classes_by_kind)}"
            )
        try:
            return classes_by_kind[kind](**settings)
        except TypeError as error:
            raise ConfigurationError(
                f"[{section}] does not fit kind {kind}: {error}"
            ) from None


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(mention: re.Match) -> str:
    if mention[1] not in os.environ:
        raise ConfigurationError(f"the environment variable {mention[1]} is not set")
    return os.environ[mention[1]]
