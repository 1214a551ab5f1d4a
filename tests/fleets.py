"""Build small test tables. All devices, values and messages are synthetic, and invalid records are intentional."""

import json
import math
import random
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from time import sleep
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline import schemas

SCHEMAS = {
    "readings": schemas.READINGS,
    "raw_messages": schemas.MESSAGES,
    "device_types": schemas.DEVICE_TYPES,
    "device_type_changes": schemas.DEVICE_TYPE_CHANGES,
    "inspections": schemas.INSPECTIONS,
}
HOT_DEVICE_ID = 2**40 + 1


class Reading(NamedTuple):
    """A row of the readings table."""

    id: int | None
    event_time: datetime | None
    temperature: float | None
    humidity: float | None
    arrived_at: datetime


def parse_utc(text: str) -> datetime:
    """Parse a UTC timestamp, defaulting the date to 2025-03-30."""
    return datetime.fromisoformat(
        text if " " in text else f"2025-03-30 {text}"
    ).replace(tzinfo=UTC)


def make_reading(
    device_id: int | None,
    event_time: str,
    temperature: float | None = 20.0,
    humidity: float | None = 50.0,
    arrived: str = "",
) -> Reading:
    """Build a reading. The arrival time, ``arrived``, defaults to the event time."""
    return Reading(
        device_id,
        parse_utc(event_time),
        temperature,
        humidity,
        parse_utc(arrived or event_time),
    )


def payload(reading: Reading) -> str:
    """Serialise a reading as a JSON message payload."""
    event_time = reading.event_time
    formatted_time = event_time and event_time.replace(tzinfo=None).isoformat(
        " ", "milliseconds" if event_time.microsecond else "seconds"
    )
    return json.dumps(
        {
            "id": reading.id,
            "event_time": formatted_time,
            "temperature": reading.temperature,
            "humidity": reading.humidity,
        }
    )


def to_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert row tuples to an Arrow table."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType = schemas.READINGS
) -> DataFrame:
    """Create a DataFrame from row tuples."""
    return spark.createDataFrame(to_table(rows, schema), schema)


def create_messages_df(
    spark: SparkSession, payloads: Iterable[str | None]
) -> DataFrame:
    """Create a DataFrame of messages from source partition 0, with consecutive offsets starting at 0."""
    return create_df(
        spark,
        [
            (0, offset, parse_utc("09:00:00"), text)
            for offset, text in enumerate(payloads)
        ],
        schemas.MESSAGES,
    )


def add_parquet_file(
    directory: Path | str,
    rows: Iterable[Sequence],
    schema: StructType = schemas.READINGS,
) -> None:
    """Atomically add a Parquet file to a directory, with a later modification time than the previous file."""
    sleep(0.02)
    Path(directory).mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(to_table(rows, schema), Path(directory, f".{filename}"))
    Path(directory, f".{filename}").rename(Path(directory, filename))


def write_fleet(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each fleet table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_fleet(data_dir: Path, seed: int = 7) -> str:
    """Write a fleet dataset that covers every rule and boundary condition."""
    rng = random.Random(seed)
    readings = generate_edge_case_readings(rng)
    type_names = [
        "room",
        "room",
        "room",
        "Room ",
        "",
        " ",
        "k̈ühl",
        "\U0001f321",
        "ｒoom",
        None,
    ]
    device_ids = [None, 0, -5, HOT_DEVICE_ID, *range(1, 16)]
    timestamps = [
        parse_utc("2025-03-29 23:59:00") + timedelta(seconds=30 * rng.randrange(4000))
        for _ in range(40)
    ]
    changed_device_ids = [*rng.choices(device_ids, k=60), *[7] * 400]
    changes = [
        (
            change_id,
            rng.choice(timestamps),
            device_id,
            rng.choice(["insert", "update", "delete", "Delete"]),
            rng.choice(type_names),
        )
        for change_id, device_id in enumerate(changed_device_ids)
    ]
    return write_fleet(
        data_dir,
        readings=readings,
        raw_messages=_generate_edge_case_messages(rng, readings),
        device_types=[
            *((device_id, "hall") for device_id in range(20, 28)),
            *(
                (device_id, rng.choice(type_names))
                for device_id in [
                    None,
                    0,
                    HOT_DEVICE_ID,
                    99,
                    *rng.choices(device_ids, k=20),
                ]
            ),
        ],
        device_type_changes=[*changes, *rng.choices(changes, k=30)],
        inspections=[
            (
                inspection_id,
                rng.randrange(30),
                rng.choice(timestamps).date(),
                rng.choice([True, False, None]),
            )
            for inspection_id in range(80)
        ],
    )


def generate_edge_case_readings(rng: random.Random) -> list[Reading]:
    """Simulate an unreliable network with corrupt, late, duplicate, conflicting and out-of-order readings."""
    delays = [-20, 0, 0, 1, 1, 1, 4, 5, 6, 70, 4000, 90_000]
    edge_case_values = [
        None,
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -127.0,
        255.0,
    ]
    rows = []
    for device_id, event_time, temperature, humidity in _generate_measurements(rng):
        row = Reading(
            device_id,
            event_time,
            temperature,
            humidity,
            event_time + timedelta(seconds=rng.choice(delays)),
        )
        if rng.random() < 0.1:
            metric_overrides = [
                {metric: rng.choice(edge_case_values)}
                for metric in ("temperature", "humidity")
            ]
            row = row._replace(
                **rng.choice([{"id": None}, {"event_time": None}, *metric_overrides])
            )
        duplicates = [
            row,
            row._replace(arrived_at=row.arrived_at + timedelta(hours=9)),
            row._replace(temperature=21.125),
        ]
        rows += [row, *(duplicate for duplicate in duplicates if rng.random() < 0.03)]
    rows += [make_reading(HOT_DEVICE_ID, "00:00:30", 22.5, 41.135)] * 400
    clock_reset_times = [
        "1969-12-31 23:58:59.999",
        "1969-12-31 23:59:30",
        "1970-01-01 00:00:00",
        "1970-01-01 00:07:00",
    ]
    for arrival_time in ("2025-03-29 20:00:00", "12:00:00"):
        rows += [
            make_reading(3, event_time, 40.0, arrived=arrival_time)
            for event_time in clock_reset_times
        ]
    # The latest reading aligns the final watermark exactly with the end of a minute, hour, session and inactivity timeout.
    last_event_times = {
        1: "10:00:05",
        2: "09:55:00",
        4: "09:30:00",
        5: "09:59:59.999",
        6: "10:00:00",
    }
    rows += [
        make_reading(device_id, f"2025-04-01 {event_time}", 35.0)
        for device_id, event_time in last_event_times.items()
    ]
    rng.shuffle(rows)
    return rows


def _generate_measurements(rng: random.Random) -> Iterator[tuple]:
    def sample_gaussian(mean: float, stddev: float) -> float:
        return round(rng.gauss(mean, stddev), rng.choice([2, 3]))

    for _ in range(1200):
        event_time = parse_utc("2025-03-29 23:57:00") + timedelta(
            seconds=rng.randrange(rng.choice([300, 300, 9000]))
        )
        yield HOT_DEVICE_ID, event_time, sample_gaussian(24, 6), sample_gaussian(60, 15)
    gap_seconds = [
        0,
        0.001,
        1.999,
        2,
        10,
        10,
        30,
        30,
        55,
        60,
        60,
        60,
        300,
        301,
        600,
        660,
        720,
        1800,
        1801,
    ]
    for device_id in [0, -5, *range(1, 13)]:
        event_time, mean, stddev = parse_utc("2025-03-29 21:00:00"), 22.0, 0.3
        for step in range(140):
            event_time += timedelta(seconds=rng.choice(gap_seconds))
            if step > 20 * (device_id % 5) and rng.random() < 0.05:
                mean, stddev = rng.choice(
                    [-18.0, 15.0, 22.0, 31.0, 32.0, 34.0]
                ), rng.choice([0.0, 0.3])
            event_time = (
                event_time.replace(microsecond=0) if rng.random() < 0.5 else event_time
            )
            yield device_id, event_time, sample_gaussian(mean, stddev), (
                None if device_id == 9 else sample_gaussian(100 - 2 * mean, 2)
            )
    for device_id in range(20, 29):
        for hour in range(rng.randrange(4), 50):
            mean = 20 + device_id / 10 + 6 * (device_id % 4 == 0) * (hour // 14)
            yield device_id, parse_utc("2025-03-29 20:30:00") + timedelta(
                hours=hour
            ), sample_gaussian(mean, 0.2), sample_gaussian(60, 2)


def _generate_edge_case_messages(
    rng: random.Random, readings: list[Reading]
) -> list[tuple]:
    mutations = [
        lambda text: None,
        lambda text: " \t\n",
        lambda text: text[: rng.randrange(len(text))],
        lambda text: f"[{text}]",
        lambda text: f"{text} {text}",
        lambda text: f"\n {text.replace(', ', ' ,  ')} ",
        lambda text: text.replace('"', "'"),
        lambda text: text.replace("temperature", "Temperature"),
        lambda text: text.replace("{", '{"id": "overridden", '),
        lambda text: text.replace(
            "}", ', "note": "\\u00e9\\"", "tags": [1], "radio": {"id": 2}, "ok": true}'
        ),
        lambda text: text.replace(', "event_time"', '.0, "event_time"'),
        lambda text: text.replace(', "event_time"', '.5, "event_time"'),
        lambda text: text.replace('"humidity": ', '"humidity": "').replace("}", '"}'),
        lambda text: text.replace("}", "e-1}"),
        lambda text: text.replace("-30 ", "-30T"),
        lambda text: text.replace("-03-30", "-02-30"),
    ]
    offsets, messages = [0, 0, 10**12], []
    for row in sorted(readings, key=lambda row: row.arrived_at):
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += rng.choice([1, 1, 1, 3])
        text = (
            rng.choice(mutations)(payload(row)) if rng.random() < 0.1 else payload(row)
        )
        messages.append((partition, offsets[partition], row.arrived_at, text))
    return [
        *messages,
        (3, 0, parse_utc("12:00:00"), payload(make_reading(1, "12:00:00"))),
    ]
