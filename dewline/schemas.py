"""Explicit schemas for the tables that jobs read and publish. Schemas are never inferred from the data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


MESSAGES = columns(
    partition_id=BIGINT, msg_offset=BIGINT, arrived_at=TIMESTAMP, payload=STRING
)
REJECTS = columns(
    partition_id=BIGINT,
    msg_offset=BIGINT,
    arrived_at=TIMESTAMP,
    reason=STRING,
    payload=STRING,
    arrival_date=DATE,
)
READINGS = columns(
    id=BIGINT,
    event_time=TIMESTAMP,
    temperature=DOUBLE,
    humidity=DOUBLE,
    arrived_at=TIMESTAMP,
)
DEVICE_TYPES = columns(id=BIGINT, type_name=STRING)
DEVICE_TYPE_CHANGES = columns(
    change_id=BIGINT,
    changed_at=TIMESTAMP,
    id=BIGINT,
    change_kind=STRING,
    type_name=STRING,
)
INSPECTIONS = columns(inspection_id=BIGINT, id=BIGINT, checked_on=DATE, faulty=BOOLEAN)

# One row per device and window: the unrounded metrics and the counts of values they were computed from.
WINDOW_RESULTS = columns(
    id=BIGINT,
    window_end=TIMESTAMP,
    reading_count=BIGINT,
    temperature_count=BIGINT,
    avg_temperature=DOUBLE,
    median_humidity=DOUBLE,
)

# Narrower types that can be losslessly upcast to a declared type.
_WIDENS_TO = {ByteType(): BIGINT, ShortType(): BIGINT, INT: BIGINT, FloatType(): DOUBLE}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def enforce_schema(df: DataFrame, schema: StructType, input_name: str) -> DataFrame:
    """Select the declared columns of ``df``, or raise an error listing every schema mismatch in ``input_name``."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif field.dataType not in (actual, _WIDENS_TO.get(actual)):
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch(f"{input_name}: {'; '.join(errors)}")
    return df.to(schema)
