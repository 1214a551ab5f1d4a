"""Shared business rules as DuckDB SQL expressions and subqueries over the fleet tables.

Timestamps are converted to timezone-naive UTC so that results do not depend on DuckDB session settings.
"""


def to_utc(column: str) -> str:
    """Return SQL that converts a stored timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column}))"


def end_of(unit: str, time_expr: str = "event_time") -> str:
    """Return SQL for the end of the minute or hour that contains ``time_expr``."""
    return f"(date_trunc('{unit}', {time_expr}) + INTERVAL 1 {unit})"


def round_half_up(expr: str, count_expr: str = "0") -> str:
    """Return SQL that rounds half up to two decimals, with a tolerance for means of three or more values."""
    return f"floor(({expr}) * 100 + 0.5::DOUBLE + if({count_expr} >= 3, 1e-7, 0)) / 100"


def round_half_even(expr: str, count_expr: str = "0") -> str:
    """Return SQL that rounds a double's exact value to two decimals with ties to even. Null becomes 0."""
    scaled = f"(({expr}) * 100)"
    is_tie = f"{count_expr} >= 3 AND abs({scaled} - floor({scaled}) - 0.5) < 1e-7"
    return f"coalesce(if({is_tie}, 2 * floor((floor({scaled}) + 1) / 2) / 100, printf('%.2f', {expr})::DOUBLE), 0)"


def exact_median(expr: str) -> str:
    """Return SQL for the median, computed as the exact midpoint of the two middle values."""
    sorted_values = f"list_sort(list({expr}::DOUBLE) FILTER ({expr} IS NOT NULL))"
    return f"(({sorted_values}[(count({expr}) + 1) // 2] + {sorted_values}[count({expr}) // 2 + 1]) / 2)"


def snap_to_zero(expr: str) -> str:
    """Return SQL that replaces near-zero floating-point noise with 0."""
    return f"if(abs({expr}) < 1e-9, 0, {expr})"


METRICS = f"avg(temperature) AS avg_temperature, {exact_median('humidity')} AS median_humidity"
ROUNDED_METRICS = f"{round_half_up('avg(temperature)', 'count(*)')} AS avg_temperature, {round_half_up(exact_median('humidity'))} AS median_humidity"
NULLABLE_METRICS = (
    f"{round_half_even('avg(temperature)', 'count(temperature)')} AS avg_temperature, "
    f"{round_half_even(exact_median('humidity'))} AS median_humidity"
)

READINGS = f"""(
    SELECT id, {to_utc("event_time")} AS event_time, {to_utc("arrived_at")} AS arrived_at,
           if(isfinite(temperature), temperature, NULL) AS temperature,
           if(isfinite(humidity), humidity, NULL) AS humidity
    FROM readings)"""
TIMESTAMPED_READINGS = f"(SELECT *, {end_of('minute')} AS minute_end FROM {READINGS} WHERE event_time IS NOT NULL)"
ZERO_DEFAULTS = "coalesce(id, 0) AS id, coalesce(temperature, 0) AS temperature, coalesce(humidity, 0) AS humidity"
ZERO_FILLED_READINGS = (
    f"(SELECT * REPLACE ({ZERO_DEFAULTS}) FROM {TIMESTAMPED_READINGS})"
)
READINGS_WITH_ID = f"(SELECT * FROM {TIMESTAMPED_READINGS} WHERE id IS NOT NULL)"
READINGS_WITH_TEMPERATURE = (
    f"(SELECT * FROM {READINGS_WITH_ID} WHERE temperature IS NOT NULL)"
)
MINUTE_MEANS = f"""(
    SELECT id, minute_end AS window_end, avg(temperature) AS avg_temperature FROM {READINGS_WITH_TEMPERATURE} GROUP BY ALL)"""
HOURLY_MEDIANS = f"""(
    SELECT id, {end_of("hour")} AS window_end, {exact_median("temperature")} AS median FROM {READINGS_WITH_TEMPERATURE} GROUP BY ALL)"""

TYPES = "(SELECT id, min(type_name) AS type_name FROM device_types WHERE id IS NOT NULL GROUP BY id)"
CHANGES = f"""(
    SELECT DISTINCT change_id, {to_utc("changed_at")} AS changed_at, id, change_kind, type_name
    FROM device_type_changes WHERE id IS NOT NULL)"""

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so reject them explicitly outside string literals.
MESSAGES = rf"""(
    SELECT partition_id, msg_offset, {to_utc("arrived_at")} AS arrived_at, payload,
           coalesce(json_valid(payload) AND regexp_matches(payload, '^\s*\{{') AND NOT regexp_matches(
               regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]'), false) AS is_object
    FROM raw_messages)"""
PAYLOAD_FIELDS = f"""(
    SELECT partition_id, msg_offset, arrived_at, field.key AS name, field.type AS type, field.value ->> '$' AS text
    FROM (SELECT * FROM {MESSAGES} WHERE is_object), json_each(if(is_object, payload, '{{}}')) AS field
    QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset, field.key ORDER BY field.id DESC) = 1)"""


def decoded(allow_fractional_seconds: bool) -> str:
    """Return a subquery of all messages with their four parsed fields and the validation failure reason, if any."""
    fraction_pattern = r"(\.\d{1,3})?" if allow_fractional_seconds else ""
    time_pattern = (
        rf"\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d{fraction_pattern}"
    )
    return rf"""(
    WITH fields AS (
        SELECT partition_id, msg_offset, name,
               if(type IN ('BIGINT', 'UBIGINT'), try_cast(text AS BIGINT), NULL) AS whole,
               if(type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AND isfinite(try_cast(text AS DOUBLE)),
                  try_cast(text AS DOUBLE), NULL) AS number,
               if(type = 'VARCHAR' AND regexp_full_match(text, '{time_pattern}') AND text NOT LIKE '0000%',
                  try_cast(text AS TIMESTAMP), NULL) AS time
        FROM {PAYLOAD_FIELDS} WHERE type <> 'NULL'
    ), objects AS (
        SELECT partition_id, msg_offset,
               max(whole) FILTER (name = 'id') AS id,
               max(time) FILTER (name = 'event_time') AS event_time,
               max(number) FILTER (name = 'temperature') AS temperature,
               max(number) FILTER (name = 'humidity') AS humidity,
               bool_or(name = 'id' AND whole IS NULL) AS bad_id,
               bool_or(name IN ('temperature', 'humidity') AND number IS NULL) AS bad_value,
               bool_or(name = 'event_time') AS has_time
        FROM fields GROUP BY ALL
    )
    SELECT partition_id, msg_offset, arrived_at, payload, id, event_time, temperature, humidity,
           {end_of("minute")} AS minute_end,
           CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
                WHEN NOT is_object THEN 'not_object'
                WHEN bad_id THEN 'bad_id'
                WHEN bad_value THEN 'bad_value'
                WHEN has_time IS NOT TRUE THEN 'no_time'
                WHEN event_time IS NULL THEN 'bad_time' END AS reason
    FROM {MESSAGES} LEFT JOIN objects USING (partition_id, msg_offset))"""


ZERO_FILLED_MESSAGES = (
    f"(SELECT * REPLACE ({ZERO_DEFAULTS}) FROM {decoded(False)} WHERE reason IS NULL)"
)
NULLABLE_MESSAGES = f"(SELECT * FROM {decoded(True)} WHERE reason IS NULL)"


def final_watermark(relation: str) -> str:
    """Return a subquery for the watermark after all rows of ``relation`` have been read."""
    return f"(SELECT max(event_time) - INTERVAL 5 SECOND FROM {relation})"


# The watermark before and after each arrival date's readings.
DAILY_WATERMARKS = f"""(
    SELECT day,
           max(newest) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 SECOND AS before,
           max(newest) OVER (ORDER BY day) - INTERVAL 5 SECOND AS after
    FROM (SELECT arrived_at::DATE AS day, max(event_time) AS newest FROM {TIMESTAMPED_READINGS} GROUP BY ALL))"""


def on_time_by_day(unit: str) -> str:
    """Return a subquery of zero-filled readings whose minute or hour window was still open on their arrival date."""
    return f"""(
    SELECT rows.*, {end_of(unit)} AS window_end
    FROM {ZERO_FILLED_READINGS} rows JOIN {DAILY_WATERMARKS} ON arrived_at::DATE = day
    WHERE before IS NULL OR {end_of(unit)} > before)"""
