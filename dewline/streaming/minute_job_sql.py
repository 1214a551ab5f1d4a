"""DuckDB SQL equivalents of ``minute_job``, ``statements`` and ``ingest``."""

from dewline.operators.rules_sql import (
    METRICS,
    MESSAGES,
    NULLABLE_METRICS,
    NULLABLE_MESSAGES,
    ROUNDED_METRICS,
    ZERO_FILLED_MESSAGES,
    final_watermark,
)

_TWICE_MIDPOINT = (
    f"(SELECT epoch_us(min(arrived_at)) + epoch_us(max(arrived_at)) FROM {MESSAGES})"
)
_IN_FIRST_HALF = f"2 * epoch_us(arrived_at) < {_TWICE_MIDPOINT}"

PUBLISHED_MINUTES = f"""
WITH valid AS {ZERO_FILLED_MESSAGES}
SELECT strftime(minute_end, '%H:%M') AS time, type_name, avg_temperature, median_humidity
FROM (SELECT id, minute_end, {ROUNDED_METRICS} FROM valid WHERE minute_end <= {final_watermark("valid")} GROUP BY ALL)
JOIN device_types USING (id)
"""

PUBLISHED_NULLABLE_MINUTES = f"""
WITH valid AS {NULLABLE_MESSAGES}
SELECT strftime(minute_end, '%H:%M') AS window_time, type_name, avg_temperature, median_humidity
FROM (SELECT id, minute_end, {NULLABLE_METRICS}
      FROM valid WHERE minute_end <= (SELECT max(event_time) FROM valid) GROUP BY id, minute_end)
LEFT JOIN device_types USING (id)
"""

MINUTES_ACROSS_RESTART = f"""
WITH valid AS (SELECT *, {_IN_FIRST_HALF} AS early FROM {ZERO_FILLED_MESSAGES})
SELECT id, minute_end AS window_end, count(*) AS reading_count, {METRICS}
FROM valid
WHERE minute_end <= {final_watermark("valid")}
  AND (early OR coalesce(minute_end > {final_watermark("valid WHERE early")}, true))
GROUP BY ALL
"""

MINUTES_FROM_LATEST = f"""
WITH positions AS (
    SELECT partition_id, max(msg_offset) AS position FROM {MESSAGES} WHERE {_IN_FIRST_HALF} GROUP BY ALL
),
valid AS (
    SELECT * FROM {ZERO_FILLED_MESSAGES} LEFT JOIN positions USING (partition_id)
    WHERE position IS NULL OR msg_offset > position
)
SELECT id, minute_end AS window_end, count(*) AS reading_count, {METRICS}
FROM valid WHERE minute_end <= {final_watermark("valid")} GROUP BY ALL
"""

ARCHIVED_MESSAGES = f"""
SELECT partition_id, msg_offset, arrived_at, id, event_time, temperature, humidity, event_time::DATE AS event_date
FROM {NULLABLE_MESSAGES}
"""

OUT_OF_RANGE_MINUTES = f"""
WITH valid AS {ZERO_FILLED_MESSAGES}
SELECT id, minute_end AS window_end, type_name, avg_temperature, median_humidity
FROM (SELECT id, minute_end, {ROUNDED_METRICS} FROM valid WHERE minute_end <= {final_watermark("valid")} GROUP BY ALL)
JOIN device_types USING (id)
WHERE avg_temperature < 15 OR avg_temperature > 32 OR median_humidity < 40 OR median_humidity > 85
"""

FEED_MINUTES = f"""
WITH valid AS {NULLABLE_MESSAGES}
SELECT minute_end - INTERVAL 1 MINUTE AS window_start, minute_end AS window_end, count(*) AS reading_count,
       count(*) FILTER (id IS NULL OR temperature IS NULL OR humidity IS NULL) AS incomplete_count,
       max(event_time) AS last_event_time, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM valid WHERE minute_end > '1970-01-01' AND minute_end <= {final_watermark("valid")} GROUP BY minute_end
"""
