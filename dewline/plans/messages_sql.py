"""DuckDB SQL equivalents of the ``messages`` plans."""

from dewline.operators.rules_sql import (
    MESSAGES,
    PAYLOAD_FIELDS,
    ZERO_FILLED_MESSAGES,
    decoded,
)

DECODED_MESSAGES = f"""
SELECT partition_id, msg_offset, id, event_time, epoch_ms(event_time) AS event_ms, temperature, humidity,
       minute_end AS window_end, strftime(minute_end, '%H:%M') AS window_label
FROM {ZERO_FILLED_MESSAGES}
"""

REJECTED_MESSAGES = f"""
SELECT partition_id, msg_offset, arrived_at, reason, payload FROM {decoded(False)} WHERE reason IS NOT NULL
"""

VALIDATION_GATE = f"""
SELECT partition_id, first_bad_offset,
       count(*) FILTER (first_bad_offset IS NULL OR msg_offset < first_bad_offset) AS readable_count,
       count(*) FILTER (msg_offset >= first_bad_offset) AS blocked_count,
       count(reason) AS invalid_count,
       count(reason) = 0 AS passed
FROM (SELECT *, min(msg_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY partition_id) AS first_bad_offset
      FROM {decoded(False)})
GROUP BY partition_id, first_bad_offset
"""

PARTITION_HEALTH = f"""
SELECT partition_id, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
       max(in_minute) AS peak_per_minute,
       count(*) FILTER (payload IS NOT NULL AND copy > 1) AS resent_count
FROM (SELECT *, count(*) OVER (PARTITION BY partition_id, date_trunc('minute', arrived_at)) AS in_minute,
             row_number() OVER (PARTITION BY payload ORDER BY arrived_at, partition_id, msg_offset) AS copy
      FROM {MESSAGES})
GROUP BY partition_id
"""

FIELD_COUNTS = f"""
SELECT arrival_date, field_name, json_type, count(*) AS message_count, min(arrived_at) AS first_seen,
       (field_name = 'event_time' AND json_type = 'string')
           OR (field_name IN ('id', 'temperature', 'humidity') AND json_type = 'number') AS expected
FROM (SELECT arrived_at, arrived_at::DATE AS arrival_date, name AS field_name,
             CASE WHEN type = 'VARCHAR' THEN 'string'
                  WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
                  ELSE 'number' END AS json_type
      FROM {PAYLOAD_FIELDS})
GROUP BY arrival_date, field_name, json_type
"""
