"""DuckDB SQL equivalents of the ``registry`` plans."""

from dewline.operators.rules_sql import (
    CHANGES,
    METRICS,
    READINGS_WITH_ID,
    TYPES,
    ZERO_FILLED_READINGS,
)

# State history per id: the initial snapshot (null changed_at), plus the latest change at each timestamp.
_STATES = f"""(
    SELECT id, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id, true AS present, type_name FROM {TYPES}
    UNION ALL
    SELECT id, changed_at, change_id, change_kind <> 'delete', if(change_kind <> 'delete', type_name, NULL)
    FROM {CHANGES} QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1)"""

AUDIT = """
SELECT *, CASE WHEN id IS NULL THEN 'null_id'
               WHEN name_count > 1 THEN 'conflict'
               WHEN row_count > 1 THEN 'repeated'
               WHEN regexp_full_match(coalesce(type_name, ''), ' *') THEN 'unnamed'
               ELSE 'ok' END AS status
FROM (SELECT id, count(*) AS row_count, count(DISTINCT type_name) AS name_count, min(type_name) AS type_name
      FROM device_types GROUP BY id)
"""

COVERAGE = f"""
SELECT id, CASE WHEN count(entry) = 0 THEN 'unregistered' WHEN count(event_time) = 0 THEN 'silent' ELSE 'active' END
           AS status,
       count(event_time) AS reading_count, count(DISTINCT minute_end) AS minute_count,
       max(event_time) AS last_event_time, count(entry) AS registry_rows,
       count(DISTINCT minute_end) * count(entry) AS published_rows
FROM (SELECT id, event_time, minute_end FROM {READINGS_WITH_ID}
      UNION ALL BY NAME SELECT id, true AS entry FROM device_types WHERE id IS NOT NULL)
GROUP BY id
"""

CURRENT_REGISTRY = f"""
SELECT id, type_name, change_id AS last_change_id, changed_at
FROM {_STATES} QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST) = 1 AND present
"""

VALIDITY_PERIODS = f"""
WITH turns AS (
    SELECT * FROM {_STATES}
    WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
    QUALIFY present <> lag(present, 1, false) OVER in_time OR type_name IS DISTINCT FROM lag(type_name) OVER in_time
)
SELECT id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS valid_to,
       type_name
FROM turns QUALIFY present
"""

MINUTES_AS_OF = f"""
SELECT id, window_end, type_name, avg_temperature, median_humidity
FROM (SELECT id, minute_end AS window_end, {METRICS} FROM {ZERO_FILLED_READINGS} GROUP BY ALL) JOIN {_STATES} USING (id)
WHERE changed_at IS NULL OR changed_at <= window_end
QUALIFY row_number() OVER (PARTITION BY id, window_end ORDER BY changed_at DESC NULLS LAST) = 1 AND present
"""
