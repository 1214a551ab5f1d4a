"""DuckDB reference queries for the results of ``windows``, ``open_windows`` and ``latest``."""

from dewline.operators.rules_sql import (
    CHANGES,
    DAILY_WATERMARKS,
    METRICS,
    READINGS_WITH_ID,
    ROUNDED_METRICS,
    TIMESTAMPED_READINGS,
    TYPES,
    ZERO_FILLED_READINGS,
    end_of,
    final_watermark,
    on_time_by_day,
)

_WATERMARK = final_watermark(TIMESTAMPED_READINGS)

MINUTES_WITHOUT_LATE_READINGS = f"""
SELECT id, window_end, count(*) AS reading_count, {ROUNDED_METRICS}
FROM {on_time_by_day("minute")} WHERE window_end <= {_WATERMARK} GROUP BY ALL
"""

LIVE_LABELLED_MINUTES = f"""
WITH emitted AS (
    SELECT minutes.*, day AS emitted_on
    FROM (SELECT id, window_end, {METRICS} FROM {on_time_by_day("minute")} GROUP BY ALL) minutes
    JOIN {DAILY_WATERMARKS} ON window_end <= after AND (before IS NULL OR window_end > before)
), edits AS (
    SELECT day AS emitted_on, id, change_kind, type_name
    FROM {DAILY_WATERMARKS} JOIN {CHANGES} ON changed_at::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id, window_end, emitted_on, type_name, avg_temperature, median_humidity
FROM emitted JOIN edits USING (id, emitted_on) WHERE change_kind <> 'delete'
UNION ALL
SELECT id, window_end, emitted_on, type_name, avg_temperature, median_humidity
FROM emitted ANTI JOIN edits USING (id, emitted_on) JOIN device_types USING (id)
"""

SLIDING_WINDOWS = f"""
SELECT id, window_end - INTERVAL 5 MINUTE AS window_start, window_end, count(*) AS reading_count, {ROUNDED_METRICS}
FROM (SELECT *, minute_end + to_minutes(unnest(range(5))) AS window_end FROM {ZERO_FILLED_READINGS})
WHERE window_end <= {_WATERMARK} GROUP BY id, window_end
"""

DISTINCT_READING_MINUTES = f"""
SELECT id, minute_end AS window_end, count(*) AS reading_count, {ROUNDED_METRICS}
FROM (SELECT DISTINCT * EXCLUDE (arrived_at) FROM {ZERO_FILLED_READINGS}) WHERE minute_end <= {_WATERMARK} GROUP BY ALL
"""

HOURLY_ROLLUP = f"""
SELECT type_name, window_end, count(*) AS device_minutes, avg(avg_temperature) AS avg_temperature,
       max(median_humidity) AS max_median_humidity
FROM (SELECT id, minute_end, {end_of("hour")} AS window_end, {METRICS} FROM {ZERO_FILLED_READINGS} GROUP BY ALL)
LEFT JOIN {TYPES} USING (id)
WHERE window_end <= {_WATERMARK} GROUP BY type_name, window_end
"""

DEVICE_SESSIONS = f"""
WITH marked AS (
    SELECT *, lag(event_time) OVER (PARTITION BY id ORDER BY event_time) AS previous,
           coalesce(event_time > previous + INTERVAL 5 MINUTE, true) AS starts
    FROM {READINGS_WITH_ID}
)
SELECT id, min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end,
       count(*) AS reading_count, {METRICS}
FROM (SELECT *, count_if(starts) OVER (PARTITION BY id ORDER BY event_time) AS session FROM marked)
GROUP BY id, session HAVING session_end <= {final_watermark(READINGS_WITH_ID)}
"""

RUNNING_HOURS = f"""
SELECT id, window_end, count(*) AS reading_count, {METRICS}, window_end <= {_WATERMARK} AS is_final
FROM {on_time_by_day("hour")} GROUP BY id, window_end
"""

LATEST_STATE = f"""
SELECT id, event_time, arrived_at, temperature, humidity, count(*) OVER (PARTITION BY id) AS reading_count
FROM {READINGS_WITH_ID}
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY event_time DESC, arrived_at DESC, temperature DESC NULLS LAST, humidity DESC NULLS LAST) = 1
"""

LOGGED_LOOKUPS = f"""
SELECT day AS looked_up_on, asked.id, minute_count, count(device_types.id) AS match_count,
       coalesce(list_sort(list(type_name) FILTER (type_name IS NOT NULL)), []) AS type_names
FROM (SELECT day, id, count(DISTINCT window_end) AS minute_count
      FROM {on_time_by_day("minute")}
      JOIN {DAILY_WATERMARKS} ON window_end <= after AND (before IS NULL OR window_end > before)
      GROUP BY ALL) asked
LEFT JOIN device_types ON asked.id = device_types.id
GROUP BY day, asked.id, minute_count
"""
