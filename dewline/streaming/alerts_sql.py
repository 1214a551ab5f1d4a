"""DuckDB SQL reference queries for ``alerts``."""

from dewline.operators.rules_sql import (
    READINGS_WITH_ID,
    READINGS_WITH_TEMPERATURE,
    MINUTE_MEANS,
    final_watermark,
)

SILENCE_ALERTS = f"""
WITH silences AS (
    SELECT id, event_time AS last_seen, lead(event_time) OVER (PARTITION BY id ORDER BY event_time) AS next_seen
    FROM (SELECT DISTINCT id, event_time FROM {READINGS_WITH_ID})
    QUALIFY next_seen IS NULL OR next_seen > last_seen + INTERVAL 30 MINUTE
)
SELECT * FROM (
    SELECT id, 'silent' AS alert, last_seen + INTERVAL 30 MINUTE AS alert_time, last_seen FROM silences
    UNION ALL SELECT id, 'back', next_seen, last_seen FROM silences)
WHERE alert_time <= {final_watermark(READINGS_WITH_ID)}
"""

OVERHEATING_ALERTS = f"""
SELECT * FROM (
    SELECT id, minute_end AS window_end,
           CASE WHEN min(temperature) > 32 THEN 'raised' WHEN max(temperature) < 31 THEN 'cleared' END AS alert,
           min(temperature) AS min_temperature, max(temperature) AS max_temperature
    FROM {READINGS_WITH_TEMPERATURE} WHERE minute_end <= {final_watermark(READINGS_WITH_TEMPERATURE)} GROUP BY id, minute_end)
WHERE alert IS NOT NULL
QUALIFY alert <> lag(alert, 1, 'cleared') OVER (PARTITION BY id ORDER BY window_end)
"""

ANOMALOUS_MINUTES = f"""
SELECT *, count(*) OVER history AS history_count, avg(avg_temperature) OVER history AS history_mean,
       (avg_temperature - history_mean) / greatest(stddev_samp(avg_temperature) OVER history, 0.1) AS score
FROM {MINUTE_MEANS} WHERE window_end <= {final_watermark(READINGS_WITH_TEMPERATURE)}
WINDOW history AS (PARTITION BY id ORDER BY window_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 30 AND abs(score) > 4
"""
