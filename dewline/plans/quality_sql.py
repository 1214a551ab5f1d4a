"""DuckDB SQL equivalents of the ``quality`` plans."""

from dewline.operators.rules_sql import READINGS_WITH_ID, READINGS

DISTINCT_READINGS = f"""
SELECT id, event_time, temperature, humidity, min(arrived_at) AS first_arrived_at, count(*) AS copies,
       count(*) OVER (PARTITION BY id, event_time) AS variants
FROM {READINGS_WITH_ID} GROUP BY id, event_time, temperature, humidity
"""

DEFECT_COUNTS = f"""
SELECT id, arrived_at::DATE AS arrival_date, count(*) AS row_count,
       count(*) FILTER (event_time IS NULL) AS no_time,
       count(*) FILTER (event_time < arrived_at - INTERVAL 7 DAY) AS stale_time,
       count(*) FILTER (temperature IS NULL) AS no_temperature,
       count(*) FILTER (humidity IS NULL) AS no_humidity,
       count(*) FILTER (temperature < 15 OR temperature > 32) AS temperature_outside,
       count(*) FILTER (humidity < 40 OR humidity > 85) AS humidity_outside,
       count(*) FILTER (event_time >= arrived_at - INTERVAL 7 DAY
                        AND temperature BETWEEN 15 AND 32 AND humidity BETWEEN 40 AND 85) AS clean_count
FROM {READINGS} GROUP BY ALL
"""

HEAVY_DEVICES = f"""
SELECT arrived_at::DATE AS arrival_date, id, count(*) AS estimated_count,
       (sum(count(*)) OVER (PARTITION BY arrived_at::DATE))::BIGINT AS day_count
FROM {READINGS} WHERE id IS NOT NULL GROUP BY arrived_at::DATE, id QUALIFY 100 * estimated_count >= day_count
"""
