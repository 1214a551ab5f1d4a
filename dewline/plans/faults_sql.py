"""DuckDB SQL equivalents of the ``faults`` queries."""

from dewline.operators.rules_sql import READINGS_WITH_ID, READINGS_WITH_TEMPERATURE

_POINTS = (
    f"(SELECT DISTINCT id, event_time, temperature FROM {READINGS_WITH_TEMPERATURE})"
)

REPORTING_GAPS = f"""
SELECT *, median(gap_us::DOUBLE) OVER (PARTITION BY id) AS usual_us
FROM (SELECT id, lag(event_time) OVER (PARTITION BY id ORDER BY event_time) AS gap_start, event_time AS gap_end,
             epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
      FROM (SELECT DISTINCT id, event_time FROM {READINGS_WITH_ID}))
QUALIFY gap_us > 60000000 AND gap_us > 10 * usual_us
"""

EXCURSION_EPISODES = f"""
WITH sided AS (
    SELECT id, metric, event_time, value, CASE WHEN value < low THEN 'low' WHEN value > high THEN 'high' END AS side,
           row_number() OVER (PARTITION BY id, metric ORDER BY event_time, value) AS place
    FROM (SELECT id, event_time,
                 unnest(['temperature', 'humidity']) AS metric, unnest([temperature, humidity]) AS value,
                 unnest([15, 40]) AS low, unnest([32, 85]) AS high
          FROM {READINGS_WITH_ID})
    WHERE value IS NOT NULL
), marked AS (
    SELECT *, (side = lag(side) OVER in_time AND event_time <= lag(event_time) OVER in_time + INTERVAL 10 MINUTE)
                  IS NOT TRUE AS starts
    FROM sided WINDOW in_time AS (PARTITION BY id, metric ORDER BY place)
)
SELECT id, metric, side, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS reading_count,
       if(side = 'low', min(value), max(value)) AS worst_value
FROM (SELECT *, count_if(starts) OVER (PARTITION BY id, metric ORDER BY place) AS episode FROM marked)
WHERE side IS NOT NULL GROUP BY id, metric, side, episode HAVING count(*) >= 3
"""

STUCK_RUNS = f"""
SELECT id, min(event_time) AS start_time, max(event_time) AS end_time, temperature, count(*) AS reading_count
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time, temperature)
                    - row_number() OVER (PARTITION BY id, temperature ORDER BY event_time) AS others_before
      FROM {_POINTS})
GROUP BY id, temperature, others_before HAVING count(*) >= 10 AND end_time >= start_time + INTERVAL 5 MINUTE
"""

SPIKES = f"""
SELECT *, lag(temperature) OVER in_time AS previous_temperature, lead(temperature) OVER in_time AS next_temperature
FROM {_POINTS}
WINDOW in_time AS (PARTITION BY id ORDER BY event_time, temperature)
QUALIFY lag(event_time) OVER in_time >= event_time - INTERVAL 10 MINUTE
    AND lead(event_time) OVER in_time <= event_time + INTERVAL 10 MINUTE
    AND (temperature - previous_temperature > 5 AND temperature - next_temperature > 5
         OR previous_temperature - temperature > 5 AND next_temperature - temperature > 5)
"""
