"""DuckDB SQL equivalents of the ``series`` plans."""

from dewline.operators.rules_sql import (
    READINGS_WITH_ID,
    READINGS_WITH_TEMPERATURE,
    MINUTE_MEANS,
    snap_to_zero,
)

TRAILING_HOURS = f"""
SELECT DISTINCT ON (id, minute_end) id, minute_end AS window_end, count(*) OVER hour AS hour_count,
       avg(temperature) OVER hour AS hour_avg_temperature, min(temperature) OVER hour AS hour_min_temperature,
       max(temperature) OVER hour AS hour_max_temperature, median(humidity) OVER hour AS hour_median_humidity
FROM {READINGS_WITH_ID}
WINDOW hour AS (PARTITION BY id ORDER BY minute_end RANGE BETWEEN INTERVAL 59 MINUTE PRECEDING AND CURRENT ROW)
"""

FILLED_MINUTES = f"""
WITH holes AS (
    SELECT *, lag(avg_temperature) OVER in_time AS earlier,
           date_diff('minute', lag(window_end) OVER in_time, window_end) AS distance
    FROM {MINUTE_MEANS} WINDOW in_time AS (PARTITION BY id ORDER BY window_end)
)
SELECT id, window_end, {snap_to_zero("avg_temperature")} AS avg_temperature, false AS filled FROM holes
UNION ALL
SELECT id, window_end - to_minutes(back),
       {snap_to_zero("(earlier * back + avg_temperature * (distance - back)) / distance")},
       true
FROM (SELECT *, unnest(range(1, distance)) AS back FROM holes WHERE distance BETWEEN 2 AND 11)
"""

# Weight each minute directly. The lookback stops at 900 minutes, beyond which weights are below 2 ** -90.
SMOOTHED_MINUTES = f"""
WITH shares AS (
    SELECT *, avg_temperature * (1 - coalesce(pow(0.5, date_diff(
        'minute', lag(window_end) OVER (PARTITION BY id ORDER BY window_end), window_end) / 10), 0)) AS share
    FROM {MINUTE_MEANS}
)
SELECT now.id, now.window_end, now.avg_temperature,
       sum(past.share * pow(0.5, date_diff('minute', past.window_end, now.window_end) / 10)) AS smoothed
FROM shares now
JOIN shares past ON now.id = past.id AND past.window_end BETWEEN now.window_end - INTERVAL 900 MINUTE AND now.window_end
GROUP BY ALL
"""

TIME_WEIGHTED_DAYS = f"""
WITH holds AS (
    SELECT id, event_time, avg(temperature) AS temperature,
           least(lead(event_time) OVER (PARTITION BY id ORDER BY event_time), event_time + INTERVAL 10 MINUTE) AS until
    FROM {READINGS_WITH_TEMPERATURE} GROUP BY id, event_time
), parts AS (
    SELECT *, epoch_us(least(until, reading_date + INTERVAL 1 DAY))
                  - epoch_us(greatest(event_time, reading_date::TIMESTAMP)) AS held
    FROM (SELECT *, unnest([event_time::DATE, event_time::DATE + 1]) AS reading_date FROM holds)
)
SELECT id, reading_date, sum(held)::BIGINT AS covered_us, sum(temperature * held) / sum(held) AS weighted_temperature
FROM parts WHERE held > 0 GROUP BY ALL
"""
