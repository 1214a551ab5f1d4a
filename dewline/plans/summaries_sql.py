"""DuckDB SQL equivalents of the ``summaries`` plans."""

from dewline.operators.rules_sql import (
    METRICS,
    READINGS_WITH_ID,
    READINGS_WITH_TEMPERATURE,
    TYPES,
    snap_to_zero,
    round_half_up,
    exact_median,
)

TYPE_MINUTES = f"""
SELECT type_name, minute_end AS window_end, count(DISTINCT id) AS device_count, count(*) AS reading_count, {METRICS}
FROM {READINGS_WITH_ID} LEFT JOIN {TYPES} USING (id) GROUP BY ALL
"""

DAILY_SUMMARY = f"""
SELECT id, event_time::DATE AS reading_date, count(*) AS reading_count,
       count(DISTINCT minute_end)::INT AS active_minutes,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
       stddev_samp(temperature) AS sd_temperature, {exact_median("humidity")} AS median_humidity
FROM {READINGS_WITH_ID} GROUP BY ALL
"""

TYPE_PERCENTILES = f"""
SELECT if(grouping(type_name) = 0, 'type', 'all') AS scope, type_name, metric, count(*) AS value_count,
       quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.99) AS p99
FROM (SELECT type_name, unnest(['temperature', 'humidity']) AS metric, unnest([temperature, humidity]) AS value
      FROM {READINGS_WITH_ID} LEFT JOIN {TYPES} USING (id))
WHERE value IS NOT NULL
GROUP BY GROUPING SETS ((type_name, metric), (metric))
"""

HOUR_OF_DAY_PROFILE = f"""
SELECT type_name, hour_of_day, count(*) AS device_count, avg(avg_temperature) AS avg_temperature,
       {exact_median("median_humidity")} AS median_humidity
FROM (SELECT id, hour(event_time)::INT AS hour_of_day, {METRICS} FROM {READINGS_WITH_ID} GROUP BY ALL)
LEFT JOIN {TYPES} USING (id)
GROUP BY type_name, hour_of_day
"""

WARMEST_DEVICES = f"""
SELECT type_name, reading_date,
       (row_number() OVER (PARTITION BY type_name, reading_date ORDER BY avg_temperature DESC, id))::INT AS place,
       id, avg_temperature, reading_count
FROM (SELECT id, event_time::DATE AS reading_date, {round_half_up("avg(temperature)", "count(*)")} AS avg_temperature,
             count(*) AS reading_count
      FROM {READINGS_WITH_TEMPERATURE} GROUP BY ALL)
LEFT JOIN {TYPES} USING (id)
QUALIFY place <= 10
"""

DAILY_TRENDS = f"""
SELECT id, event_time::DATE AS reading_date, count(*) AS reading_count,
       {snap_to_zero("regr_slope(temperature, epoch_us(event_time - date_trunc('day', event_time)) / 3.6e9)")}
           AS slope_per_hour,
       count(humidity) AS pair_count,
       if(count(humidity) >= 3 AND count(DISTINCT humidity) > 1
              AND count(DISTINCT temperature) FILTER (humidity IS NOT NULL) > 1,
          {snap_to_zero("corr(temperature, humidity)")}, NULL) AS correlation
FROM {READINGS_WITH_TEMPERATURE} GROUP BY id, reading_date
HAVING count(*) >= 10 AND max(event_time) >= min(event_time) + INTERVAL 1 HOUR
"""
