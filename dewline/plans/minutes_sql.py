"""DuckDB SQL equivalents of the ``minutes``, ``late_merge`` and ``workspace`` plans."""

from dewline.operators.rules_sql import (
    METRICS,
    READINGS_WITH_ID,
    NULLABLE_METRICS,
    ROUNDED_METRICS,
    TIMESTAMPED_READINGS,
    ZERO_FILLED_READINGS,
    end_of,
    round_half_even,
    round_half_up,
    exact_median,
)

BACKFILLED_MINUTES = f"""
SELECT id, window_end, result_date, strftime(window_end, '%H:%M') AS time, type_name, avg_temperature, median_humidity
FROM (SELECT id, minute_end AS window_end, event_time::DATE AS result_date, {ROUNDED_METRICS}
      FROM {ZERO_FILLED_READINGS} GROUP BY ALL)
JOIN device_types USING (id)
"""

BACKFILLED_NULLABLE_MINUTES = f"""
SELECT id, window_end, result_date, strftime(window_end, '%H:%M') AS window_time, type_name,
       avg_temperature, median_humidity
FROM (SELECT id, minute_end AS window_end, event_time::DATE AS result_date, {NULLABLE_METRICS}
      FROM {TIMESTAMPED_READINGS} GROUP BY id, minute_end, result_date)
LEFT JOIN device_types USING (id)
"""

MINUTE_ACCUMULATORS = f"""
SELECT id, date_trunc('minute', event_time) AS window_start, minute_end AS window_end, count(*) AS reading_count,
       sum(temperature) AS temperature_sum, list(humidity ORDER BY humidity) AS humidities
FROM {ZERO_FILLED_READINGS} GROUP BY ALL
"""

HOURLY_METRICS = f"""
SELECT id, {end_of("hour")} AS window_end, count(DISTINCT minute_end)::INT AS minute_count, count(*) AS reading_count,
       {ROUNDED_METRICS}
FROM {ZERO_FILLED_READINGS} GROUP BY ALL
"""

VARIANT_DIFFERENCES = f"""
SELECT * FROM (
    SELECT id, minute_end AS window_end,
           {round_half_up("avg(coalesce(temperature, 0))", "count(*)")} AS avg_zeroed,
           {round_half_even("avg(temperature)", "count(temperature)")} AS avg_skipped,
           {round_half_up(exact_median("coalesce(humidity, 0)"))} AS median_zeroed,
           {round_half_even(exact_median("humidity"))} AS median_skipped,
           bool_or(temperature IS NULL OR humidity IS NULL) AS has_missing
    FROM {READINGS_WITH_ID} GROUP BY id, minute_end)
WHERE avg_zeroed <> avg_skipped OR median_zeroed <> median_skipped
"""

MERGED_MINUTES = f"""
SELECT id, minute_end AS window_end, count(*) AS reading_count, {METRICS},
       count(DISTINCT arrived_at::DATE)::INT AS revisions, max(arrived_at::DATE) AS last_loaded_on
FROM {ZERO_FILLED_READINGS} GROUP BY ALL
"""

DAILY_TYPE_REPORT = f"""
SELECT type_name, result_date, count(*) AS result_count, count(DISTINCT id) AS device_count,
       max(avg_temperature) AS highest_avg_temperature, min(median_humidity) AS lowest_median_humidity
FROM (SELECT id, minute_end, event_time::DATE AS result_date, {METRICS} FROM {ZERO_FILLED_READINGS} GROUP BY ALL)
JOIN device_types USING (id)
GROUP BY ALL
"""
