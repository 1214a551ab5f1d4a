"""DuckDB SQL equivalents of the ``climate`` queries."""

from dewline.operators.rules_sql import READINGS_WITH_TEMPERATURE

_PLAUSIBLE_READINGS = f"(SELECT *, event_time::DATE AS reading_date FROM {READINGS_WITH_TEMPERATURE} WHERE temperature BETWEEN -60 AND 80)"

DEW_MARGINS = f"""
WITH points AS (
    SELECT *, ln(humidity / 100) + 17.62 * temperature / (243.12 + temperature) AS exponent,
           243.12 * exponent / (17.62 - exponent) AS dew_point
    FROM {_PLAUSIBLE_READINGS} WHERE humidity > 0 AND humidity <= 100
)
SELECT id, reading_date, count(*) AS minute_count, avg(dew_point) AS avg_dew_point, min(margin) AS min_margin,
       count(*) FILTER (margin < 3) AS risk_minutes
FROM (SELECT id, reading_date, minute_end, avg(dew_point) AS dew_point, avg(temperature - dew_point) AS margin
      FROM points GROUP BY ALL)
GROUP BY ALL
"""

KINETIC_MEANS = f"""
SELECT id, reading_date, count(*) AS minute_count, avg(mean) AS avg_temperature,
       -10000 / ln(avg(exp(-10000 / (mean + 273.15)))) - 273.15 AS kinetic_temperature
FROM (SELECT id, reading_date, minute_end, avg(temperature) AS mean FROM {_PLAUSIBLE_READINGS} GROUP BY ALL)
GROUP BY ALL
"""
