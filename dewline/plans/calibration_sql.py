"""DuckDB SQL equivalents of the ``calibration`` queries."""

from dewline.operators.rules_sql import (
    HOURLY_MEDIANS,
    READINGS_WITH_TEMPERATURE,
    TYPES,
    snap_to_zero,
)

_HOURLY_MEDIANS_WITH_TYPE = f"(SELECT * FROM {HOURLY_MEDIANS} JOIN {TYPES} USING (id) WHERE type_name IS NOT NULL)"

CLIPPED_BASELINES = f"""
WITH RECURSIVE kept AS (
    SELECT 0 AS pass, id, temperature FROM {READINGS_WITH_TEMPERATURE}
    UNION ALL
    SELECT pass + 1, id, temperature FROM kept WHERE pass < 10
    WINDOW device AS (PARTITION BY id)
    QUALIFY abs(temperature - avg(temperature) OVER device) <= 3 * stddev_pop(temperature) OVER device + 1e-9
), passes AS (
    SELECT pass, id, count(*) AS size, avg(temperature) AS mean, stddev_pop(temperature) AS deviation
    FROM kept GROUP BY ALL
)
SELECT id, max(size) AS reading_count, min(size) AS kept_count, (count(DISTINCT size) - 1)::INT AS rounds,
       {snap_to_zero("arg_max(mean, pass)")} AS baseline, {snap_to_zero("arg_max(deviation, pass)")} AS spread
FROM passes GROUP BY id
"""

PEER_OUTLIERS = f"""
SELECT id, window_end, type_name, median AS device_median, peer_median, peer_count,
       0.6745 * (median - peer_median) / spread AS score
FROM (SELECT *, median(abs(median - peer_median)) OVER (PARTITION BY type_name, window_end) AS spread
      FROM (SELECT *, median(median) OVER peers AS peer_median, count(*) OVER peers AS peer_count
            FROM {_HOURLY_MEDIANS_WITH_TYPE} WINDOW peers AS (PARTITION BY type_name, window_end)))
WHERE peer_count >= 5 AND spread > 1e-9 AND abs(score) > 3.5
"""

SENSOR_OFFSETS = f"""
WITH RECURSIVE fits AS (
    SELECT 0 AS pass, id, type_name, window_end, median, 0::DOUBLE AS bias FROM {_HOURLY_MEDIANS_WITH_TYPE}
    UNION ALL
    SELECT pass + 1, id, type_name, window_end, median, avg(median - level) OVER (PARTITION BY id)
    FROM (SELECT *, avg(median - bias) OVER (PARTITION BY type_name, window_end) AS level FROM fits WHERE pass < 10)
)
SELECT id, type_name, count(*) AS hour_count, {snap_to_zero("any_value(bias)")} AS temperature_offset
FROM fits WHERE pass = 10 GROUP BY id, type_name
"""

# Each row of ``parts`` is a segment of one device's hourly series. Right-hand segments also carry their change point.
CHANGE_POINTS = f"""
WITH RECURSIVE hours AS (SELECT * FROM {HOURLY_MEDIANS}),
parts AS (
    SELECT id, 0 AS depth, min(window_end) AS first_end, max(window_end) AS last_end,
           NULL::DOUBLE AS mean_before, NULL::DOUBLE AS mean_after
    FROM hours GROUP BY id
    UNION ALL
    SELECT id, depth + 1, unnest([first_end, window_end]), unnest([window_end - INTERVAL 1 HOUR, last_end]),
           unnest([NULL, left_mean]), unnest([NULL, right_mean])
    FROM (
        SELECT * FROM (
            SELECT * FROM (
                SELECT id, depth, first_end, last_end, window_end,
                       avg(median) OVER lefts AS left_mean, avg(median) OVER rights AS right_mean,
                       var_pop(median) OVER lefts * count(*) OVER lefts
                           + var_pop(median) OVER rights * count(*) OVER rights AS cost
                FROM parts JOIN hours USING (id) WHERE window_end BETWEEN first_end AND last_end
                WINDOW part AS (PARTITION BY id, first_end ORDER BY window_end),
                       lefts AS (part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                       rights AS (part ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                QUALIFY count(*) OVER lefts >= 6 AND count(*) OVER rights >= 6)
            QUALIFY cost <= min(cost) OVER (PARTITION BY id, first_end) + 1e-9)
        QUALIFY row_number() OVER (PARTITION BY id, first_end ORDER BY window_end) = 1)
    WHERE abs(left_mean - right_mean) > 3 + 1e-9
)
SELECT id, first_end - INTERVAL 1 HOUR AS change_time, depth, mean_before, mean_after
FROM parts WHERE mean_before IS NOT NULL
"""
