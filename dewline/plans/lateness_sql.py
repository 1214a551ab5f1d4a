"""DuckDB SQL equivalents of the ``lateness`` plans."""

from dewline.operators.rules_sql import (
    READINGS_WITH_ID,
    ROUNDED_METRICS,
    TIMESTAMPED_READINGS,
    ZERO_DEFAULTS,
    decoded,
    exact_median,
)

_EARLIER_ARRIVALS = (
    "ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_ARRIVALS = f"(SELECT *, max(event_time) OVER ({_EARLIER_ARRIVALS}) AS newest_before FROM {TIMESTAMPED_READINGS})"

LATE_READINGS = f"""
SELECT id, event_time, arrived_at, minute_end AS window_end, newest_before - INTERVAL 5 SECOND AS watermark
FROM {_ARRIVALS} WHERE minute_end <= watermark
"""

LOSSES_BY_DELAY = f"""
WITH delays AS (SELECT unnest([0, 5, 15, 30, 60, 300, 3600, 86400]) AS delay_seconds),
minutes AS (
    SELECT delay_seconds, count(*) AS readings,
           count(*) FILTER (newest_before >= minute_end + to_seconds(delay_seconds)) AS late
    FROM (SELECT *, unnest((SELECT list(delay_seconds) FROM delays)) AS delay_seconds FROM {_ARRIVALS})
    GROUP BY delay_seconds, coalesce(id, 0), minute_end
)
SELECT delay_seconds, coalesce(sum(readings), 0)::BIGINT AS reading_count, coalesce(sum(late), 0)::BIGINT AS late_count,
       count(*) FILTER (late > 0) AS affected_minutes, count(*) FILTER (late = readings) AS lost_minutes
FROM delays LEFT JOIN minutes USING (delay_seconds)
GROUP BY delay_seconds
"""

CLOSE_LATENCIES = f"""
WITH closers AS (
    SELECT DISTINCT event_time AS time, min(arrived_at) OVER (ORDER BY event_time DESC) AS closed_at FROM {TIMESTAMPED_READINGS}
)
SELECT minute_end AS window_end, closed_at, epoch_us(closed_at) - epoch_us(minute_end) AS latency_us,
       count(*) FILTER (closed_at IS NULL OR arrived_at <= closed_at) AS on_time_count,
       count(*) FILTER (arrived_at > closed_at) AS late_count
FROM {TIMESTAMPED_READINGS} rows ASOF LEFT JOIN closers ON rows.minute_end + INTERVAL 5 SECOND <= closers.time
GROUP BY minute_end, closed_at
"""

LIVE_AND_COMPLETE_METRICS = f"""
WITH arrivals AS (
    SELECT * REPLACE ({ZERO_DEFAULTS}), coalesce(newest_before >= minute_end + INTERVAL 5 SECOND, false) AS late
    FROM {_ARRIVALS}
)
SELECT complete.*, live.avg_temperature AS live_avg_temperature, live.median_humidity AS live_median_humidity
FROM (SELECT id, minute_end AS window_end, count(*) AS reading_count, count(*) FILTER (late) AS late_count,
             {ROUNDED_METRICS}
      FROM arrivals GROUP BY ALL) complete
LEFT JOIN (SELECT id, minute_end AS window_end, {ROUNDED_METRICS} FROM arrivals WHERE NOT late GROUP BY ALL) live
    USING (id, window_end)
WHERE late_count > 0
"""

PARTITION_CLOSE_TIMES = f"""
WITH valid AS (SELECT * FROM {decoded(False)} WHERE reason IS NULL),
passages AS (
    SELECT DISTINCT partition_id, event_time,
           min(arrived_at) OVER (PARTITION BY partition_id ORDER BY event_time DESC) AS passed_at
    FROM valid
), asked AS (
    SELECT window_end, unnest((SELECT list(DISTINCT partition_id) FROM valid)) AS asked_id
    FROM (SELECT DISTINCT minute_end AS window_end FROM valid)
)
SELECT window_end, min(passed_at) OVER (PARTITION BY window_end) AS first_passed_at, passed_at AS all_passed_at,
       epoch_us(passed_at) - epoch_us(first_passed_at) AS holdup_us, asked_id AS slowest_partition
FROM asked ASOF LEFT JOIN passages ON asked_id = partition_id AND window_end + INTERVAL 5 SECOND <= event_time
QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY passed_at DESC NULLS FIRST, asked_id DESC) = 1
"""

DELAY_PROFILES = f"""
SELECT id, count(*) AS reading_count, min(delay) AS min_delay_us, {exact_median("delay")} AS median_delay_us,
       max(delay) AS max_delay_us, count(*) FILTER (delay < 0) AS ahead_count,
       count(*) FILTER (newest_before > event_time) AS out_of_order_count
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(event_time) AS delay,
             max(event_time) OVER (PARTITION BY id {_EARLIER_ARRIVALS}) AS newest_before
      FROM {READINGS_WITH_ID})
GROUP BY id
"""
