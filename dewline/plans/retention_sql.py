"""DuckDB SQL equivalent of the ``retention`` plan."""

from dewline.operators.rules_sql import READINGS, TIMESTAMPED_READINGS, snap_to_zero

TIERED_DAYS = f"""
SELECT id, event_time::DATE AS event_date,
       if(event_date < (SELECT max(arrived_at)::DATE - 1 FROM {READINGS}), 'summary', 'raw') AS tier,
       if(event_date < (SELECT max(arrived_at)::DATE - 1 FROM {READINGS}), count(DISTINCT hour(event_time)), count(*))
           AS stored_rows,
       count(*) AS reading_count, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       {snap_to_zero("avg(temperature)")} AS avg_temperature, {snap_to_zero("avg(humidity)")} AS avg_humidity
FROM {TIMESTAMPED_READINGS} GROUP BY id, event_date
"""
