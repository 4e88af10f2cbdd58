"""DuckDB reference queries for the plans in `monitoring`."""

from dewpoint.plans.shared_sql import (
    ARRIVAL_DAY,
    IS_COMPLETE,
    IS_MEASURABLE,
    MINUTE,
    readings,
    to_utc,
)

STREAM_LATEST_READING = f"""
WITH {readings(IS_COMPLETE)}
SELECT type_id, type_name, reading_id, event_time, temperature, humidity,
       count(*) OVER (PARTITION BY type_id) AS readings
FROM used LEFT JOIN device_types ON type_id = id
QUALIFY row_number() OVER (PARTITION BY type_id ORDER BY event_time DESC, reading_id DESC) = 1
"""

STREAM_SILENCE_ALERTS = f"""
WITH {readings(IS_COMPLETE)},
neighbours AS (
  SELECT *, lead(event_time) OVER (PARTITION BY type_id ORDER BY event_time) AS next_time FROM named
)
SELECT type_id, epoch_ms(event_time) AS silent_since, epoch_ms(next_time) AS resumed_at
FROM neighbours
WHERE coalesce(next_time, (SELECT max(event_time) - 5000 FROM used)) - event_time > {15 * MINUTE}
"""

STREAM_HUMIDITY_ALARMS = f"""
WITH {readings(IS_MEASURABLE)}
SELECT reading_id, type_id, {to_utc("received_at")} AS received_at, humidity,
       humidity >= 90 AS alarm_on
FROM used WHERE humidity >= 90 OR humidity <= 80
QUALIFY alarm_on <> lag(alarm_on, 1, false)
  OVER (PARTITION BY type_id ORDER BY used.received_at, reading_id)
"""

STREAM_ANOMALY_SCORES = f"""
WITH {readings(IS_MEASURABLE)},
split AS (
  SELECT *, {ARRIVAL_DAY} < (SELECT max({ARRIVAL_DAY}) FROM sensor_readings) AS trains FROM named
), models AS (
  SELECT type_name, avg(temperature) AS mean_t, avg(humidity) AS mean_h, var_pop(temperature) AS tt,
         var_pop(humidity) AS hh, covar_pop(temperature, humidity) AS th
  FROM split WHERE trains GROUP BY ALL HAVING count(*) >= 30 AND tt * hh - th * th > 1e-9
), offsets AS (
  SELECT *, temperature - mean_t AS t, humidity - mean_h AS h
  FROM split JOIN models USING (type_name) WHERE NOT trains
)
SELECT reading_id, type_name,
       (hh * t * t - 2 * th * t * h + tt * h * h) / (tt * hh - th * th) AS score
FROM offsets WHERE score > 13.8
"""
