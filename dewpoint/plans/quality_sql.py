"""DuckDB reference queries for the plans in `quality`."""

from dewpoint.plans.shared_sql import (
    IS_COMPLETE,
    DAY,
    HOUR,
    IS_MEASURABLE,
    RECEIVED_DATE,
    RECEIVED_MS,
    readings,
    to_utc,
)

READING_QUALITY_PROFILE = f"""
WITH checks AS (
  SELECT {RECEIVED_DATE}, unnest(map_entries(MAP {{
    'null_type_id': type_id IS NULL,
    'null_event_time': event_time IS NULL,
    'null_temperature': temperature IS NULL,
    'null_humidity': humidity IS NULL,
    'reserved_type_id': type_id = -1,
    'unlisted_type_id': type_id <> -1 AND id IS NULL,
    'bad_event_time': event_time NOT BETWEEN 0 AND 253402300799999,
    'non_finite_measure': NOT isfinite(temperature) OR NOT isfinite(humidity),
    'humidity_out_of_range': isfinite(humidity) AND humidity NOT BETWEEN 0 AND 100
  }})) AS outcome
  FROM sensor_readings LEFT JOIN device_types ON type_id = id
)
SELECT received_date, outcome.key AS check_name, count(*) FILTER (outcome.value) AS failed,
       count(*) AS readings
FROM checks GROUP BY ALL
"""

CLOCK_FAULT_REPORT = f"""
SELECT type_id, CASE
    WHEN abs(event_time / 1e6 - {RECEIVED_MS}) <= {30 * DAY} THEN 'nanoseconds'
    WHEN abs(event_time / 1e3 - {RECEIVED_MS}) <= {30 * DAY} THEN 'microseconds'
    WHEN abs(event_time * 1e3 - {RECEIVED_MS}) <= {30 * DAY} THEN 'seconds'
    WHEN event_time < {365 * DAY} THEN 'reset'
    WHEN event_time > {RECEIVED_MS} THEN 'ahead' ELSE 'behind' END AS fault,
  count(*) AS readings,
  min({to_utc("received_at")}) AS first_received, max({to_utc("received_at")}) AS last_received,
  min(({RECEIVED_MS} - event_time::DOUBLE) / 1000) AS least_lag,
  max(({RECEIVED_MS} - event_time::DOUBLE) / 1000) AS greatest_lag
FROM sensor_readings
WHERE type_id <> -1 AND event_time NOT BETWEEN {RECEIVED_MS} - 900000 AND {RECEIVED_MS} + 5000
GROUP BY ALL
"""

RESENT_READINGS = f"""
WITH {readings(IS_COMPLETE)}
SELECT first(reading_id ORDER BY received_at, reading_id) AS first_reading_id, type_id, event_time,
       count(*) AS copies,
       min({to_utc("received_at")}) AS first_received, max({to_utc("received_at")}) AS last_received
FROM used GROUP BY type_id, event_time, temperature, humidity HAVING count(*) > 1
"""

FLATLINE_RUNS = f"""
WITH {readings(IS_MEASURABLE)},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY type_id ORDER BY event_time, reading_id)
          - row_number() OVER (PARTITION BY type_id, temperature, humidity
                               ORDER BY event_time, reading_id) AS run
  FROM used
)
SELECT first(reading_id ORDER BY event_time, reading_id) AS first_reading_id, type_id,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(*) AS readings, temperature, humidity
FROM numbered GROUP BY type_id, temperature, humidity, run HAVING count(*) >= 10
"""

TEMPERATURE_OUTLIERS = f"""
WITH {readings(IS_MEASURABLE)},
centred AS (
  SELECT *, median(temperature) OVER hourly AS median_temperature FROM named
  WINDOW hourly AS (PARTITION BY event_time // {HOUR}, type_name)
  QUALIFY count(*) OVER hourly >= 10
), scaled AS (
  SELECT *, median(abs(temperature - median_temperature))
              OVER (PARTITION BY event_time // {HOUR}, type_name) AS spread
  FROM centred
)
SELECT reading_id, type_name, temperature, median_temperature,
       0.6745 * (temperature - median_temperature) / spread AS score
FROM scaled WHERE spread > 0 AND abs(score) > 3.5
"""
