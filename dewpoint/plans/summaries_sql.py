"""DuckDB reference queries for the plans in `summaries`."""

from dewpoint.plans.shared_sql import (
    ARRIVAL_DAY,
    IS_COMPLETE,
    DAY,
    HOUR,
    HAS_VALID_KEYS,
    MEAN_AND_MEDIAN,
    IS_MEASURABLE,
    MINUTE,
    RECEIVED_MS,
    SUMMARY_AGGREGATES,
    WINDOW_TIME,
    readings,
    window_start,
)

MINUTE_SUMMARY = f"""
WITH {readings(IS_COMPLETE)}
SELECT {window_start(MINUTE)}, {WINDOW_TIME}, type_name, {SUMMARY_AGGREGATES} FROM named GROUP BY ALL
"""

ENRICH_READINGS = f"""
SELECT reading_id, epoch_ms(event_time) AS ts_event, type_name, temperature, humidity
FROM sensor_readings LEFT JOIN device_types ON type_id = id WHERE {IS_COMPLETE}
"""

SQL_VIEW_SUMMARY = f"""
WITH {readings(IS_COMPLETE)}
SELECT {window_start(MINUTE)}, {WINDOW_TIME}, type_name, {MEAN_AND_MEDIAN} FROM named GROUP BY ALL
"""

CUSTOM_AGGREGATE_MEDIAN = f"""
WITH {readings(HAS_VALID_KEYS)}
SELECT {window_start(HOUR)}, type_name, avg(temperature) AS avg_temperature,
       median(temperature) AS median_temperature, median(humidity) AS median_humidity
FROM named GROUP BY ALL
"""

MEDIAN_MERGE_HOURLY = f"""
WITH {readings(HAS_VALID_KEYS)}
SELECT {window_start(HOUR)}, type_name,
       count(DISTINCT event_time // {MINUTE}) FILTER (humidity IS NOT NULL) AS minutes,
       count(humidity) AS humidity_values, median(humidity) AS median_humidity
FROM named GROUP BY ALL
"""

SUMMARY_ROLLUP_LEVELS = f"""
WITH {readings(IS_MEASURABLE)},
levels(resolution, width) AS (
  VALUES ('quarter_hour', {15 * MINUTE}), ('hour', {HOUR}), ('day', {DAY})
)
SELECT resolution, epoch_ms(event_time // width * width) AS window_start, type_name, {SUMMARY_AGGREGATES},
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM named, levels GROUP BY ALL
"""

INCREMENTAL_SUMMARY_MERGE = f"""
WITH {readings(IS_COMPLETE)}
SELECT {window_start(MINUTE)}, type_name, {SUMMARY_AGGREGATES}, count(DISTINCT {ARRIVAL_DAY}) AS loads,
       CAST(epoch_ms(max({RECEIVED_MS})) AS DATE) AS last_load
FROM named GROUP BY ALL
"""

TIME_OF_DAY_PROFILE = f"""
WITH {readings(IS_MEASURABLE)}
SELECT {WINDOW_TIME}, type_name, count(DISTINCT event_time // {DAY}) AS days, {SUMMARY_AGGREGATES}
FROM named GROUP BY ALL
"""

TRAILING_HOUR_SUMMARY = f"""
WITH {readings(IS_MEASURABLE)}
SELECT epoch_ms((event_time // {MINUTE} + age) * {MINUTE}) AS window_start, type_name, {SUMMARY_AGGREGATES}
FROM named, range(60) AS ages(age) GROUP BY ALL HAVING min(age) = 0
"""
