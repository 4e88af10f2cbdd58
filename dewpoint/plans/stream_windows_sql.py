"""DuckDB reference queries for the plans in `stream_windows`."""

from dewpoint.plans.shared_sql import (
    IS_COMPLETE,
    HOUR,
    MEAN_AND_MEDIAN,
    MINUTE,
    NAME_ASSIGNMENTS_CTE,
    NAMES_BY_DAY_CTE,
    SUMMARY_AGGREGATES,
    build_on_time_rows_cte,
    is_closed,
    readings,
    window_start,
)

STREAM_SUMMARY_LATE_DATA = f"""
WITH {readings(IS_COMPLETE)}, {build_on_time_rows_cte("used", MINUTE)}
SELECT {window_start(MINUTE)}, type_name, {SUMMARY_AGGREGATES} FROM counted JOIN device_types ON type_id = id
WHERE {is_closed("used", MINUTE)} GROUP BY ALL
"""

STREAM_DEDUPLICATED_SUMMARY = f"""
WITH {readings(IS_COMPLETE)}, {build_on_time_rows_cte("used", MINUTE)},
once AS (SELECT DISTINCT type_id, event_time, temperature, humidity FROM counted)
SELECT {window_start(MINUTE)}, type_name, {SUMMARY_AGGREGATES} FROM once JOIN device_types ON type_id = id
WHERE {is_closed("used", MINUTE)} GROUP BY ALL
"""

STREAM_CUSTOM_AGGREGATE = f"""
WITH {readings(IS_COMPLETE)}, {build_on_time_rows_cte("used", HOUR)}
SELECT {window_start(HOUR)}, type_name, count(*) AS readings,
       median(temperature) AS median_temperature, median(humidity) AS median_humidity
FROM counted JOIN device_types ON type_id = id
WHERE {is_closed("used", HOUR)} GROUP BY ALL
"""

STREAM_SQL_NAMED_AGGREGATE = f"""
WITH {readings(IS_COMPLETE)}, {build_on_time_rows_cte("used", MINUTE)},
minutes AS (
  SELECT {window_start(MINUTE)}, type_name, {SUMMARY_AGGREGATES},
         list(temperature ORDER BY temperature) FILTER (isfinite(temperature)) AS finite
  FROM counted JOIN device_types ON type_id = id
  WHERE {is_closed("used", MINUTE)} GROUP BY ALL
)
SELECT window_start, type_name, readings,
       list_avg(finite[len(finite) // 4 + 1 : -1 - len(finite) // 4]) AS trimmed_temperature,
       median_humidity
FROM minutes
"""

STREAM_SLIDING_SUMMARY = f"""
WITH {readings(IS_COMPLETE)},
copies AS (
  SELECT *, (event_time // {MINUTE} - age) * {MINUTE} AS start_ms, start_ms + 5 * {MINUTE} AS end_ms
  FROM named, range(5) AS ages(age)
)
SELECT epoch_ms(start_ms) AS window_start, epoch_ms(end_ms) AS window_end, type_name, {SUMMARY_AGGREGATES}
FROM copies WHERE end_ms <= (SELECT max(event_time) - 5000 FROM used) GROUP BY ALL
"""

STREAM_HOURLY_PEAKS = f"""
WITH {readings(IS_COMPLETE)},
minute_results AS (
  SELECT {window_start(HOUR)}, event_time // {MINUTE} AS minute_no, type_name, {MEAN_AND_MEDIAN}
  FROM named WHERE {is_closed("used", HOUR)} GROUP BY ALL
)
SELECT window_start, type_name, count(*) AS minutes, min(avg_temperature) AS min_avg_temperature,
       max(avg_temperature) AS max_avg_temperature, max(median_humidity) AS max_median_humidity
FROM minute_results GROUP BY ALL
"""

STREAM_SUMMARY_DIMENSION_REFRESH = f"""
WITH {readings(IS_COMPLETE)}, {NAME_ASSIGNMENTS_CTE}, {build_on_time_rows_cte("used", MINUTE)}, {NAMES_BY_DAY_CTE}
SELECT {window_start(MINUTE)}, type_name, {SUMMARY_AGGREGATES} FROM named_by_day
WHERE {is_closed("used", MINUTE)} GROUP BY ALL
"""

STREAM_SUMMARY_DRAIN = f"""
WITH {readings(IS_COMPLETE)},
marked AS (SELECT *, NOT {is_closed("used", MINUTE)} AS drained FROM named)
SELECT {window_start(MINUTE)}, type_name, {SUMMARY_AGGREGATES}, drained FROM marked GROUP BY ALL
"""

STREAM_LIVE_HOURLY_UPSERT = f"""
WITH {readings(IS_COMPLETE)}, {build_on_time_rows_cte("used", HOUR, delay=6 * HOUR)}
SELECT {window_start(HOUR)}, type_name, {SUMMARY_AGGREGATES}
FROM counted JOIN device_types ON type_id = id GROUP BY ALL
"""

STREAM_SQL_EXTREMES = f"""
WITH {readings(IS_COMPLETE)}
SELECT {window_start(MINUTE)}, type_name, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM named WHERE {is_closed("used", MINUTE)} GROUP BY ALL
"""

STREAM_ACTIVITY_SESSIONS = f"""
WITH {readings(IS_COMPLETE)},
gaps AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY type_id ORDER BY event_time) AS gap
  FROM used
), numbered AS (
  SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY type_id ORDER BY event_time) AS burst
  FROM gaps
)
SELECT type_id, epoch_ms(min(event_time)) AS session_start,
       epoch_ms(max(event_time) + 60000) AS session_end, {SUMMARY_AGGREGATES}
FROM numbered GROUP BY type_id, burst
HAVING max(event_time) + 60000 <= (SELECT max(event_time) - 5000 FROM used)
"""
