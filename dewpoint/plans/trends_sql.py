"""DuckDB reference queries for the plans in `trends`."""

from dewpoint.plans.shared_sql import (
    DAY,
    EVENT_DATE,
    HOUR,
    IS_MEASURABLE,
    MINUTE,
    SUMMARY_AGGREGATES,
    readings,
    window_start,
)

_MINUTE_RESULTS_CTE = f"""{readings(IS_MEASURABLE)},
minute_results AS MATERIALIZED (
  SELECT {window_start(MINUTE)}, event_time // {MINUTE} AS minute_no, type_name, {SUMMARY_AGGREGATES}
  FROM named GROUP BY ALL
)"""

_HOUR_RESULTS_CTE = f"""{readings(IS_MEASURABLE)},
hour_results AS MATERIALIZED (
  SELECT {window_start(HOUR)}, type_name, avg(temperature) AS avg_temperature,
         median(temperature) AS median_temperature
  FROM named GROUP BY ALL
)"""

DAILY_PERCENTILES = f"""
WITH {readings(IS_MEASURABLE)}
SELECT {EVENT_DATE}, type_name, measure, count(*) AS readings,
       quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.95) AS p95
FROM named UNPIVOT (value FOR measure IN (temperature, humidity)) GROUP BY ALL
"""

DAILY_HUMIDITY_DRIFT = f"""
WITH {readings(IS_MEASURABLE)},
dated AS (SELECT {EVENT_DATE}, type_name, humidity FROM named),
both_days AS (
  SELECT *, true AS today FROM dated
  UNION ALL SELECT event_date + 1, type_name, humidity, false FROM dated
), shares AS (
  SELECT event_date, type_name,
         count(*) FILTER (today) OVER whole AS readings,
         count(*) FILTER (NOT today) OVER whole AS previous_readings,
         count(*) FILTER (today) OVER so_far / readings
           - count(*) FILTER (NOT today) OVER so_far / previous_readings AS gap
  FROM both_days
  WINDOW whole AS (PARTITION BY event_date, type_name),
         so_far AS (PARTITION BY event_date, type_name ORDER BY humidity)
)
SELECT event_date, type_name, readings, previous_readings, max(abs(gap)) AS drift
FROM shares WHERE readings > 0 AND previous_readings > 0 GROUP BY ALL
"""

FILLED_MINUTE_SERIES = f"""
WITH {_MINUTE_RESULTS_CTE},
holes AS (
  SELECT *, lead(minute_no) OVER (PARTITION BY type_name ORDER BY minute_no) - minute_no - 1 AS hole
  FROM minute_results
)
SELECT epoch_ms((minute_no + age) * {MINUTE}) AS window_start, type_name,
       CAST(age AS INTEGER) AS age_minutes, avg_temperature, median_humidity
FROM holes, range(16) AS ages(age) WHERE age = 0 OR (age <= hole AND hole <= 15)
"""

SMOOTHED_TEMPERATURE = f"""
WITH RECURSIVE {_MINUTE_RESULTS_CTE},
steps AS MATERIALIZED (
  SELECT *, row_number() OVER timeline AS step,
         pow(0.5, (minute_no - lag(minute_no) OVER timeline) / 10) AS kept
  FROM minute_results WINDOW timeline AS (PARTITION BY type_name ORDER BY minute_no)
), smoothing AS (
  SELECT type_name, step, avg_temperature AS smoothed FROM steps WHERE step = 1
  UNION ALL
  SELECT s.type_name, s.step, kept * smoothed + (1 - kept) * avg_temperature
  FROM smoothing p JOIN steps s ON s.type_name = p.type_name AND s.step = p.step + 1
)
SELECT window_start, type_name, avg_temperature, smoothed
FROM steps JOIN smoothing USING (type_name, step)
"""

MOST_HUMID_MINUTES = f"""
WITH {_MINUTE_RESULTS_CTE}
SELECT CAST(window_start AS DATE) AS event_date, type_name,
       CAST(row_number() OVER (PARTITION BY event_date, type_name
            ORDER BY round(median_humidity, 6) DESC, window_start) AS INTEGER) AS place,
       window_start, readings, median_humidity
FROM minute_results QUALIFY place <= 3
"""

HUMID_EPISODES = f"""
WITH {_MINUTE_RESULTS_CTE},
humid AS (
  SELECT *, minute_no - row_number() OVER (PARTITION BY type_name ORDER BY minute_no) AS episode
  FROM minute_results WHERE round(median_humidity, 6) > 80
)
SELECT type_name, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 1 MINUTE AS episode_end, count(*) AS minutes,
       CAST(sum(readings) AS BIGINT) AS readings, max(median_humidity) AS peak_humidity
FROM humid GROUP BY type_name, episode HAVING count(*) >= 3
"""

CONDENSATION_RISK = f"""
WITH {readings(IS_MEASURABLE)},
dew_points AS (
  SELECT *, CASE WHEN temperature BETWEEN -45 AND 60 AND humidity > 0 AND humidity <= 100
            THEN ln(humidity / 100) + 17.62 * temperature / (243.12 + temperature) END AS vapour,
         243.12 * vapour / (17.62 - vapour) AS dew_point
  FROM named
)
SELECT {window_start(HOUR)}, type_name, count(*) AS readings,
       count(*) - count(dew_point) AS out_of_range,
       count(*) FILTER (temperature - dew_point < 2) AS at_risk,
       avg(dew_point) AS avg_dew_point, min(temperature - dew_point) AS least_margin
FROM dew_points GROUP BY ALL
"""

TIME_WEIGHTED_TEMPERATURE = f"""
WITH {readings(IS_MEASURABLE)},
holds AS (
  SELECT type_id, event_time, arg_max(temperature, reading_id) AS temperature,
         least(lead(event_time) OVER (PARTITION BY type_id ORDER BY event_time),
               event_time + 10 * {MINUTE}) AS held_until
  FROM used GROUP BY type_id, event_time
), parts AS (
  SELECT *, (event_time // {DAY} + days_on) * {DAY} AS midnight,
         least(held_until, midnight + {DAY}) - greatest(event_time, midnight) AS held
  FROM holds, range(2) AS offsets(days_on)
)
SELECT CAST(epoch_ms(midnight) AS DATE) AS event_date, type_id,
       CAST(sum(held) AS BIGINT) AS covered_ms,
       sum(held * temperature) / sum(held) AS weighted_temperature
FROM parts WHERE held > 0 GROUP BY ALL
"""

TYPE_PAIR_CORRELATION = f"""
WITH {_HOUR_RESULTS_CTE},
paired AS (
  SELECT a.type_name AS name_a, b.type_name AS name_b,
         a.avg_temperature AS x, b.avg_temperature AS y
  FROM hour_results a JOIN hour_results b USING (window_start) WHERE a.type_name < b.type_name
)
SELECT name_a, name_b, count(*) AS shared_hours,
       if(least(max(x) - min(x), max(y) - min(y)) < 1e-9, NULL, corr(x, y)) AS correlation
FROM paired GROUP BY ALL HAVING count(*) >= 12
"""

TEMPERATURE_LEVEL_SHIFT = f"""
WITH {_HOUR_RESULTS_CTE},
cuts AS (
  SELECT type_name, window_start AS shift_at,
         count(*) OVER earlier AS n_before, count(*) OVER later AS n_after,
         avg(median_temperature) OVER earlier AS level_before,
         avg(median_temperature) OVER later AS level_after,
         n_before * var_pop(median_temperature) OVER earlier
           + n_after * var_pop(median_temperature) OVER later AS deviation
  FROM hour_results
  WINDOW earlier AS (PARTITION BY type_name ORDER BY window_start
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         later AS (PARTITION BY type_name ORDER BY window_start DESC)
), best AS (
  SELECT * FROM cuts WHERE n_before >= 3 AND n_after >= 3 AND n_before + n_after >= 12
  QUALIFY deviation <= min(deviation) OVER (PARTITION BY type_name) + 1e-6
)
SELECT type_name, n_before + n_after AS hours, shift_at, level_before, level_after
FROM best QUALIFY shift_at = min(shift_at) OVER (PARTITION BY type_name)
"""

_MEDIAN_POLISH_CTE = ",".join(f"""
sweep_{sweep + 1} AS (
  SELECT * REPLACE (median(median_temperature - level) OVER (PARTITION BY window_start) AS effect)
  FROM (
    SELECT * REPLACE (median(median_temperature - effect) OVER (PARTITION BY type_name) AS level)
    FROM sweep_{sweep}
  )
)""" for sweep in range(10))

TYPE_HOUR_MEDIAN_POLISH = f"""
WITH {_HOUR_RESULTS_CTE},
sweep_0 AS (SELECT *, 0 AS level, 0 AS effect FROM hour_results), {_MEDIAN_POLISH_CTE}
SELECT window_start, type_name, median_temperature, level + effect AS expected_temperature
FROM sweep_10
"""
