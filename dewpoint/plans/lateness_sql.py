"""DuckDB reference queries for the plans in `lateness`."""

from dewpoint.plans.shared_sql import (
    IS_COMPLETE,
    MINUTE,
    RECEIVED_DATE,
    RECEIVED_MS,
    readings,
    to_utc,
    window_end_ms,
    window_start,
)

_ARRIVALS_CTE = f"""{readings(IS_COMPLETE)},
arrivals AS (
  SELECT *, {window_end_ms(MINUTE)} AS minute_end,
         max(event_time) OVER (ORDER BY received_at, reading_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest,
         coalesce(minute_end <= newest - 5000, false) AS late
  FROM used
), leaders AS (SELECT * FROM arrivals WHERE newest IS NULL OR event_time > newest)"""

LATE_READING_AUDIT = f"""
WITH {_ARRIVALS_CTE}
SELECT reading_id, type_id, event_time, newest - 5000 AS watermark_ms,
       watermark_ms - minute_end AS late_by_ms
FROM arrivals WHERE late
"""

LATE_DATA_CORRECTIONS = f"""
WITH {_ARRIVALS_CTE}
SELECT {window_start(MINUTE)}, type_name,
       count(*) FILTER (NOT late) AS on_time_readings, count(*) FILTER (late) AS late_readings,
       avg(temperature) FILTER (NOT late) AS published_avg,
       median(humidity) FILTER (NOT late) AS published_median,
       avg(temperature) AS corrected_avg, median(humidity) AS corrected_median
FROM arrivals JOIN device_types ON type_id = id GROUP BY ALL HAVING bool_or(late)
"""

WATERMARK_DELAY_SWEEP = f"""
WITH {_ARRIVALS_CTE},
delays AS (SELECT unnest([0, 5, 15, 60, 300, 3600, 86400]) AS delay_seconds)
SELECT delay_seconds, count(reading_id) AS late_readings,
       count(reading_id) / (SELECT nullif(count(*), 0) FROM used) AS late_share,
       count(DISTINCT minute_end) AS minutes_affected
FROM delays LEFT JOIN arrivals ON 1000 * delay_seconds <= newest - minute_end
GROUP BY delay_seconds
"""

WINDOW_CLOSE_LATENCY = f"""
WITH {_ARRIVALS_CTE}, ends AS (SELECT DISTINCT minute_end AS end_ms FROM arrivals)
SELECT epoch_ms(end_ms - {MINUTE}) AS window_start, reading_id AS closed_by,
       {to_utc("received_at")} AS closed_at, {RECEIVED_MS} - end_ms AS latency_ms
FROM ends ASOF LEFT JOIN leaders ON end_ms + 5000 <= event_time
"""

WATERMARK_JUMP_CULPRITS = f"""
WITH {_ARRIVALS_CTE},
losses AS (SELECT newest AS event_time, count(*) AS lost FROM arrivals WHERE late GROUP BY newest)
SELECT reading_id, type_id, event_time - {RECEIVED_MS} AS ahead_ms,
       coalesce(lost, 0) AS late_readings
FROM leaders LEFT JOIN losses USING (event_time) WHERE ahead_ms > 5000
"""

ARRIVAL_LAG_PROFILE = f"""
WITH {readings(IS_COMPLETE)},
sorted_lags AS (
  SELECT {RECEIVED_DATE}, type_id, count(*) AS readings,
         list_sort(list({RECEIVED_MS} - event_time)) AS lags,
         count(*) FILTER ({RECEIVED_MS} - event_time > 5000) AS over_delay
  FROM used GROUP BY ALL
)
SELECT received_date, type_id, readings, lags[1] AS min_lag_ms,
       lags[(readings + 1) // 2] AS p50_lag_ms, lags[(99 * readings + 99) // 100] AS p99_lag_ms,
       lags[readings] AS max_lag_ms, over_delay
FROM sorted_lags
"""
