"""DuckDB reference queries for the plans in `withdrawals`."""

from dewpoint.plans.shared_sql import (
    IS_COMPLETE,
    HOUR,
    HAS_VALID_KEYS,
    MINUTE,
    readings,
    to_utc,
    window_start,
)

_READING_FIELDS = "type_id, event_time, temperature, humidity"
_WITHDRAWN_CTE = f"""
withdrawn AS (
  SELECT * FROM reading_withdrawals JOIN device_types ON type_id = id
  WHERE {HAS_VALID_KEYS} AND NOT isnan(humidity)
)"""


def _build_remaining_medians_query(window_ms: int) -> str:
    """Build the final median query. Requires per-humidity removal counts in `removals.taken`."""
    return f"""
copies AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, type_name, humidity) AS copy_no
  FROM (SELECT {window_start(window_ms)}, type_name, humidity FROM named)
), marked AS (
  SELECT *, copy_no > coalesce(taken, 0) AS stays
  FROM copies LEFT JOIN removals USING (window_start, type_name, humidity)
)
SELECT window_start, type_name, count(humidity) FILTER (NOT stays) AS removed,
       count(humidity) FILTER (stays) AS remaining,
       median(humidity) FILTER (stays) AS median_humidity
FROM marked GROUP BY ALL"""


DELETE_WITHDRAWN_READINGS = f"""
WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY {_READING_FIELDS} ORDER BY reading_id) AS copy_no
  FROM sensor_readings
), wanted AS (SELECT {_READING_FIELDS}, count(*) AS taken FROM reading_withdrawals GROUP BY ALL)
SELECT reading_id, r.type_id, r.event_time, r.temperature, r.humidity,
       {to_utc("received_at")} AS received_at
FROM copies r LEFT JOIN wanted w
  ON r.type_id IS NOT DISTINCT FROM w.type_id AND r.event_time IS NOT DISTINCT FROM w.event_time
 AND r.temperature IS NOT DISTINCT FROM w.temperature AND r.humidity IS NOT DISTINCT FROM w.humidity
WHERE copy_no > coalesce(taken, 0)
"""

MEDIAN_AFTER_WITHDRAWALS = f"""
WITH {readings(HAS_VALID_KEYS)}, {_WITHDRAWN_CTE},
removals AS (
  SELECT {window_start(MINUTE)}, type_name, humidity, count(*) AS taken FROM withdrawn GROUP BY ALL
), {_build_remaining_medians_query(MINUTE)}
"""

# The number of unmatched withdrawals is how far the minimum running balance falls below zero.
STREAM_MEDIAN_WITH_RETRACTIONS = f"""
WITH {readings(HAS_VALID_KEYS)}, {_WITHDRAWN_CTE},
changes AS (
  SELECT {window_start(HOUR)}, type_name, humidity, received_at AS arrived_at, 1 AS step FROM named
  UNION ALL SELECT {window_start(HOUR)}, type_name, humidity, withdrawn_at, -1 FROM withdrawn
), balances AS (
  SELECT *, sum(step) OVER (
    PARTITION BY window_start, type_name, humidity ORDER BY arrived_at, step DESC) AS balance
  FROM changes
), removals AS (
  SELECT window_start, type_name, humidity,
         count(*) FILTER (step < 0) + least(min(balance), 0) AS taken
  FROM balances GROUP BY ALL
), {_build_remaining_medians_query(HOUR)}
"""

STREAM_MATCH_WITHDRAWALS = f"""
WITH {readings(IS_COMPLETE)}
SELECT reading_id, type_id, {to_utc("r.received_at")} AS received_at,
       {to_utc("w.withdrawn_at")} AS withdrawn_at
FROM used r JOIN reading_withdrawals w USING ({_READING_FIELDS})
WHERE epoch_us(w.withdrawn_at) - epoch_us(r.received_at) BETWEEN 0 AND {HOUR * 1000}
"""
