"""DuckDB reference queries for the plans in `dimension`."""

from dewpoint.plans.shared_sql import (
    ARRIVAL_DAY,
    IS_COMPLETE,
    DAY,
    MINUTE,
    NAME_ASSIGNMENTS_CTE,
    SUMMARY_AGGREGATES,
    readings,
    to_utc,
    window_start,
)

BOOTSTRAP_DEVICE_TYPES = f"""
WITH {NAME_ASSIGNMENTS_CTE}
SELECT id, f.type_name, CASE WHEN d.type_name IS NULL THEN 'inserted'
         WHEN d.type_name <> f.type_name THEN 'renamed' ELSE 'kept' END AS status
FROM final_names f LEFT JOIN device_types d USING (id)
"""

DIMENSION_VIOLATIONS = """
WITH offences AS (
  SELECT statement_id, 'null_id' AS violation FROM type_upserts WHERE id IS NULL
  UNION ALL SELECT statement_id, 'null_name' FROM type_upserts WHERE type_name IS NULL
  UNION ALL SELECT statement_id, 'name_too_long' FROM type_upserts WHERE length(type_name) > 100
  UNION ALL SELECT statement_id, 'repeated_id' FROM type_upserts WHERE id IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY statement_id, id) > 1
)
SELECT statement_id, violation, count(*) AS bad_rows FROM offences GROUP BY ALL
"""

TYPE_NAME_HISTORY = f"""
WITH {NAME_ASSIGNMENTS_CTE},
changes AS (
  SELECT * FROM assignments
  QUALIFY type_name IS DISTINCT FROM lag(type_name) OVER (PARTITION BY id ORDER BY turn)
)
SELECT id, CAST(row_number() OVER versions AS INTEGER) AS version_no, type_name,
       {to_utc("applied_at")} AS valid_from, lead({to_utc("applied_at")}) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY id ORDER BY turn)
"""

TYPE_LINEAGE_GROUPS = f"""
WITH RECURSIVE {NAME_ASSIGNMENTS_CTE},
links AS MATERIALIZED (
  SELECT DISTINCT x.id AS a, y.id AS b FROM assignments x JOIN assignments y USING (type_name)
), reached(id, origin) AS (
  SELECT a, a FROM links
  UNION SELECT b, origin FROM reached JOIN links ON id = a WHERE origin < b
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id
"""

SUMMARY_BY_NAME_AT_ARRIVAL = f"""
WITH {readings(IS_COMPLETE)}, {NAME_ASSIGNMENTS_CTE},
on_arrival AS (
  SELECT used.*, arg_max(type_name, turn) AS type_name
  FROM used JOIN assignments ON type_id = id
  WHERE applied_at IS NULL OR applied_at <= received_at GROUP BY ALL
)
SELECT {window_start(MINUTE)}, type_name, {SUMMARY_AGGREGATES} FROM on_arrival GROUP BY ALL
"""

TYPE_COVERAGE = f"""
WITH {readings(IS_COMPLETE)}
SELECT id, type_name, count(type_id) AS readings,
       count(DISTINCT event_time // {MINUTE}) AS active_minutes, max(event_time) AS last_event_time
FROM device_types LEFT JOIN used ON type_id = id GROUP BY ALL
"""

UNLISTED_TYPE_REPORT = f"""
WITH {readings(IS_COMPLETE)}
SELECT type_id, count(*) AS readings, count(*) / (SELECT count(*) FROM used) AS share,
       min({to_utc("received_at")}) AS first_received, max({to_utc("received_at")}) AS last_received
FROM used ANTI JOIN device_types ON type_id = id GROUP BY type_id
"""

STREAM_HOLD_UNLISTED = f"""
WITH {readings(IS_COMPLETE)}, {NAME_ASSIGNMENTS_CTE},
deliveries AS (SELECT DISTINCT {ARRIVAL_DAY} AS delivery FROM sensor_readings),
first_listed AS (
  SELECT id, delivery, type_name FROM deliveries JOIN assignments
    ON coalesce(epoch_us(applied_at) // 1000 // {DAY} <= delivery, true)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery, turn DESC) = 1
)
SELECT reading_id, type_id, epoch_ms({ARRIVAL_DAY} * {DAY})::DATE AS held_on,
       epoch_ms(delivery * {DAY})::DATE AS released_on, type_name
FROM used LEFT JOIN first_listed ON type_id = id
WHERE delivery IS NULL OR delivery > {ARRIVAL_DAY}
"""
