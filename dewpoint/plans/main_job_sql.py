"""DuckDB reference queries for the plans in `main_job`."""

from dewpoint.plans.shared_sql import (
    ARRIVAL_DAY,
    IS_COMPLETE,
    DECODED_MESSAGES_CTE,
    HOUR,
    MEAN_AND_MEDIAN,
    MINUTE,
    NAME_ASSIGNMENTS_CTE,
    WINDOW_TIME,
    is_closed,
    window_end_ms,
    window_start,
)

_PUBLISHED_COLUMNS = (
    f"{window_start(MINUTE)}, {WINDOW_TIME}, type_name, {MEAN_AND_MEDIAN}"
)
_ON_LAST_DAY = f"{ARRIVAL_DAY} = (SELECT max({ARRIVAL_DAY}) FROM sensor_messages)"

STREAM_MINUTE_SUMMARY = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT {_PUBLISHED_COLUMNS} FROM decoded JOIN device_types ON type_id = id
WHERE {is_closed("decoded", MINUTE)} GROUP BY ALL
"""

STREAM_SUMMARY_RESTART = f"""
WITH {DECODED_MESSAGES_CTE},
runs AS (SELECT *, {_ON_LAST_DAY} AS in_second FROM decoded),
closing AS (
  SELECT *, if({is_closed("runs WHERE NOT in_second", MINUTE)}, 1, 2) AS run_no FROM runs
)
SELECT {_PUBLISHED_COLUMNS}, run_no FROM closing JOIN device_types ON type_id = id
WHERE {is_closed("decoded", MINUTE)} AND NOT (in_second AND run_no = 1) GROUP BY ALL
"""

STREAM_SUMMARY_FROM_LATEST = f"""
WITH {DECODED_MESSAGES_CTE}, recent AS (SELECT * FROM decoded WHERE {_ON_LAST_DAY})
SELECT {_PUBLISHED_COLUMNS} FROM recent JOIN device_types ON type_id = id
WHERE {is_closed("recent", MINUTE)} GROUP BY ALL
"""

END_TO_END_REPLAY = f"""
WITH {NAME_ASSIGNMENTS_CTE},
used AS (
  SELECT * FROM sensor_readings WHERE {IS_COMPLETE} AND TRY_CAST(type_id AS INTEGER) IS NOT NULL
)
SELECT {WINDOW_TIME}, type_name, {MEAN_AND_MEDIAN} FROM used JOIN final_names ON type_id = id
WHERE {is_closed("used", MINUTE)} GROUP BY {window_end_ms(MINUTE)}, window_time, type_name
"""

BACKFILL_MINUTE_SUMMARY = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT {_PUBLISHED_COLUMNS}, count(*) AS readings
FROM decoded JOIN device_types ON type_id = id GROUP BY ALL
"""

STREAM_SQL_PUBLISH = (
    f"SELECT * EXCLUDE (window_start, run_no) FROM ({STREAM_SUMMARY_RESTART})"
)

BACKFILL_STREAM_HANDOVER = f"""
WITH {DECODED_MESSAGES_CTE}, sides AS (SELECT *, {_ON_LAST_DAY} AS is_streamed FROM decoded)
SELECT {window_start(HOUR)}, type_name, count(*) FILTER (NOT is_streamed) AS backfilled,
       count(*) FILTER (is_streamed) AS streamed, {MEAN_AND_MEDIAN}
FROM sides JOIN device_types ON type_id = id GROUP BY ALL
"""
