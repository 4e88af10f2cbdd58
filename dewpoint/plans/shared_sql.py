"""DuckDB SQL fragments shared by the reference queries in the other `*_sql` modules.

The reference queries define each plan's expected output and favour clarity over scalability. They
read tables by name and return timestamps as timezone-naive UTC.
"""

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000

HAS_VALID_KEYS = "type_id <> -1 AND event_time BETWEEN 0 AND 253402300799999"
IS_COMPLETE = f"{HAS_VALID_KEYS} AND temperature IS NOT NULL AND humidity IS NOT NULL"
IS_MEASURABLE = f"{HAS_VALID_KEYS} AND isfinite(temperature) AND isfinite(humidity)"

RECEIVED_MS = "(epoch_us(received_at) // 1000)"
ARRIVAL_DAY = f"({RECEIVED_MS} // {DAY})"
RECEIVED_DATE = f"CAST(epoch_ms({RECEIVED_MS}) AS DATE) AS received_date"
EVENT_DATE = "CAST(epoch_ms(event_time) AS DATE) AS event_date"
WINDOW_TIME = "strftime(epoch_ms(event_time), '%H:%M') AS window_time"
MEAN_AND_MEDIAN = (
    "avg(temperature) AS avg_temperature, median(humidity) AS median_humidity"
)
SUMMARY_AGGREGATES = f"count(*) AS readings, {MEAN_AND_MEDIAN}"


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def window_start(window_ms: int) -> str:
    """Return SQL for the start of the row's tumbling window, aliased as `window_start`."""
    return f"epoch_ms(event_time // {window_ms} * {window_ms}) AS window_start"


def window_end_ms(window_ms: int) -> str:
    """Return SQL for the end of the row's tumbling window in epoch milliseconds."""
    return f"((event_time // {window_ms} + 1) * {window_ms})"


def is_closed(source: str, window_ms: int) -> str:
    """Return a predicate for rows whose window is closed by the final watermark of `source`."""
    return (
        f"{window_end_ms(window_ms)} <= (SELECT max(event_time) - 5000 FROM {source})"
    )


def readings(predicate: str) -> str:
    """Build the CTEs `used` (filtered readings) and `named` (`used` joined to device types)."""
    return f"""
used AS (SELECT * FROM sensor_readings WHERE {predicate}),
named AS (SELECT used.*, type_name FROM used JOIN device_types ON type_id = id)"""


def build_on_time_rows_cte(source: str, window_ms: int, delay: int = 5000) -> str:
    """Build the `counted` CTE, dropping late rows whose window an earlier daily batch closed."""
    return f"""
deliveries AS (
  SELECT {ARRIVAL_DAY} AS delivery,
         max(max(event_time)) OVER (ORDER BY delivery ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
           - {delay} AS watermark
  FROM {source} GROUP BY delivery
), counted AS (
  SELECT * FROM {source} JOIN deliveries ON delivery = {ARRIVAL_DAY}
  WHERE watermark IS NULL OR {window_end_ms(window_ms)} > watermark
)"""


# `members` has the last value of each top-level key. DuckDB allows trailing commas; JSON does not.
JSON_FIELDS_CTE = r"""
objects AS MATERIALIZED (
  SELECT * FROM sensor_messages
  WHERE regexp_matches(payload, '^[ \t\r\n]*\{') AND json_valid(payload)
    AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
), members AS (
  SELECT message_id, received_at, member.key AS field_name, member.type AS json_type,
         member.value ->> '$' AS spelling
  FROM objects, json_each(payload) AS member
  QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1
)"""

DECODED_MESSAGES_CTE = rf"""{JSON_FIELDS_CTE},
numbers AS (
  SELECT *, TRY_CAST(CASE
      WHEN json_type = 'BOOLEAN' THEN if(spelling = 'true', '1', '0')
      WHEN json_type <> 'VARCHAR' OR field_name IN ('temperature', 'humidity') THEN spelling
      ELSE regexp_extract(spelling, '^\s*([+-]?\d+)\s*$', 1) END AS DOUBLE) AS number
  FROM members
  WHERE field_name IN ('type_id', 'event_time', 'temperature', 'humidity') AND json_type <> 'NULL'
), converted AS (
  SELECT message_id, received_at, count(*) AS present,
         TRY_CAST(trunc(max(number) FILTER (field_name = 'type_id')) AS INTEGER) AS type_id,
         TRY_CAST(trunc(max(number) FILTER (field_name = 'event_time')) AS BIGINT) AS event_time,
         max(number) FILTER (field_name = 'temperature') AS temperature,
         max(number) FILTER (field_name = 'humidity') AS humidity
  FROM numbers GROUP BY ALL
), decoded AS (SELECT * EXCLUDE (present) FROM converted WHERE {IS_COMPLETE})"""

NAME_ASSIGNMENTS_CTE = """
sound AS (
  SELECT statement_id FROM type_upserts GROUP BY statement_id
  HAVING count(DISTINCT id) = count(*) AND count(type_name) = count(*)
     AND max(length(type_name)) <= 100
), assignments AS (
  SELECT *,
         row_number() OVER (PARTITION BY id ORDER BY applied_at NULLS FIRST, statement_id) AS turn
  FROM (
    SELECT * FROM type_upserts SEMI JOIN sound USING (statement_id)
    UNION ALL BY NAME SELECT * FROM device_types
  )
), final_names AS (SELECT id, arg_max(type_name, turn) AS type_name FROM assignments GROUP BY id)"""

# Join each row of `counted` to its type name as of the end of its arrival day.
NAMES_BY_DAY_CTE = f"""
names_by_day AS (
  SELECT delivery, id AS type_id, arg_max(type_name, turn) AS type_name
  FROM deliveries JOIN assignments
    ON coalesce(epoch_us(applied_at) // 1000 // {DAY} <= delivery, true)
  GROUP BY ALL
), named_by_day AS (SELECT * FROM counted JOIN names_by_day USING (delivery, type_id))"""
