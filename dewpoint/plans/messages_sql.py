"""DuckDB reference queries for the plans in `messages`."""

from dewpoint.plans.shared_sql import (
    DECODED_MESSAGES_CTE,
    EVENT_DATE,
    MINUTE,
    JSON_FIELDS_CTE,
    RECEIVED_MS,
    to_utc,
)

DECODE_MESSAGES = (
    f"WITH {DECODED_MESSAGES_CTE} SELECT * EXCLUDE (received_at) FROM decoded"
)

QUARANTINE_MALFORMED_MESSAGES = rf"""
WITH {DECODED_MESSAGES_CTE}
SELECT message_id, payload, CASE
    WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
    WHEN message_id NOT IN (SELECT message_id FROM objects) THEN 'not_object'
    WHEN coalesce(present, 0) < 4 THEN 'missing_field'
    WHEN type_id = -1 AND event_time BETWEEN 0 AND 253402300799999
      AND temperature IS NOT NULL AND humidity IS NOT NULL THEN 'reserved_id'
    ELSE 'bad_value' END AS reason
FROM sensor_messages LEFT JOIN converted USING (message_id)
WHERE message_id NOT IN (SELECT message_id FROM decoded)
"""

ROW_FUNCTION_DECODE = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT message_id, coalesce(type_id, -1) AS type_id, coalesce(event_time, 0) AS event_time,
       coalesce(temperature, 0) AS temperature, coalesce(humidity, 0) AS humidity,
       decoded.type_id IS NOT NULL AS kept
FROM sensor_messages LEFT JOIN decoded USING (message_id)
"""

PAYLOAD_FIELD_CENSUS = f"""
WITH {JSON_FIELDS_CTE}
SELECT field_name,
       CASE WHEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type = 'VARCHAR' THEN 'string' ELSE lower(json_type) END AS value_kind,
       count(*) AS messages,
       min({to_utc("received_at")}) AS first_received, max({to_utc("received_at")}) AS last_received
FROM members GROUP BY ALL
"""

STREAM_INGEST_READINGS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT {EVENT_DATE}, type_id, count(*) AS readings,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM decoded GROUP BY ALL
"""

STREAM_FEED_HEALTH = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT epoch_ms({RECEIVED_MS} // {MINUTE} * {MINUTE}) AS window_start, count(*) AS messages,
       count(*) - count(type_id) AS malformed, count(type_id) - count(id) AS unlisted,
       count(id) AS accepted
FROM sensor_messages
LEFT JOIN (SELECT message_id, type_id FROM decoded) USING (message_id)
LEFT JOIN device_types ON type_id = id
GROUP BY ALL
"""
