"""Explicit table and message schemas. Schemas are never inferred from data."""

MEASURES = ("temperature", "humidity")
READING_FIELDS = ("type_id", "event_time", *MEASURES)
SUMMARY_FIELDS = ("window_time", "type_name", "avg_temperature", "median_humidity")

# Wire formats, with fields in serialization order.
READING_MESSAGE = (
    "type_id bigint, event_time bigint, temperature double, humidity double"
)
SUMMARY_MESSAGE = "window_time string, type_name string, avg_temperature double, median_humidity double"

SENSOR_MESSAGES = "message_id bigint, received_at timestamp, payload string"
SENSOR_READINGS = f"reading_id bigint, {READING_MESSAGE}, received_at timestamp"
READING_WITHDRAWALS = f"{READING_MESSAGE}, withdrawn_at timestamp"
DEVICE_TYPES = "id bigint, type_name string"
TYPE_UPSERTS = f"statement_id bigint, applied_at timestamp, {DEVICE_TYPES}"
TABLES = {
    "sensor_messages": SENSOR_MESSAGES,
    "sensor_readings": SENSOR_READINGS,
    "reading_withdrawals": READING_WITHDRAWALS,
    "device_types": DEVICE_TYPES,
    "type_upserts": TYPE_UPSERTS,
}

# Maximum length of a device type name, in code points.
MAX_NAME_LENGTH = 100

DECODED_READINGS = "message_id bigint, type_id int, event_time bigint, temperature double, humidity double"
WINDOW_PARTIAL_AGGREGATES = (
    "window_start timestamp, type_name string, humidity double, "
    "readings bigint, temperature_sum double"
)
WINDOW_SUMMARY = (
    "window_start timestamp, type_name string, readings bigint, "
    "avg_temperature double, median_humidity double"
)
