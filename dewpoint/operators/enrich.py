"""Enrich readings with time columns and the device type name before aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, timestamp_millis

from dewpoint.functions import clock
from dewpoint.operators.lookup import lookup


def with_type_name(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Add `type_name`, which is null for types missing from the dimension table."""
    return lookup(readings, _type_name_lookup(device_types), ["type_id"], "left")


def named(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Add `type_name`, dropping readings whose type has no name in the dimension table."""
    return lookup(readings, _type_name_lookup(device_types), ["type_id"])


def with_time_columns(
    readings: DataFrame,
    window_ms: int = clock.MINUTE_MS,
    delay_ms: int = clock.WATERMARK_DELAY_MS,
) -> DataFrame:
    """Add the event timestamp, implied watermark, window columns and processing time."""
    start_ms = clock.floor_to("event_time", window_ms)
    return readings.withColumns(
        {
            "ts_event": timestamp_millis("event_time"),
            "watermark_bound": timestamp_millis(col("event_time") - delay_ms),
            "window_start": timestamp_millis(start_ms),
            "window_end": timestamp_millis(start_ms + window_ms),
            "window_time": clock.format_time_of_day(timestamp_millis(start_ms)),
            "processed_at": current_timestamp(),
        }
    )


def _type_name_lookup(device_types: DataFrame) -> DataFrame:
    named_types = device_types.filter(col("type_name").isNotNull())
    return named_types.select(col("id").alias("type_id"), "type_name")
