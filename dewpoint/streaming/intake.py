"""Streaming queries that monitor ingestion: feed health and the latest readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from dewpoint import schemas
from dewpoint.functions import clock
from dewpoint.operators.decoding import classify_messages
from dewpoint.operators.enrich import with_type_name
from dewpoint.streaming.runner import BatchPublisher, foreach_batch

FEED_HEALTH_SCHEMA = "window_start timestamp, messages bigint, malformed bigint, unlisted bigint, accepted bigint"
LATEST_READINGS_SCHEMA = (
    "type_id bigint, type_name string, reading_id bigint, event_time bigint, "
    "temperature double, humidity double, readings bigint"
)


def feed_health(
    messages: DataFrame, device_types: DataFrame, upsert: BatchPublisher
) -> DataStreamWriter:
    """Upsert counts of malformed, unlisted and accepted messages per minute of arrival.

    There is no watermark, so late messages are always counted. State is four counters per minute.
    """
    is_valid = col("reason").isNull()
    is_known_type = col("type_name").isNotNull()
    arrival_minute = clock.window_start(unix_millis("received_at"), clock.MINUTE_MS)
    health_df = (
        with_type_name(
            classify_messages(messages.select("received_at", "payload")), device_types
        )
        .groupBy(arrival_minute.alias("window_start"))
        .agg(
            count("*").alias("messages"),
            count_if(~is_valid).alias("malformed"),
            count_if(is_valid & ~is_known_type).alias("unlisted"),
            count_if(is_valid & is_known_type).alias("accepted"),
        )
    )
    return _upsert_changes(health_df, upsert)


def upsert_latest_readings(
    readings: DataFrame, device_types: DataFrame, upsert: BatchPublisher
) -> DataStreamWriter:
    """Upsert each type's count and latest reading by event time, breaking ties by highest id."""
    latest_reading = F.max(struct("event_time", "reading_id", *schemas.MEASURES))
    latest_df = (
        readings.groupBy("type_id")
        .agg(latest_reading.alias("newest"), count("*").alias("readings"))
        .select("type_id", "newest.*", "readings")
    )
    return _upsert_changes(with_type_name(latest_df, device_types), upsert)


def _upsert_changes(aggregates: DataFrame, upsert: BatchPublisher) -> DataStreamWriter:
    return foreach_batch(
        aggregates, lambda df, _, batch: upsert(df, batch), mode="update"
    )
