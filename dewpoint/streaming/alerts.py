"""Streaming alerts for high humidity and silence (inactivity), per device type.

A keyed stateful function would send all readings for a hot key through a single task. Instead,
these jobs process each micro-batch with regular distributed operators and keep a row or two per
type in a state table. Each batch reads the state from before that batch, so retries are idempotent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lead,
    lit,
    max_by,
    struct,
    timestamp_millis,
)
from pyspark.sql.streaming import DataStreamWriter

from dewpoint.functions import clock
from dewpoint.operators import ordered
from dewpoint.operators.enrich import named
from dewpoint.operators.lateness import ARRIVAL_ORDER
from dewpoint.sources.files import Folder
from dewpoint.sources.keyed import TOMBSTONE_COLUMN, KeyedTable
from dewpoint.sources.scratch import checkpoint
from dewpoint.sources.stored import BatchTable
from dewpoint.streaming.runner import BatchPublisher, foreach_batch, compute_watermark

ALARM_CHANGES_SCHEMA = "reading_id bigint, type_id bigint, received_at timestamp, humidity double, alarm_on boolean"
SILENCES_SCHEMA = "type_id bigint, silent_since timestamp, resumed_at timestamp"
SILENCE_KEYS = ("type_id", "silent_since")


def publish_humidity_alarms(
    readings: DataFrame,
    publish: BatchPublisher,
    state: Folder,
    on_threshold: float = 90.0,
    off_threshold: float = 80.0,
) -> DataStreamWriter:
    """Publish each reading that changes its type's alarm state, evaluated in arrival order.

    An alarm starts off, turns on at or above `on_threshold` and off at or below `off_threshold`.
    """
    if off_threshold >= on_threshold:
        raise ValueError("off_at must be below on_at")
    state_table = KeyedTable(state, "type_id bigint, alarm_on boolean", ["type_id"])
    humidity = col("humidity")
    alarm_on = col("alarm_on")
    # Reaching a threshold sets the alarm regardless of prior state; other readings never change it.
    triggers_df = readings.filter(
        (humidity >= on_threshold) | (humidity <= off_threshold)
    ).select(
        "reading_id",
        "type_id",
        "received_at",
        "humidity",
        (humidity >= on_threshold).alias("alarm_on"),
    )

    def process_batch(batch_df: DataFrame, row_count: int, batch: int) -> None:
        # State rows have a null arrival time, so they sort before all readings of their type.
        timeline = batch_df.unionByName(
            state_table.read(before=batch), allowMissingColumns=True
        )
        aggregates = {"was_on": ordered.running_last(alarm_on)}
        ordered_df = ordered.with_running_aggregates(
            timeline, ["type_id"], ARRIVAL_ORDER, aggregates, row_count=row_count
        )
        is_change = isnotnull("received_at") & (
            alarm_on != coalesce("was_on", lit(False))
        )
        changes = checkpoint(ordered_df.filter(is_change).drop("was_on"))
        publish(changes, batch)
        latest_state = max_by(alarm_on, struct(*ARRIVAL_ORDER)).alias("alarm_on")
        state_table.upsert(changes.groupBy("type_id").agg(latest_state), batch)

    return foreach_batch(triggers_df, process_batch)


def upsert_silence_alerts(
    readings: DataFrame,
    device_types: DataFrame,
    upsert: BatchPublisher,
    state: Folder,
    silence_ms: int = 15 * clock.MINUTE_MS,
    delay_ms: int = clock.WATERMARK_DELAY_MS,
) -> DataStreamWriter:
    """Upsert gaps over `silence_ms` for known types into a `KeyedTable` keyed by `SILENCE_KEYS`.

    An alert is raised with a null `resumed_at` once the watermark is that far past the type's last
    reading, and closed if readings resume. Every reading that is not behind the watermark counts,
    regardless of arrival order. A gap is therefore final only once the watermark has passed it;
    until then, an out-of-order reading inside the gap shortens or retracts the alert.
    """
    state_table = BatchTable(state, "type_id bigint, first bigint, last bigint")
    last_ms = col("last")
    resumed_ms = col("resumed")

    def with_resume_time(periods: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("type_id").orderBy("first")
        return periods.withColumn("resumed", lead("first").over(window_spec))

    def find_gaps(periods: DataFrame, watermark: int) -> DataFrame:
        return periods.filter(
            coalesce(resumed_ms, lit(watermark)) - last_ms > silence_ms
        ).select(
            "type_id",
            timestamp_millis(last_ms).alias("silent_since"),
            timestamp_millis(resumed_ms).alias("resumed_at"),
        )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        prev_state = state_table.read_previous(batch)
        prev_watermark = compute_watermark(prev_state, delay_ms)
        on_time_df = batch_df.filter(col("event_time") >= prev_watermark).select(
            "*", "event_time"
        )
        # A gap over `silence_ms` cannot fit in one bucket, so its min and max times are sufficient.
        buckets = (
            prev_state.union(on_time_df)
            .groupBy("type_id", clock.floor_to("first", silence_ms).alias("period"))
            .agg(F.min("first").alias("first"), F.max(last_ms).alias("last"))
        )
        periods = checkpoint(with_resume_time(buckets.drop("period")))
        watermark = compute_watermark(periods, delay_ms)

        gaps = find_gaps(periods, watermark)
        prev_gaps = find_gaps(with_resume_time(prev_state), prev_watermark)
        updates_df = gaps.subtract(prev_gaps).withColumn(TOMBSTONE_COLUMN, lit(False))
        deletes_df = prev_gaps.join(gaps, list(SILENCE_KEYS), "left_anti")
        changes = updates_df.unionByName(
            deletes_df.withColumn(TOMBSTONE_COLUMN, lit(True))
        )
        upsert(named(changes, device_types).drop("type_name"), batch)
        is_open = resumed_ms.isNull() | (resumed_ms > watermark)
        state_table.append(periods.filter(is_open).drop("resumed"), batch)

    return readings.select("type_id", "event_time").writeStream.foreachBatch(
        process_batch
    )
