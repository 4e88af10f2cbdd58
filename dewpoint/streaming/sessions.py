"""Sessionize readings by device type and summarize each session when it closes.

Spark's `session_window` shuffles by type alone, so a hot type, whose session may never end, would
be skewed onto one task and one state row. Instead, open sessions are stored in a table as partial
aggregates, and only the first and last event times of each short period are sorted to find gaps.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter

from dewpoint.functions import clock
from dewpoint.operators import summary
from dewpoint.operators.lookup import lookup
from dewpoint.schemas import READING_FIELDS
from dewpoint.sources.files import Folder
from dewpoint.sources.keyed import KeyedTable
from dewpoint.sources.scratch import checkpoint_and_count
from dewpoint.sources.stored import BatchTable
from dewpoint.streaming.runner import BatchPublisher, compute_watermark

SESSIONS_SCHEMA = (
    "type_id bigint, session_start timestamp, session_end timestamp, readings bigint, "
    "avg_temperature double, median_humidity double"
)
_SESSION_STATE_SCHEMA = (
    "type_id bigint, first bigint, last bigint, "
    "humidity double, readings bigint, temperature_sum double"
)


def publish_activity_sessions(
    readings: DataFrame,
    publish: BatchPublisher,
    state_dir: Folder,
    gap_ms: int = clock.MINUTE_MS,
    delay_ms: int = clock.WATERMARK_DELAY_MS,
) -> DataStreamWriter:
    """Publish each session once the watermark reaches its end, `gap_ms` after its last reading.

    Consecutive readings of a type share a session if they are at most `gap_ms` apart. A late
    reading still counts if it belongs to an open session. It is dropped if it would change a
    published session, or if its own session has already closed.
    """
    session_state = BatchTable(state_dir / "open", _SESSION_STATE_SCHEMA)
    published_ends = KeyedTable(
        state_dir / "published", "type_id bigint, ended bigint", ["type_id"]
    )
    session_end = col("last") + gap_ms

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        previous_state = session_state.read_previous(batch)
        batch_df = lookup(
            batch_df, published_ends.read(before=batch), ["type_id"], "left"
        )
        new_partials = summary.compute_partial_aggregates(
            batch_df.filter("ended IS NULL OR event_time > ended"),
            ["type_id", clock.floor_to("event_time", gap_ms).alias("period")],
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
        partials, row_count = checkpoint_and_count(
            new_partials.unionByName(
                previous_state.withColumn("period", clock.floor_to("first", gap_ms))
            )
        )
        session_bounds, period_count = checkpoint_and_count(
            _compute_session_bounds(partials, gap_ms)
        )
        sessionized = lookup(
            partials.drop("first", "last"),
            session_bounds,
            ["type_id", "period"],
            table_rows=period_count,
        )

        session_keys = ["first", "type_id", "last"]
        watermark = compute_watermark(session_bounds, delay_ms)
        closes_in_batch = session_end.between(
            compute_watermark(previous_state, delay_ms) + 1, watermark
        )
        closed_sessions = summary.finalize_partial_aggregates(
            sessionized.filter(closes_in_batch), session_keys, row_count=row_count
        ).select(
            "type_id",
            timestamp_millis("first").alias("session_start"),
            timestamp_millis(session_end).alias("session_end"),
            *summary.SUMMARY_METRICS,
        )
        publish(closed_sessions, batch)
        latest_ends = (
            session_bounds.filter(closes_in_batch)
            .groupBy("type_id")
            .agg(F.max(session_end).alias("ended"))
        )
        published_ends.upsert(latest_ends, batch)
        session_state.append(
            summary.merge_partial_aggregates(
                sessionized.filter(session_end > watermark), session_keys
            ),
            batch,
        )

    return readings.select(*READING_FIELDS).writeStream.foreachBatch(process_batch)


def _compute_session_bounds(partials: DataFrame, gap_ms: int) -> DataFrame:
    """Return the session's `first` and `last` event times for each type and `period`.

    A period is as long as the session gap, so all its readings belong to the same session.
    """
    period_bounds = partials.groupBy("type_id", "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    type_window = Window.partitionBy("type_id").orderBy("period")
    previous_end = (
        F.max("last").over(type_window.rowsBetween(Window.unboundedPreceding, -1))
        + gap_ms
    )
    sessionized = period_bounds.withColumn(
        "after_gap", col("first") > previous_end
    ).withColumn("session", count_if("after_gap").over(type_window))
    session_window = Window.partitionBy("type_id", "session")
    return sessionized.select(
        "type_id",
        "period",
        F.min("first").over(session_window).alias("first"),
        F.max("last").over(session_window).alias("last"),
    )
