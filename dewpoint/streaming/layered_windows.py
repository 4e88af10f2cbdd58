"""Hierarchical window aggregation: sliding windows from slides, hourly rollups from minutes.

Spark's state store would aggregate a reading once for every sliding window that contains it, and
an hourly window would have to retain the partial aggregates of all its minutes. These jobs store
each partial aggregate once, in a state table rewritten by every micro-batch, and evict it when no
open window needs it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    isnotnull,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter

from dewpoint.functions import clock
from dewpoint.operators import summary
from dewpoint.operators.enrich import with_type_name
from dewpoint.operators.summary import WINDOW_KEYS
from dewpoint.schemas import READING_FIELDS, WINDOW_PARTIAL_AGGREGATES
from dewpoint.sources.files import Folder
from dewpoint.sources.scratch import checkpoint_and_count
from dewpoint.sources.stored import BatchTable
from dewpoint.streaming.runner import BatchPublisher, compute_watermark

HOURLY_PEAKS_SCHEMA = (
    "window_start timestamp, type_name string, minutes bigint, min_avg_temperature double, "
    "max_avg_temperature double, max_median_humidity double"
)
_WINDOW_STATE_SCHEMA = f"{WINDOW_PARTIAL_AGGREGATES}, last bigint"


@dataclass(frozen=True)
class _Step:
    """The partial aggregates after a micro-batch, and the watermark `before` and `after` it."""

    tallies: DataFrame
    row_count: int
    before: int
    after: int

    @classmethod
    def take(
        cls,
        previous_state: DataFrame,
        enriched: DataFrame,
        slide_ms: int,
        delay_ms: int,
    ) -> "_Step":
        """Merge a micro-batch into the previous state.

        Types missing from the dimension also advance the watermark, so they share one partial
        aggregate per slide, with a null `type_name`.
        """
        new_partials = summary.with_window_start(enriched, slide_ms).selectExpr(
            *WINDOW_KEYS,
            "if(type_name IS NULL, NULL, humidity) AS humidity",
            "1L AS readings",
            "temperature AS temperature_sum",
            "event_time AS last",
        )
        merged = summary.merge_partial_aggregates(
            previous_state.unionByName(new_partials),
            WINDOW_KEYS,
            F.max("last").alias("last"),
        )
        partials, row_count = checkpoint_and_count(merged)
        return cls(
            partials,
            row_count,
            *(compute_watermark(df, delay_ms) for df in (previous_state, partials)),
        )

    def closes(self, window_ms: int) -> Column:
        """Whether this micro-batch closes the `window_ms` window starting at `window_start`."""
        return (unix_millis("window_start") + window_ms).between(
            self.before + 1, self.after
        )

    def leaves_open(self, window_ms: int) -> Column:
        """Whether the window starting at `window_start` is still open after this micro-batch."""
        return unix_millis("window_start") + window_ms > self.after


def publish_closed_sliding_windows(
    readings: DataFrame,
    device_types: DataFrame,
    publish: BatchPublisher,
    state_dir: Folder,
    window_ms: int = 5 * clock.MINUTE_MS,
    slide_ms: int = clock.MINUTE_MS,
    delay_ms: int = clock.WATERMARK_DELAY_MS,
) -> DataStreamWriter:
    """Publish each sliding window's summary, including `window_end`, when the window closes.

    A reading counts toward each of its windows that is still open when it arrives.
    """
    if window_ms % slide_ms:
        raise ValueError("the window must be a whole number of slides")
    slide_state = BatchTable(state_dir, _WINDOW_STATE_SCHEMA)
    start_ms = unix_millis("window_start")

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        enriched = with_type_name(batch_df, device_types)
        step = _Step.take(
            slide_state.read_previous(batch), enriched, slide_ms, delay_ms
        )
        window_starts = explode(
            sequence(start_ms - window_ms + slide_ms, start_ms, lit(slide_ms))
        )
        exploded = (
            step.tallies.filter(isnotnull("type_name"))
            .withColumn("start", window_starts)
            .withColumn("window_start", timestamp_millis("start"))
            .filter(step.closes(window_ms))
        )
        max_exploded_rows = step.row_count * window_ms // slide_ms
        results = summary.finalize_partial_aggregates(
            exploded, row_count=max_exploded_rows
        )
        publish(
            results.withColumn("window_end", timestamp_millis(start_ms + window_ms)),
            batch,
        )
        slide_state.append(step.tallies.filter(step.leaves_open(window_ms)), batch)

    return readings.select(*READING_FIELDS).writeStream.foreachBatch(process_batch)


def publish_hourly_peaks(
    readings: DataFrame,
    device_types: DataFrame,
    publish: BatchPublisher,
    state_dir: Folder,
    delay_ms: int = clock.WATERMARK_DELAY_MS,
) -> DataStreamWriter:
    """Finalize each minute as it closes, and publish the min/max rollup as each hour closes.

    The hourly state holds one row per open hour and type name.
    """
    minute_state = BatchTable(state_dir / "minutes", _WINDOW_STATE_SCHEMA)
    hour_state = BatchTable(state_dir / "hours", HOURLY_PEAKS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        enriched = with_type_name(batch_df, device_types)
        step = _Step.take(
            minute_state.read_previous(batch), enriched, clock.MINUTE_MS, delay_ms
        )
        closed_minutes = step.tallies.filter(
            isnotnull("type_name") & step.closes(clock.MINUTE_MS)
        )
        minute_summaries = summary.finalize_partial_aggregates(
            closed_minutes, row_count=step.row_count
        ).select(
            clock.window_start(unix_millis("window_start"), clock.HOUR_MS),
            "type_name",
            lit(1),
            "avg_temperature",
            "avg_temperature",
            "median_humidity",
        )
        grouped = (
            hour_state.read_previous(batch)
            .union(minute_summaries)
            .groupBy(*WINDOW_KEYS)
        )
        peaks, closed_count = checkpoint_and_count(
            grouped.agg(
                F.sum("minutes").alias("minutes"),
                F.min("min_avg_temperature").alias("min_avg_temperature"),
                F.max("max_avg_temperature").alias("max_avg_temperature"),
                F.max("max_median_humidity").alias("max_median_humidity"),
            ),
            where=step.closes(clock.HOUR_MS),
        )
        if closed_count:
            publish(peaks.filter(step.closes(clock.HOUR_MS)), batch)
        hour_state.append(peaks.filter(step.leaves_open(clock.HOUR_MS)), batch)
        minute_state.append(
            step.tallies.filter(step.leaves_open(clock.MINUTE_MS)), batch
        )

    return readings.select(*READING_FIELDS).writeStream.foreachBatch(process_batch)
