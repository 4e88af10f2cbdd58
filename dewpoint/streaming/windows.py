"""Event-time windows over a stream of complete readings.

Spark manages the watermark and the state. Each window stores its humidity values in size-bounded
bundles with counts, so a hot type is combined before the shuffle and spread across all state
partitions. When the watermark closes a window, its bundles are converted to partial aggregates and
finalized into exact medians.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    percentile_approx,
    posexplode,
    struct,
    timestamp_millis,
    unix_millis,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from dewpoint.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    WATERMARK_DELAY_MS,
    format_duration,
    floor_to,
    utc_date_from_timestamp,
)
from dewpoint.operators import summary
from dewpoint.operators.custom_aggregates import CustomAggregate, aggregate_counts
from dewpoint.operators.enrich import named
from dewpoint.operators.lookup import lookup
from dewpoint.operators.summary import WINDOW_KEYS
from dewpoint.schemas import MEASURES, READING_FIELDS
from dewpoint.sources.files import Folder
from dewpoint.sources.keyed import DatePartitionedTable
from dewpoint.sources.scratch import checkpoint_and_count
from dewpoint.streaming.bundles import bundled, unbundled
from dewpoint.streaming.runner import BatchPublisher, foreach_batch

# Batch ID reserved for `drain` output; no running stream ever reaches it.
DRAIN_BATCH_ID = 2**62

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_APPROXIMATION_ACCURACY = 500


def with_watermark(
    readings: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Add the event timestamp `ts_event`, with a watermark `delay_ms` behind its maximum value."""
    timestamped = readings.withColumn("ts_event", timestamp_millis("event_time"))
    return timestamped.withWatermark("ts_event", format_duration(delay_ms))


def watermark_and_enrich(
    readings: DataFrame, device_types: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Add the watermark and type name that this module's jobs expect.

    The watermark is applied before the join so that unmatched types also advance it.
    """
    return named(with_watermark(readings, delay_ms), device_types)


def publish_closed_windows(
    stream: DataFrame, publish: BatchPublisher, window_ms: int = MINUTE_MS
) -> DataStreamWriter:
    """Publish one summary per tumbling window and type name when the window closes."""

    def process_batch(batch_df: DataFrame, row_count: int, batch: int) -> None:
        publish(
            summary.finalize_partial_aggregates(batch_df, row_count=row_count), batch
        )

    bundles = bundle_by_window(stream, window_ms, ["humidity"], sums=["temperature"])
    bundle_counts = bundles.groupBy(*_window_grouping_keys(window_ms), "bundle").agg(
        count("*").alias("readings"), F.sum("temperature").alias("temperature_sum")
    )
    return foreach_batch(_bundles_to_partial_aggregates(bundle_counts), process_batch)


def publish_deduplicated_windows(
    stream: DataFrame, publish: BatchPublisher, window_ms: int = MINUTE_MS
) -> DataStreamWriter:
    """Like `publish_closed_windows`, but deduplicate readings on all four fields.

    A reading stays in state for exactly as long as its window is open. Unlike `dropDuplicates`, a
    streaming aggregation combines duplicates before the shuffle, so they cannot overload one task.
    """
    deduplicated = stream.groupBy(
        *_window_grouping_keys(window_ms), *READING_FIELDS
    ).count()

    def process_batch(batch_df: DataFrame, row_count: int, batch: int) -> None:
        publish(summary.summarize(batch_df, WINDOW_KEYS, row_count), batch)

    return foreach_batch(
        _flatten_window_start(deduplicated).select(*WINDOW_KEYS, *MEASURES),
        process_batch,
    )


def publish_custom_aggregate_windows(
    stream: DataFrame,
    publish: BatchPublisher,
    aggregate: CustomAggregate,
    prefix: str,
    window_ms: int = HOUR_MS,
) -> DataStreamWriter:
    """Publish a custom aggregate of each measure as `<prefix>_<measure>` when a window closes."""
    output_cols = [f"{prefix}_{measure}" for measure in MEASURES]

    def process_batch(batch_df: DataFrame, row_count: int, batch: int) -> None:
        value_counts = batch_df.withColumn("_group", struct(*WINDOW_KEYS))
        group_sizes = (
            value_counts.filter("_call = 0")
            .groupBy("_group")
            .agg(F.sum("_times").alias("readings"))
        )
        results = aggregate_counts(
            value_counts, [aggregate] * len(output_cols), output_cols
        )
        publish(
            group_sizes.join(results, "_group").select(
                "_group.*", "readings", *output_cols
            ),
            batch,
        )

    unpivoted = stream.select(
        "*", posexplode(array(*MEASURES)).alias("_call", "_value")
    )
    value_counts = unpivoted.groupBy(
        *_window_grouping_keys(window_ms), "_call", "_value"
    ).count()
    return foreach_batch(
        _flatten_window_start(value_counts).withColumnRenamed("count", "_times"),
        process_batch,
    )


def summarize_windows_approx(stream: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """Stream approximate summaries of closed windows, with one small sketch per window and type."""
    results = stream.groupBy(*_window_grouping_keys(window_ms)).agg(
        count("*").alias("readings"),
        avg("temperature").alias("avg_temperature"),
        percentile_approx("humidity", 0.5, _APPROXIMATION_ACCURACY).alias(
            "median_humidity"
        ),
    )
    return _flatten_window_start(results)


def compute_streaming_partial_aggregates(
    stream: DataFrame, window_ms: int
) -> DataFrame:
    """Compute streaming partial aggregates per tumbling window and type name."""
    return _flatten_window_start(
        summary.compute_partial_aggregates(stream, _window_grouping_keys(window_ms))
    )


def bundle_by_window(
    stream: DataFrame, window_ms: int, columns: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Pack the stream's rows into bundles by tumbling window and type name."""
    windowed = stream.withColumn("start", floor_to(unix_millis("ts_event"), window_ms))
    return bundled(windowed, ["start", "type_name"], columns, "ts_event", sums).drop(
        "start"
    )


def read_affected_groups(
    table: DatePartitionedTable, changes: DataFrame, before: int
) -> tuple[DataFrame, int]:
    """Return the rows of `table` before a batch for the groups in `changes`, and their count.

    Only these groups' date partitions are read, and only their rows are shuffled.
    """
    affected_groups = changes.select(*WINDOW_KEYS).distinct()
    counts_by_date = dict(
        affected_groups.groupBy(utc_date_from_timestamp("window_start").cast("string"))
        .count()
        .collect()
    )
    filter_to_groups = partial(
        lookup,
        table=affected_groups,
        keys=WINDOW_KEYS,
        how="left_semi",
        table_rows=sum(counts_by_date.values()),
    )
    return checkpoint_and_count(
        table.read(before, list(counts_by_date), filter_to_groups)
    )


def drain(checkpoint: Folder, publish: BatchPublisher) -> None:
    """Publish the open windows of a stopped `publish_closed_windows` query as `DRAIN_BATCH_ID`.

    The query must have completed its last batch and must not be restarted.
    """
    if (checkpoint / "state").exists():
        partials, row_count = checkpoint_and_count(
            _read_partial_aggregate_state(checkpoint)
        )
        if row_count:
            publish(
                summary.finalize_partial_aggregates(partials, row_count=row_count),
                DRAIN_BATCH_ID,
            )


def _window_grouping_keys(window_ms: int) -> list[Column | str]:
    return [window("ts_event", format_duration(window_ms)), "type_name"]


def _flatten_window_start(windowed: DataFrame) -> DataFrame:
    return windowed.select(col("window.start").alias("window_start"), "*").drop(
        "window"
    )


def _bundles_to_partial_aggregates(bundle_counts: DataFrame) -> DataFrame:
    """Explode bundles into unmerged partial aggregates.

    The first row of each bundle carries the `temperature_sum` for the whole bundle.
    """
    temperature_sum_expr = "if(place = 0, temperature_sum, 0) AS temperature_sum"
    exploded = unbundled(_flatten_window_start(bundle_counts))
    return exploded.selectExpr(
        *WINDOW_KEYS, "humidity", "readings", temperature_sum_expr
    )


def _read_partial_aggregate_state(
    checkpoint: Folder, batch: int | None = None
) -> DataFrame:
    """Read partial aggregates from the state store as of `batch`, or the latest batch if None."""
    # The state data source needs the session's StreamingQueryManager, which is lazily initialized.
    _ = checkpoint.spark.streams
    reader = checkpoint.spark.read.format("statestore")
    state_df = (reader if batch is None else reader.option("batchId", batch)).load(
        checkpoint.path
    )
    # State fields are named after their aggregate functions, not their aliases.
    bundle_counts = state_df.select(
        "key.*",
        col("value.count").alias("readings"),
        col("value.sum").alias("temperature_sum"),
    )
    return _bundles_to_partial_aggregates(bundle_counts)
