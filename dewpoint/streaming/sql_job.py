"""Run user-supplied SQL continuously over the views `iot`, `device_types` and `enriched`."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from dewpoint.functions import clock, wire
from dewpoint.operators import views
from dewpoint.operators.custom_aggregates import AggregateRegistry
from dewpoint.operators.decoding import decode_readings
from dewpoint.operators.enrich import with_type_name
from dewpoint.schemas import READING_FIELDS
from dewpoint.sources.channels import Sink, get_sink_folders
from dewpoint.sources.dimension import Dimension
from dewpoint.sources.files import Folder
from dewpoint.streaming import windows
from dewpoint.streaming.bundles import unbundled
from dewpoint.streaming.message_job import MessageJob
from dewpoint.streaming.runner import BatchPublisher, foreach_batch


def publish_streaming_sql(
    readings: DataFrame,
    device_types: DataFrame,
    sql_text: str,
    publish: BatchPublisher,
    aggregates: AggregateRegistry | None = None,
    window_ms: int = clock.MINUTE_MS,
) -> DataStreamWriter:
    """Publish each result row of `sql_text` once. `readings` comes from `windows.with_watermark`.

    Plain SQL runs as a native streaming query, so aggregations must group by a `window` over
    `ts_event`. Spark cannot run Python aggregates that way. If the query calls any of `aggregates`,
    readings are buffered until their `window_ms` window closes, and the query runs over the closed
    windows. The views then have an extra `window_start` column, which the query should group by.
    """
    if aggregates is None or not aggregates.is_called_in(sql_text):
        results = views.query_views(readings, device_types, sql_text)
        return foreach_batch(
            results, lambda batch_df, _, batch: publish(batch_df, batch)
        )

    # Count duplicates per task to avoid skew, both when aggregating and when re-expanding them.
    window = F.window("ts_event", clock.format_duration(window_ms))
    buffered = (
        windows.bundle_by_window(
            with_type_name(readings, device_types), window_ms, READING_FIELDS
        )
        .withColumn("task", spark_partition_id())
        .groupBy(window, "type_name", "task", "bundle")
        .count()
    )

    def process_batch(batch_df: DataFrame, row_count: int, batch: int) -> None:
        exploded = unbundled(batch_df).select("*", explode(sequence(lit(1), "count")))
        enriched = exploded.select(
            "type_name", *READING_FIELDS, expr("window.start AS window_start")
        )
        views.register_enriched_views(enriched, "window_start")
        publish(aggregates.sql(batch_df.sparkSession, sql_text), batch)

    views.register_dimension(device_types)
    return foreach_batch(buffered, process_batch)


@dataclass(frozen=True)
class SqlJob(MessageJob):
    """Runs `publish_streaming_sql` over valid messages and sends each result row to `sink`.

    Each row is a JSON object whose fields are the query's columns, in order. Delivery is
    exactly-once for a folder sink and at-least-once for a topic sink.
    """

    sink: Sink
    dimension: Dimension
    checkpoint: str
    text: str
    aggregates: AggregateRegistry = field(default_factory=AggregateRegistry)
    window_ms: int = clock.MINUTE_MS
    watermark_delay_ms: int = clock.WATERMARK_DELAY_MS

    def _writer(self, spark: SparkSession, messages: DataFrame) -> DataStreamWriter:
        readings = decode_readings(messages.select("payload"))
        return publish_streaming_sql(
            windows.with_watermark(readings, self.watermark_delay_ms),
            self.dimension.follow(spark),
            self.text,
            self._publish,
            self.aggregates,
            self.window_ms,
        )

    def _publish(self, results: DataFrame, batch: int) -> None:
        self.sink.send(results.select(wire.row_json().alias("payload")), batch)

    def _output_folders(self, spark: SparkSession) -> list[Folder]:
        return get_sink_folders(spark, self.sink)

    def _refresh(self, spark: SparkSession) -> None:
        self.dimension.refresh(spark)
