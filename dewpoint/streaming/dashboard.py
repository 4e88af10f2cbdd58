"""A table of window summaries, including open windows, updated after every micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from dewpoint import schemas
from dewpoint.functions import clock
from dewpoint.operators import summary
from dewpoint.operators.decoding import decode_readings
from dewpoint.operators.quantiles import MergeableAggregate
from dewpoint.operators.summary import WINDOW_KEYS
from dewpoint.sources import stored
from dewpoint.sources.dimension import Dimension
from dewpoint.sources.files import Folder
from dewpoint.sources.keyed import DatePartitionedTable
from dewpoint.sources.scratch import checkpoint
from dewpoint.streaming import windows
from dewpoint.streaming.message_job import MessageJob
from dewpoint.streaming.runner import foreach_batch


@dataclass(frozen=True)
class Dashboard:
    """Window summaries and their partial aggregates, stored under `folder` and partitioned by date.

    An update reads and rewrites only the affected groups.
    """

    folder: Folder
    window_ms: int = clock.HOUR_MS

    def load_history(self, enriched_df: DataFrame) -> None:
        """Backfill a new dashboard before its stream starts. Reruns must use the same input."""
        readings = checkpoint(
            enriched_df.select("type_name", "event_time", *schemas.MEASURES)
        )
        stored.bind_to_input(self.folder, [readings])
        partial_aggs = summary.compute_partial_aggregates(
            summary.with_window_start(readings, self.window_ms), WINDOW_KEYS
        )
        self.update(checkpoint(partial_aggs), stored.HISTORY_BATCH)

    def follow(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the dashboard from `windows.watermark_and_enrich` output."""
        updates_df = windows.compute_streaming_partial_aggregates(
            stream, self.window_ms
        )
        return foreach_batch(
            updates_df, lambda df, _, batch: self.update(df, batch), "update"
        )

    def update(self, partial_aggs: DataFrame, batch: int) -> None:
        """Upsert the cumulative partial aggregates and recompute the affected summaries."""
        stored.bind_to_query(self.folder)
        is_streamed = lit(batch != stored.HISTORY_BATCH)
        self._tallies.upsert(partial_aggs.withColumn("is_streamed", is_streamed), batch)
        affected_groups, row_count = windows.read_affected_groups(
            self._tallies, partial_aggs, before=batch + 1
        )
        totals = {
            "streamed": MergeableAggregate(
                F.sum, col("readings") * col("is_streamed").cast("long")
            )
        }
        self._summaries.upsert(
            summary.finalize_partial_aggregates(
                affected_groups, totals=totals, row_count=row_count
            ),
            batch,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the summaries, current or before a batch. `streamed` counts streamed readings."""
        return self._summaries.read(before)

    @property
    def _tallies(self) -> DatePartitionedTable:
        schema = f"{schemas.WINDOW_PARTIAL_AGGREGATES}, is_streamed boolean"
        keys = [*WINDOW_KEYS, "humidity", "is_streamed"]
        return DatePartitionedTable(self.folder / "tallies", schema, keys)

    @property
    def _summaries(self) -> DatePartitionedTable:
        schema = f"{schemas.WINDOW_SUMMARY}, streamed bigint"
        return DatePartitionedTable(self.folder / "summaries", schema, WINDOW_KEYS)


@dataclass(frozen=True)
class DashboardJob(MessageJob):
    """Keeps the `Dashboard` at `target` up to date. Readings for closed windows are dropped."""

    target: str
    dimension: Dimension
    checkpoint: str
    window_ms: int = clock.HOUR_MS
    watermark_delay_ms: int = clock.WATERMARK_DELAY_MS

    def table(self, spark: SparkSession) -> Dashboard:
        """Return the job's target dashboard."""
        return Dashboard(Folder(spark, self.target), self.window_ms)

    def _writer(self, spark: SparkSession, messages: DataFrame) -> DataStreamWriter:
        readings = decode_readings(messages.select("payload"))
        device_types = self.dimension.follow(spark)
        stream = windows.watermark_and_enrich(
            readings, device_types, self.watermark_delay_ms
        )
        return self.table(spark).follow(stream)

    def _output_folders(self, spark: SparkSession) -> list[Folder]:
        return [self.table(spark).folder]

    def _refresh(self, spark: SparkSession) -> None:
        self.dimension.refresh(spark)
