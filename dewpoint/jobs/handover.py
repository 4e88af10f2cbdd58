"""Batch-to-streaming cutover: backfill tables, then stream into them without gaps or duplicates."""

from pyspark.sql import DataFrame

from dewpoint.operators.enrich import named
from dewpoint.sources.dimension import Dimension
from dewpoint.streaming.dashboard import Dashboard
from dewpoint.streaming.landing import ReadingTable


def load_history(
    messages: DataFrame,
    dimension: Dimension,
    readings: ReadingTable,
    dashboard: Dashboard,
) -> None:
    """Backfill both new tables from `messages`, parsing them once. Rerun if interrupted.

    Afterwards, start a `LandingJob` and a `DashboardJob` at the `latest` position. Pause producers
    from the time `messages` is read until both jobs have started, or messages sent in between will
    be missing from both tables.
    """
    readings.load_history(messages)
    dashboard.load_history(
        named(readings.read_history(), dimension.read(messages.sparkSession))
    )
