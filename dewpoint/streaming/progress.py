"""Log streaming query progress for each micro-batch."""

import logging

from pyspark.sql.streaming.listener import (
    StreamingQueryListener,
    StreamingQueryProgress,
)

_log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs a session's streaming query events. Register it with `spark.streams.addListener`."""

    def onQueryStarted(self, event) -> None:
        _log.info("query %s started", event.id)

    def onQueryProgress(self, event) -> None:
        _log.info(format_progress(event.progress))

    def onQueryTerminated(self, event) -> None:
        _log.info("query %s %s", event.id, "failed" if event.exception else "stopped")


def format_progress(progress: StreamingQueryProgress) -> str:
    """Format a micro-batch's input count, duration, watermark and state metrics as one line."""
    state_rows = sum(operator.numRowsTotal for operator in progress.stateOperators)
    late_rows = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    return (
        f"batch {progress.batchId}: {progress.numInputRows} rows in {progress.batchDuration} ms, "
        f"watermark {progress.eventTime.get('watermark', 'none')}, "
        f"{state_rows} state rows held, {late_rows} dropped as late"
    )
