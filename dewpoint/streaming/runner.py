"""Start and stop streaming queries.

Streaming jobs return an unstarted writer. These helpers set its checkpoint location and control
how long it runs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dewpoint.functions.clock import format_duration
from dewpoint.session import defaulted, is_local_mode
from dewpoint.sources.files import Folder

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# RocksDB lets state larger than the executor heap spill to disk. Only the changelog is uploaded.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A retried task may bundle its rows differently, so Spark must not mix output across attempts.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

# On a local disk, Hadoop already writes checksums and its default rename spawns subprocesses.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

BatchPublisher = Callable[[DataFrame, int], None]
"""Callback that receives a micro-batch's results and batch ID. Retries reuse the same ID."""


def foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Call `handler(batch_df, row_count, batch)` for each non-empty micro-batch.

    Every batch is fully materialized once, so the query's state advances even if `handler` finds
    that an earlier attempt already wrote the results.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        # Spark 4.1 cannot cache a sorted micro-batch. `observe` hides the output ordering.
        batch_df = batch_df.observe("micro_batch", count("*")).persist()
        try:
            if row_count := batch_df.count():
                handler(batch_df, row_count, batch)
        finally:
            batch_df.unpersist()

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


def compute_watermark(state_df: DataFrame, delay_ms: int) -> int:
    """Compute the watermark for job-managed state from the maximum event time in `last`."""
    max_event_time = state_df.agg(F.max("last")).first()[0]
    return -1 if max_event_time is None else max_event_time - delay_ms


def start(
    writer: DataStreamWriter, checkpoint: Folder, interval_ms: int = 0
) -> StreamingQuery:
    """Start a query, or resume it from `checkpoint`, with at most one batch per `interval_ms`."""
    if interval_ms:
        writer = writer.trigger(processingTime=format_duration(interval_ms))
    with defaulted(checkpoint.spark, _get_state_settings(checkpoint)):
        return writer.option("checkpointLocation", checkpoint.path).start()


def run_available(writer: DataStreamWriter, checkpoint: Folder) -> None:
    """Process all currently available input, publish any finalized results, and stop."""
    query = start(writer.trigger(availableNow=True), checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_available_to_table(results: DataFrame, folder: Folder) -> DataFrame:
    """Use `run_available` to append to a Parquet table under `folder`, and return that table."""
    table_path = (folder / "results").path
    writer = results.writeStream.format("parquet").option("path", table_path)
    run_available(writer, folder / "checkpoint")
    return folder.spark.read.schema(results.schema).parquet(table_path)


def _get_state_settings(checkpoint: Folder) -> dict[str, str]:
    if not is_local_mode(checkpoint.spark):
        return _STATE_STORE_SETTINGS
    # State partitions are never coalesced, so Spark's default of 200 is overhead in local mode.
    cores = checkpoint.spark.sparkContext.defaultParallelism
    settings = _STATE_STORE_SETTINGS | {"spark.sql.shuffle.partitions": str(cores)}
    return settings | _LOCAL_CHECKPOINT_SETTINGS if checkpoint.is_local() else settings
