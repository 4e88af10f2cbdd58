"""Replay a stored table as a stream, to backfill results or test a job on historical data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import DataStreamWriter

from dewpoint.functions import clock
from dewpoint.session import defaulted
from dewpoint.sources.files import Folder
from dewpoint.sources.stored import batch_folder_name, list_committed_batches
from dewpoint.streaming import runner

# With one open file per batch partition, a task does not need to sort its rows before writing.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class Replay:
    """Partitions a table into numbered batches and moves each into `inbox` atomically.

    The selected `columns` are staged once, in parallel and unchanged. Delivering a batch only
    renames its directory.
    """

    def __init__(
        self,
        table: DataFrame,
        batch_expr: Column,
        folder: Folder,
        columns: Sequence[str] = ("*",),
    ):
        batched = table.select(*columns, batch_expr.alias("batch"))
        self._schema = batched.drop("batch").schema
        self._waiting = folder / "waiting"
        self.inbox = (folder / "inbox").create()
        with defaulted(folder.spark, _CONCURRENT_WRITER_SETTINGS):
            batched.write.partitionBy("batch").parquet(self._waiting.path)

    @classmethod
    def by_day(
        cls,
        table: DataFrame,
        arrival_col: str,
        folder: Folder,
        columns: Sequence[str] = ("*",),
    ) -> "Replay":
        """Create a replay with one batch per UTC arrival date, numbered in days since the epoch."""
        epoch_day = clock.period_index(unix_millis(arrival_col), clock.DAY_MS)
        return cls(table, epoch_day, folder, columns)

    def waiting(self) -> list[int]:
        """Return the IDs of pending batches in ascending order."""
        return list_committed_batches(self._waiting)

    def stream(self) -> DataFrame:
        """Read the delivered batches as a streaming DataFrame."""
        reader = self.inbox.spark.readStream.schema(self._schema)
        return reader.parquet(self.inbox.path, recursiveFileLookup=True)

    def deliver(self, batch: int) -> None:
        """Move a staged batch into `inbox`. This is a no-op if the batch has no rows."""
        batch_dir = self._waiting / batch_folder_name(batch)
        if batch_dir.exists():
            batch_dir.move_to(self.inbox / f"delivery-{batch}")

    def play(
        self,
        writer: DataStreamWriter,
        checkpoint: Folder,
        before_batch: Callable[[int], None] = lambda batch: None,
    ) -> None:
        """Run one query over all pending batches, fully processing each before the next."""
        query = runner.start(writer, checkpoint)
        try:
            for batch in self.waiting():
                before_batch(batch)
                self.deliver(batch)
                query.processAllAvailable()
        finally:
            query.stop()
