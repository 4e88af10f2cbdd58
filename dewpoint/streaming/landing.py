"""The landing table of decoded readings, backfilled once and then appended to by the stream."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dewpoint import schemas
from dewpoint.functions import clock
from dewpoint.operators.decoding import decode_readings
from dewpoint.sources import stored
from dewpoint.sources.files import Folder
from dewpoint.streaming.message_job import MessageJob


@dataclass(frozen=True)
class ReadingTable:
    """A table of readings, including late arrivals, partitioned by `event_date`."""

    folder: Folder
    schema: str = schemas.DECODED_READINGS

    def load_history(self, messages: DataFrame) -> None:
        """Backfill a new table before its stream starts. Reruns must use the same messages."""
        input_df = messages.select("message_id", "payload")
        stored.bind_to_input(self.folder, [input_df])
        self.append(decode_readings(input_df), stored.HISTORY_BATCH)

    def append(self, readings: DataFrame, batch: int) -> None:
        """Append the readings as `batch`, skipping date partitions that already have that batch."""
        df = readings.withColumn("event_date", clock.utc_date_from_millis("event_time"))
        stored.write_by_date(df, self.folder, partial(stored.adopt_batch, batch=batch))

    def read(self) -> DataFrame:
        """Return the stored readings with their `event_date`."""
        return self._read_numbered().drop("batch")

    def read_history(self) -> DataFrame:
        """Return only the readings backfilled by `load_history`."""
        return (
            self._read_numbered()
            .filter(f"batch = {stored.HISTORY_BATCH}")
            .drop("batch")
        )

    def _read_numbered(self) -> DataFrame:
        folders = [self.folder] if self.folder.children() else []
        return stored.read_batches(
            self.folder, folders, f"{self.schema}, event_date date"
        )


@dataclass(frozen=True)
class LandingJob(MessageJob):
    """Appends each valid message exactly once to the `ReadingTable` at `target`."""

    target: str
    checkpoint: str

    def table(self, spark: SparkSession) -> ReadingTable:
        """Return the job's target table."""
        return ReadingTable(Folder(spark, self.target))

    def _writer(self, spark: SparkSession, messages: DataFrame) -> DataStreamWriter:
        readings = decode_readings(messages.select("message_id", "payload"))
        return readings.writeStream.foreachBatch(self.table(spark).append)

    def _output_folders(self, spark: SparkSession) -> list[Folder]:
        return [self.table(spark).folder]
