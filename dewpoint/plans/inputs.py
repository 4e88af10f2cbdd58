"""Accessors for the fleet tables used as plan inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from dewpoint.functions import clock
from dewpoint.operators.enrich import named
from dewpoint.schemas import READING_FIELDS
from dewpoint.sources.channels import MessageArchive
from dewpoint.sources.dimension import ParquetDimension
from dewpoint.sources.files import Folder
from dewpoint.sources.tables import TableCatalog
from dewpoint.streaming.replay import Replay


class Fleet(TableCatalog):
    """A `TableCatalog` with accessors for the fleet tables."""

    @property
    def archive(self) -> MessageArchive:
        return MessageArchive(self.path("sensor_messages"))

    @property
    def dimension(self) -> ParquetDimension:
        return ParquetDimension(self.path("device_types"))

    def messages(self) -> DataFrame:
        return self.archive.read(self.spark)

    def device_types(self) -> DataFrame:
        return self.read("device_types")

    def upserts(self) -> DataFrame:
        return self.read("type_upserts")

    def readings(self, condition: Column) -> DataFrame:
        """Return readings matching `condition`, a predicate from `dewpoint.functions.validity`."""
        return self.read("sensor_readings").filter(condition)

    def named_readings(self, condition: Column) -> DataFrame:
        """Return readings matching `condition` with their `type_name`, excluding unlisted types."""
        return named(self.readings(condition), self.device_types())

    def daily_readings(self, work_dir: Folder, *extra_columns: str) -> Replay:
        """Build a replay of the four reading fields and `extra_columns`, batched by arrival day."""
        columns = [*READING_FIELDS, *extra_columns]
        return Replay.by_day(
            self.read("sensor_readings"), "received_at", work_dir, columns
        )

    def last_day_start_ms(self, table: str) -> int:
        """Return the start of the table's latest UTC arrival day in epoch ms, or 0 if empty."""
        max_received_ms = unix_millis(F.max("received_at"))
        return (
            self.read(table)
            .agg(clock.floor_to(max_received_ms, clock.DAY_MS))
            .first()[0]
            or 0
        )
