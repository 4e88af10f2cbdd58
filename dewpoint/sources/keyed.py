"""Tables with one row per key, updated by upserts with increasing batch IDs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from dewpoint.functions import clock
from dewpoint.sources import stored
from dewpoint.sources.files import Folder

# The first write in each block of this many batch IDs is a full snapshot of the table.
BATCHES_PER_SNAPSHOT = 32

# Optional delete marker: upserting a row with this column set to true deletes its key.
TOMBSTONE_COLUMN = "_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts write only changed rows, reads return the latest row per key.

    An upsert periodically writes a full snapshot, so a read never merges more than
    `BATCHES_PER_SNAPSHOT` batches. Batches older than the last two snapshots may be expired.
    """

    folder: Folder
    schema: str
    keys: Sequence[str]

    def upsert(self, changes: DataFrame | Folder, batch: int) -> None:
        """Upsert `changes`, which has one row per key, unless `batch` is already committed.

        `changes` can also be a folder of Parquet files, which may be moved into the table.
        """
        stored.bind_to_query(self.folder)
        if (self.folder / stored.batch_folder_name(batch)).exists():
            return
        latest_batch = next(stored.iter_latest_batches(self.folder), batch)
        if batch < latest_batch:
            raise ValueError(
                f"{self.folder.path} is at batch {latest_batch}, past batch {batch}"
            )
        if isinstance(changes, Folder):
            if _block(latest_batch) == _block(batch):
                return stored.adopt_batch(changes, self.folder, batch)
            changes = self.folder.spark.read.parquet(changes.path)
        if _block(latest_batch) != _block(batch):
            versions = _read_versions(self, self.writes()).unionByName(
                changes.withColumn("batch", lit(batch)), allowMissingColumns=True
            )
            changes = _drop_tombstones(_get_latest_records(versions, self.keys))
        stored.write_batch(self.folder, batch, changes.write.parquet)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the table's current state, or its state before the given batch."""
        folders = self.writes(before)
        versions = _read_versions(self, folders)
        return _drop_tombstones(
            _get_latest_records(versions, self.keys) if len(folders) > 1 else versions
        )

    def read_refreshable(self) -> DataFrame:
        """Like `read`, but `REFRESH TABLE` on a view of the result picks up later upserts."""
        min_batch = (
            _block(next(stored.iter_latest_batches(self.folder))) * BATCHES_PER_SNAPSHOT
        )
        versions = _read_versions(self, [self.folder]).filter(col("batch") >= min_batch)
        return _drop_tombstones(_get_latest_records(versions, self.keys))

    def writes(self, before: int | None = None) -> list[Folder]:
        """Return the batch folders of the latest snapshot and subsequent upserts."""
        _, batches = next(
            groupby(stored.iter_latest_batches(self.folder, before), _block), (None, ())
        )
        return [self.folder / stored.batch_folder_name(batch) for batch in batches]


@dataclass(frozen=True)
class DatePartitionedTable:
    """One `KeyedTable` per UTC date of the `window_start` key, for results retained indefinitely.

    Upsert and read costs depend on the partitions accessed, not on the length of the history.
    """

    folder: Folder
    schema: str
    keys: Sequence[str]

    def upsert(self, changes: DataFrame, batch: int) -> None:
        """Run `KeyedTable.upsert` per partition. Retrying an interrupted upsert completes it."""
        df = changes.withColumn(
            "event_date", clock.utc_date_from_timestamp("window_start")
        )
        stored.write_by_date(
            df, self.folder, lambda src, dst: self._of(dst).upsert(src, batch)
        )

    def read(
        self,
        before: int | None = None,
        dates: Sequence[str] | None = None,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the given dates (default: all). `prune` filters keys before versions are merged."""
        names = (
            self.folder.children()
            if dates is None
            else [f"event_date={d}" for d in dates]
        )
        partitions = [self._of(self.folder / name).writes(before) for name in names]
        versions = prune(
            _read_versions(
                self, [folder for folders in partitions for folder in folders]
            ).drop("event_date")
        )
        return _drop_tombstones(
            _get_latest_records(versions, self.keys)
            if any(folders[1:] for folders in partitions)
            else versions
        )

    def _of(self, partition: Folder) -> KeyedTable:
        return KeyedTable(partition, self.schema, self.keys)


def _read_versions(
    table: KeyedTable | DatePartitionedTable, folders: Sequence[Folder]
) -> DataFrame:
    return stored.read_batches(
        table.folder, folders, f"{table.schema}, {TOMBSTONE_COLUMN} boolean"
    )


def _get_latest_records(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = versions.drop("batch").columns
    latest_values = (
        max_by(name, "batch").alias(name) for name in columns if name not in keys
    )
    return versions.groupBy(*keys).agg(*latest_values).select(columns)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(TOMBSTONE_COLUMN).eqNullSafe(True)).drop(
        TOMBSTONE_COLUMN, "batch"
    )


def _block(batch: int) -> int:
    return max(batch, 0) // BATCHES_PER_SNAPSHOT
