"""Idempotent writes to Parquet tables.

A write is skipped only if it repeats an identical earlier write. Each folder is bound to the input
or streaming query that populated it, and rejects writes from any other.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from dewpoint.sources.files import Folder

# Batch ID of the backfill loaded before a stream starts. Streaming batch IDs start at zero.
HISTORY_BATCH = -1

# Batch IDs are also indexed in a tree of empty folders with a fan-out of 32.
_INDEX_SHIFTS = (20, 15, 10, 5, 0)

_RUNNING_QUERY = "sql.streaming.queryId"


def write_table(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table into a new or empty folder, and return the stored rows."""
    if folder.children():
        raise ValueError(f"{folder.path} is not empty")
    _repartition_for_write(rows, partition_by).write.partitionBy(*partition_by).parquet(
        folder.path, "append"
    )
    return (
        folder.spark.read.schema(rows.schema).parquet(folder.path).select(rows.columns)
    )


def write_results(
    target: Folder,
    inputs: Sequence[DataFrame],
    names: Sequence[str],
    compute_fn: Callable[[], Mapping[str, DataFrame]],
) -> None:
    """Write the tables that `compute_fn` derives from `inputs` to `target / name` for each name.

    Rerunning with the same input rows writes only the missing tables.
    """
    bind_to_input(target, inputs)
    if missing := [name for name in names if not (target / name).exists()]:
        tables = compute_fn()
        for name in missing:
            (target / name).write_once(tables[name].write.parquet)


def overwrite_partitions(rows: DataFrame, path: str, column: str) -> DataFrame:
    """Dynamically overwrite the `column` partitions present in `rows` and return the full table."""
    writer = _repartition_for_write(rows, [column]).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(column).parquet(path, "overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def bind_to_input(folder: Folder, inputs: Sequence[DataFrame]) -> None:
    """Bind an empty folder to a row-order-independent hash of `inputs`, or verify the binding."""
    agg_exprs = [count("*"), F.sum(xxhash64("*").cast("decimal(20)"))]
    checksums = [tuple(rows.agg(*agg_exprs).first()) for rows in inputs]
    marker = folder / "_input" / hashlib.sha256(repr(checksums).encode()).hexdigest()
    if not marker.exists() and (folder.children() or (folder / "_input").children()):
        raise ValueError(f"{folder.path} was filled from other input")
    marker.create()


def check_no_stream_batches(folder: Folder) -> None:
    """Reject a folder already used by a stream, where reused batch IDs would be skipped."""
    if (folder / "_query").children() or max(
        list_committed_batches(folder), default=-1
    ) >= 0:
        raise ValueError(f"{folder.path} was filled under another checkpoint")


def bind_to_query(folder: Folder) -> None:
    """Within a micro-batch, bind the folder to the running query or verify the existing binding."""
    query_id = folder.spark.sparkContext.getLocalProperty(_RUNNING_QUERY)
    if query_id and not (folder / "_query" / query_id).exists():
        check_no_stream_batches(folder)
        (folder / "_query" / query_id).create()


def transfer_query_binding(folder: Folder, destination: Folder) -> None:
    """Copy the query binding from `folder` so the query can continue writing to `destination`."""
    for query_id in (folder / "_query").children():
        (destination / "_query" / query_id).create()


@contextmanager
def unclaimed(spark: SparkSession) -> Iterator[None]:
    """Suspend `bind_to_query` for writes inside a bound folder or with independent batch IDs."""
    query_id = spark.sparkContext.getLocalProperty(_RUNNING_QUERY)
    spark.sparkContext.setLocalProperty(_RUNNING_QUERY, None)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_RUNNING_QUERY, query_id)


def batch_folder_name(batch: int) -> str:
    """Return a batch's folder name, which Spark reads as the partition column `batch`."""
    return f"batch={batch}"


def write_batch(folder: Folder, batch: int, write_fn: Callable[[str], None]) -> None:
    """Write a batch with `write_fn(path)`, unless an earlier attempt committed it."""
    bind_to_query(folder)
    (
        folder / "_index" / "/".join(str(batch >> shift) for shift in _INDEX_SHIFTS)
    ).create()
    (folder / batch_folder_name(batch)).write_once(write_fn)


def write_by_date(
    rows: DataFrame, folder: Folder, commit_fn: Callable[[Folder, Folder], None]
) -> None:
    """Stage rows in one job, then call `commit_fn(files, partition)` for each `event_date`."""
    bind_to_query(folder)
    with folder.temporary_child() as staging:
        rows.write.partitionBy("event_date").parquet(staging.path, "append")
        with unclaimed(folder.spark):
            for name in staging.children():
                commit_fn(staging / name, folder / name)


def adopt_batch(files: Folder, folder: Folder, batch: int) -> None:
    """Commit existing files as a batch by moving them into `folder` via `write_batch`."""
    write_batch(folder, batch, lambda path: files.move_to(Folder(folder.spark, path)))


def list_committed_batches(folder: Folder) -> list[int]:
    """Return the committed batch IDs in `folder` in ascending order."""
    entries = (name.partition("=") for name in folder.children())
    return sorted(int(value) for column, _, value in entries if column == "batch")


def iter_latest_batches(folder: Folder, before: int | None = None) -> Iterator[int]:
    """Yield committed batch IDs, latest first, at a per-ID cost independent of the batch count."""

    def walk_index(node: Folder, shift: int, *lower_shifts: int) -> Iterator[int]:
        for prefix in sorted(map(int, node.children()), reverse=True):
            if before is not None and prefix << shift >= before:
                continue
            if lower_shifts:
                yield from walk_index(node / str(prefix), *lower_shifts)
            elif (folder / batch_folder_name(prefix)).exists():
                yield prefix

    return walk_index(folder / "_index", *_INDEX_SHIFTS)


def read_batches(base: Folder, folders: Sequence[Folder], schema: str) -> DataFrame:
    """Read the given folders at or under `base`, including the `batch` partition column."""
    spark = base.spark
    schema = f"{schema}, batch bigint"
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.schema(schema)
        .option("basePath", base.path)
        .parquet(*(f.path for f in folders))
    )


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one folder per micro-batch or load."""

    folder: Folder
    schema: str
    partition_by: Sequence[str] = ()

    def append(self, rows: DataFrame, batch: int) -> None:
        """Write `rows` as `batch`, unless that batch is already committed."""
        write_batch(
            self.folder, batch, rows.write.partitionBy(*self.partition_by).parquet
        )

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all)."""
        return self.read_numbered(batches).drop("batch")

    def read_numbered(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Like `read`, but include the `batch` column."""
        if batches is None:
            folders = [self.folder for _ in islice(iter_latest_batches(self.folder), 1)]
        else:
            folders = [self.folder / batch_folder_name(batch) for batch in batches]
        return read_batches(self.folder, folders, self.schema)

    def partition_values(self, batch: int) -> list[str]:
        """Return a batch's values for the first `partition_by` column, as strings."""
        return [
            name.partition("=")[2]
            for name in (self.folder / batch_folder_name(batch)).children()
        ]

    def read_previous(self, batch: int) -> DataFrame:
        """Read the latest batch before `batch`, for state that every batch rewrites in full."""
        return self.read(
            list(islice(iter_latest_batches(self.folder, before=batch), 1))
        )


def _repartition_for_write(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid writing one file per task per partition."""
    return rows.hint("rebalance", *columns) if columns else rows
