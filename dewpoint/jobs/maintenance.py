"""Retention and small-file compaction for the readings table."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    pmod,
    xxhash64,
)

from dewpoint.operators.lookup import lookup
from dewpoint.sources import stored
from dewpoint.sources.files import Folder
from dewpoint.sources.scratch import checkpoint
from dewpoint.streaming.landing import ReadingTable

ROWS_PER_FILE = 1_000_000


def maintain(
    table: ReadingTable,
    target_table: ReadingTable,
    today: datetime.date,
    retention_days: int,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the partitions dated `today - retention_days` or later into a new `target_table`.

    Each partition gets at most one file per `rows_per_file` readings, rounded up. Stop the landing
    job first, then resume it from its checkpoint with `target_table` as its target. Nothing is
    deleted: `table` stays intact until its owner drops it. Rerunning completes an interrupted run
    and leaves a completed one unchanged.

    Returns one row per `event_date`, with an `expired` flag and before/after row and file counts.
    """
    is_expired = col("event_date") < today - datetime.timedelta(days=retention_days)
    stats_before = checkpoint(_partition_stats(table, "before"))
    retained_dates = stats_before.filter(~is_expired)
    stored.bind_to_input(
        target_table.folder, [retained_dates.select("*", lit(table.folder.path))]
    )

    file_count = ceil(col("readings_before") / rows_per_file).alias("files")
    pending_dates = retained_dates.join(
        _partition_stats(target_table, "after"), "event_date", "left_anti"
    )
    pending_dates = checkpoint(pending_dates.select("event_date", file_count))
    # Include the input file name in the salt to reduce skew from heavily duplicated rows.
    salted_df = (
        table.read()
        .filter(~is_expired)
        .withColumn("draw", xxhash64("*", input_file_name()))
    )
    salted_df = lookup(salted_df, pending_dates, ["event_date"])
    compacted_df = salted_df.repartition("event_date", pmod("draw", "files")).drop(
        "draw", "files"
    )

    def commit_partition(staged_dir: Folder, partition_dir: Folder) -> None:
        """Commit a partition under its latest batch id so a stream can safely replay that batch."""
        stored.adopt_batch(
            staged_dir,
            partition_dir,
            next(stored.iter_latest_batches(table.folder / partition_dir.name)),
        )

    stored.write_by_date(compacted_df, target_table.folder, commit_partition)
    stored.transfer_query_binding(table.folder, target_table.folder)

    stats = stats_before.join(
        _partition_stats(target_table, "after"), "event_date", "left"
    ).fillna(0)
    count_cols = (
        f"{metric}_{suffix}"
        for metric in ("readings", "files")
        for suffix in ("before", "after")
    )
    return stats.select("event_date", is_expired.alias("expired"), *count_cols)


def _partition_stats(table: ReadingTable, suffix: str) -> DataFrame:
    df = table.read().select("event_date", input_file_name().alias("file"))
    return df.groupBy("event_date").agg(
        count("*").alias(f"readings_{suffix}"),
        count_distinct("file").alias(f"files_{suffix}"),
    )
