"""Handle late-arriving dimension rows by buffering unmatched readings instead of dropping them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from dewpoint import schemas
from dewpoint.operators.enrich import with_type_name
from dewpoint.operators.lookup import lookup
from dewpoint.sources.dimension import Dimension
from dewpoint.sources.files import Folder
from dewpoint.sources.scratch import checkpoint, checkpoint_and_count
from dewpoint.sources.stored import BatchTable
from dewpoint.streaming.runner import BatchPublisher

_BUFFERED_READINGS_SCHEMA = f"reading_id bigint, {schemas.READING_MESSAGE}"
ENRICHED_READINGS_SCHEMA = (
    f"{_BUFFERED_READINGS_SCHEMA}, type_name string, was_held boolean"
)


def get_buffered_readings_table(state_dir: Folder) -> BatchTable:
    """Return the table of all readings `buffer_unmatched_readings` has buffered, by input batch."""
    return BatchTable(state_dir / "held", _BUFFERED_READINGS_SCHEMA)


def buffer_unmatched_readings(
    readings: DataFrame,
    dimension: Dimension,
    publish: BatchPublisher,
    state_dir: Folder,
) -> DataStreamWriter:
    """Publish each reading once, enriched, in the first micro-batch whose dimension has its type.

    The state consists of an append-only buffer of readings and a list of pending type IDs. The
    buffer is read only in a batch where a pending type appears in the dimension. Types are never
    deleted from a dimension, so this happens once per type.
    """
    buffer_table = get_buffered_readings_table(state_dir)
    pending_table = BatchTable(state_dir / "awaited", "type_id bigint")
    is_matched = col("type_name").isNotNull()

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        device_types = _snapshot_dimension(dimension, state_dir, batch)
        enriched = checkpoint(with_type_name(batch_df, device_types))
        pending_types, resolved_count = checkpoint_and_count(
            with_type_name(pending_table.read_previous(batch), device_types),
            where=is_matched,
        )
        matched = enriched.filter(is_matched).withColumn("was_held", lit(False))
        if resolved_count:
            resolved_readings = lookup(
                buffer_table.read(),
                pending_types.filter(is_matched),
                ["type_id"],
                table_rows=resolved_count,
            )
            matched = matched.unionByName(
                resolved_readings.withColumn("was_held", lit(True))
            )
        publish(matched, batch)
        buffer_table.append(enriched.filter(~is_matched).drop("type_name"), batch)
        unmatched_types = pending_types.union(
            enriched.select(pending_types.columns)
        ).filter(~is_matched)
        pending_table.append(unmatched_types.select("type_id").distinct(), batch)

    projected = readings.select("reading_id", *schemas.READING_FIELDS)
    return projected.writeStream.foreachBatch(process_batch)


def _snapshot_dimension(
    dimension: Dimension, state_dir: Folder, batch: int
) -> DataFrame:
    """Return the dimension as of a batch's first attempt, so retries match the same readings."""
    snapshots = BatchTable(state_dir / "dimension", schemas.DEVICE_TYPES)
    snapshots.append(dimension.read(state_dir.spark), batch)
    return snapshots.read([batch])
