"""Jobs over message archives and reading tables: backfill, quarantine, publish and delete."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from dewpoint import schemas
from dewpoint.functions import clock, wire
from dewpoint.operators import summary
from dewpoint.operators.decoding import classify_messages, decode_readings
from dewpoint.operators.enrich import named
from dewpoint.operators.withdrawals import delete_withdrawn
from dewpoint.sources.channels import Sink, Source
from dewpoint.sources.dimension import Dimension
from dewpoint.sources.files import Folder
from dewpoint.sources.scratch import checkpoint
from dewpoint.sources.stored import overwrite_partitions, write_results

QUARANTINE_SCHEMA = f"{schemas.SENSOR_MESSAGES}, reason string"


def backfill(
    spark: SparkSession, archive: Source, dimension: Dimension, target: str
) -> DataFrame:
    """Rebuild the minute summary from all messages in `archive`, and return the stored table.

    The table is partitioned by `event_date`. Only partitions present in the output are overwritten.
    """
    readings = decode_readings(archive.read(spark).select("payload"))
    summaries = summary.with_window_time(
        summary.summarize_by_window(named(readings, dimension.read(spark)))
    )
    output_df = summaries.withColumn(
        "event_date", clock.utc_date_from_timestamp("window_start")
    )
    return overwrite_partitions(output_df, target, "event_date")


def split_messages(messages: DataFrame, target: Folder) -> DataFrame:
    """Write the `accepted` and `quarantine` tables under `target`, and return `quarantine`.

    Messages are parsed once. `target` must be new, empty, or written from the same messages.
    """

    def build_tables() -> dict[str, DataFrame]:
        is_rejected = col("reason").isNotNull()
        classified = checkpoint(
            classify_messages(messages).withColumn(
                "payload", when(is_rejected, col("payload"))
            )
        )
        return {
            "accepted": classified.filter(~is_rejected).drop("payload", "reason"),
            "quarantine": classified.filter(is_rejected).drop(*schemas.READING_FIELDS),
        }

    write_results(target, [messages], ["accepted", "quarantine"], build_tables)
    return target.spark.read.schema(QUARANTINE_SCHEMA).parquet(
        (target / "quarantine").path
    )


def publish(readings: DataFrame, sink: Sink, batch: int | None = None) -> None:
    """Publish every reading, valid or not, as a JSON message. Blocks until all are durably stored.

    A folder sink accepts each `batch` id only once, so passing one makes the call idempotent.
    """
    messages = readings.select(wire.reading_json().alias("payload"))
    sink.send(messages, time.time_ns() if batch is None else batch)


def remove_withdrawn(
    readings: DataFrame, withdrawals: DataFrame, target: Folder
) -> DataFrame:
    """Write the `readings` and `unmatched_withdrawals` tables under `target`; return the former.

    Rerunning with the same input is idempotent. Different input requires a new or empty `target`.
    """

    def build_tables() -> dict[str, DataFrame]:
        result = delete_withdrawn(readings, withdrawals)
        return {"readings": result.kept, "unmatched_withdrawals": result.unmatched}

    write_results(
        target,
        [readings, withdrawals],
        ["readings", "unmatched_withdrawals"],
        build_tables,
    )
    return target.spark.read.schema(readings.schema).parquet((target / "readings").path)
