"""Streaming joins and aggregations over readings and their withdrawals (retractions)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from dewpoint.functions import clock
from dewpoint.operators.medians import compute_median_from_counts
from dewpoint.operators.sizing import groups_fit_task_limit
from dewpoint.operators.summary import WINDOW_KEYS, with_window_start
from dewpoint.schemas import READING_FIELDS
from dewpoint.sources.files import Folder
from dewpoint.sources.keyed import DatePartitionedTable
from dewpoint.sources.scratch import checkpoint_and_count
from dewpoint.streaming.bundles import bundled, paired
from dewpoint.streaming.runner import BatchPublisher, foreach_batch
from dewpoint.streaming.windows import read_affected_groups

RUNNING_MEDIANS_SCHEMA = (
    "window_start timestamp, type_name string, removed bigint, remaining bigint, "
    "median_humidity double"
)
_VALUE_COUNTS_SCHEMA = "window_start timestamp, type_name string, humidity double, added bigint, remaining bigint"
_VALUE_COUNT_KEYS = (*WINDOW_KEYS, "humidity")


def match_withdrawals(
    readings: DataFrame,
    withdrawals: DataFrame,
    within_ms: int = clock.HOUR_MS,
    delay_ms: int = clock.WATERMARK_DELAY_MS,
    num_salts: int = 8,
    lanes: int = 256,
) -> DataFrame:
    """Join each reading to every matching withdrawal that arrives up to `within_ms` after it.

    Arrival-time watermarks bound the stream-stream join's state, and late rows may be dropped. A
    withdrawal is compared only with readings from its own arrival period and the previous one.
    Duplicates within a period are salted across `num_salts` keys, and the much rarer withdrawals
    are replicated to every salt.

    Each period's join keys are hashed into `lanes` buckets, which Spark stores and joins in
    bundles. Fewer buckets make a backlog cheaper to process; more let a small micro-batch read less
    state. `within_ms`, `num_salts` and `lanes` must not change for an existing checkpoint.
    """
    delay = clock.format_duration(delay_ms)
    period = col("period")
    salted_readings = (
        readings.withWatermark("received_at", delay)
        .withColumn("period", clock.period_index(unix_millis("received_at"), within_ms))
        .withColumn("salt", pmod(F.hash("reading_id"), lit(num_salts)))
    )
    salted_withdrawals = (
        withdrawals.withWatermark("withdrawn_at", delay)
        .withColumn(
            "period", clock.period_index(unix_millis("withdrawn_at"), within_ms)
        )
        .withColumn("period", explode(array(period - 1, period)))
        .withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
    )
    join_keys = [*READING_FIELDS, "salt"]
    bucket_keys = ["period", "lane"]
    # Cast to a common schema: equal numbers only hash equally if they have the same data type.
    common_schema = (
        salted_readings.select(join_keys)
        .union(salted_withdrawals.select(join_keys))
        .schema
    )
    key_hash = F.hash(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    )
    hash_cols = {"digest": key_hash, "lane": pmod(key_hash, lit(lanes))}

    def bundle_by_bucket(
        df: DataFrame, bundle_col: str, arrival_col: str, *extra_cols: str
    ) -> DataFrame:
        bundles = bundled(
            df,
            bucket_keys,
            ["digest", *join_keys, *extra_cols, arrival_col],
            arrival_col,
        )
        return bundles.withColumnRenamed("bundle", bundle_col)

    salted_readings = bundle_by_bucket(
        salted_readings.withColumns(hash_cols), "reading", "received_at", "reading_id"
    )
    # A bucket's readings are read once per withdrawal bundle, so repartition to get fewer bundles.
    repartitioned = salted_withdrawals.withColumns(hash_cols).repartition(*bucket_keys)
    salted_withdrawals = bundle_by_bucket(repartitioned, "withdrawal", "withdrawn_at")

    # All bundles in a period already meet these time bounds. Stating them lets Spark evict state.
    interval = expr(f"INTERVAL {clock.format_duration(within_ms)}")
    received_at = col("received_at")
    withdrawn_at = col("withdrawn_at")
    time_bounds = [
        withdrawn_at >= received_at - interval,
        withdrawn_at <= received_at + interval + interval,
    ]
    joined = salted_readings.join(
        salted_withdrawals,
        [
            *(salted_readings[key] == salted_withdrawals[key] for key in bucket_keys),
            *time_bounds,
        ],
    )

    reading = col("reading")
    withdrawal = col("withdrawal")
    pairs = paired(joined, "reading", "withdrawal", "digest")
    for key in join_keys:
        pairs = pairs.filter(reading[key] == withdrawal[key])
    is_within_interval = withdrawal.withdrawn_at.between(
        reading.received_at, reading.received_at + interval
    )
    return pairs.filter(is_within_interval).select(
        "reading.reading_id",
        "reading.type_id",
        "reading.received_at",
        "withdrawal.withdrawn_at",
    )


def upsert_medians_with_retractions(
    enriched_changes: DataFrame,
    upsert: BatchPublisher,
    state_dir: Folder,
    window_ms: int = clock.HOUR_MS,
) -> DataStreamWriter:
    """Upsert the medians of the groups affected by each micro-batch of `medians.as_changes`.

    Changes are applied in arrival order, with readings first on ties. A withdrawal removes one
    matching humidity value if one exists at that point, and is otherwise permanently ignored.
    There is no lateness limit, so the count for every humidity value is kept in a date-partitioned
    table under `state_dir`.
    """
    counts_table = DatePartitionedTable(
        state_dir, _VALUE_COUNTS_SCHEMA, _VALUE_COUNT_KEYS
    )

    def process_batch(changes: DataFrame, row_count: int, batch: int) -> None:
        previous_counts, _ = read_affected_groups(counts_table, changes, before=batch)
        initial_deltas = previous_counts.selectExpr(
            *_VALUE_COUNT_KEYS,
            "NULL AS arrived_at",
            "added",
            "remaining AS net",
            "0 AS lowest",
        )
        deltas = _combine_count_deltas(
            _compute_count_deltas(changes, row_count).unionByName(initial_deltas),
            _VALUE_COUNT_KEYS,
        )
        # Ignore withdrawals that would take the running count below zero.
        remaining_expr = "net - least(lowest, 0) AS remaining"
        updated_counts, updated_row_count = checkpoint_and_count(
            deltas.filter("added > 0").selectExpr(
                *_VALUE_COUNT_KEYS, "added", remaining_expr
            )
        )
        counts_table.upsert(updated_counts, batch)
        upsert(
            compute_median_from_counts(updated_counts, row_count=updated_row_count),
            batch,
        )

    changes = with_window_start(enriched_changes, window_ms)
    return foreach_batch(
        changes.select(*_VALUE_COUNT_KEYS, "arrived_at", "is_reading"), process_batch
    )


def _compute_count_deltas(changes: DataFrame, row_count: int) -> DataFrame:
    """Convert changes to count deltas: readings `added`, `net` change and `lowest` running total.

    If a key has too many changes for one task, deltas are pre-aggregated by timestamp and then by
    second.
    """
    delta_expr = "if(is_reading, 1, -1)"
    deltas = changes.selectExpr(
        *_VALUE_COUNT_KEYS,
        "arrived_at",
        "int(is_reading) AS added",
        f"{delta_expr} AS net",
        f"{delta_expr} AS lowest",
    )
    if groups_fit_task_limit(changes, _VALUE_COUNT_KEYS, row_count):
        return deltas
    deltas_by_timestamp = deltas.groupBy(*_VALUE_COUNT_KEYS, "arrived_at").agg(
        *(F.sum(name).alias(name) for name in ("added", "net", "lowest"))
    )
    deltas_with_second = deltas_by_timestamp.withColumn(
        "second", timestamp_seconds(unix_seconds("arrived_at"))
    )
    return _combine_count_deltas(
        deltas_with_second, ["second", *_VALUE_COUNT_KEYS]
    ).withColumnRenamed("second", "arrived_at")


def _combine_count_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine each group's deltas into one, in arrival order. Ties are applied together."""
    preceding_net = F.sum("net").over(
        Window.partitionBy(*keys).orderBy("arrived_at")
    ) - col("net")
    return (
        deltas.withColumn("lowest", preceding_net + col("lowest"))
        .groupBy(*keys)
        .agg(
            F.sum("added").alias("added"),
            F.sum("net").alias("net"),
            F.min("lowest").alias("lowest"),
        )
    )
