"""Skew-resistant running aggregates and run detection over ordered rows.

A window partitioned by key sorts all rows of a hot key in one task. This module splits the rows
into range buckets of similar size, using hash-sampled boundaries, so a hot key spans many buckets
regardless of its distribution over time. Windows run within a bucket, and one summary row per
bucket carries the state forward. Sampling affects only the boundaries, never the results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import TimestampType

from dewpoint.operators.lookup import join_null_safe
from dewpoint.operators.sizing import groups_fit_task_limit
from dewpoint.sources.scratch import checkpoint

BUCKETS_PER_PARTITION = 16
MAX_RANGE_BUCKETS = 1 << 13


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` that can resume from the partial result of preceding rows."""

    value: Column
    in_order: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False

    def in_any_order(self, sort_key: Column) -> Column:
        """Return the equivalent aggregate for a `groupBy`, where row order is not guaranteed."""
        if self.depends_on_order:
            return max_by(self.value, when(self.value.isNotNull(), sort_key))
        return self.in_order(self.value)


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum, which is 0 for an empty frame."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum, which is null for an empty frame."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum, which is null for an empty frame."""
    return RunningAggregate(value, F.min, least)


def running_last(value: Column) -> RunningAggregate:
    """Return a running aggregate that tracks the last non-null value."""
    return RunningAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        lambda earlier, later: coalesce(later, earlier),
        depends_on_order=True,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    slice_by: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add `aggregates` computed over all strictly preceding rows with the same key.

    `order_by` must be unique within a key. Input that is already downsampled in time needs no
    sampled boundaries: set `slice_by` to any column that is non-decreasing in sort order, such as
    the day. `df` is read more than once, so checkpoint it if it is expensive to compute. Passing
    its `row_count` then skips bucketing if every group is small enough.
    """
    if groups_fit_task_limit(df, keys, row_count):
        with_defaults = {
            n: agg.combine(lit(None), col(n)) for n, agg in aggregates.items()
        }
        return _with_window_aggregates(df, keys, order_by, aggregates).withColumns(
            with_defaults
        )
    if slice_by is None:
        bucketed = _with_range_bucket(df, keys, order_by)
    else:
        bucketed = df.withColumn("_slice", slice_by)
    prefix_names = {name: f"_carried_{name}" for name in aggregates}
    preceding_buckets = _preceding_rows_frame(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    prefix_aggregates = (
        bucketed.groupBy(*keys, "_slice")
        .agg(
            *(
                agg.in_any_order(struct(*order_by)).alias(n)
                for n, agg in aggregates.items()
            )
        )
        .select(
            *keys,
            "_slice",
            count("*").over(preceding_buckets).alias("_earlier"),
            *(
                agg.in_order(col(name))
                .over(preceding_buckets)
                .alias(prefix_names[name])
                for name, agg in aggregates.items()
            ),
        )
        .filter(col("_earlier") > 0)
        .drop("_earlier")
    )
    if slice_by is None:
        # At most one key spans each boundary, so this broadcasts at most MAX_RANGE_BUCKETS rows.
        prefix_aggregates = broadcast(prefix_aggregates)

    local_aggregates = _with_window_aggregates(
        bucketed, ["_slice", *keys], order_by, aggregates
    )
    combined = {
        name: agg.combine(col(prefix_names[name]), col(name))
        for name, agg in aggregates.items()
    }
    return (
        join_null_safe(local_aggregates, prefix_aggregates, ["_slice", *keys], "left")
        .withColumns(combined)
        .drop("_slice", *prefix_names.values())
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
    min_length: int = 1,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with equal values (gaps and islands).

    Returns one row per run of at least `min_length` rows: the keys, the `value_columns`, `length`,
    and the `order_by` columns of its `first` and `last` row as structs.
    """
    run_value = struct(*value_columns)
    bucket_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    prev_value = lag(run_value).over(bucket_window)
    next_value = lead(run_value).over(bucket_window)
    run_boundaries = (
        _with_range_bucket(df, keys, order_by)
        .select(
            *keys,
            *value_columns,
            *order_by,
            "_slice",
            row_number().over(bucket_window).alias("_row"),
            (~run_value.eqNullSafe(prev_value)).alias("_starts"),
            (~run_value.eqNullSafe(next_value)).alias("_ends"),
            next_value.isNull().alias("_ends_slice"),
        )
        .filter(col("_starts") | col("_ends"))
    )

    def at_run_start(column: Column) -> Column:
        return when(col("_starts"), column).otherwise(lag(column).over(bucket_window))

    sort_key = struct(*order_by)
    partial_runs = run_boundaries.withColumns(
        {
            "first": at_run_start(sort_key),
            "last": sort_key,
            "length": (col("_row") - at_run_start(col("_row")) + 1).cast("long"),
            "_at_edge": (at_run_start(col("_row")) == 1) | col("_ends_slice"),
        }
    ).filter(col("_ends") & (col("_at_edge") | (col("length") >= min_length)))

    # Only partial runs at a bucket edge can be merged. A key has at most two per bucket, and they
    # share one window partition (`_lane` = -1); all other runs stay partitioned by bucket.
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first")
    continues_run = run_value.eqNullSafe(lag(run_value).over(merge_window)) & (
        lag("_slice").over(merge_window) != col("_slice")
    )
    return (
        partial_runs.withColumn(
            "_lane", when(col("_at_edge"), -1).otherwise(col("_slice"))
        )
        .withColumn("_continues", continues_run)
        .withColumn("_run", count_if(~col("_continues")).over(merge_window))
        .groupBy(*keys, "_lane", "_run", *value_columns)
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(col("length") >= min_length)
        .drop("_lane", "_run")
    )


def _with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    preceding_rows = _preceding_rows_frame(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumns(
        {
            name: agg.in_order(agg.value).over(preceding_rows)
            for name, agg in aggregates.items()
        }
    )


def _with_range_bucket(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the bucket index `_slice`: the number of range boundaries at or before each row.

    The boundaries are checkpointed, so a retried task assigns each row to the same bucket. Spark
    sends them to the tasks as the result of a scalar subquery.
    """
    timestamp_columns = {
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    }
    sort_columns = [
        unix_micros(name).alias(name) if name in timestamp_columns else name
        for name in order_by
    ]
    if keys:
        sort_columns.insert(0, xxhash64(*keys).alias("_key"))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_boundaries = min(MAX_RANGE_BUCKETS, num_partitions * BUCKETS_PER_PARTITION) - 1
    boundaries = checkpoint(
        _sample_range_boundaries(df.select(sort_columns), max_boundaries)
    ).scalar()

    # Unroll the binary search so that it compiles into one loop that shares the boundary array.
    bucketed = df.withColumns(
        {"_cuts": boundaries, "_position": struct(sort_columns), "_slice": lit(0)}
    )
    for stride in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        step_sql = (
            f"_slice + if(get(_cuts, _slice + {stride - 1}) <= _position, {stride}, 0)"
        )
        bucketed = bucketed.withColumn("_slice", expr(step_sql))
    return bucketed.drop("_cuts", "_position")


def _sample_range_boundaries(sort_keys: DataFrame, max_boundaries: int) -> DataFrame:
    """Uniformly sample up to `max_boundaries` sort keys into one row holding a sorted array."""
    row_hash = xxhash64(*sort_keys.columns)
    samples = sort_keys.groupBy(pmod(row_hash, lit(max_boundaries))).agg(
        struct(
            *(min_by(name, row_hash).alias(name) for name in sort_keys.columns)
        ).alias("cut")
    )
    return samples.agg(sort_array(collect_list("cut")))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
