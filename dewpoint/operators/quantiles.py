"""Exact medians and quantiles for groups of any size.

Spark's built-in `median` and `percentile` hold every distinct value of a group in the memory of
one task. This module first uses map-side aggregation to reduce each group to a histogram with a
bounded number of bins. Cumulative counts then identify the bin containing each target rank.

The first histogram's bin width matches the sensor resolution, so for sensor data that bin holds
one distinct value and a single pass is enough. Otherwise the bin only bounds the result, and
further passes over the unresolved groups narrow the bounds until they converge.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log2,
    rint,
    signum,
    try_divide,
    when,
)

from dewpoint.functions.numbers import midpoint
from dewpoint.functions.validity import is_finite
from dewpoint.operators.lookup import lookup
from dewpoint.operators.sizing import (
    SMALL_TASKS,
    groups_fit_task_limit,
    repartition_if_large,
)
from dewpoint.session import defaulted
from dewpoint.sources.scratch import checkpoint_and_count

SENSOR_RESOLUTION = 0.01
NUM_BINS = 1 << 16

LOWER_MEDIAN_RANK = "(value_count + 1) DIV 2"
UPPER_MEDIAN_RANK = "value_count DIV 2 + 1"


class MergeableAggregate(NamedTuple):
    """An aggregate computed alongside the quantiles.

    `aggregate` must be able to merge its own partial results, as sum, min, max and bit_or do.
    """

    aggregate: Callable[[str], Column]
    value: Column


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, str],
    *,
    weight: str = "1",
    totals: Mapping[str, MergeableAggregate] | None = None,
    resolution: float = SENSOR_RESOLUTION,
    row_count: int | None = None,
) -> DataFrame:
    """Compute each group's `value_count`, `totals` and value at each of the `ranks`.

    A rank is a 1-based position, given as a SQL expression over `value_count` and the keys. Nulls
    are ignored, NaN sorts last, and a group without values returns nulls. Each row counts `weight`
    times, which may be zero. `resolution` and `row_count` only affect performance. Passing the
    `row_count` of a materialized input allows a direct sort if every group is small enough.
    """
    totals = totals or {}
    row_bins = rows.select(
        *keys,
        expr(f"if({weight} > 0, {value}, NULL) AS _low"),
        expr(f"if({weight} > 0, {value}, NULL) AS _high"),
        expr(f"bigint(if({value} IS NULL, 0, {weight})) AS _count"),
        *(total.value.alias(name) for name, total in totals.items()),
    )
    merged_totals = [
        total.aggregate(name).alias(name) for name, total in totals.items()
    ]
    output_exprs = [
        *keys,
        "value_count",
        *totals,
        *(f"{name}_low AS {name}" for name in ranks),
    ]
    if groups_fit_task_limit(rows, keys, row_count):
        partitioned = repartition_if_large(row_bins, keys, row_count)
        return _compute_rank_bounds(partitioned, keys, ranks, merged_totals).selectExpr(
            *output_exprs
        )

    is_resolved = expr(" AND ".join(f"{name}_low <=> {name}_high" for name in ranks))
    results = []
    pending = row_bins
    bin_id = assign_grid_bin(col("_low"), resolution)
    while True:
        histogram = pending.groupBy(*keys, bin_id.alias("_band")).agg(
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
            F.sum("_count").alias("_count"),
            *merged_totals,
        )
        # Use small tasks: small groups have nearly one bin per row, and a task holds all its bins.
        with defaulted(rows.sparkSession, SMALL_TASKS):
            rank_bounds, num_unresolved = checkpoint_and_count(
                _compute_rank_bounds(histogram, keys, ranks, merged_totals),
                where=~is_resolved,
            )
        results.append(rank_bounds.filter(is_resolved).selectExpr(*output_exprs))
        if not num_unresolved:
            return reduce(DataFrame.unionByName, results)
        unresolved = rank_bounds.filter(~is_resolved).drop("value_count", *totals)
        pending = lookup(
            row_bins, unresolved, keys, table_rows=num_unresolved, null_safe=True
        )
        bin_id = sum(
            _assign_bin_in_range(col("_low"), col(f"{name}_low"), col(f"{name}_high"))
            for name in ranks
        )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, output_column: str, **options
) -> DataFrame:
    """Compute the median via `compute_order_statistics`, averaging the two middle values."""
    ranks = {"_lower": LOWER_MEDIAN_RANK, "_upper": UPPER_MEDIAN_RANK}
    order_stats = compute_order_statistics(rows, keys, value, ranks, **options)
    return order_stats.withColumn(
        output_column, midpoint(col("_lower"), col("_upper"))
    ).drop(*ranks)


def compute_exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    **options,
) -> DataFrame:
    """Compute named quantiles in [0, 1] via `compute_order_statistics` and linear interpolation."""
    ranks, interpolated = {}, {}
    for name, quantile in quantiles.items():
        lower, upper = f"_{name}_below", f"_{name}_above"
        position = f"(value_count - 1) * double({quantile})"
        ranks[lower], ranks[upper] = f"floor({position}) + 1", f"ceil({position}) + 1"
        interpolation_sql = (
            f"{lower} * (1 - {position} % 1) + {upper} * ({position} % 1)"
        )
        interpolated[name] = expr(
            f"if({lower} = {upper}, {lower}, {interpolation_sql})"
        )
    order_stats = compute_order_statistics(rows, keys, value, ranks, **options)
    return order_stats.withColumns(interpolated).drop(*ranks)


def assign_grid_bin(value: Column, resolution: float = SENSOR_RESOLUTION) -> Column:
    """Assign `value` to one of slightly more than `2 * NUM_BINS` bins that cover all numbers.

    Bins are `resolution` wide near zero and log2-scaled further out. Each non-finite value has
    its own bin.
    """
    linear_bin = rint(value / resolution)
    log_bin = floor(log2(F.abs(value)) - log2(lit(resolution)))
    return (
        when(F.abs(linear_bin) <= NUM_BINS, linear_bin)
        .when(is_finite(value), signum(value) * (NUM_BINS + log_bin))
        .otherwise(value)
    )


def _assign_bin_in_range(value: Column, low: Column, high: Column) -> Column:
    """Return the bin index of `value` when [`low`, `high`] is split into `NUM_BINS` equal bins.

    The index is monotonic in `value`, so indexes can be summed to split several ranges at once.
    """
    return (
        when(value < low, -1)
        .when(value > high, NUM_BINS + 1)
        .when(value == low, 0)
        .otherwise(floor(try_divide(value - low, high - low) * NUM_BINS))
    )


def _compute_rank_bounds(
    histogram: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, str],
    totals: list[Column],
) -> DataFrame:
    """Reduce each group's bins to lower and upper bounds on the value at each rank."""
    bin_window = Window.partitionBy(*keys).orderBy("_low")
    running_frame = bin_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_bins = histogram.withColumns(
        {
            "_last": F.sum("_count").over(running_frame),
            "value_count": F.sum("_count").over(full_frame),
        }
    ).withColumn("_first", expr("_last - _count + 1"))
    bounds = (
        expr(
            f"""max(CASE WHEN {rank} = _first THEN _low
                         WHEN {rank} = _last THEN _high
                         WHEN {rank} > _first AND {rank} < _last THEN _{side} END) AS {name}_{side}"""
        )
        for name, rank in ranks.items()
        for side in ("low", "high")
    )
    return ranked_bins.groupBy(*keys).agg(
        F.sum("_count").alias("value_count"), *totals, *bounds
    )
