"""Summary statistics over trailing windows that end at each minute with a reading.

Exploding every reading into the sixty windows that cover it would multiply the shuffle size by
sixty. Instead, minutes are grouped into blocks. Each block receives the humidity histograms of its
own minutes and those of the previous block, and one task slides the window over them. If a median
rank falls in a bin with multiple distinct values, a second pass refines only that bin.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    inline,
    isnotnull,
    timestamp_millis,
)

from dewpoint.functions import clock
from dewpoint.functions.numbers import midpoint
from dewpoint.operators.lookup import lookup
from dewpoint.operators.quantiles import assign_grid_bin, compute_order_statistics
from dewpoint.sources.scratch import checkpoint_and_count

_WINDOW_COLUMNS = ("type_name", "last_minute", "readings", "avg_temperature")

# Locates a lower or upper median at `rank` within bin `band`. `value` is null until resolved.
_MEDIAN_BIN_SCHEMA = "struct<band: double, rank: bigint, value: double>"
_SLIDING_WINDOW_SCHEMA = (
    "type_name string, last_minute bigint, readings bigint, avg_temperature double, "
    f"lower {_MEDIAN_BIN_SCHEMA}, upper {_MEDIAN_BIN_SCHEMA}"
)


def summarize_trailing_windows(
    named_readings: DataFrame, span_minutes: int = 60
) -> DataFrame:
    """Summarize the trailing `span_minutes` for each minute and type name that has a reading."""
    readings = named_readings.withColumns(
        {
            "minute": clock.period_index("event_time", clock.MINUTE_MS),
            "band": assign_grid_bin(col("humidity")),
        }
    )
    histograms = readings.groupBy("type_name", "minute", "band").agg(
        count("*").alias("readings"),
        F.sum("temperature").alias("temperature_sum"),
        F.min("humidity").alias("low"),
        F.max("humidity").alias("high"),
    )
    is_resolved = isnotnull("lower.value") & isnotnull("upper.value")
    windows, num_unresolved = checkpoint_and_count(
        _explode_to_blocks(histograms, span_minutes)
        .groupBy("block", "type_name")
        .applyInArrow(
            lambda key, table: _compute_block_windows(key, table, span_minutes),
            _SLIDING_WINDOW_SCHEMA,
        ),
        where=~is_resolved,
    )
    median = midpoint(col("lower.value"), col("upper.value")).alias("median_humidity")
    result = windows.filter(is_resolved).select(*_WINDOW_COLUMNS, median)
    if num_unresolved:
        refined = _compute_medians_from_bins(
            windows.filter(~is_resolved), num_unresolved, readings, span_minutes
        )
        result = result.unionByName(refined)
    window_start = timestamp_millis(col("last_minute") * clock.MINUTE_MS)
    return result.select(window_start.alias("window_start"), "*").drop("last_minute")


def _explode_to_blocks(df: DataFrame, span: int) -> DataFrame:
    """Copy each row to its own `block` and the next, where windows covering its `minute` end."""
    block_start = clock.floor_to("minute", span)
    return df.withColumn("block", explode(array(block_start, block_start + span)))


def _compute_block_windows(key: tuple, table: pa.Table, span: int) -> pa.Table:
    """Compute the windows ending in one block from at most `2 * span` bounded-size histograms."""
    block, type_name = key
    columns = {
        name: table[name].to_numpy()
        for name in table.column_names
        if name != "type_name"
    }
    base_minute = block.as_py() - span
    minute_index = columns["minute"] - base_minute
    bins, bin_index = np.unique(columns["band"], return_inverse=True)
    bin_min = np.full(len(bins), np.nan)
    bin_max = np.full(len(bins), np.nan)
    np.fmin.at(bin_min, bin_index, columns["low"])
    np.fmax.at(bin_max, bin_index, columns["high"])

    # The extra first column stays zero: it is the cumulative count below the lowest bin.
    counts = np.zeros((2 * span, len(bins) + 1), dtype=np.int64)
    counts[minute_index, bin_index + 1] = columns["readings"]
    np.cumsum(counts, axis=0, out=counts)
    window_ends = np.unique(minute_index[minute_index >= span])
    cumulative_counts = np.cumsum(
        counts[window_ends] - counts[window_ends - span], axis=1
    )
    num_readings = cumulative_counts[:, -1]

    def locate_rank(rank: np.ndarray) -> pa.StructArray:
        index = np.count_nonzero(cumulative_counts < rank[:, None], axis=1) - 1
        value = pa.array(bin_min[index], mask=bin_min[index] != bin_max[index])
        fields = [
            bins[index],
            rank - cumulative_counts[np.arange(len(window_ends)), index],
            value,
        ]
        return pa.StructArray.from_arrays(fields, ["band", "rank", "value"])

    minute_sums = np.bincount(
        minute_index, weights=columns["temperature_sum"], minlength=2 * span
    )
    return pa.table(
        {
            "type_name": pa.repeat(type_name, len(window_ends)),
            "last_minute": window_ends + base_minute,
            "readings": num_readings,
            "avg_temperature": sliding_window_view(minute_sums, span)[
                window_ends - span + 1
            ].sum(axis=1)
            / num_readings,
            "lower": locate_rank((num_readings + 1) // 2),
            "upper": locate_rank(num_readings // 2 + 1),
        }
    )


def _compute_medians_from_bins(
    windows: DataFrame, num_windows: int, readings: DataFrame, span: int
) -> DataFrame:
    """Compute each window's `median_humidity` from readings in its lower and upper median bins."""
    target_bins = windows.select(
        *_WINDOW_COLUMNS,
        clock.floor_to("last_minute", span).alias("block"),
        inline(array_distinct(array("lower", "upper"))),
    )
    counts = _explode_to_blocks(
        readings.groupBy("type_name", "minute", "band", "humidity").count(), span
    )
    candidates = lookup(
        counts, target_bins, ["type_name", "block", "band"], table_rows=2 * num_windows
    ).filter((col("last_minute") - col("minute")).between(0, span - 1))
    order_stats = compute_order_statistics(
        candidates,
        [*_WINDOW_COLUMNS, "band", "rank"],
        "humidity",
        {"middle": "rank"},
        weight="count",
    )
    median = midpoint(F.min("middle"), F.max("middle")).alias("median_humidity")
    return order_stats.groupBy(*_WINDOW_COLUMNS).agg(median)
