"""Summary statistics: mean temperature and exact median humidity per group.

A summary's mergeable state is its *partial aggregates*: one row per group and humidity value, with
a `readings` count and a `temperature_sum`. They are merged by union and retracted by subtraction.
Their rows have a fixed size, so the state of a hot key is distributed across all tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    try_divide,
    unix_millis,
)

from dewpoint.functions import clock
from dewpoint.operators.quantiles import MergeableAggregate, exact_median

WINDOW_KEYS = ("window_start", "type_name")
SUMMARY_METRICS = ("readings", "avg_temperature", "median_humidity")

ROLLUP_RESOLUTIONS = {
    "quarter_hour": 15 * clock.MINUTE_MS,
    "hour": clock.HOUR_MS,
    "day": clock.DAY_MS,
}


def with_window_start(readings: DataFrame, window_ms: int) -> DataFrame:
    """Add the `window_start` of each reading's tumbling event-time window."""
    return readings.withColumn(
        "window_start", clock.window_start("event_time", window_ms)
    )


def merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Sum partial aggregates by `keys` and humidity, also computing any `extra_aggs`."""
    sums = (F.sum(name).alias(name) for name in ("readings", "temperature_sum"))
    return partials.groupBy(*keys, "humidity").agg(*sums, *extra_aggs)


def compute_partial_aggregates(
    readings: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Pre-aggregate readings by `keys` and humidity, also computing any `extra_aggs`."""
    return readings.groupBy(*keys, "humidity").agg(
        count("*").alias("readings"),
        F.sum("temperature").alias("temperature_sum"),
        *extra_aggs,
    )


def finalize_partial_aggregates(
    partials: DataFrame,
    keys: Sequence[str] = WINDOW_KEYS,
    *,
    totals: Mapping[str, MergeableAggregate] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Reduce partial aggregates, merged or not, to one summary row per group."""
    totals = totals or {}
    medians = exact_median(
        partials,
        keys,
        "humidity",
        "median_humidity",
        weight="readings",
        totals={
            "temperature_sum": MergeableAggregate(F.sum, col("temperature_sum")),
            **totals,
        },
        row_count=row_count,
    )
    return medians.select(
        *keys,
        col("value_count").alias("readings"),
        try_divide("temperature_sum", "value_count").alias("avg_temperature"),
        "median_humidity",
        *totals,
    )


def summarize(
    readings: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Summarize complete readings grouped by `keys`."""
    partials = readings.withColumns(
        {"readings": lit(1), "temperature_sum": col("temperature")}
    )
    return finalize_partial_aggregates(partials, keys, row_count=row_count)


def summarize_by_window(
    named_readings: DataFrame, window_ms: int = clock.MINUTE_MS
) -> DataFrame:
    """Summarize complete, named readings per tumbling event-time window and type name."""
    return summarize(with_window_start(named_readings, window_ms), WINDOW_KEYS)


def with_window_time(summary: DataFrame) -> DataFrame:
    """Add `window_time` (`HH:mm`) after `window_start`. It repeats daily, so it is not a key."""
    other_columns = (name for name in summary.columns if name != "window_start")
    label = clock.format_time_of_day("window_start").alias("window_time")
    return summary.select("window_start", label, *other_columns)


def rollup(
    named_readings: DataFrame, resolutions: Mapping[str, int] = ROLLUP_RESOLUTIONS
) -> DataFrame:
    """Summarize at several named resolutions in one scan, including min and max temperature.

    Every level is derived from the partial aggregates at the finest resolution, so each window
    length must be a multiple of it.
    """
    finest_ms = min(resolutions.values())
    if any(window_ms % finest_ms for window_ms in resolutions.values()):
        raise ValueError("every resolution must be a multiple of the finest")
    partials = compute_partial_aggregates(
        with_window_start(named_readings, finest_ms),
        WINDOW_KEYS,
        F.min("temperature").alias("coldest"),
        F.max("temperature").alias("warmest"),
    )
    resolution_map = create_map(
        *(lit(item) for pair in resolutions.items() for item in pair)
    )
    exploded = partials.select(
        "*", explode(resolution_map).alias("resolution", "width")
    ).withColumn(
        "window_start", clock.window_start(unix_millis("window_start"), col("width"))
    )
    min_max_aggs = {
        "min_temperature": MergeableAggregate(F.min, col("coldest")),
        "max_temperature": MergeableAggregate(F.max, col("warmest")),
    }
    return finalize_partial_aggregates(
        exploded, ["resolution", *WINDOW_KEYS], totals=min_max_aggs
    )


def summarize_by_time_of_day(named_readings: DataFrame) -> DataFrame:
    """Summarize per minute of the day and type name, with a count of distinct `days`."""
    time_of_day = clock.window_start(col("event_time") % clock.DAY_MS, clock.MINUTE_MS)
    windowed = named_readings.withColumn("window_start", time_of_day)
    day_counts = windowed.groupBy(*WINDOW_KEYS).agg(
        count_distinct(clock.utc_date_from_millis("event_time")).alias("days")
    )
    profile = summarize(windowed, WINDOW_KEYS).join(day_counts, list(WINDOW_KEYS))
    return with_window_time(profile).select(
        "window_time", "type_name", "days", *SUMMARY_METRICS
    )
