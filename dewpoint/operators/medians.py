"""Median humidity from persistable, mergeable states that support retraction.

The state of a group is its humidity value counts, as rows of `humidity, readings`. Readings
without a humidity produce a null row, so a group is retained even when it has no values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    greatest,
    isnan,
    lit,
    pmod,
    unix_millis,
)

from dewpoint.functions import clock
from dewpoint.operators.quantiles import MergeableAggregate, exact_median
from dewpoint.operators.summary import WINDOW_KEYS, with_window_start


def minute_states(named_readings: DataFrame) -> DataFrame:
    """Return the humidity value counts for each minute and type name."""
    grouped = with_window_start(named_readings, clock.MINUTE_MS).groupBy(
        *WINDOW_KEYS, "humidity"
    )
    return grouped.agg(count("*").alias("readings"))


def merge_into_hours(states: DataFrame) -> DataFrame:
    """Merge minute states and compute the exact median for each hour and type name."""
    start_ms = unix_millis("window_start")
    minute_of_hour = pmod(clock.period_index(start_ms, clock.MINUTE_MS), lit(60)).cast(
        "int"
    )
    has_value = col("humidity").isNotNull().cast("long")
    hourly_states = states.withColumns(
        {
            "minute_bit": call_function("shiftleft", has_value, minute_of_hour),
            "window_start": clock.window_start(start_ms, clock.HOUR_MS),
        }
    )
    medians = exact_median(
        hourly_states,
        WINDOW_KEYS,
        "humidity",
        "median_humidity",
        weight="readings",
        totals={"minute_bits": MergeableAggregate(bit_or, col("minute_bit"))},
    )
    return medians.select(
        *WINDOW_KEYS,
        bit_count("minute_bits").cast("long").alias("minutes"),
        col("value_count").alias("humidity_values"),
        "median_humidity",
    )


def as_changes(readings: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Union readings and withdrawals into one change table or stream, flagged by `is_reading`."""
    common_columns = ("type_id", "event_time", "humidity")
    inserts = readings.select(*common_columns, col("received_at").alias("arrived_at"))
    retractions = withdrawals.select(
        *common_columns, col("withdrawn_at").alias("arrived_at")
    )
    # Neither null nor NaN matches any value, so withdrawing either is a no-op.
    retractions = retractions.filter(col("humidity").isNotNull() & ~isnan("humidity"))
    return inserts.withColumn("is_reading", lit(True)).unionByName(
        retractions.withColumn("is_reading", lit(False))
    )


def median_after_changes(
    named_changes: DataFrame, window_ms: int = clock.MINUTE_MS
) -> DataFrame:
    """Compute medians after adding all readings, then removing one equal value per withdrawal."""
    num_added = count_if("is_reading")
    num_withdrawn = count_if(~col("is_reading"))
    value_counts = (
        with_window_start(named_changes, window_ms)
        .groupBy(*WINDOW_KEYS, "humidity")
        .agg(
            num_added.alias("added"),
            greatest(num_added - num_withdrawn, lit(0)).alias("remaining"),
        )
    )
    return compute_median_from_counts(value_counts.filter(col("added") > 0))


def compute_median_from_counts(
    value_counts: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Compute medians from the `added` and `remaining` counts of each humidity value."""
    num_removed = col("added") - col("remaining")
    medians = exact_median(
        value_counts,
        WINDOW_KEYS,
        "humidity",
        "median_humidity",
        weight="remaining",
        totals={"removed": MergeableAggregate(F.sum, num_removed)},
        row_count=row_count,
    )
    return medians.select(
        *WINDOW_KEYS,
        "removed",
        col("value_count").alias("remaining"),
        "median_humidity",
    )
