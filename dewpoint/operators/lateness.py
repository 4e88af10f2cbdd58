"""Late data analysis that simulates a per-record watermark over a table of complete readings.

Arrival order is `received_at`, then `reading_id`. The watermark is the maximum event time seen so
far across all types, minus a delay. A reading is late if its one-minute window ends at or before
the watermark at its arrival. No step requires a single-partition sort of the readings.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)

from dewpoint.functions import clock
from dewpoint.functions.clock import WATERMARK_DELAY_MS
from dewpoint.operators import ordered, summary
from dewpoint.operators.enrich import named
from dewpoint.operators.lookup import lookup
from dewpoint.operators.quantiles import (
    LOWER_MEDIAN_RANK,
    MergeableAggregate,
    compute_order_statistics,
)
from dewpoint.operators.sizing import SMALL_TASKS
from dewpoint.schemas import MEASURES
from dewpoint.session import defaulted
from dewpoint.sources.scratch import checkpoint_and_count, materialize_to_parquet

ARRIVAL_ORDER = ("received_at", "reading_id")
CANDIDATE_DELAYS_SECONDS = (0, 5, 15, 60, 300, 3600, 86400)


def late_readings(readings: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Return late readings with the watermark at arrival and its offset past the window end."""
    max_event_time = {"newest": ordered.running_max(col("event_time"))}
    watermark = col("newest") - delay_ms
    watermarked = ordered.with_running_aggregates(
        readings, [], ARRIVAL_ORDER, max_event_time
    ).select(
        "reading_id",
        "type_id",
        "event_time",
        watermark.alias("watermark_ms"),
        (watermark - _minute_end()).alias("late_by_ms"),
    )
    return watermarked.filter(col("late_by_ms") >= 0)


def find_watermark_jumps(
    readings: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Find readings that advanced the watermark and were future-dated by more than `delay_ms`.

    `late_readings` counts the late arrivals while each such reading determined the watermark.
    """
    # The maximum sort key sets the watermark: latest event time, ties broken by earliest arrival.
    sort_key = struct(
        "event_time",
        (-unix_micros("received_at")).alias("earliness"),
        bitwise_not("reading_id").alias("inverted_id"),
        "type_id",
    )
    watermarked = ordered.with_running_aggregates(
        readings, [], ARRIVAL_ORDER, {"held": ordered.running_max(sort_key)}
    )
    max_event = col("leader")
    arrival_ms = unix_millis(timestamp_micros(-max_event["earliness"]))
    return (
        watermarked.withColumn("leader", greatest(sort_key, "held"))
        .withColumn("ahead_ms", max_event["event_time"] - arrival_ms)
        .filter(col("ahead_ms") > delay_ms)
        .groupBy(
            bitwise_not(max_event["inverted_id"]).alias("reading_id"),
            max_event["type_id"].alias("type_id"),
            "ahead_ms",
        )
        .agg(
            count_if(_minute_end() <= max_event["event_time"] - delay_ms).alias(
                "late_readings"
            )
        )
    )


def find_window_closing_arrivals(
    readings: DataFrame, delays_ms: Sequence[int]
) -> DataFrame:
    """Find the arrival that closes each non-empty window, per `delay_ms` and `minute_end`.

    `closer` is a struct of the `ARRIVAL_ORDER` columns, or null if the window is still open. A
    reading is late if and only if it arrives after its window's `closer`, so this small table
    determines lateness without sorting the readings.
    """
    bucket_ms = math.gcd(clock.MINUTE_MS, *delays_ms)
    buckets = readings.groupBy(
        clock.floor_to("event_time", bucket_ms).alias("event_time")
    ).agg(F.min(struct(*ARRIVAL_ORDER)).alias("first"))
    # Each time bucket marks its own window as non-empty, and its first arrival closes every window
    # that ends at least `delay_ms` earlier.
    last_closed = clock.floor_to(col("event_time") - col("delay_ms"), clock.MINUTE_MS)
    is_own_window = col("occupies")
    windows = (
        buckets.withColumn(
            "delay_ms", explode(lit(list(delays_ms)).cast("array<bigint>"))
        )
        .withColumn("occupies", explode(lit([True, False])))
        .groupBy(
            "delay_ms",
            when(is_own_window, _minute_end()).otherwise(last_closed).alias("end"),
        )
        .agg(
            bool_or(is_own_window).alias("occupied"),
            F.min(when(~is_own_window, col("first"))).alias("first"),
        )
        .withColumn("backwards", -col("end"))
    )
    cumulative = ordered.with_running_aggregates(
        windows,
        ["delay_ms"],
        ["backwards"],
        {"first_of_later": ordered.running_min(col("first"))},
        slice_by=clock.floor_to("backwards", clock.DAY_MS),
    )
    return cumulative.filter("occupied").select(
        "delay_ms",
        col("end").alias("minute_end"),
        least("first", "first_of_later").alias("closer"),
    )


def close_latency(readings: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Return each non-empty window's closing arrival and its latency from the window end."""
    closing_arrival = col("closer")
    return find_window_closing_arrivals(readings, [delay_ms]).select(
        timestamp_millis(col("minute_end") - clock.MINUTE_MS).alias("window_start"),
        closing_arrival["reading_id"].alias("closed_by"),
        closing_arrival["received_at"].alias("closed_at"),
        (unix_millis(closing_arrival["received_at"]) - col("minute_end")).alias(
            "latency_ms"
        ),
    )


def with_lateness(readings: DataFrame, delays_ms: Sequence[int]) -> DataFrame:
    """Add `minute_end` and `late`, an array with one lateness flag per delay."""
    per_delay = (
        F.min(when(col("delay_ms") == delay, col("closer"))) for delay in delays_ms
    )
    with defaulted(readings.sparkSession, SMALL_TASKS):
        closing_arrivals, window_count = checkpoint_and_count(
            find_window_closing_arrivals(readings, delays_ms)
            .groupBy("minute_end")
            .agg(array(*per_delay).alias("closers"))
        )
    windowed = readings.withColumn("minute_end", _minute_end())
    late_flags = (
        coalesce(struct(*ARRIVAL_ORDER) > col("closers")[index], lit(False))
        for index in range(len(delays_ms))
    )
    joined = lookup(windowed, closing_arrivals, ["minute_end"], table_rows=window_count)
    return joined.withColumn("late", array(*late_flags)).drop("closers")


def delay_sweep(
    readings: DataFrame, delays_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS
) -> DataFrame:
    """Count the late readings and affected windows for each candidate watermark delay."""
    flagged = with_lateness(
        readings, [delay * clock.SECOND_MS for delay in delays_seconds]
    )
    indexes = range(len(delays_seconds))
    per_minute = flagged.groupBy("minute_end").agg(
        count("*").alias("readings"),
        *(count_if(col("late")[index]).alias(f"late_{index}") for index in indexes),
    )
    delay_metrics = (
        struct(
            lit(delay).alias("delay_seconds"),
            zeroifnull(F.sum(f"late_{index}")).alias("late_readings"),
            (F.sum(f"late_{index}") / F.sum("readings")).alias("late_share"),
            count_if(col(f"late_{index}") > 0).alias("minutes_affected"),
        )
        for index, delay in enumerate(delays_seconds)
    )
    return per_minute.agg(array(*delay_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def corrections(
    readings: DataFrame, device_types: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Summarize each minute and type name that has late readings, both with and without them."""
    flagged = with_lateness(readings, [delay_ms]).withColumn("late", col("late")[0])
    windowed = summary.with_window_start(named(flagged, device_types), clock.MINUTE_MS)
    keys = list(summary.WINDOW_KEYS)
    affected_keys, key_count = checkpoint_and_count(
        windowed.filter("late").select(keys).distinct()
    )

    # On-time readings count in both summary versions, late readings only in the corrected one.
    versions = when(col("late"), lit([True])).otherwise(lit([True, False]))
    affected_readings = lookup(
        windowed, affected_keys, keys, "left_semi", table_rows=key_count
    )
    # Materialize and count the readings so that they can be sorted in tasks of bounded size.
    materialized = materialize_to_parquet(
        affected_readings.select(*keys, *MEASURES, "late")
    )
    versioned = materialized.withColumn("corrected", explode(versions))
    summaries = summary.summarize(versioned, [*keys, "corrected"], versioned.count())

    def get_metric(corrected: bool, column: str) -> Column:
        return F.max(when(col("corrected") == corrected, col(column)))

    on_time_count = zeroifnull(get_metric(False, "readings"))
    return summaries.groupBy(keys).agg(
        on_time_count.alias("on_time_readings"),
        (get_metric(True, "readings") - on_time_count).alias("late_readings"),
        get_metric(False, "avg_temperature").alias("published_avg"),
        get_metric(False, "median_humidity").alias("published_median"),
        get_metric(True, "avg_temperature").alias("corrected_avg"),
        get_metric(True, "median_humidity").alias("corrected_median"),
    )


def lag_profile(readings: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Compute exact quantiles of the lag from event time to arrival, per arrival date and type."""
    lag = unix_millis("received_at") - col("event_time")
    keys = ["received_date", "type_id"]
    profile = compute_order_statistics(
        readings.withColumns(
            {
                "received_date": clock.utc_date_from_timestamp("received_at"),
                "lag": lag.cast("double"),
            }
        ),
        keys,
        "lag",
        {"p50": LOWER_MEDIAN_RANK, "p99": "value_count - value_count DIV 100"},
        totals={
            "min_lag_ms": MergeableAggregate(F.min, lag),
            "max_lag_ms": MergeableAggregate(F.max, lag),
            "over_delay": MergeableAggregate(F.sum, (lag > delay_ms).cast("long")),
        },
        resolution=1.0,
    )
    return profile.select(
        *keys,
        col("value_count").alias("readings"),
        "min_lag_ms",
        col("p50").cast("long").alias("p50_lag_ms"),
        col("p99").cast("long").alias("p99_lag_ms"),
        "max_lag_ms",
        "over_delay",
    )


def _minute_end() -> Column:
    return clock.floor_to("event_time", clock.MINUTE_MS) + clock.MINUTE_MS
