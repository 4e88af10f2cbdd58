"""Time series operations on minute or hourly aggregates per type name.

Inputs have one row per type name and time window. The size of a type name's window partition is
therefore bounded by the number of minutes or hours covered, regardless of the number of readings.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    median,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    when,
    zeroifnull,
)

from dewpoint.functions import clock
from dewpoint.operators.quantiles import exact_median
from dewpoint.operators.summary import WINDOW_KEYS, with_window_start

# Compare medians at this precision, so that floating-point error from averaging the two middle
# values cannot break a tie or cross a threshold.
_COMPARISON_DECIMALS = 6

# Smoothing runs in blocks of this many half-lives to keep weights within the range of a double.
# Even the largest double decays to zero within _BLOCKS_TO_FULL_DECAY blocks.
_HALF_LIVES_PER_BLOCK = 256
_BLOCKS_TO_FULL_DECAY = 9


def mean_temperature(
    named_readings: DataFrame, window_ms: int = clock.MINUTE_MS
) -> DataFrame:
    """Compute `avg_temperature` per tumbling window and type name."""
    grouped = with_window_start(named_readings, window_ms).groupBy(*WINDOW_KEYS)
    return grouped.agg(avg("temperature").alias("avg_temperature"))


def compute_hourly_median_temperature(named_readings: DataFrame) -> DataFrame:
    """Compute the exact `median_temperature` per event hour and type name."""
    hourly = with_window_start(named_readings, clock.HOUR_MS)
    medians = exact_median(hourly, WINDOW_KEYS, "temperature", "median_temperature")
    return medians.drop("value_count")


def fill_gaps(minute_stats: DataFrame, max_gap_minutes: int = 15) -> DataFrame:
    """Forward-fill gaps of at most `max_gap_minutes`, leaving longer gaps unfilled."""
    gap = lead(_minute_number()).over(_time_series_window()) - _minute_number() - 1
    offsets = sequence(
        lit(0), when(gap <= max_gap_minutes, gap).otherwise(0).cast("int")
    )
    filled = minute_stats.withColumn("ages", offsets).withColumn(
        "age_minutes", explode("ages")
    )
    window_start = timestamp_millis(
        (_minute_number() + col("age_minutes")) * clock.MINUTE_MS
    )
    return filled.withColumn("window_start", window_start).select(
        *WINDOW_KEYS, "age_minutes", "avg_temperature", "median_humidity"
    )


def smooth_temperature(
    minute_stats: DataFrame, half_life_minutes: int = 10
) -> DataFrame:
    """Add `smoothed`, an exponential moving average of `avg_temperature` that accounts for gaps.

    Each result is a weighted average of the previous result, decayed by elapsed time, and the
    current mean. The recurrence expands to a sum of decayed terms, so running sums can compute it
    without iterating over rows.
    """
    block_minutes = _HALF_LIVES_PER_BLOCK * half_life_minutes

    def decay(elapsed_minutes: Column) -> Column:
        return F.pow(0.5, elapsed_minutes / half_life_minutes)

    minute = col("minute")
    block_end = col("block_end")
    prev_weight = zeroifnull(decay(minute - lag(minute).over(_time_series_window())))
    # Express each term as its decayed value at the end of its block.
    terms = minute_stats.withColumn("minute", _minute_number()).withColumn(
        "block_end", clock.floor_to(minute, block_minutes) + block_minutes
    )
    terms = terms.withColumns(
        {
            "term": (1 - prev_weight)
            * col("avg_temperature")
            * decay(block_end - minute),
            "ends_block": ~block_end.eqNullSafe(
                lead(block_end).over(_time_series_window())
            ),
        }
    )
    block_window = Window.partitionBy("type_name", "block_end").orderBy("window_start")
    running_sums = terms.withColumn("sum", F.sum("term").over(block_window))

    lookback_window = (
        Window.partitionBy("type_name")
        .orderBy("block_end")
        .rangeBetween(-_BLOCKS_TO_FULL_DECAY * block_minutes, -1)
    )
    block_totals = collect_list(when(col("ends_block"), struct("block_end", "sum")))
    smoothed = aggregate(
        "earlier_blocks",
        col("sum") / decay(block_end - minute),
        lambda acc, block: acc + block["sum"] * decay(minute - block["block_end"]),
    )
    return running_sums.withColumn(
        "earlier_blocks", block_totals.over(lookback_window)
    ).select(*WINDOW_KEYS, "avg_temperature", smoothed.alias("smoothed"))


def get_most_humid_minutes(minute_stats: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` minutes by median humidity per event date and type name.

    Ties are broken by earliest minute.
    """
    rank_window = Window.partitionBy("event_date", "type_name").orderBy(
        _rounded_humidity().desc(), "window_start"
    )
    ranked = minute_stats.withColumn(
        "event_date", clock.utc_date_from_timestamp("window_start")
    ).select(
        "event_date",
        "type_name",
        row_number().over(rank_window).alias("place"),
        "window_start",
        "readings",
        "median_humidity",
    )
    return ranked.filter(col("place") <= top_n)


def find_high_humidity_episodes(
    minute_stats: DataFrame, threshold: float = 80.0, min_minutes: int = 3
) -> DataFrame:
    """Find runs of consecutive minutes where a type name's median humidity exceeds `threshold`."""
    # Gaps and islands: minute number minus row number is constant across consecutive minutes.
    episode_id = _minute_number() - row_number().over(_time_series_window())
    episode_end = timestamp_millis(unix_millis(F.max("window_start")) + clock.MINUTE_MS)
    return (
        minute_stats.filter(_rounded_humidity() > threshold)
        .withColumn("episode", episode_id)
        .groupBy("type_name", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            episode_end.alias("episode_end"),
            count("*").alias("minutes"),
            F.sum("readings").alias("readings"),
            F.max("median_humidity").alias("peak_humidity"),
        )
        .filter(col("minutes") >= min_minutes)
        .drop("episode")
    )


def detect_level_shift(
    hourly_medians: DataFrame,
    min_hours: int = 12,
    min_segment_hours: int = 3,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Find the least-squares change point in each type name's hourly `median_temperature`.

    Fits a constant level on each side and selects the earliest split whose squared error is within
    `tolerance` of the minimum.
    """
    value = col("median_temperature")
    before_window = _time_series_window().rowsBetween(Window.unboundedPreceding, -1)
    after_window = Window.partitionBy("type_name").orderBy(desc("window_start"))
    n_before = col("hours_before")
    n_after = col("hours_after")
    candidate_splits = hourly_medians.select(
        *WINDOW_KEYS,
        count("*").over(before_window).alias("hours_before"),
        avg(value).over(before_window).alias("level_before"),
        count("*").over(after_window).alias("hours_after"),
        avg(value).over(after_window).alias("level_after"),
    ).filter(
        (least(n_before, n_after) >= min_segment_hours)
        & (n_before + n_after >= min_hours)
    )

    # The total sum of squares is fixed, so the best split maximizes the explained sum of squares.
    level_shift = col("level_after") - col("level_before")
    explained_ss = n_before * n_after / (n_before + n_after) * level_shift**2
    max_explained_ss = F.max(explained_ss).over(Window.partitionBy("type_name"))
    return (
        candidate_splits.withColumn("shortfall", max_explained_ss - explained_ss)
        .filter(col("shortfall") <= tolerance)
        .groupBy("type_name")
        .agg(
            F.max(n_before + n_after).alias("hours"),
            F.min("window_start").alias("shift_at"),
            min_by("level_before", "window_start").alias("level_before"),
            min_by("level_after", "window_start").alias("level_after"),
        )
    )


def apply_median_polish(
    hourly_medians: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Add `expected_temperature` (type name level plus hour effect) using Tukey's median polish.

    Each median covers only one type name's hours or one hour's type names, so the groups are small
    enough for Spark's built-in `median`.
    """
    value = col("median_temperature")
    fitted = hourly_medians.withColumn("hour_effect", lit(0.0))
    for _ in range(num_iterations):
        level = median(value - col("hour_effect")).over(Window.partitionBy("type_name"))
        hour_effect = median(value - col("level")).over(
            Window.partitionBy("window_start")
        )
        fitted = fitted.withColumn("level", level).withColumn(
            "hour_effect", hour_effect
        )
    expected = col("level") + col("hour_effect")
    return fitted.select(*WINDOW_KEYS, value, expected.alias("expected_temperature"))


def _time_series_window() -> WindowSpec:
    return Window.partitionBy("type_name").orderBy("window_start")


def _minute_number() -> Column:
    return clock.period_index(unix_millis("window_start"), clock.MINUTE_MS)


def _rounded_humidity() -> Column:
    return F.round("median_humidity", _COMPARISON_DECIMALS)
