"""Daily time-weighted mean temperature."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lead,
    least,
    lit,
    max_by,
    when,
    zeroifnull,
)

from dewpoint.functions import clock


def compute_time_weighted_mean(
    readings: DataFrame, max_hold_ms: int = 10 * clock.MINUTE_MS
) -> DataFrame:
    """Compute the time-weighted mean temperature per event date and type.

    Each temperature is carried forward until the type's next event time, up to `max_hold_ms`.
    Readings are deduplicated by type and event time, keeping the highest `reading_id`. That leaves
    at most one row per millisecond, which bounds the size of each (hour, type) partition. The
    hourly results are then combined across hour boundaries.
    """
    if not 0 < max_hold_ms <= clock.DAY_MS:
        raise ValueError("max_hold_ms must be positive and at most a day")
    event_time = col("event_time")
    temperature = col("temperature")
    deduplicated = (
        readings.groupBy("type_id", "event_time")
        .agg(max_by(temperature, "reading_id").alias("temperature"))
        .withColumn("hour", clock.floor_to(event_time, clock.HOUR_MS))
    )
    gap_ms = (
        lead(event_time).over(Window.partitionBy("hour", "type_id").orderBy(event_time))
        - event_time
    )
    hourly_partials = (
        deduplicated.withColumn("held", least(zeroifnull(gap_ms), lit(max_hold_ms)))
        .groupBy("hour", "type_id")
        .agg(
            F.sum("held").alias("held"),
            F.sum(col("held") * temperature).alias("weighted"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
            max_by(temperature, event_time).alias("last_temperature"),
        )
    )

    # Only the last temperature of an hour can carry forward across an hour or day boundary.
    last_time = col("last_time")
    last_hold_ms = col("last_hold")
    next_time = lead("first_time").over(Window.partitionBy("type_id").orderBy("hour"))
    same_day_ms = least(
        last_hold_ms, clock.floor_to(last_time, clock.DAY_MS) + clock.DAY_MS - last_time
    )
    is_same_day = col("days_on") == 0
    day_overlap_ms = when(is_same_day, same_day_ms).otherwise(
        last_hold_ms - same_day_ms
    )
    return (
        hourly_partials.withColumn(
            "last_hold", least(next_time - last_time, lit(max_hold_ms))
        )
        .withColumn("days_on", explode(lit([0, 1])))
        .filter(day_overlap_ms > 0)
        .groupBy(
            date_add(clock.utc_date_from_millis("hour"), "days_on").alias("event_date"),
            "type_id",
        )
        .agg(
            F.sum(when(is_same_day, col("held")).otherwise(0) + day_overlap_ms).alias(
                "covered_ms"
            ),
            F.sum(
                when(is_same_day, col("weighted")).otherwise(0)
                + day_overlap_ms * col("last_temperature")
            ).alias("weighted"),
        )
        .select(
            "event_date",
            "type_id",
            "covered_ms",
            (col("weighted") / col("covered_ms")).alias("weighted_temperature"),
        )
    )
