"""Forecast each type name's hourly temperature as a level plus daily seasonality."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    explode,
    lit,
    median,
    rint,
    sin,
    timestamp_millis,
    unix_millis,
    var_pop,
)

from dewpoint.functions import clock
from dewpoint.functions.numbers import clamp
from dewpoint.operators.series import mean_temperature
from dewpoint.operators.summary import WINDOW_KEYS

# Hourly means are clipped to within this many degrees of their type name's median hourly mean.
_MAX_DEVIATION = 15.0

# Means use fixed-point sums so that summation order cannot change results between runs.
_UNITS_PER_DEGREE = 1000
_MAX_DEGREES = 1e4


def forecast_day(
    training: DataFrame, day_start_ms: int, l2_penalty: float = 1.0
) -> DataFrame:
    """Return `forecast_temperature` for each name in `training` for the 24 hours of one UTC day.

    Seasonality is a ridge regression of the hourly means on the sine and cosine of the time of day.
    `l2_penalty` shrinks it towards zero for names with few hours of data.
    """
    bounded = clamp("temperature", -_MAX_DEGREES, _MAX_DEGREES)
    fixed_point = training.withColumn("temperature", rint(bounded * _UNITS_PER_DEGREE))
    hourly = mean_temperature(fixed_point, clock.HOUR_MS).withColumn(
        "mean", col("avg_temperature") / _UNITS_PER_DEGREE
    )

    # Each name has one row per hour here, so the window partitions stay small.
    hourly = hourly.withColumn(
        "typical", median("mean").over(Window.partitionBy("type_name"))
    )
    clipped_mean = clamp(
        "mean", col("typical") - _MAX_DEVIATION, col("typical") + _MAX_DEVIATION
    )
    sine, cosine = _daily_harmonics()
    ridge = l2_penalty / count("*")
    moments = (
        hourly.withColumn("y", clipped_mean)
        # Fix the summation order so that the aggregates below are deterministic.
        .sortWithinPartitions("window_start")
        .groupBy("type_name")
        .agg(
            avg("y").alias("level"),
            avg(sine).alias("mean_sine"),
            avg(cosine).alias("mean_cosine"),
            (var_pop(sine) + ridge).alias("ss"),
            (var_pop(cosine) + ridge).alias("cc"),
            covar_pop(sine, cosine).alias("sc"),
            covar_pop(sine, "y").alias("sy"),
            covar_pop(cosine, "y").alias("cy"),
        )
    )
    ss, cc, sc, sy, cy = (col(name) for name in ("ss", "cc", "sc", "sy", "cy"))
    seasonality = (
        (sy * cc - cy * sc) * (sine - col("mean_sine"))
        + (cy * ss - sy * sc) * (cosine - col("mean_cosine"))
    ) / (ss * cc - sc * sc)
    hour_starts = lit(
        list(range(day_start_ms, day_start_ms + clock.DAY_MS, clock.HOUR_MS))
    )
    return (
        moments.withColumn("start_ms", explode(hour_starts))
        .withColumn("window_start", timestamp_millis("start_ms"))
        .select(
            *WINDOW_KEYS, (col("level") + seasonality).alias("forecast_temperature")
        )
    )


def _daily_harmonics() -> tuple[Column, Column]:
    angle = unix_millis("window_start") % clock.DAY_MS * (2 * math.pi / clock.DAY_MS)
    return sin(angle), cos(angle)
