"""Dew point and condensation risk, derived from temperature and relative humidity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, log, when

from dewpoint.functions import clock
from dewpoint.operators.summary import WINDOW_KEYS, with_window_start

# Magnus formula coefficients over water, and their valid range in Celsius (Sonntag, 1990).
_MAGNUS_SLOPE, _MAGNUS_OFFSET = 17.62, 243.12
_MAGNUS_RANGE = (-45, 60)


def dew_point() -> Column:
    """Return the dew point in Celsius, or null outside the Magnus formula's valid range."""
    temperature = col("temperature")
    humidity = col("humidity")
    in_range = temperature.between(*_MAGNUS_RANGE) & (humidity > 0) & (humidity <= 100)
    gamma = log(humidity / 100) + _MAGNUS_SLOPE * temperature / (
        _MAGNUS_OFFSET + temperature
    )
    return when(in_range, _MAGNUS_OFFSET * gamma / (_MAGNUS_SLOPE - gamma))


def condensation_risk(named_readings: DataFrame, safe_margin: float = 2.0) -> DataFrame:
    """Compute the mean dew point and minimum temperature margin per hour and type name.

    `at_risk` counts the readings less than `safe_margin` degrees above their dew point, and
    `out_of_range` counts those with a null dew point.
    """
    margin = col("temperature") - col("dew_point")
    return (
        with_window_start(named_readings, clock.HOUR_MS)
        .withColumn("dew_point", dew_point())
        .groupBy(*WINDOW_KEYS)
        .agg(
            count("*").alias("readings"),
            count_if(isnull("dew_point")).alias("out_of_range"),
            count_if(margin < safe_margin).alias("at_risk"),
            avg("dew_point").alias("avg_dew_point"),
            F.min(margin).alias("least_margin"),
        )
    )
