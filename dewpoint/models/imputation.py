"""Impute missing humidity from readings of the same type name around the same time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, zeroifnull

from dewpoint.functions import clock
from dewpoint.operators.lookup import lookup
from dewpoint.sources.scratch import checkpoint_and_count

_HUMIDITY_RANGE = (0.0, 100.0)

# Ordered from coarsest to finest.
_GROUPING_LEVELS = (
    ["type_name"],
    ["type_name", "_quarter_day"],
    ["type_name", "_hour"],
)


def estimate_humidity(
    targets: DataFrame, training: DataFrame, prior_weight: float = 2.0
) -> DataFrame:
    """Add `estimated_humidity` (0 to 100) to `targets`, fitted on `training` only.

    Uses hierarchical smoothing: the estimate starts at the global mean and is blended with the
    means per type name, six-hour period and hour in turn. At each level the previous estimate is
    a prior worth `prior_weight` readings, so small groups have little effect. Out-of-range
    humidities are excluded from training.
    """
    valid_training = _with_periods(
        training.filter(col("humidity").between(*_HUMIDITY_RANGE))
    )
    # Sum integer hundredths so that the totals are exact and deterministic.
    hundredths = rint(col("humidity") * 100).cast("long")
    hourly_totals, row_count = checkpoint_and_count(
        valid_training.groupBy("type_name", "_quarter_day", "_hour").agg(
            F.sum(hundredths).alias("_sum"), count("*").alias("_count")
        )
    )
    global_mean = hourly_totals.agg(F.sum("_sum") / F.sum("_count")).scalar()
    estimates = _with_periods(targets).withColumn(
        "_estimate", coalesce(global_mean, lit(100 * sum(_HUMIDITY_RANGE) / 2))
    )
    smoothed_mean = (zeroifnull("_sum") + prior_weight * col("_estimate")) / (
        zeroifnull("_count") + prior_weight
    )
    sums = [F.sum(name).alias(name) for name in ("_sum", "_count")]
    for keys in _GROUPING_LEVELS:
        joined = lookup(
            estimates,
            hourly_totals.groupBy(keys).agg(*sums),
            keys,
            "left",
            table_rows=row_count,
        )
        estimates = joined.withColumn("_estimate", smoothed_mean).drop("_sum", "_count")
    return estimates.select(
        *targets.columns, (col("_estimate") / 100).alias("estimated_humidity")
    )


def _with_periods(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {
            "_quarter_day": clock.period_index("event_time", 6 * clock.HOUR_MS),
            "_hour": clock.period_index("event_time", clock.HOUR_MS),
        }
    )
