"""Daily distributions of the measures: exact percentiles, drift, and estimates from sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    try_divide,
    unix_millis,
)

from dewpoint.functions import clock
from dewpoint.operators import ordered
from dewpoint.operators.lookup import lookup
from dewpoint.operators.quantiles import compute_exact_percentiles
from dewpoint.operators.summary import WINDOW_KEYS, with_window_start
from dewpoint.schemas import MEASURES
from dewpoint.sources.scratch import checkpoint, checkpoint_and_count

DAY_KEYS = ("event_date", "type_name")
PERCENTILE_BANDS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
ESTIMATED_BANDS = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A KLL sketch of this size uses at most about 20 kB and has a rank error of about 0.3%.
_KLL_SKETCH_SIZE = 800
# Log2 of the number of ids a theta sketch retains. Exact up to that size, about 0.8% error beyond.
_THETA_BITS = 14


def percentile_bands(
    named_readings: DataFrame, probabilities: Mapping[str, float] = PERCENTILE_BANDS
) -> DataFrame:
    """Compute exact percentiles of each measure per event date and type name."""
    values = _with_event_date(named_readings).unpivot(
        list(DAY_KEYS), list(MEASURES), "measure", "value"
    )
    bands = compute_exact_percentiles(
        values, [*DAY_KEYS, "measure"], "value", probabilities
    )
    return bands.withColumnRenamed("value_count", "readings")


def humidity_drift(named_readings: DataFrame) -> DataFrame:
    """Compute the day-over-day Kolmogorov-Smirnov distance of humidity per type name."""
    keys = list(DAY_KEYS)
    counts = _with_event_date(named_readings).groupBy(*keys, "humidity").count()
    # Each day's counts are used twice: in its own comparison and as the next day's baseline.
    day_offset = col("age")
    paired_counts, row_count = checkpoint_and_count(
        counts.withColumn("age", explode(lit([0, 1])))
        .groupBy(
            date_add("event_date", day_offset).alias("event_date"),
            "type_name",
            "humidity",
        )
        .agg(
            F.sum(col("count") * (1 - day_offset)).alias("today"),
            F.sum(col("count") * day_offset).alias("yesterday"),
        )
    )
    sample_sizes, comparison_count = checkpoint_and_count(
        paired_counts.groupBy(keys)
        .agg(
            F.sum("today").alias("readings"),
            F.sum("yesterday").alias("previous_readings"),
        )
        .filter(least("readings", "previous_readings") > 0)
    )
    running_sums = {
        f"{day}_below": ordered.running_sum(col(day)) for day in ("today", "yesterday")
    }

    def empirical_cdf(day: str, size_column: str) -> Column:
        return try_divide(col(f"{day}_below") + col(day), size_column)

    cdf_diff = empirical_cdf("today", "readings") - empirical_cdf(
        "yesterday", "previous_readings"
    )
    cumulative = ordered.with_running_aggregates(
        paired_counts, keys, ["humidity"], running_sums, row_count=row_count
    )
    return (
        lookup(cumulative, sample_sizes, keys, table_rows=comparison_count)
        .groupBy(*keys, "readings", "previous_readings")
        .agg(F.max(F.abs(cdf_diff)).alias("drift"))
    )


def hourly_humidity_sketches(named_readings: DataFrame) -> DataFrame:
    """Build a compact, mergeable KLL quantile sketch of humidity per hour and type name."""
    return (
        with_window_start(named_readings, clock.HOUR_MS)
        .groupBy(*WINDOW_KEYS)
        .agg(
            count("*").alias("readings"),
            kll_sketch_agg_double("humidity", _KLL_SKETCH_SIZE).alias("sketch"),
        )
    )


def daily_quantiles_from_sketches(
    sketches: DataFrame, probabilities: Mapping[str, float] = ESTIMATED_BANDS
) -> DataFrame:
    """Estimate humidity quantiles per event date and type name by merging hourly sketches."""
    dated = sketches.withColumn(
        "event_date", clock.utc_date_from_timestamp("window_start")
    )
    daily = dated.groupBy(*DAY_KEYS).agg(
        F.sum("readings").alias("readings"),
        kll_merge_agg_double("sketch", _KLL_SKETCH_SIZE).alias("sketch"),
    )
    estimates = (
        kll_sketch_get_quantile_double("sketch", lit(probability)).alias(name)
        for name, probability in probabilities.items()
    )
    return daily.select(*DAY_KEYS, "readings", *estimates)


def active_type_estimates(readings: DataFrame) -> DataFrame:
    """Estimate the hourly and cumulative distinct counts of type ids by arrival hour."""
    hour = clock.window_start(unix_millis("received_at"), clock.HOUR_MS)
    hourly = readings.groupBy(hour.alias("window_start")).agg(
        count("*").alias("readings"),
        theta_sketch_agg("type_id", _THETA_BITS).alias("ids"),
    )
    running_union = ordered.RunningAggregate(
        col("ids"), lambda sketch: theta_union_agg(sketch, _THETA_BITS), _union_sketches
    )
    cumulative = ordered.with_running_aggregates(
        checkpoint(hourly),
        [],
        ["window_start"],
        {"earlier_ids": running_union},
        slice_by=clock.utc_date_from_timestamp("window_start"),
    )
    return cumulative.select(
        "window_start",
        "readings",
        theta_sketch_estimate("ids").alias("active_types"),
        theta_sketch_estimate(_union_sketches(col("earlier_ids"), col("ids"))).alias(
            "types_so_far"
        ),
    )


def _union_sketches(some: Column, others: Column) -> Column:
    return coalesce(theta_union(some, others, _THETA_BITS), some, others)


def _with_event_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("event_date", clock.utc_date_from_millis("event_time"))
