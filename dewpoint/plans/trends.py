"""Distribution and time-series analysis of temperature and humidity per device type."""

from pyspark.sql import DataFrame, SparkSession

from dewpoint.functions.validity import is_complete, has_finite_measures
from dewpoint.operators import (
    condensation,
    correlation,
    distributions,
    series,
    summary,
    time_weighting,
)
from dewpoint.plans.inputs import Fleet
from dewpoint.sources.scratch import create_scratch_folder
from dewpoint.sources.stored import write_table


def daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact temperature and humidity percentiles per day and type name."""
    return distributions.percentile_bands(_load_readings(spark, data_dir))


def daily_humidity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in the humidity distribution of each type name."""
    return distributions.humidity_drift(_load_readings(spark, data_dir))


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches per type name and use them to estimate daily humidity quantiles."""
    sketches = distributions.hourly_humidity_sketches(_load_readings(spark, data_dir))
    stored_sketches = write_table(
        sketches, create_scratch_folder(spark, "sketches") / "hourly"
    )
    return distributions.daily_quantiles_from_sketches(stored_sketches)


def approx_active_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct type id counts to detect spikes in new ids."""
    return distributions.active_type_estimates(
        Fleet(spark, data_dir).readings(is_complete())
    )


def filled_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps of up to 15 minutes in the minute summary."""
    return series.fill_gaps(_build_minute_summary(spark, data_dir))


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing with a ten-minute half-life to per-minute mean temperatures."""
    return series.smooth_temperature(
        series.mean_temperature(_load_readings(spark, data_dir))
    )


def most_humid_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three minutes by median humidity per day and type name."""
    return series.get_most_humid_minutes(_build_minute_summary(spark, data_dir))


def humid_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of three or more consecutive minutes with a median humidity above 80."""
    return series.find_high_humidity_episodes(_build_minute_summary(spark, data_dir))


def condensation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dew point and count readings within two degrees of it, per hour and type name."""
    return condensation.condensation_risk(_load_readings(spark, data_dir))


def time_weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted mean temperature, avoiding bias from bursts and resends."""
    return time_weighting.compute_time_weighted_mean(
        Fleet(spark, data_dir).readings(has_finite_measures())
    )


def type_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly temperatures for each pair of type names."""
    return correlation.temperature_correlations(_load_readings(spark, data_dir))


def temperature_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each type name's hourly median temperature."""
    return series.detect_level_shift(
        series.compute_hourly_median_temperature(_load_readings(spark, data_dir))
    )


def type_hour_median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly median temperatures with their median polish fit by type name and hour."""
    return series.apply_median_polish(
        series.compute_hourly_median_temperature(_load_readings(spark, data_dir))
    )


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).named_readings(has_finite_measures())


def _build_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summarize_by_window(_load_readings(spark, data_dir))
