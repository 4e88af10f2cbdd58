"""Plans for fitting the climate models, with holdout sets for the predictive ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from dewpoint.functions import clock
from dewpoint.functions.validity import (
    is_finite,
    has_valid_type_and_time,
    has_finite_measures,
)
from dewpoint.models import (
    classifier,
    clustering,
    forecast,
    gaussian,
    geometric_median,
    imputation,
)
from dewpoint.operators.series import mean_temperature
from dewpoint.operators.summary import WINDOW_KEYS
from dewpoint.plans.inputs import Fleet

# One in every N readings is held out from training for model evaluation.
HOLDOUT_MODULUS = 5


def humidity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of humidity on temperature for each type name."""
    return gaussian.fit_humidity_regressions(
        Fleet(spark, data_dir).named_readings(has_finite_measures())
    )


def unlisted_type_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unlisted type ID, suggest the listed type name with the most similar readings."""
    fleet = Fleet(spark, data_dir)
    return gaussian.suggest_names(
        fleet.readings(has_finite_measures()), fleet.device_types()
    )


def typical_climate_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier-robust geometric median of temperature and humidity per type name."""
    readings = Fleet(spark, data_dir).named_readings(has_finite_measures())
    return geometric_median.geometric_medians(readings)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the readings into eight climate regimes."""
    return clustering.cluster_climates(
        Fleet(spark, data_dir).readings(has_finite_measures())
    )


def type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and return the actual and predicted type names for the holdout set."""
    readings = Fleet(spark, data_dir).named_readings(has_finite_measures())
    model = classifier.fit_classifier(readings.filter(~_is_held_out()))
    return classifier.predict_names(readings.filter(_is_held_out()), model).select(
        "reading_id", col("type_name").alias("actual_name"), "predicted_name"
    )


def impute_missing_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute humidity values that are missing, non-finite or held out."""
    readings = Fleet(spark, data_dir).named_readings(
        has_valid_type_and_time() & is_finite("temperature")
    )
    has_humidity = coalesce(is_finite("humidity"), lit(False))
    is_train = has_humidity & ~_is_held_out()
    return imputation.estimate_humidity(
        readings.filter(~is_train), readings.filter(is_train)
    ).select(
        "reading_id", "type_name", has_humidity.alias("held_out"), "estimated_humidity"
    )


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last day's hourly temperature forecast using only data available before it."""
    fleet = Fleet(spark, data_dir)
    day_start = fleet.last_day_start_ms("sensor_readings")
    readings = fleet.named_readings(has_finite_measures())
    event_time = col("event_time")
    history = readings.filter(
        (event_time < day_start) & clock.is_before("received_at", day_start)
    )
    actuals = mean_temperature(
        readings.filter(event_time.between(day_start, day_start + clock.DAY_MS - 1)),
        clock.HOUR_MS,
    )
    comparison = forecast.forecast_day(history, day_start).join(
        actuals, list(WINDOW_KEYS), "left"
    )
    return comparison.select(
        *WINDOW_KEYS,
        col("avg_temperature").alias("actual_temperature"),
        "forecast_temperature"
    )


def _is_held_out() -> Column:
    return col("reading_id") % HOLDOUT_MODULUS == 0
