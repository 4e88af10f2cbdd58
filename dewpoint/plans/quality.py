"""Data quality checks for typed readings."""

from pyspark.sql import DataFrame, SparkSession

from dewpoint.functions.validity import is_complete, has_finite_measures
from dewpoint.operators import quality
from dewpoint.plans.inputs import Fleet


def reading_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that violate each data quality rule, per arrival day."""
    fleet = Fleet(spark, data_dir)
    return quality.quality_profile(fleet.read("sensor_readings"), fleet.device_types())


def clock_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamp errors per type: a wrong time unit, or a reset, fast or slow clock."""
    return quality.clock_faults(Fleet(spark, data_dir).read("sensor_readings"))


def resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings, which bias the summary by being counted more than once."""
    return quality.resends(Fleet(spark, data_dir).readings(is_complete()))


def flatline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive readings with identical values for each type."""
    return quality.flatlines(Fleet(spark, data_dir).readings(has_finite_measures()))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature outliers relative to the median for their hour and type name."""
    return quality.temperature_spikes(
        Fleet(spark, data_dir).named_readings(has_finite_measures())
    )


def stratified_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 50 readings per day and type name so rare types are represented."""
    return quality.stratified_sample(
        Fleet(spark, data_dir).named_readings(has_finite_measures())
    )
