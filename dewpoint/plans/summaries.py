"""Batch aggregation and enrichment plans for the typed readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis

from dewpoint.functions import clock
from dewpoint.functions.validity import (
    is_complete,
    has_valid_type_and_time,
    has_finite_measures,
)
from dewpoint.jobs.incremental import IncrementalSummary
from dewpoint.operators import enrich, medians, summary, trailing, views
from dewpoint.operators.custom_aggregates import AggregateRegistry
from dewpoint.operators.middle_means import EXACT_MEDIAN
from dewpoint.plans.inputs import Fleet
from dewpoint.schemas import MEASURES
from dewpoint.sources.scratch import create_scratch_folder
from dewpoint.sources.stored import write_table

_MEDIANS_AND_MEAN_SQL = """
SELECT window_start, type_name, avg(temperature) AS avg_temperature,
       exact_median(temperature) AS median_temperature, exact_median(humidity) AS median_humidity
FROM hourly_readings
GROUP BY window_start, type_name
"""


def minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature and exact median humidity per minute and type name."""
    readings = Fleet(spark, data_dir).named_readings(is_complete())
    return summary.with_window_time(summary.summarize_by_window(readings))


def event_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each reading's event timestamp, watermark bound, minute, label and processing time."""
    readings = Fleet(spark, data_dir).readings(is_complete())
    return enrich.with_time_columns(readings.select("reading_id", "event_time")).drop(
        "event_time"
    )


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the device type name to each reading, or null if the type id has no match."""
    tables = Fleet(spark, data_dir)
    return enrich.with_type_name(
        tables.readings(is_complete()), tables.device_types()
    ).select(
        "reading_id",
        timestamp_millis("event_time").alias("ts_event"),
        "type_name",
        *MEASURES
    )


def sql_view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minute summary in SQL over the `iot`, `device_types` and `enriched` views."""
    tables = Fleet(spark, data_dir)
    return views.query_views(
        tables.readings(is_complete()), tables.device_types(), views.MINUTE_SUMMARY_SQL
    )


def custom_aggregate_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly medians with a Python UDAF called from SQL, alongside a built-in mean."""
    readings = Fleet(spark, data_dir).named_readings(has_valid_type_and_time())
    summary.with_window_start(readings, clock.HOUR_MS).createOrReplaceTempView(
        "hourly_readings"
    )
    return AggregateRegistry(exact_median=EXACT_MEDIAN).sql(
        spark, _MEDIANS_AND_MEAN_SQL
    )


def median_merge_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-minute humidity aggregation states and merge them into exact hourly medians."""
    states = medians.minute_states(
        Fleet(spark, data_dir).named_readings(has_valid_type_and_time())
    )
    return medians.merge_into_hours(
        write_table(states, create_scratch_folder(spark, "medians") / "states")
    )


def summary_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quarter-hour, hourly and daily rollups to a table partitioned by resolution."""
    rollups = summary.rollup(
        Fleet(spark, data_dir).named_readings(has_finite_measures())
    )
    return write_table(
        rollups, create_scratch_folder(spark, "rollup") / "levels", ["resolution"]
    )


def incremental_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minute summary incrementally by arrival day, including late readings."""
    tables = Fleet(spark, data_dir)
    summary_table = IncrementalSummary(create_scratch_folder(spark, "incremental"))
    readings = tables.named_readings(is_complete())
    arrival_days = (
        tables.read("sensor_readings")
        .select(clock.utc_date_from_timestamp("received_at"))
        .distinct()
    )
    for (day,) in sorted(arrival_days.collect()):
        summary_table.load(readings.filter(clock.is_on_day("received_at", day)), day)
    return summary_table.read()


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings across all days by type name and `HH:mm` time of day."""
    return summary.summarize_by_time_of_day(
        Fleet(spark, data_dir).named_readings(has_finite_measures())
    )


def trailing_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the trailing one-hour window for each minute that has readings."""
    return trailing.summarize_trailing_windows(
        Fleet(spark, data_dir).named_readings(has_finite_measures())
    )
