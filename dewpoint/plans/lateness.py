"""Plans for analyzing arrival lag and late data loss, and for tuning the watermark delay."""

from pyspark.sql import DataFrame, SparkSession

from dewpoint.functions.validity import is_complete
from dewpoint.operators import lateness
from dewpoint.plans.inputs import Fleet


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that a watermark advancing on every record would silently drop."""
    return lateness.late_readings(Fleet(spark, data_dir).readings(is_complete()))


def late_data_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published and corrected aggregates for minute windows that dropped late readings."""
    fleet = Fleet(spark, data_dir)
    return lateness.corrections(fleet.readings(is_complete()), fleet.device_types())


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that each candidate watermark delay would drop."""
    return lateness.delay_sweep(Fleet(spark, data_dir).readings(is_complete()))


def window_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each minute window could be emitted, to detect stalls and premature closes."""
    return lateness.close_latency(Fleet(spark, data_dir).readings(is_complete()))


def watermark_jump_culprits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated readings that advanced the watermark and count the rows they made late."""
    return lateness.find_watermark_jumps(Fleet(spark, data_dir).readings(is_complete()))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag statistics per day and device type."""
    return lateness.lag_profile(Fleet(spark, data_dir).readings(is_complete()))
