"""Streaming plans that monitor each type's latest reading, inactivity, alarms and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from dewpoint.functions import clock
from dewpoint.functions.validity import is_complete, has_finite_measures
from dewpoint.models import gaussian
from dewpoint.operators.enrich import named
from dewpoint.plans.inputs import Fleet
from dewpoint.sources.keyed import KeyedTable
from dewpoint.sources.scratch import create_scratch_folder
from dewpoint.sources.stored import BatchTable, write_table
from dewpoint.streaming import alerts, intake, runner


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reading per type after each daily batch and return the resulting table."""
    fleet = Fleet(spark, data_dir)
    work_dir = create_scratch_folder(spark, "newest")
    replay = fleet.daily_readings(work_dir, "reading_id")
    sink = KeyedTable(work_dir / "newest", intake.LATEST_READINGS_SCHEMA, ["type_id"])
    readings = replay.stream().filter(is_complete())
    job = intake.upsert_latest_readings(readings, fleet.device_types(), sink.upsert)
    replay.play(job, work_dir / "checkpoint")
    return sink.read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reporting gaps longer than 15 minutes for each listed type, including ongoing gaps."""
    fleet = Fleet(spark, data_dir)
    work_dir = create_scratch_folder(spark, "silences")
    readings = fleet.stream("sensor_readings").filter(is_complete())
    sink = KeyedTable(work_dir / "alerts", alerts.SILENCES_SCHEMA, alerts.SILENCE_KEYS)
    job = alerts.upsert_silence_alerts(
        readings, fleet.device_types(), sink.upsert, work_dir / "last_seen"
    )
    runner.run_available(job, work_dir / "checkpoint")
    return sink.read()


def stream_humidity_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that raise (humidity >= 90%) or clear (<= 80%) their type's alarm."""
    fleet = Fleet(spark, data_dir)
    work_dir = create_scratch_folder(spark, "alarms")
    replay = fleet.daily_readings(work_dir, "reading_id", "received_at")
    sink = BatchTable(work_dir / "changes", alerts.ALARM_CHANGES_SCHEMA)
    readings = replay.stream().filter(has_finite_measures())
    job = alerts.publish_humidity_alarms(readings, sink.append, work_dir / "alarms")
    replay.play(job, work_dir / "checkpoint")
    return sink.read()


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian per type name on earlier days and flag anomalies in the last day's stream."""
    fleet = Fleet(spark, data_dir)
    work_dir = create_scratch_folder(spark, "anomalies")
    is_history = clock.is_before(
        "received_at", fleet.last_day_start_ms("sensor_readings")
    )
    history = fleet.named_readings(has_finite_measures() & is_history)
    models = write_table(gaussian.fit_gaussian_models(history), work_dir / "models")
    last_day_stream = fleet.stream("sensor_readings").filter(
        has_finite_measures() & ~is_history
    )
    anomalies = gaussian.anomalies(named(last_day_stream, fleet.device_types()), models)
    return runner.run_available_to_table(anomalies, work_dir)
