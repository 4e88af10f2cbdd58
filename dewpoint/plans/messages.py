"""Plans for decoding, profiling, ingesting and publishing JSON messages."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline

from dewpoint.functions import clock, python_examples, wire
from dewpoint.functions.validity import is_complete
from dewpoint.jobs import archives, maintenance
from dewpoint.operators import decoding
from dewpoint.operators.user_functions import map_rows
from dewpoint.plans.inputs import Fleet
from dewpoint.schemas import SENSOR_READINGS
from dewpoint.sources.channels import MessageFolder
from dewpoint.sources.keyed import DatePartitionedTable
from dewpoint.sources.scratch import create_scratch_folder
from dewpoint.streaming import intake, runner
from dewpoint.streaming.landing import LandingJob, ReadingTable


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into typed readings, with lenient numeric coercion."""
    return decoding.decode_readings(
        Fleet(spark, data_dir).messages().drop("received_at")
    )


def quarantine_malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected messages separately; return the rejected ones with a reason."""
    target = create_scratch_folder(spark, "quarantine") / "messages"
    return archives.split_messages(Fleet(spark, data_dir).messages(), target).drop(
        "received_at"
    )


def row_function_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a Python decoder and predicate to each message; invalid ones yield the sentinel row."""
    return map_rows(
        Fleet(spark, data_dir).messages(),
        python_examples.decode_payload,
        python_examples.DECODED_ROW,
        inputs=["payload"],
        carry=["message_id"],
        predicate=python_examples.is_reading,
        on_error=python_examples.SENTINEL_ROW,
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys, value types and when each first appeared, to detect schema drift."""
    return decoding.field_census(Fleet(spark, data_dir).messages())


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each reading as a JSON message and return the messages read back from the sink."""
    sink = MessageFolder(create_scratch_folder(spark, "published").path)
    archives.publish(Fleet(spark, data_dir).read("sensor_readings"), sink)
    return sink.read(spark).select(
        col("payload").alias("message"),
        inline(array(wire.reading_from_json("payload"))),
    )


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream into a typed table and summarize it by event date and type."""
    fleet = Fleet(spark, data_dir)
    work_dir = create_scratch_folder(spark, "ingest")
    target = (work_dir / "readings").path
    checkpoint = (work_dir / "checkpoint").path
    job = LandingJob(fleet.archive, target, checkpoint, start_position="earliest")
    job.run_available(spark)
    return (
        job.table(spark)
        .read()
        .groupBy("event_date", "type_id")
        .agg(
            count("*").alias("readings"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def maintain_reading_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings in daily batches, then compact them into a new table with two-day retention."""
    readings = Fleet(spark, data_dir).read("sensor_readings")
    work_dir = create_scratch_folder(spark, "maintenance")
    source, target = (
        ReadingTable(work_dir / name, SENSOR_READINGS) for name in ("old", "new")
    )
    arrival_dates = readings.select(
        clock.utc_date_from_timestamp("received_at")
    ).distinct()
    days = sorted(day for (day,) in arrival_dates.collect())
    for day in days:
        daily_batch = readings.filter(
            is_complete() & clock.is_on_day("received_at", day)
        )
        source.append(daily_batch, clock.to_epoch_day(day))
    as_of_date = max(days, default=datetime.date.today())
    return maintenance.maintain(source, target, as_of_date, retention_days=2)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, unlisted and accepted messages in the stream per arrival minute."""
    fleet = Fleet(spark, data_dir)
    work_dir = create_scratch_folder(spark, "feed-health")
    sink = DatePartitionedTable(
        work_dir / "health", intake.FEED_HEALTH_SCHEMA, ["window_start"]
    )
    job = intake.feed_health(
        fleet.archive.stream(spark), fleet.device_types(), sink.upsert
    )
    runner.run_available(job, work_dir / "checkpoint")
    return sink.read()
