"""Plans that run the main job, which aggregates JSON readings into JSON minute summaries."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis, when

from dewpoint.jobs import archives
from dewpoint.jobs.dimension import bootstrap
from dewpoint.jobs.handover import load_history
from dewpoint.operators.views import CLOSED_MINUTES_SQL
from dewpoint.plans.inputs import Fleet
from dewpoint.sources.channels import MessageArchive, MessageFolder, Source
from dewpoint.sources.dimension import Dimension, ParquetDimension
from dewpoint.sources.files import Folder
from dewpoint.sources.scratch import create_scratch_folder
from dewpoint.sources.stored import list_committed_batches
from dewpoint.streaming.dashboard import DashboardJob
from dewpoint.streaming.landing import LandingJob
from dewpoint.streaming.replay import Replay
from dewpoint.streaming.sql_job import SqlJob
from dewpoint.streaming.summary_job import (
    SummaryJob,
    read_dated_summaries,
    read_summaries,
)

_EARLIER_DAYS, _LAST_DAY = 0, 1


def stream_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages through the job and return the summaries of closed minute windows."""
    fleet = Fleet(spark, data_dir)
    work_dir = create_scratch_folder(spark, "summary")
    job = _build_summary_job(
        fleet.archive, fleet.dimension, work_dir, start_position="earliest"
    )
    job.run_available(spark)
    return read_dated_summaries(spark, job.sink).drop("batch")


def stream_summary_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the job before the last day's messages, then restart it from its checkpoint.

    `run_no` identifies the run that emitted each row. A third run finds no new messages, so it
    writes nothing to the sink.
    """
    fleet = Fleet(spark, data_dir)
    work_dir = create_scratch_folder(spark, "restart")
    replay = _build_last_day_split_replay(fleet, work_dir)
    job = _build_summary_job(
        MessageArchive(replay.inbox.path),
        fleet.dimension,
        work_dir,
        start_position="earliest",
    )
    replay.deliver(_EARLIER_DAYS)
    job.run_available(spark)
    first_run_max_batch_id = max(
        list_committed_batches(Folder(spark, job.sink.path)), default=-1
    )
    replay.deliver(_LAST_DAY)
    job.run_available(spark)
    job.run_available(spark)
    run_no = when(col("batch") <= first_run_max_batch_id, 1).otherwise(2)
    return (
        read_dated_summaries(spark, job.sink).withColumn("run_no", run_no).drop("batch")
    )


def stream_summary_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the job from the latest position, skipping earlier days, then stream the last day."""
    fleet = Fleet(spark, data_dir)
    work_dir = create_scratch_folder(spark, "from-latest")
    replay = _build_last_day_split_replay(fleet, work_dir)
    job = _build_summary_job(
        MessageArchive(replay.inbox.path), fleet.dimension, work_dir
    )
    replay.deliver(_EARLIER_DAYS)
    query = job.start(spark)
    try:
        replay.deliver(_LAST_DAY)
        query.processAllAvailable()
    finally:
        query.stop()
    return read_dated_summaries(spark, job.sink).drop("batch")


def end_to_end_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the dimension table, publish the readings, run the job, and read its output."""
    fleet = Fleet(spark, data_dir)
    work_dir = create_scratch_folder(spark, "end-to-end")
    dimension = ParquetDimension((work_dir / "device_types").path)
    bootstrap(dimension, fleet.device_types(), fleet.upserts())
    events = MessageFolder((work_dir / "events").path)
    archives.publish(fleet.read("sensor_readings"), events)
    job = _build_summary_job(events, dimension, work_dir, start_position="earliest")
    job.run_available(spark)
    return read_summaries(spark, job.sink)


def backfill_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all minute summaries from archived messages into a date-partitioned table."""
    fleet = Fleet(spark, data_dir)
    target = create_scratch_folder(spark, "backfill")
    return archives.backfill(spark, fleet.archive, fleet.dimension, target.path).select(
        "window_start",
        "window_time",
        "type_name",
        "avg_temperature",
        "median_humidity",
        "readings",
    )


def stream_sql_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish minute summaries with a SQL job, restarting it before the last day's messages."""
    fleet = Fleet(spark, data_dir)
    work_dir = create_scratch_folder(spark, "sql-publish")
    replay = _build_last_day_split_replay(fleet, work_dir)
    sink = MessageFolder((work_dir / "summaries").path)
    source = MessageArchive(replay.inbox.path)
    checkpoint = (work_dir / "checkpoint").path
    job = SqlJob(
        source,
        sink,
        fleet.dimension,
        checkpoint,
        CLOSED_MINUTES_SQL,
        start_position="earliest",
    )
    for delivery_id in (_EARLIER_DAYS, _LAST_DAY):
        replay.deliver(delivery_id)
        job.run_available(spark)
    return read_summaries(spark, sink)


def backfill_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill earlier days, then stream the last day into the same readings and hourly tables."""
    fleet = Fleet(spark, data_dir)
    work_dir = create_scratch_folder(spark, "handover")
    replay = _build_last_day_split_replay(fleet, work_dir)
    source = MessageArchive(replay.inbox.path)
    landing_job = LandingJob(
        source, (work_dir / "readings").path, (work_dir / "landing").path
    )
    hourly_job = DashboardJob(
        source, (work_dir / "hours").path, fleet.dimension, (work_dir / "hourly").path
    )

    replay.deliver(_EARLIER_DAYS)
    load_history(
        source.read(spark),
        fleet.dimension,
        landing_job.table(spark),
        hourly_job.table(spark),
    )
    with ExitStack() as stack:
        queries = []
        for job in (landing_job, hourly_job):
            queries.append(job.start(spark))
            stack.callback(queries[-1].stop)
        replay.deliver(_LAST_DAY)
        for query in queries:
            query.processAllAvailable()
    return (
        hourly_job.table(spark)
        .read()
        .selectExpr(
            "window_start",
            "type_name",
            "readings - streamed AS backfilled",
            "streamed",
            "avg_temperature",
            "median_humidity",
        )
    )


def _build_summary_job(
    source: Source, dimension: Dimension, work_dir: Folder, **options
) -> SummaryJob:
    sink = MessageFolder((work_dir / "summaries").path)
    return SummaryJob(
        source, sink, dimension, (work_dir / "checkpoint").path, **options
    )


def _build_last_day_split_replay(fleet: Fleet, work_dir: Folder) -> Replay:
    is_last_day = unix_millis("received_at") >= fleet.last_day_start_ms(
        "sensor_messages"
    )
    delivery_id = when(is_last_day, _LAST_DAY).otherwise(_EARLIER_DAYS)
    return Replay(fleet.read("sensor_messages"), delivery_id, work_dir)
