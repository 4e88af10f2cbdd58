"""Run the sensor jobs and reports from the command line."""

import argparse
import datetime
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dewpoint import plans, schemas
from dewpoint.functions import clock
from dewpoint.functions.validity import is_complete
from dewpoint.jobs import archives, handover, maintenance
from dewpoint.jobs import dimension as dimension_jobs
from dewpoint.jobs.incremental import IncrementalSummary
from dewpoint.operators import views
from dewpoint.operators.custom_aggregates import AggregateRegistry
from dewpoint.operators.enrich import named
from dewpoint.plans.inputs import Fleet
from dewpoint.session import build_session, get_local_mode_settings
from dewpoint.sources import channels
from dewpoint.sources.dimension import DatabaseDimension, Dimension, ParquetDimension
from dewpoint.sources.files import Folder
from dewpoint.streaming.dashboard import Dashboard, DashboardJob
from dewpoint.streaming.landing import LandingJob, ReadingTable
from dewpoint.streaming.message_job import MessageJob
from dewpoint.streaming.progress import ProgressLogger
from dewpoint.streaming.sql_job import SqlJob
from dewpoint.streaming.summary_job import SummaryJob, read_summaries

PASSWORD_ENV_VAR = "DEWPOINT_DB_PASSWORD"

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in the given session or in a new one."""
    args = build_parser().parse_args(arguments)
    if spark is not None:
        args.run(spark, args)
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dewpoint").setLevel(logging.INFO)
    settings = get_local_mode_settings(args.local_cores) if args.local_cores else None
    with build_session(f"dewpoint {args.run.__name__}", settings) as spark:
        spark.streams.addListener(ProgressLogger())
        args.run(spark, args)


def bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the device type dimension if it is absent, and upsert names into it."""
    if args.initial:
        initial = spark.read.schema(schemas.DEVICE_TYPES).parquet(args.initial)
    else:
        initial = dimension_jobs.standard_device_types(spark)
    upserts = args.upserts and spark.read.schema(schemas.TYPE_UPSERTS).parquet(
        args.upserts
    )
    dimension_jobs.bootstrap(_build_dimension(args), initial, upserts)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a Parquet table of readings as JSON messages."""
    readings = spark.read.schema(schemas.READING_MESSAGE).parquet(args.readings)
    archives.publish(readings, _build_sink(args), args.batch)


def summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream JSON readings into one JSON summary per closed minute and type name."""
    _run_job(spark, args, SummaryJob, sink=_build_sink(args), **_lookup_settings(args))


def stream_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL continuously over the streaming views, and publish each row as a JSON message."""
    query = {
        "text": args.text,
        "aggregates": _aggregates(args),
        "window_ms": args.window,
    }
    _run_job(
        spark, args, SqlJob, sink=_build_sink(args), **query, **_lookup_settings(args)
    )


def consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode the summaries that a sink has received."""
    _write_or_show(read_summaries(spark, _build_sink(args)), args)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the minute summary from archived messages, as a table divided by day."""
    archives.backfill(spark, _build_source(args), _build_dimension(args), args.target)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land each valid message exactly once in a table of typed readings."""
    _run_job(spark, args, LandingJob, target=args.target)


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current with early results for the windows that are still open."""
    table = {"target": args.target, "window_ms": args.window}
    _run_job(spark, args, DashboardJob, **table, **_lookup_settings(args))


def show_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the current rows of a dashboard."""
    _write_or_show(Dashboard(Folder(spark, args.target)).read(), args)


def load_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load what the source holds into the tables that `ingest` and `dashboard` then continue."""
    readings = ReadingTable(Folder(spark, args.readings))
    summaries = Dashboard(Folder(spark, args.dashboard), args.window)
    handover.load_history(
        _build_source(args).read(spark), _build_dimension(args), readings, summaries
    )


def maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the landed readings that have not expired into a new table with few files."""
    table, successor = (
        ReadingTable(Folder(spark, path)) for path in (args.readings, args.target)
    )
    limits = args.retention_days, args.rows_per_file
    _write_or_show(maintenance.maintain(table, successor, args.today, *limits), args)


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split messages into the tables `accepted` and `quarantine` in a new folder."""
    archives.split_messages(_build_source(args).read(spark), Folder(spark, args.target))


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one day's arrivals into a stored minute summary, however late they are."""
    readings = spark.read.schema(schemas.SENSOR_READINGS).parquet(args.readings)
    arrivals = readings.filter(is_complete() & clock.is_on_day("received_at", args.day))
    table = IncrementalSummary(Folder(spark, args.target))
    table.load(named(arrivals, _build_dimension(args).read(spark)), args.day)


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the readings without the withdrawn ones in a new folder."""
    readings = spark.read.schema(schemas.SENSOR_READINGS).parquet(args.readings)
    withdrawals = spark.read.schema(schemas.READING_WITHDRAWALS).parquet(
        args.withdrawals
    )
    archives.remove_withdrawn(readings, withdrawals, Folder(spark, args.target))


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL against the views `iot`, `device_types` and `enriched`."""
    fleet = Fleet(spark, args.tables)
    views.register_views(fleet.readings(is_complete()), fleet.device_types())
    _write_or_show(_aggregates(args).sql(spark, args.text), args)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made plans over a folder of the fleet's tables."""
    _write_or_show(find_plans()[args.name](spark, args.tables), args)


def find_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of `(spark, data_dir)` in `dewpoint.plans`, by name."""
    names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. A command's docstring is its help."""
    parser = argparse.ArgumentParser(prog="dewpoint", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, *shared: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for flag in shared:
            options.add_argument(flag, **_SHARED_OPTIONS[flag])
        return options

    kafka = ("--consumer-group", "--kafka-option")
    dimension = ("--dimension", "--db-table", "--db-user")
    pace = ("--start-position", "--trigger-interval", "--max-batch-bytes")
    streamed = ("--source", "--checkpoint", *pace, *kafka)
    windowed = (*streamed, *dimension, "--watermark-delay")

    options = command(bootstrap, *dimension)
    options.add_argument(
        "--initial", help="Parquet rows to load (default: the standard types)"
    )
    options.add_argument("--upserts", help="Parquet log of upsert statements to apply")

    options = command(publish, "--readings", "--sink", *kafka)
    options.add_argument(
        "--batch", type=int, help="a number that a folder accepts only once"
    )

    options = command(summarize, *windowed, "--sink")
    options.add_argument(
        "--until", choices=("stopped", "caught-up", "drained"), default="stopped"
    )

    command(consume, "--sink", "--output", *kafka)
    command(backfill, "--source", *dimension, "--target", *kafka)
    command(ingest, *streamed, "--target", "--until")
    command(dashboard, *windowed, "--target", "--window", "--until")
    command(show_dashboard, "--target", "--output")

    options = command(
        load_history, "--source", *dimension, "--readings", "--window", *kafka
    )
    options.add_argument(
        "--dashboard", required=True, help="where the dashboard is written"
    )

    options = command(
        stream_sql, *windowed, "--sink", "--aggregate", "--window", "--until"
    )
    options.set_defaults(window=clock.MINUTE_MS)
    options.add_argument("text")

    options = command(maintain, "--readings", "--target", "--output")
    options.add_argument(
        "--today", required=True, type=datetime.date.fromisoformat, help="in UTC"
    )
    options.add_argument("--retention-days", required=True, type=int)
    options.add_argument("--rows-per-file", type=int, default=maintenance.ROWS_PER_FILE)

    options = command(merge, "--readings", *dimension, "--target")
    options.add_argument(
        "--day", required=True, type=datetime.date.fromisoformat, help="in UTC"
    )

    options = command(withdraw, "--readings", "--target")
    options.add_argument(
        "--withdrawals", required=True, help="Parquet table of withdrawals"
    )

    command(quarantine, "--source", "--target", *kafka)
    command(sql, "--tables", "--aggregate", "--output").add_argument("text")

    options, known = command(report, "--tables", "--output"), find_plans()
    options.add_argument("name", choices=known, metavar="NAME")
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}\n    {plan.__doc__.splitlines()[0]}" for name, plan in known.items()
    )
    return parser


def _seconds(text: str) -> int:
    """A length of time given in seconds, as milliseconds."""
    if float(text) < 0:
        raise argparse.ArgumentTypeError("must not be negative")
    return round(float(text) * clock.SECOND_MS)


def _key_and_value(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


_SHARED_OPTIONS = {
    "--source": {
        "required": True,
        "help": "kafka://SERVERS/TOPIC, parquet:ARCHIVE, or a folder of JSON lines",
    },
    "--sink": {"required": True, "help": "kafka://SERVERS/TOPIC, or a folder"},
    "--consumer-group": {"default": "dewpoint", "help": "prefix of the Kafka group id"},
    "--kafka-option": {
        "type": _key_and_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "an option for Spark's Kafka connector",
    },
    "--dimension": {"required": True, "help": "a JDBC address, or a Parquet location"},
    "--db-table": {
        "default": "device_types",
        "help": "the dimension's table in the database",
    },
    "--db-user": {"help": f"the password is read from {PASSWORD_ENV_VAR}"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder from which the stream resumes",
    },
    "--watermark-delay": {
        "type": _seconds,
        "default": clock.WATERMARK_DELAY_MS,
        "metavar": "SECONDS",
        "help": "how long a window waits for readings after its end (default: 5)",
    },
    "--window": {"type": _seconds, "default": clock.HOUR_MS, "metavar": "SECONDS"},
    "--start-position": {
        "choices": channels.STARTING_OFFSETS,
        "default": "latest",
        "help": "where in the source the first start begins (default: latest)",
    },
    "--trigger-interval": {
        "type": _seconds,
        "default": 0,
        "metavar": "SECONDS",
        "help": "the least time from one micro-batch to the next (default: none)",
    },
    "--max-batch-bytes": {
        "type": int,
        "help": "the most a micro-batch takes from files; this can make more readings late",
    },
    "--aggregate": {
        "type": _key_and_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=MODULE:OBJECT",
        "help": "a CustomAggregate that the text may call",
    },
    "--until": {"choices": ("stopped", "caught-up"), "default": "stopped"},
    "--readings": {"required": True, "help": "Parquet table of readings"},
    "--target": {"required": True, "help": "where the table is written"},
    "--tables": {
        "required": True,
        "help": "folder that holds each table as NAME.parquet",
    },
    "--output": {
        "help": "a new folder for the result as Parquet (default: show its first rows)"
    },
}


def _build_source(args: argparse.Namespace) -> channels.Source:
    limit = getattr(args, "max_batch_bytes", None)
    return channels.resolve_source(
        args.source, args.consumer_group, dict(args.kafka_option), limit
    )


def _build_sink(args: argparse.Namespace) -> channels.Sink:
    return channels.resolve_sink(
        args.sink, args.consumer_group, dict(args.kafka_option)
    )


def _build_dimension(args: argparse.Namespace) -> Dimension:
    if not args.dimension.startswith("jdbc:"):
        return ParquetDimension(args.dimension)
    password = os.environ.get(PASSWORD_ENV_VAR)
    return DatabaseDimension(args.dimension, args.db_table, args.db_user, password)


def _aggregates(args: argparse.Namespace) -> AggregateRegistry:
    return AggregateRegistry(
        **{name: pkgutil.resolve_name(path) for name, path in args.aggregate}
    )


def _lookup_settings(args: argparse.Namespace) -> dict:
    return {
        "dimension": _build_dimension(args),
        "watermark_delay_ms": args.watermark_delay,
    }


def _run_job(
    spark: SparkSession, args: argparse.Namespace, kind: type[MessageJob], **settings
) -> None:
    job = kind(
        source=_build_source(args),
        checkpoint=args.checkpoint,
        start_position=args.start_position,
        trigger_interval_ms=args.trigger_interval,
        **settings,
    )
    run = {"stopped": "run_forever", "caught-up": "run_available", "drained": "drain"}[
        args.until
    ]
    getattr(job, run)(spark)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
