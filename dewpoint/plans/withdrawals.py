"""Plans that apply sender withdrawals (retractions) to readings and their medians."""

from pyspark.sql import DataFrame, SparkSession

from dewpoint.functions.validity import is_complete, has_valid_type_and_time
from dewpoint.jobs import archives
from dewpoint.operators import medians
from dewpoint.operators.enrich import named
from dewpoint.operators.summary import WINDOW_KEYS
from dewpoint.plans.inputs import Fleet
from dewpoint.sources.keyed import DatePartitionedTable
from dewpoint.sources.scratch import create_scratch_folder
from dewpoint.streaming import runner, withdrawals
from dewpoint.streaming.replay import Replay


def delete_withdrawn_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove one matching reading per withdrawal and write the remaining readings."""
    tables = Fleet(spark, data_dir)
    output_dir = create_scratch_folder(spark, "deletion") / "tables"
    return archives.remove_withdrawn(
        tables.read("sensor_readings"), tables.read("reading_withdrawals"), output_dir
    )


def median_after_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute median humidity after all withdrawals, regardless of arrival order."""
    tables = Fleet(spark, data_dir)
    changes = named(
        _load_changes(tables).filter(has_valid_type_and_time()), tables.device_types()
    )
    return medians.median_after_changes(changes)


def stream_median_with_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly medians from daily batches of readings and withdrawals, in arrival order."""
    tables = Fleet(spark, data_dir)
    work_dir = create_scratch_folder(spark, "retractions")
    replay = Replay.by_day(_load_changes(tables), "arrived_at", work_dir)
    changes = named(
        replay.stream().filter(has_valid_type_and_time()), tables.device_types()
    )
    medians_table = DatePartitionedTable(
        work_dir / "medians", withdrawals.RUNNING_MEDIANS_SCHEMA, WINDOW_KEYS
    )
    job = withdrawals.upsert_medians_with_retractions(
        changes, medians_table.upsert, work_dir / "balances"
    )
    replay.play(job, work_dir / "checkpoint")
    return medians_table.read()


def stream_match_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings withdrawn within an hour of arrival using a stream-stream join."""
    tables = Fleet(spark, data_dir)
    matches = withdrawals.match_withdrawals(
        tables.stream("sensor_readings").filter(is_complete()),
        tables.stream("reading_withdrawals").filter(is_complete()),
    )
    return runner.run_available_to_table(
        matches, create_scratch_folder(spark, "matches")
    )


def _load_changes(tables: Fleet) -> DataFrame:
    return medians.as_changes(
        tables.read("sensor_readings"), tables.read("reading_withdrawals")
    )
