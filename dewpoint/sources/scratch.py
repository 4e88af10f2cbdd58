"""Intermediate results, kept in the shared folder `spark.checkpoint.dir` to outlive executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from dewpoint.session import defaulted, is_local_mode
from dewpoint.sources.files import Folder

# Small row groups keep read batches small even when individual values are large.
_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}

_WHILE_WRITING = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches use off-heap memory in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """This application's own folder below `spark.checkpoint.dir`.

    Only a session that runs in one process may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="dewpoint-"))
    return Folder(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty, uniquely named folder on shared storage."""
    return (get_checkpoint_folder(spark) / f"{label}-{uuid.uuid4().hex}").create()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and return the checkpointed DataFrame."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and count those matching `where` (default: all) in a single pass."""
    observation = Observation()
    count_expr = count_if(lit(True) if where is None else where).alias("rows")
    return checkpoint(rows.observe(observation, count_expr)), observation.get["rows"]


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and return a DataFrame that reads the copy.

    Unlike a checkpoint, the copy is compressed, has size statistics and supports column pruning.
    """
    return _write_table(rows, get_checkpoint_folder(rows.sparkSession))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a scoped version of `materialize_to_parquet` whose files are deleted on exit."""
    with get_checkpoint_folder(spark).temporary_child() as folder:
        yield lambda rows: _write_table(rows, folder)


def _write_table(rows: DataFrame, parent: Folder) -> DataFrame:
    spark = rows.sparkSession
    path = (parent / f"table-{uuid.uuid4().hex}").path
    with defaulted(spark, _WHILE_WRITING):
        rows.write.options(**_TABLE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
