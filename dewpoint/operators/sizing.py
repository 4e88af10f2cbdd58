"""Size checks for choosing between a simple plan and a skew-resistant plan that splits hot keys.

Both plans return the same rows. The simple plan has fewer shuffles and is used only when a row
count proves it safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

# Lookup rows hold a name and a few numbers, so this limits a broadcast to tens of megabytes.
BROADCAST_ROWS = 250_000

# One task sorts this many narrow rows in about a second.
TASK_ROWS = 500_000

# Smaller partitions for stages whose tasks hold nearly all of their input in memory.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_COUNTING_BUCKETS = 1 << 14


def fits_broadcast(table: DataFrame, row_count: int | None = None) -> bool:
    """Return whether `table` has at most `BROADCAST_ROWS` rows. Pass `row_count` to skip a scan."""
    if row_count is None:
        return table.offset(BROADCAST_ROWS).isEmpty()
    return row_count <= BROADCAST_ROWS


def groups_fit_task_limit(
    rows: DataFrame, keys: Sequence[str], row_count: int | None
) -> bool:
    """Return whether every group is guaranteed to have at most `TASK_ROWS` rows.

    Pass `row_count` for materialized or cached input. Other input is not worth computing twice and
    is treated as too large. Groups are counted in hash buckets to keep the shuffle minimal.
    """
    if row_count is None:
        return False
    if row_count <= TASK_ROWS:
        return True
    if not keys:
        return False
    bucket_counts = rows.groupBy(pmod(F.hash(*keys), lit(_COUNTING_BUCKETS))).count()
    return bucket_counts.filter(col("count") > TASK_ROWS).isEmpty()


def repartition_if_large(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys` to about `TASK_ROWS` rows per task if the default would exceed that."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if row_count <= num_partitions * TASK_ROWS:
        return rows
    return rows.repartition(-(-row_count // TASK_ROWS), *keys)
