"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from dewpoint.operators.sizing import fits_broadcast

NUM_SALTS = 64
SALTS_PER_PARTITION = 4

# Caps the Bloom filter at 16 MB, for a false positive rate of about 1% at 12 million keys.
MAX_BLOOM_FILTER_BLOCKS = 250_000
_KEYS_PER_BLOCK = 32
_WORDS_PER_BLOCK = 8


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    table_rows: int | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join batch or streaming `facts` to a static lookup `table` with few rows per key.

    The table is broadcast if it is small enough; pass `table_rows` if its row count, or an upper
    bound, is already known. Larger tables use `split_join`. Streaming joins always use
    `split_join`, because the table may grow while the stream runs.
    """
    if not facts.isStreaming and fits_broadcast(table, table_rows):
        return (join_null_safe if null_safe else _join)(
            facts, broadcast(table), keys, how
        )
    return split_join(facts, table, keys, how, null_safe=null_safe)


def sparse_lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    table_rows: int,
    null_safe: bool = False,
) -> DataFrame:
    """Run an `inner`, `left_semi` or `left_anti` lookup on materialized `facts` with few matches.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the fact rows that pass it are shuffled and joined. The filter has no false negatives, so
    the result is exact.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"not a sparse join: {how!r}")
    if fits_broadcast(table, table_rows):
        return lookup(
            facts, table, keys, how, table_rows=table_rows, null_safe=null_safe
        )
    candidates, unmatched = _split_by_bloom_filter(facts, table, keys, table_rows)
    joined = split_join(candidates, table, keys, how, null_safe=null_safe)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def split_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join `facts` to a lookup table of any size, leaving the broadcast decision to Spark.

    For streams, Spark makes that decision per micro-batch. In a shuffle join, adaptive query
    execution (AQE) splits the hot keys of `facts`. Where AQE does not apply, the keys are salted.
    """
    join = join_null_safe if null_safe else _join
    # Even a single salt value matters: it gives both sides a shuffle that no other operator relies
    # on, and AQE only splits such shuffles. Salting by partition id also spreads identical rows.
    shuffle_partitions = int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_count = (
        1
        if _is_skew_join_enabled(facts)
        else min(NUM_SALTS, SALTS_PER_PARTITION * shuffle_partitions)
    )
    salted = facts.withColumn("_salt", spark_partition_id() % salt_count)
    return join(
        salted, _replicate_per_salt(table, salt_count), [*keys, "_salt"], how
    ).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns from `left`."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(keys), how)


def _split_by_bloom_filter(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], table_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split `facts` into possible matches and non-matches using a split block Bloom filter."""
    # Cast the keys to a common type, because equal numbers of different types hash differently.
    key_schema = facts.select(*keys).union(table.select(*keys)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    block_count = min(MAX_BLOOM_FILTER_BLOCKS, table_rows // _KEYS_PER_BLOCK + 1)
    hash_columns = {
        "_digest": key_hash,
        "_block": pmod(xxhash64(key_hash), lit(block_count)),
    }
    bit_masks = {
        f"_word{n}": f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))"
        for n in range(_WORDS_PER_BLOCK)
    }
    words = (expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items())
    bloom_filter = table.withColumns(hash_columns).groupBy("_block").agg(*words)
    all_bits_set = " AND ".join(
        f"(coalesce({word}, 0) & {mask}) != 0" for word, mask in bit_masks.items()
    )
    joined = facts.withColumns(hash_columns).join(
        broadcast(bloom_filter), "_block", "left"
    )
    candidates = joined.filter(all_bits_set)
    unmatched = joined.filter(f"NOT ({all_bits_set})")
    return candidates.drop(*hash_columns, *bit_masks), unmatched.drop(
        *hash_columns, *bit_masks
    )


def _replicate_per_salt(table: DataFrame, salt_count: int) -> DataFrame:
    """Replicate `table` per `_salt`. Unlike `explode`, `unpivot` updates Spark's size estimate."""
    salt_columns = {f"_{salt}": lit(salt) for salt in range(salt_count)}
    return (
        table.withColumns(salt_columns)
        .unpivot(table.columns, list(salt_columns), "_", "_salt")
        .drop("_")
    )


def _is_skew_join_enabled(facts: DataFrame) -> bool:
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    conf = facts.sparkSession.conf
    return not facts.isStreaming and all(
        conf.get(key).lower() == "true" for key in config_keys
    )
