"""Helpers for normalizing document tables and processing text in Python in size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, octet_length, struct, to_json

from dewpoint.llm.arrays import run_offsets
from dewpoint.operators.lookup import lookup

# Sized so that the arrays built from one chunk roughly fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# Added to each row's string size, so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 128


def documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per document with `doc_id`, `text` and the extra `columns`.

    Other columns are ignored regardless of name. Rows with a null `doc_id` are dropped, and the
    rest are deduplicated by `doc_id`, keeping the row whose text sorts last. Only the ids are
    shuffled unless duplicates are found.
    """
    extra_cols = list(map(_quoted_column, columns))
    df = docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )
    df = df.filter(col("doc_id").isNotNull())
    if df.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return df
    row = struct("text", *extra_cols)
    max_row = max_by(row, struct("text", to_json(row))).alias("row")
    return df.groupBy("doc_id").agg(max_row).select("doc_id", "row.*")


def documents_with_all_columns(docs: DataFrame) -> DataFrame:
    """Apply `documents`, preserving all columns and their order for pass-through operators."""
    extra_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    return documents(docs, *extra_cols).select(*map(_quoted_column, docs.columns))


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join `documents_with_all_columns` with the materialized `excluded_ids` on `doc_id`."""
    df = documents_with_all_columns(docs).select("doc_id", struct("*").alias("row"))
    return lookup(df, excluded_ids.select("doc_id"), ["doc_id"], "left_anti").select(
        "row.*"
    )


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a DataFrame with document-sized rows.

    Spark estimates its size from the files on disk, where near duplicates compress extremely well.
    """
    return rows.hint("merge")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `max_bytes` of string data, excluding each first row."""
    for batch in batches:
        row_bytes = np.full(len(batch), _ROW_OVERHEAD_BYTES)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(run_offsets(np.cumsum(row_bytes) // max_bytes)):
            yield batch.slice(start, end - start)


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, pa.Array | np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each chunk of `docs`. `func` must return the columns of `schema`."""
    return docs.mapInArrow(
        lambda batches: (
            pa.record_batch(func(chunk)) for chunk in iter_chunks(batches)
        ),
        schema,
    )


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its class definition, which executors cannot import."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
