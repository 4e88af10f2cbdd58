"""Pack documents into fixed-length training sequences by concatenating and splitting their tokens.

The first pass tokenises each partition, assigns local offsets from 0 and materializes the result.
Prefix sums of the per-partition token counts convert these to offsets in one global stream, which
the second pass splits. Neither pass shuffles tokens, and only the last sequence needs padding.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from dewpoint.llm.arrays import sizes_to_offsets
from dewpoint.llm.corpus import broadcast_object, iter_chunks, documents
from dewpoint.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from dewpoint.operators.lookup import lookup
from dewpoint.sources.scratch import materialize_to_parquet

_TOKENISED_SCHEMA = (
    "part int, local_offset long, doc_id long, doc_tokens long, ids binary"
)

# Larger chunks have a lower proportion of distinct words.
_CHUNK_BYTES = 2 << 20


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenise documents, append `end_id` to each, and split them at sequence boundaries.

    Returns one row per segment: `doc_id`, `start` (token offset within the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` within that sequence, and the token `ids` as little-endian
    32-bit integers. Documents (see `corpus.documents`) are concatenated in input partition order.
    A null or empty text produces only `end_id`, texts are never truncated, and empty input returns
    no rows.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs at least one token")
    encoder = broadcast_object(docs.sparkSession, Encoder(tokenizer_file))
    tokenise = partial(_tokenise, encoder=encoder, end_id=end_id)
    tokenised = materialize_to_parquet(
        documents(docs).mapInArrow(tokenise, _TOKENISED_SCHEMA)
    )
    return _split_at_sequence_boundaries(
        _with_global_offsets(tokenised), sequence_length
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Combine the segments from `pack_documents` into one row per sequence.

    Returns `sequence_id`, `n_tokens`, `boundaries` and `ids`. The ids are padded to
    `sequence_length`, unless the token count is a power of two.
    """
    sorted_segments = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
        rpad(
            ids,
            (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
            lit(_token_id_to_bytes(pad_id)),
        ).alias("ids"),
    )


def _token_id_to_bytes(token_id: int) -> bytes:
    return np.array(token_id, TOKEN_ID_DTYPE).tobytes()


def _tokenise(
    batches: Iterable[pa.RecordBatch], encoder: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    total_tokens = 0
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        ids = encoder.value.encode(chunk["text"])
        ids = pc.binary_join_element_wise(ids, _token_id_to_bytes(end_id), b"")
        offsets = total_tokens + sizes_to_offsets(
            pc.binary_length(ids).to_numpy() // TOKEN_ID_DTYPE.itemsize
        )
        total_tokens = offsets[-1]
        yield pa.record_batch(
            {
                "part": np.full(len(chunk), partition_id, np.int32),
                "local_offset": offsets[:-1],
                "doc_id": chunk["doc_id"],
                "doc_tokens": np.diff(offsets),
                "ids": ids,
            }
        )


def _with_global_offsets(tokenised: DataFrame) -> DataFrame:
    """Add each document's global token offset. Collects one count per partition to the driver."""
    totals = (
        tokenised.groupBy("part").agg(F.sum("doc_tokens")).toArrow().sort_by("part")
    )
    partition_offsets = pa.table(
        {"part": totals["part"], "origin": sizes_to_offsets(totals[1].to_numpy())[:-1]}
    )
    partition_offsets = tokenised.sparkSession.createDataFrame(partition_offsets)
    joined = lookup(tokenised, partition_offsets, ["part"], table_rows=len(totals))
    return joined.withColumn("begin", col("origin") + col("local_offset"))


def _split_at_sequence_boundaries(docs: DataFrame, sequence_length: int) -> DataFrame:
    sequence_ids = expr(
        f"sequence(begin div {sequence_length}, (begin + doc_tokens - 1) div {sequence_length})"
    )
    sequence_start = col("sequence_id") * sequence_length
    global_start = greatest("begin", sequence_start)
    start = global_start - col("begin")
    length = (
        least(col("begin") + col("doc_tokens"), sequence_start + sequence_length)
        - global_start
    )
    byte_span = [
        (count * TOKEN_ID_DTYPE.itemsize).cast("int") for count in (start, length)
    ]
    return docs.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (global_start - sequence_start).alias("offset"),
        substring("ids", byte_span[0] + 1, byte_span[1]).alias("ids"),
    )
