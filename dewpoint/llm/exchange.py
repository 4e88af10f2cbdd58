"""Shuffle small per-word or per-window records without the overhead of one Spark row each.

Records are numpy structs. Each task packs its records for a bucket into one binary value, and
Spark groups those values by bucket. The bucket count scales with the input size, so a bucket
always fits in one task.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dewpoint.llm.arrays import (
    sizes_to_offsets,
    combine,
    mix64,
    concat_ranges,
    run_offsets,
)
from dewpoint.llm.corpus import iter_chunks

BLOCK_SCHEMA = "bucket int, size long, block binary"

# Sorting this many records takes about 100 MB of memory.
RECORDS_PER_BUCKET = 1 << 20


def make_records(**fields: np.ndarray) -> np.ndarray:
    """Combine equal-length arrays into one structured array."""
    dtype = [(name, values.dtype) for name, values in fields.items()]
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def bucket_count(
    spark: SparkSession, total_size: int, per_bucket: int = RECORDS_PER_BUCKET
) -> int:
    """Return the number of buckets needed for `total_size`, with at least three per core."""
    return max(3 * spark.sparkContext.defaultParallelism, -(-total_size // per_bucket))


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records of one `dtype` into buckets.

    Each task splits its records at most `fan_out` ways to avoid tiny blocks. With more buckets
    than that, the shuffle runs in several stages, each routing on one digit of the bucket number.
    """

    dtype: np.dtype
    buckets: int
    fan_out: int = 4096

    def pack(self, table: np.ndarray, hashes: np.ndarray) -> pa.Table:
        """Assign records to buckets by hash and pack them into `BLOCK_SCHEMA` rows."""
        parcels = np.empty(len(table), self._parcel)
        parcels["record"], parcels["bucket"] = (
            table,
            (hashes >> 32) * self.buckets >> 32,
        )
        return _pack_intermediate_blocks(parcels, self._strides[0])

    def per_bucket(
        self, blocks: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to the records of each bucket. Record order is not guaranteed."""
        for stride in self._strides[1:]:
            blocks = _apply_per_bucket(
                blocks,
                self._parcel,
                partial(_pack_intermediate_blocks, stride=stride),
                BLOCK_SCHEMA,
            )
        return _apply_per_bucket(
            blocks, self._parcel, lambda parcels: func(parcels["record"]), schema
        )

    @property
    def _parcel(self) -> np.dtype:
        return np.dtype(
            [("record", self.dtype), ("bucket", np.min_scalar_type(self.buckets))]
        )

    @property
    def _strides(self) -> list[int]:
        """The number of buckets per group after each stage. All stages use the same fan-out."""
        num_stages = max(
            1, math.ceil(math.log2(self.buckets) / math.log2(self.fan_out))
        )
        base = math.ceil(self.buckets ** (1 / num_stages))
        return [base**exponent for exponent in reversed(range(num_stages))]


def _pack_intermediate_blocks(parcels: np.ndarray, stride: int) -> pa.Table:
    """Pack bucket-tagged records into one block per range of `stride` buckets.

    Each block is routed to a bucket in its range, chosen by hashing the input's bucket numbers.
    Blocks are delta-encoded and byte-transposed (all first bytes, then all second bytes, and so
    on), so ids, positions and the key bits that determine the bucket compress well.
    """
    target_offset = int(mix64(parcels["bucket"].astype(np.uint64)).sum()) % stride
    parcels = parcels.take(np.argsort(parcels["bucket"], kind="stable"))
    group_ids = (parcels["bucket"] // stride).astype(np.int32)
    bounds = run_offsets(group_ids)
    matrix = parcels.view(np.uint8).reshape(-1, parcels.itemsize)
    deltas = np.diff(matrix, axis=0, prepend=np.uint8(0))
    codec = pa.Codec("zstd")
    deltas[bounds[:-1]] = matrix[bounds[:-1]]
    blocks = [
        codec.compress(deltas[start:end].T.copy(), asbytes=True)
        for start, end in pairwise(bounds.tolist())
    ]
    targets = group_ids[bounds[:-1]] * stride + target_offset
    return pa.table(
        {
            "bucket": targets,
            "size": np.diff(bounds),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _apply_per_bucket(
    blocks: DataFrame,
    dtype: np.dtype,
    func: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    def unpack_and_apply(group: pa.Table) -> pa.Table:
        bounds = sizes_to_offsets(group["size"].to_numpy())
        codec = pa.Codec("zstd")
        matrix = np.empty((bounds[-1], dtype.itemsize), np.uint8)
        for block, rows in zip(group["block"], np.split(matrix, bounds[1:-1])):
            deltas = np.frombuffer(
                codec.decompress(block.as_buffer(), rows.size), np.uint8
            )
            rows[:] = (
                deltas.reshape(dtype.itemsize, -1).cumsum(axis=1, dtype=np.uint8).T
            )
        return func(matrix.view(dtype).ravel())

    return blocks.groupBy("bucket").applyInArrow(unpack_and_apply, schema)


def scatter(
    docs: DataFrame,
    extract: Callable[[pa.RecordBatch], np.ndarray],
    pack: Callable[[np.ndarray], pa.Table],
) -> DataFrame:
    """Extract records from each chunk of texts, buffering several chunks per call to `pack`.

    Aggregation in `pack` depends on row order. Rows are sorted within each partition so that a
    retried task writes exactly the same records to every bucket.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_chunks(batches):
            buffer.append(extract(chunk))
            if sum(map(len, buffer)) >= RECORDS_PER_BUCKET // 2:
                yield from pack(np.concatenate(buffer)).to_batches()
                buffer = []
        if buffer:
            yield from pack(np.concatenate(buffer)).to_batches()

    return docs.sortWithinPartitions("doc_id").mapInArrow(
        process_partition, BLOCK_SCHEMA
    )


@dataclass(frozen=True)
class DuplicateFinder:
    """Finds the occurrences whose fingerprint appears more than once in the corpus.

    An occurrence is a record with a `doc_id`, a `position` that is unique in that document, and a
    fingerprint: the hash `key`, extended by an optional `check` field during duplicate detection.
    """

    dtype: np.dtype
    buckets: int

    def send(self, occurrences: np.ndarray) -> pa.Table:
        """Pack occurrences for `repeated`.

        A bucket needs only two occurrences of a fingerprint to detect a duplicate. The rest are
        flagged as duplicates map-side and spread over all buckets to avoid hot keys.
        """
        order, sizes = _group(occurrences)
        surplus = order[concat_ranges(0, sizes) >= 2]
        flagged = make_records(
            **{name: occurrences[name] for name in self.dtype.names},
            surplus=np.zeros(len(occurrences), bool),
        )
        flagged["surplus"][surplus] = True
        hashes = occurrences["key"].copy()
        hashes[surplus] = combine(
            mix64(flagged["doc_id"][surplus]), flagged["position"][surplus]
        )
        return self._exchange.pack(flagged, hashes)

    def repeated(self, blocks: DataFrame, named: bool = True) -> DataFrame:
        """Return the duplicate occurrences in `blocks`, packed for `per_document`.

        If `named` is false, `key` is zeroed, which removes most of the compressed size.
        """
        unused_fields = {"surplus", "check"} if named else {"surplus", "check", "key"}

        def select_duplicates(occurrences: np.ndarray) -> pa.Table:
            order, sizes = _group(occurrences)
            is_duplicate = occurrences["surplus"].copy()
            is_duplicate[order[np.repeat(sizes > 1, sizes)]] = True
            duplicates = occurrences.compress(is_duplicate)
            for field in unused_fields & set(duplicates.dtype.names):
                duplicates[field] = 0
            return self._exchange.pack(duplicates, mix64(duplicates["doc_id"]))

        return self._exchange.per_bucket(blocks, select_duplicates, BLOCK_SCHEMA)

    def per_document(
        self, duplicates: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to all duplicates in each document bucket, sorted by id and position."""

        def sort_and_apply(occurrences: np.ndarray) -> pa.Table:
            _, rank = np.unique(occurrences["doc_id"], return_inverse=True)
            return func(
                occurrences.take(np.argsort(rank << 32 | occurrences["position"]))
            )

        return self._exchange.per_bucket(duplicates, sort_and_apply, schema)

    @property
    def _exchange(self) -> Exchange:
        return Exchange(np.dtype([*self.dtype.descr, ("surplus", bool)]), self.buckets)


def _group(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices that group occurrences by fingerprint, and the group sizes."""
    fields = [
        occurrences[name]
        for name in ("key", "check")
        if name in occurrences.dtype.names
    ]
    order = np.argsort(fields[0])
    bounds = run_offsets(*(field[order] for field in fields))
    keys = fields[0][order[bounds[:-1]]]
    if np.any(keys[1:] == keys[:-1]):
        order = np.lexsort(fields)
        bounds = run_offsets(*(field[order] for field in fields))
    return order, np.diff(bounds)
