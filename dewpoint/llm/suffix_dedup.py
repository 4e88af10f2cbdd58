"""Remove byte substrings that occur in an earlier document, using sharded suffix arrays.

A suffix array finds every repeat within its shard, so identical windows must be co-located. Windows
are therefore partitioned by anchor, the minimum hash of their shorter substrings (Schleimer,
Wilkerson and Aiken, "Winnowing", SIGMOD 2003). Adjacent windows usually share an anchor and are
shuffled together as one segment. A segment with a unique anchor cannot match another, so it is not
shuffled. Identical segments are indexed once, and only if the segments with that anchor have more
than one first owner (the lowest-id document containing the segment).

Segments overlap, so their total size is several times that of the text. They are therefore
shuffled only once, to their shard. Only segments with skewed anchors are deduplicated beforehand.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from dewpoint.functions.reuse import apply_once
from dewpoint.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    row_sums,
    run_offsets,
    to_struct_list_array,
)
from dewpoint.llm.corpus import documents, map_chunks, never_broadcast, total_text_bytes
from dewpoint.llm.exchange import DuplicateFinder, bucket_count, make_records, scatter
from dewpoint.llm.spans import (
    DOCUMENT_SPANS_SCHEMA,
    SPANS_TYPE,
    merge_spans,
    outside_spans,
    with_spans,
)
from dewpoint.llm.suffix_arrays import compute_permuted_lcp, suffix_array
from dewpoint.llm.words import sliding_uint64, to_utf8_bytes
from dewpoint.operators.lookup import lookup, split_join
from dewpoint.sources.scratch import materialize_to_parquet, temporary_tables

_SEGMENT = np.dtype(
    [("key", "u8"), ("doc_id", "i8"), ("position", "i4"), ("size", "i4")]
)
_PLACES = "array<struct<start: long, end: long, anchor: long>>"
_VERDICTS = (
    "anchor long, digest long, owner long, position int, seen_from int, seen_to int"
)

_ANCHOR_TILE = 1 << 16
_CELLS_PER_SHARD = 4
_SHARDS_PER_TASK = 2
_NOBODY = np.iinfo(np.int64).max

# Deduplicating costs an extra shuffle and a join, so up to this many copies of a segment are
# shuffled as is. Within a shard they use less memory than the index of one segment.
_COPIES_PER_SEGMENT = 8

# Duplicate detection keeps enough anchor bits for a false positive rate of 1 in `2**_MARGIN_BITS`.
_MARGIN_BITS = 8


class _ShardPlan(NamedTuple):
    """Segments split by anchor skew, with their estimated count and the number of shards.

    `plain` segments are shuffled as is; `crowded` (skewed) segments are deduplicated first.
    """

    plain: DataFrame
    crowded: DataFrame
    size: int
    shards: int


def remove_duplicate_bytes(
    docs: DataFrame, window: int = 50, shard_bytes: int = 1 << 20, waves: int = 2
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs in a lower-id document.

    Text is UTF-8, matches never cross documents, and all windows are compared against the original
    input. A shard holds about `shard_bytes` of text and needs roughly 80 times that in memory.
    Shards are searched in `waves` passes, so only one pass's shuffle files are on disk at a time.

    Returns one row per document (see `corpus.documents`): `doc_id`, `n_bytes`, `n_removed`, the
    maximal removed `spans`, and the `kept` bytes, which may be cut mid-character. Null text is
    treated as empty, long text is never truncated, and empty input returns no rows.
    """
    if window < 8:
        raise ValueError("a window needs at least 8 bytes")
    docs = documents(docs)
    with temporary_tables(docs.sparkSession) as stored:
        plan = _plan_shards(
            _find_shared_segments(docs, window, stored), window, shard_bytes, stored
        )
        pass_results = [
            stored(_find_duplicates_in_pass(plan, window, wave, waves))
            for wave in range(waves)
        ]
        spans = materialize_to_parquet(
            _collect_removed_spans(plan, reduce(DataFrame.union, pass_results))
        )
    schema = (
        f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    )
    return map_chunks(with_spans(docs, spans), _remove_spans, schema)


def _find_shared_segments(
    docs: DataFrame, window: int, stored: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return `doc_id, anchor, position, bytes` for segments whose anchor may occur more than once.

    Only the spans these segments cover are joined back to the text. Anchors depend only on a
    window's bytes, so they are recomputed after the join instead of being shuffled.
    """
    estimated_segments = (
        2 * total_text_bytes(docs) // (window - _anchor_size(window) + 2)
    )
    finder = DuplicateFinder(
        _SEGMENT, bucket_count(docs.sparkSession, estimated_segments)
    )
    unused_bits = max(0, 64 - estimated_segments.bit_length() - _MARGIN_BITS)

    def truncate_keys_and_send(segments: np.ndarray) -> pa.Table:
        # Anchor collisions cause unnecessary searches but cannot change the result.
        segments["key"] = segments["key"] >> unused_bits << unused_bits
        return finder.send(segments)

    shared = finder.repeated(
        scatter(
            docs, partial(_extract_segments, window=window), truncate_keys_and_send
        ),
        named=False,
    )
    spans = stored(
        finder.per_document(
            shared, partial(_segments_to_spans, window=window), DOCUMENT_SPANS_SCHEMA
        )
    )

    texts = docs.selectExpr("doc_id", "0 AS position", "binary(text) AS bytes")
    span_texts = _split_by_spans(texts.join(never_broadcast(spans), "doc_id"), "spans")
    locations_udf = arrow_udf(
        lambda column: _list_segment_locations(column, window), _PLACES
    )
    return stored(
        _split_by_spans(
            span_texts.withColumn("places", locations_udf("bytes")), "places", "anchor"
        )
    )


def _segments_to_spans(segments: np.ndarray, window: int) -> pa.Table:
    """Return `DOCUMENT_SPANS_SCHEMA` rows containing exactly the windows of `segments`.

    The segments must be sorted by document and position.
    """
    doc_ids = segments["doc_id"]
    starts = segments["position"].astype(np.int64)
    ends = starts + segments["size"]
    # The number of windows skipped before a segment changes only at a gap.
    skipped_windows = starts - sizes_to_offsets(segments["size"] - window + 1)[:-1]
    span_offsets = run_offsets(doc_ids, skipped_windows)
    doc_offsets = run_offsets(doc_ids)
    spans = to_struct_list_array(
        np.searchsorted(span_offsets, doc_offsets),
        start=starts[span_offsets[:-1]],
        end=ends[span_offsets[1:] - 1],
    )
    return pa.table({"doc_id": doc_ids[doc_offsets[:-1]], "spans": spans})


def _split_by_spans(rows: DataFrame, spans: str, *fields: str) -> DataFrame:
    """Explode `doc_id, position, bytes` rows into one row per span, with the given span `fields`."""

    def slice_spans(text_bytes):
        def slice_span(span):
            content = substring(text_bytes, span.start + 1, span.end - span.start)
            position = (col("position") + span.start).cast("int")
            return struct(position, content, *(span[name] for name in fields))

        return transform(spans, slice_span)

    # Each access to a binary column copies its value. Read it once to avoid a full copy per span.
    slices = inline(apply_once(col("bytes"), slice_spans))
    return rows.select("doc_id", slices.alias("position", "bytes", *fields))


def _anchor_size(window: int) -> int:
    """Return about half the window size, which keeps chance matches rare and segments long."""
    return max(8, window // 16 * 8)


def _extract_segments(chunk: pa.RecordBatch, window: int) -> np.ndarray:
    """Split each text into segments of at most `window` consecutive windows sharing an anchor."""
    data, offsets = to_utf8_bytes(chunk["text"])
    doc_ids = chunk["doc_id"].to_numpy()
    segment_batches = [np.empty(0, _SEGMENT)]
    for tile_start in range(0, len(data) - window + 1, _ANCHOR_TILE):
        anchors = _compute_anchors(
            data[tile_start : tile_start + _ANCHOR_TILE + window - 1], window
        )
        split_points = (
            np.union1d(
                run_offsets(anchors), np.clip(offsets - tile_start, 0, len(anchors))
            )
            + tile_start
        )
        segment_counts = -(-np.diff(split_points) // window)
        starts = np.repeat(split_points[:-1], segment_counts) + window * concat_ranges(
            0, segment_counts
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], split_points[-1]) + window - 1, offsets[rows + 1]
        )
        segments = make_records(
            key=mix64(anchors[starts - tile_start]),
            doc_id=doc_ids[rows],
            position=(starts - offsets[rows]).astype(np.int32),
            size=(ends - starts).astype(np.int32),
        )
        segment_batches.append(segments.compress(segments["size"] >= window))
    return np.concatenate(segment_batches)


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor (minimum substring hash) of every window in `data`."""
    anchor_size = _anchor_size(window)
    block_hashes = mix64(sliding_uint64(data).copy())
    min_hashes = np.zeros(len(data) - anchor_size + 1, np.uint64)
    for offset in range(0, anchor_size, 8):
        min_hashes += block_hashes[offset : offset + len(min_hashes)]
        min_hashes *= GOLDEN_GAMMA
    num_covered = 1
    num_candidates = window - anchor_size + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step
    return min_hashes


def _list_segment_locations(span_texts: pa.Array, window: int) -> pa.Array:
    """Return the start, end and anchor of the segments in each span's text, typed as `_PLACES`."""
    row_ids = np.arange(len(span_texts) + 1)
    segments = _extract_segments(
        pa.record_batch({"doc_id": row_ids[:-1], "text": span_texts}), window
    )
    starts = segments["position"].astype(np.int64)
    return to_struct_list_array(
        np.searchsorted(segments["doc_id"], row_ids),
        start=starts,
        end=starts + segments["size"],
        anchor=segments["key"].astype(np.int64),
    )


def _plan_shards(
    segments: DataFrame,
    window: int,
    shard_bytes: int,
    stored: Callable[[DataFrame], DataFrame],
) -> _ShardPlan:
    """Separate the skewed anchors that would overflow a shard and compute the number of shards.

    Heavily duplicated segments fit once deduplicated, but a common phrase can be the anchor of
    many distinct segments. Those are split into single windows, each re-keyed by the hash of all
    its bytes. Anchor load is estimated per hash bucket (`cell`), so the shuffle is negligible.
    """
    spark = segments.sparkSession
    segments_per_shard = max(1, shard_bytes // window)
    num_cells = _CELLS_PER_SHARD * bucket_count(
        spark, segments.count(), segments_per_shard
    )
    segments = segments.withColumn("cell", pmod("anchor", lit(num_cells)))
    agg_exprs = count("*").alias("size"), approx_count_distinct("bytes", 0.2).alias(
        "load"
    )
    cell_stats = stored(segments.groupBy("cell").agg(*agg_exprs))
    is_oversized = col("load") > segments_per_shard
    copy_load = ceil(col("size") / _COPIES_PER_SEGMENT)
    is_skewed = is_oversized | (copy_load > col("load"))
    split_factor = when(is_oversized, window // 2).otherwise(1)
    num_segments, total_load, num_skewed_cells = cell_stats.agg(
        F.sum(col("size") * split_factor),
        F.sum(col("load") * split_factor + when(is_skewed, 0).otherwise(copy_load)),
        count_if(is_skewed),
    ).first()

    skewed_cells = cell_stats.filter(is_skewed).select(
        "cell", is_oversized.alias("split")
    )
    offsets = when(col("split"), sequence(lit(0), length("bytes") - window))
    flagged_segments = stored(
        lookup(segments, skewed_cells, ["cell"], table_rows=num_skewed_cells)
    )
    window_bytes = substring("bytes", col("offset") + 1, window)
    skewed = flagged_segments.withColumn("offset", explode_outer(offsets)).select(
        "doc_id",
        when(col("split"), xxhash64("anchor", window_bytes))
        .otherwise(col("anchor"))
        .alias("anchor"),
        (col("position") + coalesce("offset", lit(0))).alias("position"),
        coalesce(window_bytes, "bytes").alias("bytes"),
    )
    non_skewed = lookup(
        segments, skewed_cells, ["cell"], "left_anti", table_rows=num_skewed_cells
    ).drop("cell")
    return _ShardPlan(
        non_skewed,
        skewed,
        num_segments or 0,
        bucket_count(spark, total_load or 0, segments_per_shard),
    )


def _find_duplicates_in_pass(
    segments: _ShardPlan, window: int, wave: int, waves: int
) -> DataFrame:
    """Return the duplicate ranges found in one pass as `_VERDICTS` rows.

    Non-skewed segments are identified by `position` and skewed segments by `digest`.
    """
    deduplicated = segments.crowded.groupBy("anchor", "bytes").agg(
        F.min("doc_id").alias("owner")
    )
    candidates = segments.plain.withColumnRenamed("doc_id", "owner").unionByName(
        deduplicated.withColumn("digest", xxhash64("bytes")), allowMissingColumns=True
    )
    num_shards = -(-segments.shards // waves)
    return (
        candidates.filter(pmod("anchor", lit(waves)) == wave)
        .withColumn("shard", expr(f"int(pmod(anchor DIV {waves}, {num_shards}))"))
        .repartitionById(
            bucket_count(candidates.sparkSession, num_shards, _SHARDS_PER_TASK), "shard"
        )
        .groupBy("shard")
        .applyInArrow(lambda shard: _evaluate_shard(shard, window), _VERDICTS)
    )


def _evaluate_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the range of each segment that occurs in a document earlier than its `owner`.

    For a later copy this is the whole segment. Non-skewed segments with an empty range are omitted.
    """
    distinct = shard.group_by(["anchor", "bytes"], use_threads=False).aggregate(
        [("owner", "min")]
    )
    matches = _search_shard(distinct.rename_columns({"owner_min": "owner"}), window)
    matches = matches.take(pc.index_in(shard["bytes"], distinct["bytes"]))
    is_later_copy = shard["owner"].to_numpy() > matches["owner"].to_numpy()
    seen_from = np.where(is_later_copy, 0, matches["seen_from"])
    seen_to = np.where(
        is_later_copy, pc.binary_length(shard["bytes"]), matches["seen_to"]
    ).astype(np.int32)

    is_skewed = shard["digest"].is_valid()
    columns = {"anchor": pc.if_else(is_skewed, shard["anchor"], None)}
    columns |= {name: shard[name] for name in ("digest", "owner", "position")}
    duplicate_ranges = pa.table({**columns, "seen_from": seen_from, "seen_to": seen_to})
    return duplicate_ranges.filter(pc.or_(is_skewed, seen_from < seen_to))


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the range of each distinct segment that occurs in a document before its first `owner`.

    Identical windows have the same anchor. If all segments of an anchor share one first owner (for
    example, a passage that is only ever copied in full), no earlier document contains any of their
    windows, so they are skipped.
    """
    anchors = shard["anchor"].to_numpy()
    owners = shard["owner"].to_numpy()
    _, first_indices, group_ids = np.unique(
        anchors, return_index=True, return_inverse=True
    )
    has_multiple_owners = (
        np.bincount(group_ids, owners != owners[first_indices][group_ids])[group_ids]
        > 0
    )
    seen_from = np.full(len(shard), window, np.int32)
    seen_to = np.zeros(len(shard), np.int32)
    if has_multiple_owners.any():
        seen_from[has_multiple_owners], seen_to[has_multiple_owners] = (
            _find_duplicate_ranges(shard.filter(has_multiple_owners), window)
        )
    return pa.table({"owner": owners, "seen_from": seen_from, "seen_to": seen_to})


def _find_duplicate_ranges(
    shard: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the range each segment shares with earlier owners.

    Suffixes that begin with the same window are adjacent in the suffix array. Windows that cross
    the end of their segment get the sentinel owner `_NOBODY`.
    """
    data, segment_offsets = to_utf8_bytes(shard["bytes"].combine_chunks())
    window_counts = np.diff(segment_offsets) - window + 1
    window_starts = concat_ranges(segment_offsets[:-1], window_counts)
    owners = np.full(len(data), _NOBODY)
    owners[window_starts] = np.repeat(shard["owner"].to_numpy(), window_counts)

    order = suffix_array(data)
    group_starts = np.flatnonzero(compute_permuted_lcp(data, order)[order] < window)
    owners = owners[order]
    is_duplicate = np.empty(len(data), bool)
    first_owners = np.minimum.reduceat(owners, group_starts)
    is_duplicate[order] = owners > np.repeat(
        first_owners, np.diff(group_starts, append=len(data))
    )

    # All windows of a segment overlap, so its duplicate windows form one contiguous range.
    is_duplicate = is_duplicate[window_starts]
    offsets = concat_ranges(0, window_counts)
    first_indices = sizes_to_offsets(window_counts)[:-1]
    seen_from = np.minimum.reduceat(
        np.where(is_duplicate, offsets, window), first_indices
    )
    seen_to = np.maximum.reduceat(
        np.where(is_duplicate, offsets + window, 0), first_indices
    )
    return seen_from, seen_to


def _collect_removed_spans(
    segments: _ShardPlan, duplicate_ranges: DataFrame
) -> DataFrame:
    """Merge duplicate ranges by document, joining those of skewed segments to every occurrence.

    A segment is removed in full from every document after its first owner.
    """
    occurrences = segments.crowded.selectExpr(
        "*", "xxhash64(bytes) AS digest", "length(bytes) AS size"
    )
    skewed_ranges = duplicate_ranges.filter("digest IS NOT NULL").drop("position")
    is_later_copy = col("doc_id") > col("owner")
    skewed_spans = split_join(
        occurrences.drop("bytes"), skewed_ranges, ["anchor", "digest"]
    ).select(
        "doc_id",
        (col("position") + when(is_later_copy, 0).otherwise(col("seen_from"))).alias(
            "start"
        ),
        (
            col("position") + when(is_later_copy, col("size")).otherwise(col("seen_to"))
        ).alias("end"),
    )
    non_skewed_spans = duplicate_ranges.filter("digest IS NULL").selectExpr(
        "owner AS doc_id", "position + seen_from AS start", "position + seen_to AS end"
    )
    removed_spans = non_skewed_spans.union(skewed_spans)

    def merge_bucket_spans(group: pa.Table) -> pa.Table:
        sorted_spans = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        return merge_spans(
            *(sorted_spans[name].to_numpy() for name in ("doc_id", "start", "end"))
        )

    num_buckets = bucket_count(duplicate_ranges.sparkSession, segments.size)
    bucket = pmod(xxhash64("doc_id"), lit(num_buckets)).alias("bucket")
    return (
        removed_spans.filter("start < end")
        .groupBy(bucket)
        .applyInArrow(merge_bucket_spans, DOCUMENT_SPANS_SCHEMA)
    )


def _remove_spans(chunk: pa.RecordBatch) -> dict:
    data, offsets = to_utf8_bytes(chunk["text"])
    keep_mask = outside_spans(chunk["spans"], offsets)
    output_sizes = row_sums(keep_mask, offsets)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(output_sizes).astype(np.int32)),
        pa.py_buffer(data[keep_mask]),
    ]
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(offsets) - output_sizes,
        "spans": chunk["spans"],
        "kept": pa.Array.from_buffers(pa.binary(), len(chunk), buffers),
    }
