"""Remove repeated word sequences, detected by prefix doubling.

A window can repeat only if both of its halves do. The first level therefore counts all short
windows, and each later level counts only windows formed from two repeated windows, keyed by
combining their keys (Karp, Miller and Rosenberg, STOC 1972). Only the first level reads the text.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dewpoint.llm.arrays import combine, row_sums
from dewpoint.llm.corpus import documents, map_chunks, never_broadcast, total_text_bytes
from dewpoint.llm.exchange import (
    BLOCK_SCHEMA,
    DuplicateFinder,
    bucket_count,
    make_records,
    scatter,
)
from dewpoint.llm.spans import (
    DOCUMENT_SPANS_SCHEMA,
    SPANS_TYPE,
    merge_spans,
    outside_spans,
    with_spans,
)
from dewpoint.llm.words import BYTES_PER_WORD, Words
from dewpoint.sources.scratch import materialize_to_parquet, temporary_tables

_WINDOW_DTYPE = np.dtype([("key", "u8"), ("doc_id", "i8"), ("position", "i4")])
_PAIR_DTYPE = np.dtype([*_WINDOW_DTYPE.descr, ("check", "u4")])

_WindowFilter = Callable[[np.ndarray], np.ndarray]


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, first_window: int = 9, waves: int = 2
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including the first and any repeats within a single document. `first_window` (the
    initial window length) and `waves` (the number of passes per level) affect only performance.
    Only one pass's shuffle files are on disk at a time.

    Returns one row per document (see `corpus.documents`): `doc_id`, `n_words`, `n_removed`, the
    removed `spans` as word offsets, and `text`, the remaining words joined by single spaces. Null
    or empty text has zero words, long text is never truncated, and empty input yields no rows.
    """
    if min(window, first_window) < 1:
        raise ValueError("a window needs at least one word")
    if waves < 1:
        raise ValueError("a level needs at least one wave")
    docs = documents(docs)
    spans = never_broadcast(
        _find_repeated_spans(docs, min(first_window, window), window, waves)
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text string"
    )
    return map_chunks(with_spans(docs, spans), _remove_spans, schema)


def _find_repeated_spans(
    docs: DataFrame, length: int, target_length: int, waves: int
) -> DataFrame:
    """Find repeated spans, doubling the window length up to `target_length` or until no repeats remain."""
    spark = docs.sparkSession
    num_buckets = bucket_count(spark, total_text_bytes(docs) // BYTES_PER_WORD)
    finder, pair_finder = DuplicateFinder(_WINDOW_DTYPE, num_buckets), DuplicateFinder(
        _PAIR_DTYPE, num_buckets
    )
    pass_filters = [
        partial(_filter_windows_for_pass, wave=pass_index, waves=waves)
        for pass_index in range(waves)
    ]
    candidate_dfs = [
        scatter(
            docs,
            partial(_extract_windows, length=length, choose=pass_filter),
            finder.send,
        )
        for pass_filter in pass_filters
    ]
    with ExitStack() as level_stack:
        while True:
            # Drop the previous level's temporary tables as soon as this level is materialized.
            with level_stack.pop_all():
                materialize = level_stack.enter_context(temporary_tables(spark))
                repeated_dfs = [
                    finder.repeated(df, named=length < target_length)
                    for df in candidate_dfs
                ]
                repeated_windows = reduce(
                    DataFrame.union, map(materialize, repeated_dfs)
                )
            if length == target_length or repeated_windows.isEmpty():
                to_spans = partial(_windows_to_spans, length=length)
                return materialize_to_parquet(
                    finder.per_document(
                        repeated_windows, to_spans, DOCUMENT_SPANS_SCHEMA
                    )
                )
            # At the final level, the two halves overlap unless the window length exactly doubles.
            step = min(length, target_length - length)
            extend = partial(_extend_windows, step=step, finder=pair_finder)
            candidate_dfs = [
                finder.per_document(
                    repeated_windows, partial(extend, choose=pass_filter), BLOCK_SCHEMA
                )
                for pass_filter in pass_filters
            ]
            finder, length = pair_finder, length + step


def _filter_windows_for_pass(windows: np.ndarray, wave: int, waves: int) -> np.ndarray:
    """Return the windows assigned to pass `wave`. Identical windows have the same key, hence the same pass."""
    return windows.compress(windows["key"] % waves == wave)


def _extract_windows(
    chunk: pa.RecordBatch, length: int, choose: _WindowFilter
) -> np.ndarray:
    words = Words.verbatim(chunk["text"])
    row_indices, start_offsets, hashes = words.windows(length)
    positions = (start_offsets - words.bounds[row_indices]).astype(np.int32)
    return choose(
        make_records(
            key=hashes,
            doc_id=chunk["doc_id"].to_numpy()[row_indices],
            position=positions,
        )
    )


def _extend_windows(
    survivors: np.ndarray, step: int, finder: DuplicateFinder, choose: _WindowFilter
) -> pa.Table:
    """Extend windows by `step` words and emit those whose shorter subwindows are all repeated."""
    left, right = survivors[:-step], survivors[step:]
    is_contiguous = (left["doc_id"] == right["doc_id"]) & (
        left["position"] + step == right["position"]
    )
    left = left.compress(is_contiguous)
    right = right.compress(is_contiguous)
    pair_keys = combine(left["key"], right["key"])
    check_hashes = left["key"].astype(np.uint32)
    return finder.send(
        choose(
            make_records(
                key=pair_keys,
                doc_id=left["doc_id"],
                position=left["position"],
                check=check_hashes,
            )
        )
    )


def _windows_to_spans(survivors: np.ndarray, length: int) -> pa.Table:
    return merge_spans(
        survivors["doc_id"], survivors["position"], survivors["position"] + length
    )


def _remove_spans(chunk: pa.RecordBatch) -> dict:
    words = Words.verbatim(chunk["text"])
    keep_mask = outside_spans(chunk["spans"], words.bounds)
    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        "n_removed": row_sums(~keep_mask, words.bounds),
        "spans": chunk["spans"],
        "text": words.joined(keep_mask),
    }
