"""Document spans, stored as one row per document with a list of half-open `[start, end)` ranges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from dewpoint.llm.arrays import row_indices, run_offsets, to_struct_list_array

SPANS_TYPE = "array<struct<start: long, end: long>>"
DOCUMENT_SPANS_SCHEMA = f"doc_id long, spans {SPANS_TYPE}"


def merge_spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Merge overlapping or adjacent spans into `DOCUMENT_SPANS_SCHEMA` rows.

    The input must be sorted by document and start position.
    """
    doc_offsets = run_offsets(doc_ids)
    # Shift each document into a disjoint range so that one running maximum works for all of them.
    shift = row_indices(np.diff(doc_offsets)) << 32
    running_max_end = np.maximum.accumulate(ends + shift)
    group_starts = np.flatnonzero(
        starts + shift > np.concatenate(([-1], running_max_end[:-1]))
    )
    spans = to_struct_list_array(
        np.searchsorted(group_starts, doc_offsets),
        start=starts[group_starts].astype(np.int64),
        end=np.maximum.reduceat(ends, group_starts).astype(np.int64),
    )
    return pa.table({"doc_id": doc_ids[doc_offsets[:-1]], "spans": spans})


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join spans onto documents, defaulting to an empty array."""
    joined = docs.join(spans, "doc_id", "left")
    return joined.withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))


def outside_spans(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the ragged array elements that lie outside their row's merged spans."""
    flat_spans = spans.flatten()
    row_starts = np.repeat(offsets[:-1], spans.value_lengths().to_numpy())
    edges = np.stack(
        [flat_spans.field(name).to_numpy() + row_starts for name in ("start", "end")],
        axis=1,
    )
    run_lengths = np.diff(edges.ravel(), prepend=0, append=offsets[-1])
    return np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
