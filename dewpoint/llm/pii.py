"""Detect and redact PII with boosted trees over candidate spans.

Matches from a few high-confidence patterns are always accepted. High-recall recognizers generate
additional, possibly overlapping candidates. The trees score each one on its format and context, and
a threshold per PII kind, calibrated on held-out examples, selects the spans to redact.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from dewpoint.llm.boosting import BoostedTrees
from dewpoint.llm.corpus import (
    iter_chunks,
    documents,
    map_chunks,
    documents_with_all_columns,
)
from dewpoint.llm.logistic import Calibration
from dewpoint.llm.pii_candidates import (
    NUM_FEATURES,
    KINDS,
    Span,
    find_candidate_spans,
    find_high_confidence_spans,
)
from dewpoint.llm.pii_examples import generate_synthetic_examples

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "certain": pa.bool_(),
}
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean>>"

# One in this many texts is held out from training and used for calibration.
_CALIBRATION_SHARE = 4


@dataclass(frozen=True)
class PiiModel:
    """A calibrated boosted-tree PII classifier with a redaction threshold for each of `KINDS`."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, precision: float = 0.95, max_candidates: int = 100_000
    ) -> "PiiModel":
        """Train on rows of `text` and ground-truth `spans`, each with `kind`, `start` and `end`.

        Uses at most `max_candidates` candidates, sampled by a hash of their text. Each kind gets
        the lowest threshold of at least 0.5 that achieves `precision` on held-out texts.
        """
        texts = examples.select("text", "spans", xxhash64("text").alias("draw"))
        schema = "draw long, kind long, right boolean, features array<float>"
        candidates = map_chunks(texts, _labelled_candidates, schema)
        sample = candidates.orderBy(*candidates.columns).limit(max_candidates).toArrow()
        text_hashes, kinds, labels = (
            sample[name].to_numpy() for name in ("draw", "kind", "right")
        )
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_FEATURES)
        )
        is_holdout = text_hashes % _CALIBRATION_SHARE == 0
        if is_holdout.all():
            raise ValueError("the examples hold too few candidates to learn from")

        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
        margins, kinds, labels = (
            trees.margins(features[is_holdout]),
            kinds[is_holdout],
            labels[is_holdout],
        )
        calibration = Calibration.fit(margins, labels, np.ones(len(margins)))
        probabilities = calibration.probabilities(margins)
        thresholds = [
            _threshold_for_precision(
                probabilities[kinds == kind], labels[kinds == kind], precision
            )
            for kind in range(len(KINDS))
        ]
        return cls(trees, calibration, np.array(thresholds))

    @classmethod
    def from_invented_examples(
        cls, spark: SparkSession, count: int = 8000
    ) -> "PiiModel":
        """Train a reproducible model on `count` synthetic sentences."""
        examples = pa.Table.from_pylist(
            list(generate_synthetic_examples(count, seed=0))
        )
        return cls.fit(spark.createDataFrame(examples))

    def find(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the detected PII `spans` for each document (see `corpus.documents`).

        A span has a `kind`, a `start` and an exclusive `end` in code points, and is `certain` if a
        high-confidence pattern matched it. Spans are sorted by start, then kind. Null and empty
        texts have no spans, texts are never truncated, and empty input returns no rows.
        """

        def find_spans(chunk: pa.RecordBatch) -> dict:
            spans_by_row = [[] for _ in range(len(chunk))]
            for row, spans in self._select(chunk["text"]).items():
                spans_by_row[row] = [
                    (KINDS[kind], start, end, certain)
                    for (start, kind, end), certain in spans
                ]
            spans = pa.array(spans_by_row, pa.list_(pa.struct(_SPAN_FIELDS)))
            return {"doc_id": chunk["doc_id"], "spans": spans}

        return map_chunks(
            documents(docs), find_spans, f"doc_id long, spans {_SPANS_TYPE}"
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span that `find` detects with a tag such as `[EMAIL]`, keeping all columns.

        Overlapping spans are merged into one tag, and null texts stay null.
        """

        def redact_chunk(texts: pa.Array) -> pa.Array:
            spans_by_row = self._select(texts)
            has_pii = np.zeros(len(texts), bool)
            has_pii[list(spans_by_row)] = True
            redacted = [
                _redact_spans(texts[row].as_py(), spans_by_row[row])
                for row in sorted(spans_by_row)
            ]
            return pc.replace_with_mask(texts, has_pii, pa.array(redacted, texts.type))

        @arrow_udf("string")
        def redact_udf(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})])
            return pa.concat_arrays([redact_chunk(chunk["text"]) for chunk in chunks])

        return documents_with_all_columns(docs).withColumn("text", redact_udf("text"))

    def _select(self, texts: pa.Array) -> dict[int, list[tuple[Span, bool]]]:
        """Map each row with PII to its sorted spans, each paired with a high-confidence flag."""
        high_confidence = defaultdict(list)
        candidates = defaultdict(list)
        for row, span in find_high_confidence_spans(texts):
            high_confidence[row].append(span)
        locations, features = find_candidate_spans(texts)
        probabilities = self.calibration.probabilities(self.trees.margins(features))
        for index in np.argsort(-probabilities, kind="stable"):
            row, span = locations[index]
            if probabilities[index] >= self.thresholds[span.kind]:
                candidates[row].append(span)
        return {
            row: _resolve(high_confidence[row], candidates[row])
            for row in {*high_confidence, *candidates}
        }


def _labelled_candidates(chunk: pa.RecordBatch) -> dict:
    locations, features = find_candidate_spans(chunk["text"])
    ground_truth = {
        (row, span["kind"], span["start"], span["end"])
        for row, spans in enumerate(chunk["spans"].to_pylist())
        for span in filter(None, spans or ())
    }
    labels = [
        (row, KINDS[kind], start, end) in ground_truth
        for row, (start, kind, end) in locations
    ]
    return {
        "draw": chunk["draw"].to_numpy()[[row for row, _ in locations]],
        "kind": pa.array([span.kind for _, span in locations], pa.int64()),
        "right": pa.array(labels, pa.bool_()),
        "features": pa.array(list(features), pa.list_(pa.float32())),
    }


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves `precision`.

    Returns infinity if there is none, e.g. for a kind with no examples.
    """
    for threshold in np.arange(0.5, 1, 0.01):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return threshold
    return np.inf


def _resolve(
    high_confidence: list[Span], ranked_candidates: list[Span]
) -> list[tuple[Span, bool]]:
    """Keep all high-confidence spans, then greedily add candidates in rank order.

    A candidate is skipped if high-confidence spans fully cover it or it overlaps a candidate that
    was already selected.
    """
    max_end = max(span.end for span in high_confidence + ranked_candidates)
    (high_confidence_mask, candidate_mask), selected = np.zeros((2, max_end), bool), [
        (span, True) for span in high_confidence
    ]
    for span in high_confidence:
        high_confidence_mask[span.start : span.end] = True
    for span in ranked_candidates:
        span_slice = slice(span.start, span.end)
        if (
            not high_confidence_mask[span_slice].all()
            and not candidate_mask[span_slice].any()
        ):
            candidate_mask[span_slice] = True
            selected.append((span, False))
    return sorted(selected)


def _redact_spans(text: str, spans: Iterable[tuple[Span, bool]]) -> str:
    parts, cursor = [], 0
    for span, _ in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{KINDS[span.kind].upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
