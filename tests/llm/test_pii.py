"""Tests for PII detection and redaction. All personal data and credentials are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewpoint.llm.boosting import BoostedTrees
from dewpoint.llm.pii import PiiModel
from dewpoint.llm.pii_candidates import (
    KINDS,
    find_candidate_spans,
    find_high_confidence_spans,
)
from dewpoint.llm.pii_examples import generate_synthetic_examples
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import LONG_ID, EDGE_CASE_TEXTS, create_edge_case_df, table

NUMBERS = ["1", "256", "0001.", "1.2.3", "+1 555 0100", "4111111111111111"]
FRAGMENTS = [*"@.+- (é_\n", "a", "b.c", "x@y.z", *NUMBERS]


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.from_invented_examples(spark)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_optimised_patterns_match_brute_force(text):
    spans = sorted(span for _, span in find_high_confidence_spans(pa.array([text])))
    labelled_spans = [(KINDS[kind], start, end) for start, kind, end in spans]
    assert labelled_spans == brute_force.find_unambiguous_pii(text)


@pytest.mark.parametrize(
    "unit", ["7", "a", "A", "a.", "1.", "a-", "a=", "a at ", "+1 ", "f:"]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    texts = pa.array([f"{unit * 30_000}é @ dot 1.2.3 :: AB12"])
    assert (
        len(list(find_high_confidence_spans(texts)))
        + len(find_candidate_spans(texts)[0])
        <= 30_000
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((2000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = BoostedTrees.fit(features[:1500], labels[:1500])
    assert np.mean((trees.margins(features[1500:]) > 0) == labels[1500:]) > 0.95


def test_precision_and_recall_on_unseen_sentences(spark, model):
    examples = dict(enumerate(generate_synthetic_examples(1500, seed=1)))
    expected = {
        (n, *span.values())
        for n, example in examples.items()
        for span in example["spans"]
    }
    docs_df = table(spark, {n: example["text"] for n, example in examples.items()})
    spans_df = model.find(docs_df).selectExpr("doc_id", "inline(spans)").drop("certain")
    predicted = set(map(tuple, spans_df.collect()))
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_redaction_depends_on_format_and_context(spark, model):
    cases = {
        "🙂 Mail jo@example.org or 10.0.0.256": "🙂 Mail [EMAIL] or 10.0.0.256",
        "Please call 212-555-0187 today": "Please call [PHONE] today",
        "Your order 212-555-0187 has left": "Your order 212-555-0187 has left",
        "From 192.0.2.77 4111111111111111 on": "From [IP] [CARD] on",
        "Set password=3f9a1c77d2e84b0a9c and go": "Set password=[SECRET] and go",
        "Commit 3f9a1c77d2e84b0a9c41 of 2024-05-17": "Commit 3f9a1c77d2e84b0a9c41 of 2024-05-17",
        "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to [IBAN] soon",
    }
    redacted_df = model.redact(table(spark, dict(enumerate(cases))))
    assert_rows_equal(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_handles_edge_cases_and_empty_input(spark, model):
    long_text = EDGE_CASE_TEXTS[LONG_ID]
    docs_df = create_edge_case_df(
        spark, EDGE_CASE_TEXTS | {LONG_ID: f"{long_text} jo@example.org"}
    )
    spans_df = model.find(docs_df)
    assert spans_df.count() == len(EDGE_CASE_TEXTS)
    trailing_email_span = (
        LONG_ID,
        "email",
        len(long_text) + 1,
        len(long_text) + 15,
        True,
    )
    assert_rows_equal(
        spans_df.selectExpr("doc_id", "inline(spans)"), [trailing_email_span]
    )
    redacted_df = model.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = EDGE_CASE_TEXTS | {LONG_ID: f"{long_text} [EMAIL]"}
    assert_rows_equal(redacted_df.select("doc_id", "text"), expected.items())
    assert (
        not model.find(table(spark, {})).collect()
        + model.redact(table(spark, {})).collect()
    )
