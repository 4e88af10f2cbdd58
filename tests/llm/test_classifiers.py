"""Tests for the quality and toxicity classifiers on corpora with known ground truth."""

import random

import numpy as np
import pytest

from dewpoint.llm import toxicity
from dewpoint.llm.labellers import ABSTAIN, BAD, GOOD
from dewpoint.llm.weak_labels import LabelModel, QualityClassifier
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_ID,
    EDGE_CASE_TEXTS,
    create_edge_case_df,
    generate_text,
    table,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    is_good = rng.random((20_000, 1)) < 0.7
    votes = np.where((rng.random((20_000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx([0.3, 0.7], abs=0.02)


def test_quality_classifier_generalises_to_unseen_documents(spark):
    corruptions = [
        lambda words: " ".join(f"{word.upper()}!!" for word in words),
        lambda words: " | ".join(word for word in words if len(word) > 3),
        lambda words: " ".join(words[1:3] * 40),
    ]

    def create_corpus(doc_ids):
        texts = {
            n: (
                generate_text(n)
                if n % 5
                else corruptions[n % 3](generate_text(n).split())
            )
            for n in doc_ids
        }
        return table(spark, texts)

    classifier = QualityClassifier.fit(create_corpus(range(400)), sample_documents=200)
    predictions_df = classifier.score(create_corpus(range(400, 500))).select(
        "doc_id", "kept"
    )
    assert_rows_equal(predictions_df, [(n, n % 5 > 0) for n in range(400, 500)])


def test_quality_classifier_handles_edge_cases_and_empty_input(spark):
    docs_df = create_edge_case_df(spark)
    empty_df = table(spark, {})
    scores = QualityClassifier.fit(docs_df).score(docs_df).collect()
    assert sorted(row.doc_id for row in scores) == sorted(EDGE_CASE_TEXTS)
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score == 0} == {0, 1, 2}
    assert QualityClassifier.fit(empty_df).score(empty_df).isEmpty()


def test_language_model_interpolation_matches_manual_calculation(spark):
    rows = [(0, 1, 0, 11), (0, 2, 60, 6), (0, 3, 40, 3)]
    counts_df = spark.createDataFrame(
        rows, "context long, event long, n0 long, n1 long"
    )
    interpolated_df = toxicity._interpolate(
        counts_df,
        counts_df,
        8.0,
        smoothing=toxicity.SmoothingConfig(discount=1.0),
        stored=lambda df: df,
    )
    # After discounting, event 1 has 10 of the 20 toxic counts. Pooled counts are 1, 66 and 43 of 110.
    pooled_probs = {1: 1 / 110, 2: 66 / 110, 3: 43 / 110}
    expected = [
        (event, p, (event == 1) / 2 + p / 2) for event, p in pooled_probs.items()
    ]
    assert_rows_equal(interpolated_df.select("event", "p0", "p1"), expected)


def test_detects_toxic_words_stems_and_bigrams_in_unlabelled_documents(spark):
    # Synthetic insults: a word, variants of one stem, and a bigram of individually harmless words.
    def build_text(doc_id):
        rng = random.Random(doc_id)
        words = [*generate_text(doc_id, 40).split(), "wet", "the", "sock"]
        insults = {0: "grubnik", 1: f"snargl{rng.randrange(10**6)}", 2: "wet sock"}
        if doc_id % 10 in insults:
            words.insert(rng.randrange(40), insults[doc_id % 10])
        return " ".join(words)

    docs_df = table(spark, {doc_id: build_text(doc_id) for doc_id in range(1100)})
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 10 < 3)) for doc_id in range(1000)]
    )
    unlabelled_df = toxicity.score_toxicity(docs_df, labels_df).filter("doc_id >= 1000")
    expected = [(doc_id, doc_id % 10 < 3) for doc_id in range(1000, 1100)]
    assert_rows_equal(unlabelled_df.selectExpr("doc_id", "score >= 0.5"), expected)


def test_toxicity_scoring_handles_edge_case_rows_and_labels(spark):
    labels = [(4, 0), (4, 1), (LONG_ID, 0), (0, 1), (5, None), (None, 1), (99, 1)]
    scores = toxicity.score_toxicity(
        create_edge_case_df(spark), create_labels_df(spark, labels)
    ).collect()
    assert sorted(row.doc_id for row in scores) == sorted(EDGE_CASE_TEXTS)
    assert all(0 <= row.score <= 1 for row in scores)
    assert all(row.log_ratio == 0 for row in scores if row.doc_id in (0, 1, 2))


@pytest.mark.parametrize("texts", [{}, {1: generate_text(1), 2: None}])
def test_predicts_non_toxic_without_labels(spark, texts):
    scores_df = toxicity.score_toxicity(
        table(spark, texts), create_labels_df(spark, [])
    )
    assert_rows_equal(
        scores_df.selectExpr("doc_id", "score < 0.5"),
        [(doc_id, True) for doc_id in texts],
    )
