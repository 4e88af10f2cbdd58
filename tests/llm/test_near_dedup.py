import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dewpoint.llm import near_dedup
from dewpoint.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from dewpoint.llm.probminhash import Shingles
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_words,
    create_edge_case_df,
    generate_text,
    table,
)

BASE_TEXT = generate_text(1, 94)
REPEATED_PHRASE = f" {generate_text(2, 10)}"
WEIGHTED_TEXTS = [
    BASE_TEXT,
    replace_words(BASE_TEXT, 20, 60),
    BASE_TEXT + REPEATED_PHRASE * 9,
    BASE_TEXT + REPEATED_PHRASE * 2,
    REPEATED_PHRASE * 3,
    "a b",
]


def test_similarity_upper_bound_and_estimate_agree_with_brute_force():
    shingles = Shingles.of(pa.array(WEIGHTED_TEXTS), 5)
    rows = np.arange(len(WEIGHTED_TEXTS))
    signatures = shingles.signatures(4000)
    upper_bounds = shingles.similarity_limits(rows, rows)
    for left, right in combinations(rows, 2):
        counts = (
            brute_force.count_shingles(WEIGHTED_TEXTS[row]) for row in (left, right)
        )
        exact = brute_force.probability_jaccard(*counts)
        assert shingles.similarity(left, right) == pytest.approx(exact)
        assert upper_bounds[left, right] >= exact - 1e-9
        assert np.mean(signatures[left] == signatures[right]) == pytest.approx(
            exact, abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_batch():
    batch_signatures = Shingles.of(pa.array(WEIGHTED_TEXTS), 5).signatures(160)
    individual_signatures = [
        Shingles.of(pa.array([text]), 5).signatures(160)[0] for text in WEIGHTED_TEXTS
    ]
    assert np.array_equal(batch_signatures, individual_signatures)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    # Replacing two words changes 10 of 90 shingles (Jaccard 80/100). The last word changes one more.
    other_text = generate_text(3, 94)
    texts = {
        5: BASE_TEXT,
        4: replace_words(BASE_TEXT, 20, 60),
        3: replace_words(BASE_TEXT, 20, 60, 30, 70),
        8: other_text,
        9: replace_words(other_text, 20, 60, 93),
    }
    expected = [(3, 3, True), (4, 3, False), (5, 3, False), (8, 8, True), (9, 9, True)]
    assert_rows_equal(near_duplicate_classes(table(spark, texts)), expected)


def test_tiling_large_bucket_preserves_cross_tile_matches(spark):
    rng, variants = random.Random(0), [BASE_TEXT]
    for variant_id in range(150):
        positions = rng.sample(range(94), rng.randrange(4))
        variants.append(
            replace_words(rng.choice(variants), *positions, mark=f"v{variant_id}-")
        )
    texts = dict(enumerate(rng.sample(variants, len(variants)) + [BASE_TEXT] * 100))
    expected = brute_force.cluster_near_duplicates(texts)
    assert 10 < len(set(expected.values())) < 100
    clusters_df = near_duplicate_classes(
        table(spark, texts), SimilarityConfig(tile_documents=16)
    )
    assert_rows_equal(clusters_df.drop("kept"), expected.items())


def test_dissimilar_variants_and_templated_pages_are_pruned_before_tiling(
    spark, monkeypatch
):
    tiled_doc_ids = set()
    original_tile_links = near_dedup._tile_links
    rng = random.Random(0)

    def spy_tile_links(buckets_df, similarity):
        tiled_doc_ids.update(row.doc_id for row in buckets_df.collect())
        return original_tile_links(buckets_df, similarity)

    monkeypatch.setattr(near_dedup, "_tile_links", spy_tile_links)
    edits = {n: rng.sample(range(4, 90, 5), 1 + n % 3) for n in range(1, 1000)}
    variants = {
        n: replace_words(BASE_TEXT, *positions, mark=f"v{n}-")
        for n, positions in edits.items()
    }
    pages = {n: f"{generate_text(2)} {generate_text(n, 30)}" for n in range(1000, 2000)}
    texts = {0: BASE_TEXT} | variants | pages
    expected = [(n, 0 if n in edits and len(edits[n]) < 3 else n) for n in texts]
    assert_rows_equal(
        near_duplicate_classes(table(spark, texts)).drop("kept"), expected
    )
    assert tiled_doc_ids <= {
        doc_id for doc_id, cluster_id in expected if cluster_id == 0
    }


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = create_edge_case_df(spark)
    deduped_df = drop_near_duplicates(docs_df)
    clusters = brute_force.cluster_near_duplicates(EDGE_CASE_TEXTS)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (doc_id, EDGE_CASE_TEXTS[doc_id], "kept") for doc_id in set(clusters.values())
    ]
    assert_rows_equal(deduped_df.select("doc_id", "text", "kept"), expected)
    assert near_duplicate_classes(table(spark, {})).isEmpty()
