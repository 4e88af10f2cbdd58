import random

import pytest

from dewpoint.llm.license_texts import NOTICES
from dewpoint.llm.licenses import BandingConfig, scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import tokenize, windows
from tests.llm.corpora import (
    LONG_ID,
    EDGE_CASE_TEXTS,
    replace_words,
    create_edge_case_df,
    generate_text,
    table,
)


def test_each_notice_matches_only_its_own_license(spark):
    notices = list(
        enumerate((name, text) for name, texts in NOTICES.items() for text in texts)
    )
    texts = {n: f"{generate_text(n, n)}\n{text.upper()}" for n, (_, text) in notices}
    matches_df = scan_licenses(table(spark, texts))
    assert_rows_equal(matches_df, [(n, name, 1.0, n) for n, (name, _) in notices])


def test_retrieves_all_modified_copies_meeting_containment_threshold(spark):
    rng = random.Random(0)
    template = " ".join(tokenize(NOTICES["MIT"][1]))
    shingles = set(windows(template.split(), 2))
    copies = {
        n: replace_words(template, *rng.sample(range(85), n % 14)) for n in range(140)
    }
    shared_shingles = {
        n: shingles & set(windows(copy.split(), 2)) for n, copy in copies.items()
    }
    containment_by_doc = {n: len(shared_shingles[n]) / len(shingles) for n in copies}
    docs_df = table(
        spark, {n: f"{'filler ' * n}{copy} filler" for n, copy in copies.items()}
    )
    matches_df = scan_licenses(docs_df, {"MIT": [template]}).select(
        "doc_id", "containment"
    )
    assert min(containment_by_doc.values()) < 0.75
    assert_rows_equal(
        matches_df,
        [(n, score) for n, score in containment_by_doc.items() if score >= 0.8],
    )


def test_recall_guarantee_matches_manual_calculation_and_is_enforced(spark):
    # 31 shingles fit two disjoint windows. One has at most 3 of the 6 modified shingles: Jaccard >= 9/15.
    assert (
        BandingConfig(12, 8, 3, 30).collision_probability(31, 0.8)
        == 1 - (1 - 0.6**3) ** 30
    )
    with pytest.raises(ValueError, match="2 words"):
        scan_licenses(table(spark, {}), {"too short": ["MIT License"]})


def test_handles_edge_cases_and_empty_input(spark):
    notices = "All rights reserved. " * 500 + "Or else: CC BY 4.0"
    matches_df = scan_licenses(
        create_edge_case_df(
            spark, EDGE_CASE_TEXTS | {LONG_ID: f"{generate_text(0, 30_000)} {notices}"}
        )
    )
    rights_reserved_row = (LONG_ID, "LicenseRef-All-Rights-Reserved", 1.0, 30_000)
    assert_rows_equal(
        matches_df, [rights_reserved_row, (LONG_ID, "CC-BY-4.0", 1.0, 31_502)]
    )
    assert scan_licenses(table(spark, {})).isEmpty()
