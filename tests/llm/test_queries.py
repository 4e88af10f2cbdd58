"""Tests for the built-in queries and the pipeline on the sample corpus."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dewpoint.llm import queries
from dewpoint.sources.scratch import materialize_to_parquet
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    EXTREME_IDS,
    LONG_ID,
    EDGE_CASE_TEXTS,
    replace_words,
    create_edge_case_df,
    generate_text,
    table,
)


def column_by_id(data_dir, table_name, column):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return column_by_id(data_dir, "documents", "text")


def test_weak_labels_agree_with_manual_labels(spark, data_dir):
    true_labels = column_by_id(data_dir, "labels", "quality")
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, data_dir).collect()
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[n] == label
                    for n in true_labels
                    if true_labels[n] == label
                ]
            )
            >= 0.9
        )


def test_toxicity_accuracy_on_held_out_split(spark, data_dir):
    true_labels = column_by_id(data_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.95
    )


def test_quality_rule_metrics_match_brute_force(spark, data_dir, texts):
    result_df = queries.quality_rule_verdicts(spark, data_dir)
    expected = [
        (n, *brute_force.compute_base_metrics(text)) for n, text in texts.items()
    ]
    assert_rows_equal(result_df.select(result_df.columns[:7]), expected)


def test_pii_counts_and_digests_match_brute_force(spark, data_dir, texts):
    for row in queries.personal_data_spans(spark, data_dir).collect():
        base_spans = brute_force.find_unambiguous_pii(texts[row.doc_id])
        kinds = [span[0] for span in base_spans]
        span_strings = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert row.base_sha256 == sha256(",".join(span_strings))
        assert set(span_strings) <= set(row.spans.split(","))


def test_exact_dedup_recovers_from_lost_shuffle_output(spark, data_dir, texts, losses):
    for query, rows in (
        (queries.suffix_dedup_digests, brute_force.deduplicate_byte_spans(texts, 50)),
        (
            queries.substring_dedup_digests,
            brute_force.deduplicate_word_windows(texts, 35),
        ),
    ):
        assert_rows_equal(
            query(spark, data_dir),
            [(*counts, sha256(deduped)) for *counts, deduped in rows],
        )


def test_near_dedup_recovers_from_lost_shuffle_output(spark, data_dir, texts, losses):
    clusters_df = queries.near_duplicates(spark, data_dir).drop("kept")
    assert_rows_equal(clusters_df, brute_force.cluster_near_duplicates(texts).items())


def test_packed_piece_checksums_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    tokens_by_doc = {
        n: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for n, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start :][: piece.length].tobytes()
        )


def test_detects_verbatim_licenses_and_contamination(spark, data_dir, texts):
    assert_rows_equal(
        queries.document_licenses(spark, data_dir).selectExpr(
            "doc_id", "licenses LIKE '%MIT%'"
        ),
        [(n, "under the MIT License" in text) for n, text in texts.items()],
    )

    def normalise(text):
        return " ".join(brute_force.tokenize(text))

    items = list(map(normalise, column_by_id(data_dir, "benchmark", "text").values()))
    flags_df = queries.contamination_flags(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert_rows_equal(
        flags_df,
        [(n, any(map(normalise(text).count, items))) for n, text in texts.items()],
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The email address is synthetic.
    extra_texts = {
        20: generate_text(20),
        21: replace_words(generate_text(20), 7),
        22: generate_text(22),
        23: f"{generate_text(23)} a@b.org",
    }
    docs_df = create_edge_case_df(
        spark,
        EDGE_CASE_TEXTS
        | {n: f"{text}\nBack to top" for n, text in extra_texts.items()},
    )
    items_df = table(spark, {0: generate_text(22, 30)}).withColumnRenamed(
        "doc_id", "item_id"
    )
    items_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    cleaned = {n: EDGE_CASE_TEXTS[n] for n in (*EXTREME_IDS, 4, LONG_ID)} | extra_texts
    deduped = {n: text for n, text in cleaned.items() if n not in (21, EXTREME_IDS[1])}
    decontaminated = {n: text for n, text in deduped.items() if n != 22}
    redacted = decontaminated | {23: f"{generate_text(23)} [EMAIL]"}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filter_stages, (cleaned, deduped, decontaminated, redacted), strict=True
    ):
        docs_df = materialize_to_parquet(stage(spark, docs_df, str(tmp_path)))
        assert_rows_equal(
            docs_df, [(n, text, None, None, len(text)) for n, text in expected.items()]
        )
        assert tuple(docs_df.columns) == corpus_pipeline.COLUMNS
    assert_rows_equal(
        pack(spark, docs_df, str(tmp_path)).select("doc_id").distinct(), zip(redacted)
    )


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    table(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    items_df = table(spark, {}).withColumnRenamed("doc_id", "item_id")
    items_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
