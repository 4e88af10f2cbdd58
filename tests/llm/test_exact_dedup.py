"""Tests for word- and byte-level exact deduplication and the underlying suffix arrays and shuffles."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewpoint.llm import exchange, suffix_dedup
from dewpoint.llm.substring_dedup import remove_repeated_windows
from dewpoint.llm.suffix_arrays import compute_permuted_lcp, suffix_array
from dewpoint.llm.suffix_dedup import remove_duplicate_bytes
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_words,
    create_edge_case_df,
    generate_text,
    table,
)


def run_word_dedup(docs_df, **options):
    return remove_repeated_windows(docs_df, **options).drop("spans")


def run_byte_dedup(docs_df, **options):
    result_df = remove_duplicate_bytes(docs_df, **options)
    return result_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from([b"\x00", b"a", b"ab", b"abaab" * 4, b"\xff"])).map(
        b"".join
    )
)
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    suffixes = [text[start:] for start in order]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert compute_permuted_lcp(data, order)[order].tolist() == expected_lcp


def test_word_dedup_removes_all_copies_of_35_word_span_but_keeps_34(spark):
    long_span = generate_text(1, 35)
    short_span = generate_text(2, 34)
    texts = {
        1: f"a {long_span} b {short_span} c",
        2: f"d\n{long_span}\te {short_span} f",
    }
    expected = [(1, 72, 35, f"a b {short_span} c"), (2, 72, 35, f"d e {short_span} f")]
    assert_rows_equal(run_word_dedup(table(spark, texts)), expected)


@pytest.mark.parametrize("window, first_window", [(11, 2), (8, 8)])
def test_prefix_doubling_distinguishes_partial_from_full_window_matches(
    spark, window, first_window
):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(40))) for doc_id in range(25)
    }
    result_df = run_word_dedup(
        table(spark, texts), window=window, first_window=first_window
    )
    assert_rows_equal(result_df, brute_force.deduplicate_word_windows(texts, window))


def test_byte_dedup_removes_50_byte_span_from_later_documents_only(spark):
    long_span = generate_text(1).encode("ascii", "replace").decode()[:50]
    short_span = "s" + "0123456" * 6 + "hortly"
    texts = {
        7: f"<{long_span}><{short_span}>",
        3: f"[{long_span}][{long_span}][{short_span}]",
        5: long_span[:25],
        6: long_span[25:],
    }
    unchanged_rows = [(n, len(texts[n]), 0, 0, texts[n].encode()) for n in (3, 5, 6)]
    deduped_row = (7, 103, 50, 1, f"<><{short_span}>".encode())
    assert_rows_equal(
        run_byte_dedup(table(spark, texts)), [*unchanged_rows, deduped_row]
    )


def test_frequent_phrase_in_many_contexts_is_split_across_shards(spark):
    rng = random.Random(0)
    phrase = "a phrase that nearly all of them have"

    def generate_noise():
        return "".join(rng.choices("abé", k=rng.randrange(30)))

    texts = {
        rng.randrange(-999, 999): generate_noise() + phrase + generate_noise()
        for _ in range(300)
    }
    result_df = run_byte_dedup(table(spark, texts), window=44, shard_bytes=2000)
    assert_rows_equal(result_df, brute_force.deduplicate_byte_spans(texts, 44))


def test_indexes_only_anchors_with_multiple_owner_documents(monkeypatch):
    indexed = []

    def spy_suffix_array(data):
        indexed.append(data.tobytes())
        return suffix_array(data)

    monkeypatch.setattr(suffix_dedup, "suffix_array", spy_suffix_array)
    segments = [
        b"<12345678>",
        b"copied whole",
        b"[[12345678]",
        b"abcdefgh-",
        b"-abcdefgh",
    ]
    columns = {"anchor": [1, 2, 1, 3, 3], "digest": range(5), "owner": [4, 1, 9, 7, 7]}
    result = suffix_dedup._search_shard(
        pa.table(columns | {"bytes": segments}), window=8
    )
    assert result["seen_from"].to_pylist() == [8, 8, 2, 8, 8]
    assert result["seen_to"].to_pylist() == [0, 0, 10, 0, 0]
    assert indexed == [segments[0] + segments[2]]


@pytest.fixture
def joined_back(monkeypatch) -> list[int]:
    """Capture the row counts of the segments and search results joined after the shard search."""
    row_counts = []
    original_split_join = suffix_dedup.split_join

    def spy_split_join(segments_df, results_df, keys):
        row_counts.extend([segments_df.count(), results_df.count()])
        return original_split_join(segments_df, results_df, keys)

    monkeypatch.setattr(suffix_dedup, "split_join", spy_split_join)
    return row_counts


def test_low_frequency_segments_are_resolved_within_their_shard(spark, joined_back):
    texts = {
        n
        - 4: f"{generate_text(n % 3, 60)} {generate_text(n + 9, 20)} {generate_text(n // 2, 30)}"
        for n in range(9)
    }
    assert_rows_equal(
        run_byte_dedup(table(spark, texts)),
        brute_force.deduplicate_byte_spans(texts, 50),
    )
    assert joined_back == [0, 0]


def test_high_frequency_segments_are_preaggregated_before_sharding(spark, joined_back):
    texts = {
        n: f"{generate_text(0, 20)} {'=' * 300} {generate_text(n // 2 + 1, 20)}"
        for n in range(400)
    }
    assert_rows_equal(
        run_byte_dedup(table(spark, texts), waves=3),
        brute_force.deduplicate_byte_spans(texts, 50),
    )
    n_segments, n_results = joined_back
    assert n_segments > 8 * n_results > 0


def test_text_is_joined_to_one_span_per_shared_region(spark, monkeypatch):
    spans_by_doc = {}
    original_never_broadcast = suffix_dedup.never_broadcast

    def spy_never_broadcast(df):
        spans_by_doc.update(df.collect())
        return original_never_broadcast(df)

    monkeypatch.setattr(suffix_dedup, "never_broadcast", spy_never_broadcast)
    texts = {
        1: generate_text(1, 200),
        2: generate_text(1, 200),
        3: replace_words(generate_text(1, 200), 100),
        4: None,
        5: "",
    }
    assert_rows_equal(
        run_byte_dedup(table(spark, texts)),
        brute_force.deduplicate_byte_spans(texts, 50),
    )
    assert spans_by_doc[1] == spans_by_doc[2] == [(0, len(texts[1].encode()))]
    assert len(spans_by_doc[3]) == 2 and spans_by_doc.keys() == {1, 2, 3}


def test_shuffled_anchors_are_truncated_to_fit_corpus_size(spark, monkeypatch):
    bytes_per_record = []
    original_repeated = exchange.DuplicateFinder.repeated

    def spy_repeated(finder, blocks_df, **options):
        bytes_per_record.append(
            blocks_df.selectExpr("sum(length(block)) / sum(size)").first()[0]
        )
        return original_repeated(finder, blocks_df, **options)

    monkeypatch.setattr(exchange.DuplicateFinder, "repeated", spy_repeated)
    texts = {n: generate_text(n % 25, 1000) for n in range(30)}
    assert_rows_equal(
        run_byte_dedup(table(spark, texts)),
        brute_force.deduplicate_byte_spans(texts, 50),
    )
    assert bytes_per_record[0] < 8


def test_anchor_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_MARGIN_BITS", 0)
    texts = {n: replace_words(generate_text(n % 7, 100), n, 3 * n) for n in range(12)}
    assert_rows_equal(
        run_byte_dedup(table(spark, texts)),
        brute_force.deduplicate_byte_spans(texts, 50),
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_rows_equal(
        run_word_dedup(create_edge_case_df(spark)),
        brute_force.deduplicate_word_windows(EDGE_CASE_TEXTS, 35),
    )
    assert_rows_equal(
        run_byte_dedup(create_edge_case_df(spark)),
        brute_force.deduplicate_byte_spans(EDGE_CASE_TEXTS, 50),
    )
    assert (
        run_word_dedup(table(spark, {})).isEmpty()
        and run_byte_dedup(table(spark, {})).isEmpty()
    )


def test_hot_key_is_distributed_evenly_across_buckets():
    skewed_records = exchange.make_records(
        key=np.zeros(8000, np.uint64),
        doc_id=np.arange(8000),
        position=np.zeros(8000, np.int32),
    )
    sizes = [
        len(b)
        for b in exchange.DuplicateFinder(skewed_records.dtype, 8)
        .send(skewed_records)["block"]
        .to_pylist()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)


def test_multi_hop_shuffle_routes_records_to_their_bucket(spark):
    shuffle = exchange.Exchange(np.dtype([("key", "u8")]), buckets=64, fan_out=4)

    def summarise_bucket(records):
        return pa.table(
            {
                "buckets": [np.unique(records["key"] % 50).tolist()],
                "size": [len(records)],
            }
        )

    key_batches = np.split(np.arange(1000, dtype=np.uint64), 8)
    packed_batches = [
        shuffle.pack(exchange.make_records(key=keys), keys % 50 << 58)
        for keys in key_batches
    ]
    assert max(map(len, packed_batches)) <= 4
    blocks_df = spark.createDataFrame(pa.concat_tables(packed_batches))
    result_df = shuffle.per_bucket(
        blocks_df, summarise_bucket, "buckets array<long>, size long"
    )
    assert_rows_equal(result_df, [([bucket], 20) for bucket in range(50)])
