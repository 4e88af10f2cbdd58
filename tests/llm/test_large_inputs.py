"""Tests that force small corpora through the large-input code paths."""

import re

import pytest

from dewpoint.llm.exchange import Exchange, DuplicateFinder
from dewpoint.llm.near_dedup import near_duplicate_classes
from dewpoint.llm.substring_dedup import remove_repeated_windows
from dewpoint.llm.suffix_dedup import remove_duplicate_bytes
from dewpoint.sources import scratch
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import replace_words, generate_text, table
from tests.samples import force_large_input_path

TEXTS = {
    n: replace_words(generate_text(n % 3, 94), *range(n, n + n % 9), mark=f"v{n}-")
    for n in range(40)
}


@pytest.fixture
def docs(spark, monkeypatch):
    """Return the test corpus, forcing large-input code paths and multi-hop shuffles."""
    force_large_input_path(monkeypatch)
    monkeypatch.setattr(Exchange.__init__, "__defaults__", (3,))
    return scratch.materialize_to_parquet(table(spark, TEXTS))


@pytest.fixture
def broadcast_columns(monkeypatch, capsys) -> set[str]:
    """Capture the broadcast columns in the query plan of each scratch table write."""
    columns = set()
    original_write_table = scratch._write_table

    def spy_write_table(df, parent):
        df.explain("formatted")
        for broadcast_input in re.findall(
            r"BroadcastExchange\nInput (.*)", capsys.readouterr().out
        ):
            columns.update(re.findall(r"(\w+)#", broadcast_input))
        return original_write_table(df, parent)

    monkeypatch.setattr(scratch, "_write_table", spy_write_table)
    return columns


def test_near_dedup_does_not_broadcast_text(docs, broadcast_columns):
    clusters_df = near_duplicate_classes(docs).drop("kept")
    assert_rows_equal(clusters_df, brute_force.cluster_near_duplicates(TEXTS).items())
    assert broadcast_columns and not broadcast_columns & {"text", "pivot_text"}


def test_suffix_dedup_does_not_broadcast_text(docs, broadcast_columns):
    expected = [
        (row[0], row[-1]) for row in brute_force.deduplicate_byte_spans(TEXTS, 50)
    ]
    assert_rows_equal(remove_duplicate_bytes(docs).select("doc_id", "kept"), expected)
    assert not broadcast_columns & {"text", "places", "bytes"}


def test_prefix_doubling_with_multi_hop_shuffle(docs):
    result_df = remove_repeated_windows(docs).drop("spans")
    assert_rows_equal(result_df, brute_force.deduplicate_word_windows(TEXTS, 35))


def test_prefix_doubling_shuffles_windows_in_batches(spark, monkeypatch):
    batch_sizes = []
    original_repeated = DuplicateFinder.repeated

    def spy_repeated(finder, blocks_df, **options):
        batch_sizes.append(blocks_df.groupBy().sum("size").first()[0])
        return original_repeated(finder, blocks_df, **options)

    monkeypatch.setattr(DuplicateFinder, "repeated", spy_repeated)
    result_df = remove_repeated_windows(table(spark, TEXTS)).drop("spans")
    assert_rows_equal(result_df, brute_force.deduplicate_word_windows(TEXTS, 35))
    assert max(batch_sizes) < 0.6 * sum(
        len(text.split()) - 8 for text in TEXTS.values()
    )
