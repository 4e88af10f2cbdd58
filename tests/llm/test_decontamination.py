import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewpoint.llm.arrays import mix64
from dewpoint.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from dewpoint.llm.tiling import greedy_tiles
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_ID,
    EDGE_CASE_TEXTS,
    create_edge_case_df,
    generate_text,
    table,
)

TOKEN_LIST_STRATEGY = st.lists(st.integers(0, 2), max_size=25)


def create_items_df(spark, texts):
    return table(spark, texts).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=200, deadline=None)
@given(TOKEN_LIST_STRATEGY, TOKEN_LIST_STRATEGY, st.integers(1, 4))
def test_greedy_tiling_matches_brute_force(item, doc, min_length):
    token_hashes = (mix64(np.array(tokens, np.int64)) for tokens in (item, doc))
    item_ngrams = [
        item[pos : pos + min_length] for pos in range(len(item) - min_length + 1)
    ]
    starts = np.flatnonzero(
        [doc[pos : pos + min_length] in item_ngrams for pos in range(len(doc))]
    )
    expected = brute_force.find_greedy_tiles(item, doc, min_length)
    assert greedy_tiles(*token_hashes, starts, min_length) == expected


def test_full_benchmark_dump_yields_one_tile_per_item(spark):
    items = {item_id: generate_text(item_id) for item_id in range(2000)}
    leaks_df = find_leaks(
        table(spark, {1: " ".join(items.values())}), create_items_df(spark, items)
    )
    assert_rows_equal(
        leaks_df.selectExpr("item_id", "inline(tiles)"),
        [(n, 0, 60 * n, 60) for n in items],
    )


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_coverage_counts_reordered_but_not_repeated_or_short_passages(
    spark, block_bytes
):
    item_words = generate_text(1, 40).split()
    repeated_phrase = generate_text(2, 10)

    def join_spans(*spans):
        return " so ".join(" ".join(item_words[start:end]) for start, end in spans)

    texts = {
        1: f"{generate_text(3)} {join_spans((30, 40), (0, 12), (12, 30))}",
        2: join_spans((25, 40), (0, 5)).upper().replace(" ", ",\n"),
        3: join_spans((25, 40), (0, 4), (5, 9)),
        4: join_spans((0, 15), (0, 15)),
        5: repeated_phrase,
        6: f"{repeated_phrase} {generate_text(4)} {repeated_phrase}",
    }
    items_df = create_items_df(
        spark,
        {10: " ".join(item_words), 11: f"{repeated_phrase} " * 4, 12: generate_text(5)},
    )
    leaks_df = find_leaks(
        table(spark, texts), items_df, MatchConfig(block_bytes=block_bytes)
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "coverage", "tiles.length"),
        [(1, 10, 1.0, [18, 12, 10]), (2, 10, 0.5, [15, 5]), (6, 11, 0.5, [10, 10])],
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(1)),
        *((n, generate_text(2)) for n in (4, 4, 5)),
    ]
    docs_df = create_edge_case_df(spark)
    items_df = create_items_df(spark, rows)
    contaminated_ids = (4, LONG_ID)
    expected = [
        (n, True, 1.0, 2) if n in contaminated_ids else (n, False, 0.0, 0)
        for n in EDGE_CASE_TEXTS
    ]
    assert_rows_equal(flag_contaminated(docs_df, items_df), expected)
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id"),
        [(n,) for n in EDGE_CASE_TEXTS if n not in contaminated_ids],
    )
    assert find_leaks(docs_df, create_items_df(spark, {})).isEmpty()
    assert flag_contaminated(table(spark, {}), items_df).isEmpty()
