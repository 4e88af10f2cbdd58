from dewpoint.llm.line_frequency import (
    LineRules,
    evaluate_documents,
    remove_boilerplate,
)
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_edge_case_df, generate_text, table


def test_removes_line_only_on_hosts_exceeding_frequency_threshold(spark):
    footers = [
        "Home | About 2024",
        "HOME about, 1999",
        "  home — about 2001 ",
        "Home About 2024",
    ]
    texts = {n: f"{generate_text(n)}\n\n{footers[n % 4]}\n---" for n in range(7)}
    cleaned_df = remove_boilerplate(
        table(spark, texts, sources=[None] * 4 + ["other"] * 3)
    )
    expected = [(n, f"{generate_text(n)}\n\n---" if n < 4 else texts[n]) for n in texts]
    assert_rows_equal(cleaned_df.select("doc_id", "text"), expected)


def test_duplicate_documents_and_repeats_within_a_document_count_once(spark):
    texts = dict.fromkeys(range(9), generate_text(0)) | {
        9: generate_text(1) + "\nShare this" * 5
    }
    result_df = evaluate_documents(table(spark, texts)).select(
        "doc_id", "kept", "removed_lines"
    )
    assert_rows_equal(result_df, [(doc_id, True, []) for doc_id in texts])


def test_drops_documents_with_low_remaining_word_count_or_ratio(spark):
    short_line = generate_text(100, 20)
    long_line = generate_text(101, 60)
    cases = [(9, short_line), (10, short_line), (19, long_line), (20, long_line)]
    texts = {
        n: f"{boilerplate}\n{generate_text(n, n_words)}"
        for n, (n_words, boilerplate) in enumerate(cases)
    }

    def evaluate(**thresholds):
        result_df = evaluate_documents(
            table(spark, texts), LineRules(max_documents=1, **thresholds)
        )
        return result_df.select("n_words_left", "base_failed", "kept")

    assert_rows_equal(
        evaluate(),
        [(n_words, False, n_words in (10, 20)) for n_words in (9, 10, 19, 20)],
    )
    assert_rows_equal(
        evaluate(max_share=0.5),
        [(n_words, False, True) for n_words in (29, 30, 79, 80)],
    )


def test_handles_edge_cases_and_empty_input(spark):
    texts = EDGE_CASE_TEXTS | {20: "#a <b> | c\n \n \n#a <b> | c\n#a <b> | c\r"}
    metrics = {
        doc_id: brute_force.compute_base_metrics(text) for doc_id, text in texts.items()
    }
    docs_df = create_edge_case_df(spark, texts)
    result_df = evaluate_documents(docs_df).drop("removed_lines", "n_words_left")
    assert_rows_equal(
        result_df, [(doc_id, *row, not row[-1]) for doc_id, row in metrics.items()]
    )
    cleaned_df = remove_boilerplate(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        (doc_id, texts[doc_id]) for doc_id, row in metrics.items() if not row[-1]
    ]
    assert_rows_equal(cleaned_df.select("doc_id", "text"), expected)
    assert remove_boilerplate(table(spark, {})).isEmpty()
