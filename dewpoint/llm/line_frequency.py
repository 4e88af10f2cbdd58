"""Quality rules that remove per-host boilerplate lines and drop documents with too little left.

Lines are compared by a hash of their lowercased letters and digits, with all digits normalised to
zero, so a footer is recognised regardless of its date or punctuation.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from dewpoint.functions.reuse import apply_once
from dewpoint.llm.arrays import combine, row_sums, to_struct_list_array
from dewpoint.llm.corpus import documents, map_chunks, documents_with_all_columns
from dewpoint.llm.words import Words, hash_sequences, hash_slices, is_byte_in
from dewpoint.operators.lookup import lookup, split_join
from dewpoint.sources.scratch import materialize_to_parquet, temporary_tables

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE_OR_CONTINUATION = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 5

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE_SCHEMA = (
    "doc_id long, host long, content long, "
    + "".join(f"{name} long, " for name in _COUNT_COLUMNS)
    + "lines array<struct<line: long, number: int, words: int>>"
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it occurs in more than `max_documents` of a host's documents and in
    more than `max_share` of them. A document fails the base checks if it has fewer than `min_words`
    words or more than `max_repeat_percent` of them are in repeated 5-grams. It is also dropped if
    boilerplate removal leaves fewer than `min_words` words or less than `min_share_left` of them.
    """

    max_documents: int = 3
    max_share: float = 0.01
    min_words: int = 10
    max_repeat_percent: int = 20
    min_share_left: float = 0.25


def evaluate_documents(
    docs: DataFrame, rules: LineRules = LineRules(), host: str = "source"
) -> DataFrame:
    """Compute each document's quality metrics and boilerplate lines, and whether to keep it.

    Returns one row per document (see `corpus.documents`): `doc_id`, `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words`,
    `base_failed`, `kept`, `removed_lines` (zero-based line numbers), and `n_words_left`.

    Exact duplicates count as one document, so a widely copied text is not removed as boilerplate.
    Null hosts are grouped as one host. Null or empty texts have no words and fail, texts are never
    truncated, and an empty input produces no rows.
    """
    hashed_docs = documents(docs, host).select(
        "doc_id",
        "text",
        xxhash64(host).alias("host"),
        xxhash64("text").alias("content"),
    )
    with temporary_tables(docs.sparkSession) as materialize:
        profiles = materialize(map_chunks(hashed_docs, _profile_chunk, _PROFILE_SCHEMA))
        lines = profiles.select("doc_id", "host", "content", inline("lines"))
        boilerplate = materialize(_find_boilerplate_lines(profiles, lines, rules))
        removals = (
            lookup(lines, boilerplate, ["host", "line"], "left_semi")
            .groupBy("doc_id")
            .agg(collect_list("number").alias("numbers"), F.sum("words").alias("lost"))
        )
        return materialize_to_parquet(
            _apply_rules(profiles.join(removals, "doc_id", "left"), rules)
        )


def remove_boilerplate(
    docs: DataFrame, rules: LineRules = LineRules(), host: str = "source"
) -> DataFrame:
    """Return documents that pass `evaluate_documents`, with all columns and boilerplate removed."""
    evaluations = evaluate_documents(docs, rules, host).filter("kept")
    rows = documents_with_all_columns(docs).select("doc_id", struct("*").alias("row"))

    def join_remaining_lines(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(indices, lambda index: lines[index]), "\n")

    cleaned = col("row").withField(
        "text", apply_once(split("row.text", "\n"), join_remaining_lines)
    )
    # Evaluations grow with the corpus, so never broadcast them. A hash join avoids sorting texts.
    joined = rows.join(evaluations.hint("shuffle_hash"), "doc_id")
    return joined.select(cleaned.alias("row")).select("row.*")


def _find_boilerplate_lines(
    profiles: DataFrame, lines: DataFrame, rules: LineRules
) -> DataFrame:
    host_counts = profiles.groupBy("host").agg(
        count_distinct("content").alias("on_host")
    )
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("content").alias("with_line")
    )
    frequent_lines = split_join(
        line_counts.filter(col("with_line") > rules.max_documents),
        host_counts,
        ["host"],
    )
    exceeds_max_share = col("with_line") > rules.max_share * col("on_host")
    return frequent_lines.filter(exceeds_max_share).select("host", "line")


def _apply_rules(profiles: DataFrame, rules: LineRules) -> DataFrame:
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    n_words_left = n_words - zeroifnull("lost")
    too_short = (n_words_left < rules.min_words) | (
        n_words_left < rules.min_share_left * n_words
    )
    return profiles.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_short).alias("kept"),
        sort_array(coalesce("numbers", array().cast("array<int>"))).alias(
            "removed_lines"
        ),
        n_words_left.alias("n_words_left"),
    )


def _profile_chunk(chunk: pa.RecordBatch) -> dict:
    words = Words.verbatim(chunk["text"])
    line_ends, word_bounds = words.lines()
    line_bounds = np.searchsorted(line_ends, words.byte_bounds)
    words_per_line = np.diff(word_bounds)
    is_word_char = ~is_byte_in(words.data, _WHITE_SPACE_OR_CONTINUATION)
    return {
        **{name: chunk[name] for name in ("doc_id", "host", "content")},
        "n_words": words.counts,
        "word_chars": row_sums(is_word_char, words.byte_bounds),
        "n_symbols": row_sums(is_byte_in(words.data, _SYMBOLS), words.byte_bounds),
        "n_dup_lines": row_sums(
            _is_duplicate_line(words, line_ends) & (words_per_line > 0), line_bounds
        ),
        "n_repeat_words": row_sums(words.in_repeats(_REPEAT_WINDOW), words.bounds),
        "lines": _normalised_lines(chunk["text"], line_bounds, words_per_line),
    }


def _is_duplicate_line(words: Words, line_ends: np.ndarray) -> np.ndarray:
    """Return a mask of lines that duplicate an earlier line in the same text."""
    hashes = hash_slices(words.data, np.append(0, line_ends[:-1] + 1), line_ends)
    rows = np.searchsorted(words.byte_bounds, line_ends, "right")
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(combine(hashes, rows), return_index=True)[1]] = False
    return is_duplicate


def _normalised_lines(
    texts: pa.Array, line_bounds: np.ndarray, words_per_line: np.ndarray
) -> pa.Array:
    """Return, per text, the hash, number and word count of each line with a letter or digit."""
    normalised = Words.folded(texts)
    normalised = replace(
        normalised,
        data=np.where(is_byte_in(normalised.data, b"123456789"), 0x30, normalised.data),
    )
    _, word_bounds = normalised.lines()
    non_empty = np.flatnonzero(np.diff(word_bounds))
    bounds = np.searchsorted(non_empty, line_bounds)
    return to_struct_list_array(
        bounds,
        line=hash_sequences(normalised.hashes, word_bounds)[non_empty].view(np.int64),
        number=(non_empty - np.repeat(line_bounds[:-1], np.diff(bounds))).astype(
            np.int32
        ),
        words=words_per_line[non_empty].astype(np.int32),
    )
