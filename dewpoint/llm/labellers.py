"""Labelling functions for weak supervision: cheap, overlapping, noisy text quality heuristics."""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, when

from dewpoint.llm.arrays import concat_ranges, row_sums
from dewpoint.llm.words import ALPHANUMERIC, Words, is_byte_in

BAD, ABSTAIN, GOOD = range(3)

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for was with as on be by "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "de la le et les en un du une que est pour qui dans par "
    "el y los del se las por con no una para"
)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes `GOOD` if a measure is within `usual`, `BAD` if outside `tolerable`, else `ABSTAIN`."""

    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return the vote as a column expression over the output of `measure_texts`."""
        value = col(self.measure)
        return (
            when(value.between(*self.usual), GOOD)
            .when(value.between(*self.tolerable), ABSTAIN)
            .otherwise(BAD)
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("words", usual=(20, math.inf), tolerable=(12, math.inf)),
    LabellingFunction(
        "unrepeated_words", usual=(15, math.inf), tolerable=(10, math.inf)
    ),
    LabellingFunction("unrepeated_share", usual=(0.15, 1), tolerable=(0.08, 1)),
    LabellingFunction("echo_share", usual=(0, 0.1), tolerable=(0, 0.25)),
    LabellingFunction("function_word_share", usual=(0.1, 0.55), tolerable=(0.04, 0.7)),
    LabellingFunction("plain_word_share", usual=(0.65, 0.99), tolerable=(0.55, 1)),
    LabellingFunction("lower_case_share", usual=(0.55, 1), tolerable=(0.45, 1)),
    LabellingFunction("repeated_share", usual=(0, 0.2), tolerable=(0, 0.4)),
    LabellingFunction("symbols_per_word", usual=(0, 0.03), tolerable=(0, 0.1)),
    LabellingFunction("letter_share", usual=(0.9, 1), tolerable=(0.87, 1)),
    LabellingFunction("capital_share", usual=(0, 0.1), tolerable=(0, 0.25)),
    LabellingFunction("word_length", usual=(3.5, 9), tolerable=(3, 12)),
)

MEASURES_SCHEMA = ", ".join(
    f"{labeller.measure} double" for labeller in LABELLING_FUNCTIONS
)


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `MEASURES_SCHEMA` columns for each text. All are 0 for a text with no words."""
    words = Words.verbatim(texts)
    is_alnum = is_byte_in(words.data, ALPHANUMERIC)
    is_upper = is_byte_in(words.data, string.ascii_uppercase.encode())
    is_symbol = is_byte_in(words.data, b"!#$%&*<>^{|}~")
    is_function_word = np.isin(
        words.hashes, Words.verbatim(pa.array([FUNCTION_WORDS])).hashes
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.bounds).astype(float)

    word_bytes = sum_per_text(words.ends - words.starts)
    unrepeated = sum_per_text(~words.in_repeats(1))
    per_word = 1 / np.maximum(words.counts, 1)
    per_byte = 1 / np.maximum(word_bytes, 1)
    return {
        "words": words.counts.astype(float),
        "unrepeated_words": unrepeated,
        "unrepeated_share": unrepeated * per_word,
        "echo_share": sum_per_text(_repeats_recent_word(words)) * per_word,
        "function_word_share": sum_per_text(is_function_word) * per_word,
        "plain_word_share": sum_per_text(
            is_alnum[words.starts] & is_alnum[words.ends - 1]
        )
        * per_word,
        "lower_case_share": sum_per_text(
            is_alnum[words.starts] & ~is_upper[words.starts]
        )
        * per_word,
        "repeated_share": sum_per_text(words.in_repeats(3)) * per_word,
        "symbols_per_word": row_sums(is_symbol, words.byte_bounds) * per_word,
        "letter_share": row_sums(is_alnum, words.byte_bounds) * per_byte,
        "capital_share": row_sums(is_upper, words.byte_bounds) * per_byte,
        "word_length": word_bytes * per_word,
    }


def _repeats_recent_word(words: Words) -> np.ndarray:
    """Return a mask of words equal to either of the two preceding words in the same text."""
    positions = concat_ranges(0, words.counts)
    hashes = words.hashes
    return np.any(
        [(positions >= lag) & (hashes == np.roll(hashes, lag)) for lag in (1, 2)],
        axis=0,
    )
