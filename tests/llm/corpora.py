"""Small test corpora. All texts are synthetic."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tests.llm.brute_force import Texts

_VOCABULARY_RNG = random.Random(0)
_VOCABULARY = [
    "".join(
        _VOCABULARY_RNG.choices(
            string.ascii_lowercase + "éü", k=_VOCABULARY_RNG.randint(3, 9)
        )
    )
    for _ in range(3000)
]
_FUNCTION_WORDS = ["the", "of", "and", "to", "in"]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "bucket key count row kept score spans words host content class_id contaminated removed_lines "
    "n_words position start length offset toxic item_id part ids _salt"
).split()

LONG_ID, EXTREME_IDS = 9, (-(2**63), 2**63 - 1)


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate random ten-word sentences. Different seeds have almost no phrase overlap."""
    rng = random.Random(seed)
    words = [
        rng.choice(_VOCABULARY if pos % 4 else _FUNCTION_WORDS)
        for pos in range(n_words)
    ]
    return " ".join(
        f"{' '.join(words[pos : pos + 10]).capitalize()}."
        for pos in range(0, n_words, 10)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def table(spark: SparkSession, texts: Texts | list[tuple], sources=None) -> DataFrame:
    """Create a documents DataFrame with three partitions."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(sources or [None] * len(rows), pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


EDGE_CASE_TEXTS: Texts = {
    EXTREME_IDS[0]: generate_text(1),
    0: None,
    1: "",
    2: " \t\r\n\v\f",
    3: "one",
    4: generate_text(2),
    5: f"{generate_text(3)}\n\n{generate_text(3)}\r\n{generate_text(3)}\n",
    6: "零 一　二 三 \x00 🙂 é ǅ İ " * 20,
    7: "a" * 70_000,
    8: "la " * 3000,
    LONG_ID: f"{generate_text(4, 90_000)} {generate_text(2)}",
    EXTREME_IDS[1]: generate_text(1),
}


def create_edge_case_df(
    spark: SparkSession, texts: Texts = EDGE_CASE_TEXTS
) -> DataFrame:
    """Create a DataFrame of the texts plus extra columns, duplicate rows and IDs, and a null ID."""
    dirty_rows = [
        (4, texts[4]),
        (4, "A lesser text"),
        (4, None),
        (0, None),
        (None, generate_text(2)),
    ]
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "row.text": expr("map(1, 2)")
    }
    return table(spark, [*texts.items(), *dirty_rows]).withColumns(extra_columns)
