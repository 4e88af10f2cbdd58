"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the corpus
tables. Every stage except the last returns the columns of `documents`.

All stages process texts of any length without truncation, ignore extra columns regardless of name,
and return no rows for empty input. Rows with a null `doc_id` are dropped, and the rest are
deduplicated by `doc_id`, keeping the text that sorts last. A null `lang` or `source` is preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from dewpoint.llm.decontamination import drop_contaminated
from dewpoint.llm.line_frequency import remove_boilerplate
from dewpoint.llm.near_dedup import drop_near_duplicates
from dewpoint.llm.packing import pack_documents
from dewpoint.llm.pii import PiiModel
from dewpoint.llm.queries import (
    END_OF_DOCUMENT,
    read_documents,
    read_table,
    tokenizer_file,
)
from dewpoint.sources.scratch import materialize_to_parquet

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that fail the quality rules.

    Null and empty texts are dropped. Null sources count as one host, and `n_chars` is recomputed.
    """
    return _recompute_n_chars(remove_boilerplate(docs.select(*COLUMNS)))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest `doc_id` in each group.

    Null, empty and blank texts form one group. Retained rows are unchanged.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and empty texts are retained, and an empty benchmark matches nothing. Retained rows are
    unchanged.
    """
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholder tags.

    All documents are retained and `n_chars` is recomputed. A null text stays null and gets a null
    `n_chars`.
    """
    return _recompute_n_chars(
        PiiModel.from_invented_examples(spark).redact(docs.select(*COLUMNS))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments packed into 2048-token sequences.

    A null or empty text yields one segment containing only the end-of-document token.
    """
    segments = pack_documents(
        docs, tokenizer_file(), END_OF_DOCUMENT, sequence_length=2048
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
