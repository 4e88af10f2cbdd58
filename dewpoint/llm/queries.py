"""Prebuilt queries with the signature `(spark, data_dir)` that run each operator on a full corpus.

`data_dir` must contain `documents.parquet`. Some queries also need `labels.parquet` or
`benchmark.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from dewpoint.llm.corpus import documents
from dewpoint.llm.decontamination import flag_contaminated
from dewpoint.llm.licenses import scan_licenses
from dewpoint.llm.line_frequency import evaluate_documents
from dewpoint.llm.near_dedup import near_duplicate_classes
from dewpoint.llm.packing import pack_documents
from dewpoint.llm.pii import PiiModel
from dewpoint.llm.pii_candidates import HIGH_CONFIDENCE_RECOGNIZERS
from dewpoint.llm.substring_dedup import remove_repeated_windows
from dewpoint.llm.suffix_dedup import remove_duplicate_bytes
from dewpoint.llm.toxicity import score_toxicity
from dewpoint.llm.weak_labels import QualityClassifier
from dewpoint.sources.tables import TableCatalog, repartition_if_small

END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(TableCatalog(spark, data_dir).path(name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    path = TableCatalog(spark, data_dir).path("documents")
    return repartition_if_small(spark.read.parquet(path), path)


def tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on the corpus's weak labels."""
    docs = read_documents(spark, data_dir)
    return QualityClassifier.fit(docs).score(docs)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document metrics and apply quality rules after removing per-source boilerplate."""
    return evaluate_documents(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out 20% of the labels to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return score_toxicity(read_documents(spark, data_dir), train_labels).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "log_ratio",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the high-confidence matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(
            F.filter(high_confidence_spans, lambda span: span.kind == kind)
        ).cast("long")

    high_confidence_spans = F.filter("spans", lambda span: span.certain)
    findings = PiiModel.from_invented_examples(spark).find(
        read_documents(spark, data_dir)
    )
    return findings.select(
        "doc_id",
        *(
            count_spans(recognizer.kind).alias(f"n_{recognizer.kind}")
            for recognizer in HIGH_CONFIDENCE_RECOGNIZERS
        ),
        sha2(format_spans(high_confidence_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def suffix_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and hash the remaining bytes."""
    return remove_duplicate_bytes(read_documents(spark, data_dir), window=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, with a checksum of each piece."""
    docs = read_documents(spark, data_dir)
    return pack_documents(
        docs, tokenizer_file(), END_OF_DOCUMENT, sequence_length=2048
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def substring_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 35-word sequences that occur more than once and hash the remaining text."""
    return remove_repeated_windows(read_documents(spark, data_dir), window=35).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses whose notices appear in each document."""
    docs = read_documents(spark, data_dir)
    matches = sort_array(collect_list(struct("license", "containment", "first_word")))
    matches_by_doc = scan_licenses(docs).groupBy("doc_id").agg(matches.alias("matches"))
    return (
        documents(docs)
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            zeroifnull(array_size("matches")).cast("long").alias("n_licenses"),
            concat_ws(",", "matches.license").alias("licenses"),
            "matches",
        )
    )


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item."""
    benchmark_items = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark_items)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_documents(spark, data_dir))
