"""Scan documents for license notices using only built-in Spark functions.

Each text is split into overlapping windows of shingles (word bigrams). MinHash LSH retrieves the
templates with a similar window and gives their expected start position in the text. Candidates are
then verified by exact containment: the fraction of the template's shingles found in that passage.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    zip_with,
)

from dewpoint.functions.reuse import select_once
from dewpoint.llm.corpus import documents
from dewpoint.llm.license_texts import NOTICES
from dewpoint.operators.lookup import lookup
from dewpoint.sources.scratch import materialize_to_parquet, temporary_tables


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding settings.

    A window of `width` shingles starts every `stride` shingles. Its signature has `bands` bands
    of `rows` MinHash values each.
    """

    width: int
    stride: int
    rows: int
    bands: int

    def collision_probability(self, num_shingles: int, containment: float) -> float:
        """Return a lower bound on the probability of retrieving a template copy at `containment`.

        Among the copy's disjoint windows, at least one has no more than the average number of
        altered shingles. Every template window is indexed, including the corresponding one.
        """
        disjoint_windows = (num_shingles - self.stride + 1) // self.width
        if disjoint_windows < 1:
            return 0.0
        num_altered = (
            math.floor(num_shingles * (1 - containment) + 1e-9) // disjoint_windows
        )
        jaccard = max(0, self.width - num_altered) / (self.width + num_altered)
        return 1 - (1 - jaccard**self.rows) ** self.bands


# Wide windows avoid matching common phrases. Narrow windows are the fallback for short notices.
BANDING_CONFIGS = (
    BandingConfig(width=12, stride=8, rows=3, bands=30),
    BandingConfig(2, 1, rows=6, bands=1),
)


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    min_probability: float = 0.999,
) -> DataFrame:
    """Scan all documents for `notices`, a mapping from each license to its templates.

    Each template uses the first of `BANDING_CONFIGS` that retrieves it with `min_probability`.
    Raises `ValueError` if none does, e.g. for a template of fewer than three words. Words are
    case-insensitive runs of letters and digits. A match is dropped if a better match covers all
    its shingles, so a notice is not also reported as other versions of the same license.

    Returns one row per document (see `corpus.documents`) and detected license: `doc_id`, `license`,
    the highest `containment`, and the `first_word` of that match, with ties broken by earliest
    position. Null or empty texts match nothing, texts are never truncated, and an empty input
    produces no rows.
    """
    docs = documents(docs)
    with temporary_tables(docs.sparkSession) as materialize:
        templates = materialize(_build_templates(docs.sparkSession, notices))
        index = materialize(_index(templates, min_containment, min_probability))
        buckets = _compute_lsh_buckets(
            docs.select("doc_id", _words_column()), BANDING_CONFIGS
        )
        aligned_start = (col("position") - col("offset")).alias("aligned")
        candidates = lookup(buckets, index, ["bucket"]).select(
            "doc_id", "template", "size", aligned_start
        )
        matches = _verify_candidates(
            docs, materialize(candidates.distinct()), templates
        )
        return materialize_to_parquet(
            _select_best_matches(matches.filter(col("containment") >= min_containment))
        )


def _words_column() -> Column:
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    return select_once(words).alias("words")


def _map_bigrams(words: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Apply `combine` to each pair of consecutive words."""
    count = greatest(size(words) - 1, lit(0))
    return zip_with(F.slice(words, 1, count), F.slice(words, 2, count), combine)


def _shingles(words: Column) -> Column:
    return _map_bigrams(words, lambda left, right: concat_ws(" ", left, right))


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    entries = [(name, text) for name, texts in notices.items() for text in texts]
    if not entries:
        raise ValueError("there is no notice to look for")
    rows = array(
        *(
            struct(*map(lit, (template_id, *row)))
            for template_id, row in enumerate(entries)
        )
    )
    texts = spark.range(1).select(inline(rows).alias("template", "license", "text"))
    return texts.select("template", "license", _words_column()).withColumns(
        {"size": size("words") - 1, "shingles": array_distinct(_shingles(col("words")))}
    )


def _index(
    templates: DataFrame, min_containment: float, min_probability: float
) -> DataFrame:
    """Build the LSH index (`bucket, template, size, offset`) over every template window."""
    sizes, index_dfs = {
        row.size for row in templates.select("size").distinct().collect()
    }, []
    for banding in BANDING_CONFIGS:
        supported_sizes = {
            n
            for n in sizes
            if banding.collision_probability(n, min_containment) >= min_probability
        }
        selected = templates.filter(col("size").isin(supported_sizes)).select(
            "template", "size", "words"
        )
        index_dfs.append(
            _compute_lsh_buckets(
                selected, [BandingConfig(banding.width, 1, banding.rows, banding.bands)]
            )
        )
        sizes -= supported_sizes
    if sizes:
        raise ValueError(
            f"no banding reliably retrieves a notice of {min(sizes) + 1} words"
        )
    return reduce(DataFrame.union, index_dfs).withColumnRenamed("position", "offset")


def _compute_lsh_buckets(
    texts: DataFrame, bandings: Sequence[BandingConfig]
) -> DataFrame:
    """Explode `words` into one `position`, `bucket` row per window and band."""
    other_cols = [name for name in texts.columns if name != "words"]
    hashes = _map_bigrams(col("words"), lambda left, right: F.hash(left, right))
    texts = texts.select(*other_cols, select_once(hashes).alias("hashes"))

    def build_width_case(to_sql: Callable[[BandingConfig], str]) -> str:
        cases = " ".join(
            f"WHEN {banding.width} THEN {to_sql(banding)}" for banding in bandings
        )
        return f"CASE width {cases} END"

    # Codegen compiles the steps below into nested loops over a text's hashes without copying them.
    widths = [b.width for b in bandings]
    max_rows = max(b.rows for b in bandings)
    starts_sql = build_width_case(
        lambda banding: f"sequence(0, size(hashes) - width, {banding.stride})"
    )
    shingle_sql = "bigint(coalesce(get(hashes, position + {0}), 0)) AS shingle{0}"
    multipliers = inline(
        expr(build_width_case(partial(_hash_multipliers_sql, count=max_rows)))
    )
    return (
        texts.withColumn("width", explode(lit(widths)))
        .filter("size(hashes) >= width")
        .selectExpr("*", f"explode({starts_sql}) AS position")
        .selectExpr(
            *other_cols,
            "position",
            "width",
            *map(shingle_sql.format, range(max(widths))),
        )
        .select("*", multipliers.alias(*(f"factor{row}" for row in range(max_rows))))
        .selectExpr(
            *other_cols,
            "position",
            f"coalesce({build_width_case(_band_hash_sql)}, 0) AS bucket",
        )
    )


def _hash_multipliers_sql(banding: BandingConfig, count: int) -> str:
    """Build SQL for `count` odd multipliers per band, each of which permutes the 32-bit hashes."""
    rngs = map(random.Random, range(banding.bands))
    bands = (
        ", ".join(f"{rng.getrandbits(32) | 1}L" for _ in range(count)) for rng in rngs
    )
    return f"array({', '.join(f'struct({band})' for band in bands)})"


def _band_hash_sql(banding: BandingConfig) -> str:
    """Build SQL that hashes a band's MinHash values."""

    def minhash_sql(row: int) -> str:
        permuted = (
            f"(shingle{i} * factor{row}) & {2**32 - 1}" for i in range(banding.width)
        )
        return f"least({', '.join(permuted)})"

    return f"xxhash64({', '.join(map(minhash_sql, range(banding.rows)))})"


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, templates: DataFrame
) -> DataFrame:
    """Compute each template's containment in its aligned passage, padded by 1/8 on each side."""

    def extract_passage(candidate: Column) -> Column:
        padding = (candidate["size"] / 8).cast("int")
        start = greatest(candidate.aligned - padding, lit(0))
        words = F.slice("words", start + 1, candidate["size"] + 1 + 2 * padding)
        return struct(candidate.template, start, _shingles(words))

    candidate_list = collect_list(struct("template", "size", "aligned")).alias(
        "candidates"
    )
    by_doc = candidates.groupBy("doc_id").agg(candidate_list)
    candidate_docs = lookup(
        docs, by_doc.select("doc_id"), ["doc_id"], "left_semi"
    ).join(by_doc, "doc_id")
    passages = candidate_docs.select("doc_id", "candidates", _words_column()).select(
        "doc_id",
        inline(transform("candidates", extract_passage)).alias(
            "template", "start", "passage"
        ),
    )
    joined = lookup(
        passages, templates.select("template", "license", "shingles"), ["template"]
    )
    shared_shingles = select_once(array_intersect("shingles", "passage"))
    return joined.withColumn("shared", shared_shingles).select(
        "doc_id",
        "template",
        "license",
        (size("shared") / size("shingles")).alias("containment"),
        expr("start + array_position(passage, get(shared, 0)) - 1 AS first_word"),
        "shared",
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select the best match per document and license, excluding those subsumed by a better one.

    Only the best match for each template in a document is compared.
    """
    match = struct(
        "containment", (-col("first_word")).alias("early"), "license", "shared"
    )
    best_per_template = matches.groupBy("doc_id", "template").agg(
        F.max(match).alias("match")
    )
    by_doc = best_per_template.groupBy("doc_id").agg(
        collect_list("match").alias("rivals")
    )

    def rank_key(match: Column) -> Column:
        return struct(
            size(match.shared).alias("size"), match.containment.alias("containment")
        )

    def subsumes_match(other: Column) -> Column:
        covers = size(array_except("match.shared", other.shared)) == 0
        return covers & (rank_key(other) > rank_key(col("match")))

    filtered = by_doc.withColumn("match", explode("rivals")).filter(
        ~exists("rivals", subsumes_match)
    )
    best_per_license = filtered.groupBy("doc_id", "match.license").agg(
        F.max("match").alias("match")
    )
    return best_per_license.select(
        "doc_id",
        "license",
        "match.containment",
        (-col("match.early")).alias("first_word"),
    )
