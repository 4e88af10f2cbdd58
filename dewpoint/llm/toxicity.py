"""Score toxicity by comparing two interpolated Kneser-Ney models, one toxic and one non-toxic.

Each is a bigram model that backs off to the word's continuation probability, factored as
P(stem) * P(word | stem). Only n-grams that differ significantly between the classes keep their own
discounted counts. All other counts, and the discounted mass, go to a backoff distribution shared
by both classes. Rare n-grams therefore cancel out of the likelihood ratio instead of adding noise.

All training counts stay in Spark tables, and scoring joins against them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    octet_length,
    pmod,
    shiftright,
    tanh,
    when,
    zeroifnull,
)

from dewpoint.llm.arrays import combine, mix64, row_indices, row_sums, run_offsets
from dewpoint.llm.corpus import documents, map_chunks
from dewpoint.llm.exchange import Exchange, bucket_count, make_records, scatter
from dewpoint.llm.logistic import Calibration
from dewpoint.llm.words import BYTES_PER_WORD, Words, hash_slices
from dewpoint.operators.lookup import lookup, split_join
from dewpoint.sources.scratch import materialize_to_parquet, temporary_tables

# Column suffix 0 is the non-toxic class, and suffix 1 is the toxic class.
_CLASSES = (0, 1)
_BIGRAM_DTYPE = np.dtype(
    [("previous", "u4"), ("word", "i8"), ("n0", "i8"), ("n1", "i8")]
)
_STEM_LEVEL, _WORD_LEVEL, _PAIR_LEVEL = range(3)
_WILDCARD = -1

# A word id concatenates the hash of its stem (its first bytes) and the hash of the whole word.
_STEM_BYTES = 5
_HASH_BITS = 24

_FILTER_SIZE = 1 << 22


@dataclass(frozen=True)
class SmoothingConfig:
    """Thresholds for an n-gram to keep its own counts, and the `discount` subtracted from them.

    An n-gram must occur `min_count` times, be `min_ratio` times as frequent in one class as in the
    other, and raise the label log-likelihood by `min_evidence`. Bigrams need more evidence, because
    duplicated passages inflate bigram counts but not continuation counts.
    """

    discount: float = 0.75
    min_count: int = 3
    min_ratio: float = 4.0
    min_evidence: float = 8.0
    min_pair_evidence: float = 30.0


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    smoothing: SmoothingConfig = SmoothingConfig(),
    prior_pairs: int = 20,
) -> DataFrame:
    """Train on the documents in `labels` (`doc_id`, `toxic` 0 or 1), then score all documents.

    Returns one row per document (see `corpus.documents`): `doc_id`, `log_ratio` and `score`.
    `log_ratio` is the toxic minus the non-toxic log-likelihood of the text's distinct bigrams,
    divided by their count plus `prior_pairs`. `score` is the calibrated probability of toxicity.

    Null or empty text has ratio 0, text is never truncated, and empty input returns no rows. Null
    labels are ignored, and conflicting labels resolve to toxic. If fewer than two classes are
    labelled, all documents get the same score.
    """
    docs = documents(docs)
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    with temporary_tables(docs.sparkSession) as stored:
        valid_labels = stored(valid_labels)
        weights = _train(docs, valid_labels, smoothing, stored)
        ratios = materialize_to_parquet(_log_ratios(docs, weights, prior_pairs))
        calibration = _calibrate(ratios.join(valid_labels, "doc_id"))
    log_odds = calibration.slope * col("log_ratio") + calibration.intercept
    return ratios.withColumn("score", 0.5 + 0.5 * tanh(log_odds / 2))


def _train(
    docs: DataFrame,
    labels: DataFrame,
    smoothing: SmoothingConfig,
    stored: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return `key, weight` for every term that contributes to a bigram's log-likelihood ratio."""
    sizes = lookup(
        docs.select("doc_id", octet_length("text").alias("size")), labels, ["doc_id"]
    )
    estimated_words = (sizes.agg(F.sum("size")).first()[0] or 0) // BYTES_PER_WORD
    exchange = Exchange(_BIGRAM_DTYPE, bucket_count(docs.sparkSession, estimated_words))
    examples = lookup(docs, labels, ["doc_id"])
    packed_counts = scatter(
        examples, _labelled_bigrams, partial(_pack_bigram_counts, exchange=exchange)
    )
    aggregate = partial(_aggregate_bucket, min_count=smoothing.min_count)
    counts = stored(
        exchange.per_bucket(
            packed_counts, aggregate, "context long, event long, n0 long, n1 long"
        )
    )

    context_counts = counts.filter(col("event") == _WILDCARD)
    continuations = _sum_counts_by_key(
        counts.filter(col("context") == _WILDCARD), "event"
    )
    words = stored(continuations.withColumn("context", shiftright("event", _HASH_BITS)))
    stems = _sum_counts_by_key(words, "context").withColumns(
        {"event": col("context"), "context": lit(0)}
    )

    fit_level = partial(_interpolate, smoothing=smoothing, stored=stored)
    stems = fit_level(stems, stems, smoothing.min_evidence)
    words = fit_level(words, words, smoothing.min_evidence)
    stem_probs = stems.selectExpr("event AS context", "p0 AS stem0", "p1 AS stem1")
    lower = split_join(words, stem_probs, ["context"]).selectExpr(
        "event", "p0 * stem0 AS lower0", "p1 * stem1 AS lower1"
    )
    bigrams = counts.filter((col("context") != _WILDCARD) & (col("event") != _WILDCARD))
    bigrams = fit_level(
        bigrams, context_counts, smoothing.min_pair_evidence, lower=lower
    )

    levels = {_STEM_LEVEL: stems, _WORD_LEVEL: words, _PAIR_LEVEL: bigrams}
    terms = reduce(
        DataFrame.union, (_log_ratio_terms(df, level) for level, df in levels.items())
    )
    return stored(
        terms.mapInArrow(partial(map, _keyed_terms), "key long, weight double")
    )


def _distinct_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, previous word, word) for each text's distinct bigrams; 0 is the start token."""
    words = Words.folded(texts)
    hashes = words.hashes
    rows = row_indices(words.counts)
    stem_ends = np.minimum(words.ends, words.starts + _STEM_BYTES)
    stems = hash_slices(words.data, words.starts, stem_ends)
    word_ids = (
        stems >> 64 - _HASH_BITS << _HASH_BITS | hashes >> 64 - _HASH_BITS
    ).view(np.int64)
    previous = np.roll(hashes.astype(np.uint32), 1)
    previous[run_offsets(rows)[:-1]] = 0
    keys = combine(combine(hashes, previous), rows)
    order = np.argsort(keys)
    unique_idx = order[run_offsets(keys[order])[:-1]]
    return rows[unique_idx], previous[unique_idx], word_ids[unique_idx]


def _labelled_bigrams(chunk: pa.RecordBatch) -> np.ndarray:
    rows, previous, word = _distinct_bigrams(chunk["text"])
    toxic = chunk["toxic"].to_numpy().astype(np.int64)[rows]
    return make_records(previous=previous, word=word, n0=1 - toxic, n1=toxic)


def _sum_bigram_counts(pairs: np.ndarray) -> np.ndarray:
    pairs = pairs.take(np.argsort(combine(mix64(pairs["word"]), pairs["previous"])))
    offsets = run_offsets(pairs["previous"], pairs["word"])
    sums = pairs.take(offsets[:-1])
    sums["n0"], sums["n1"] = row_sums(pairs["n0"], offsets), row_sums(
        pairs["n1"], offsets
    )
    return sums


def _pack_bigram_counts(pairs: np.ndarray, exchange: Exchange) -> pa.Table:
    sums = _sum_bigram_counts(pairs)
    return exchange.pack(sums, combine(mix64(sums["word"]), sums["previous"]))


def _aggregate_bucket(sent: np.ndarray, min_count: int) -> pa.Table:
    """Return one bucket's frequent bigrams and its partial context and continuation counts."""
    sums = _sum_bigram_counts(sent)
    column_map = {"context": "previous", "event": "word", "n0": "n0", "n1": "n1"}
    bigrams = {name: sums[field].astype(np.int64) for name, field in column_map.items()}
    wildcards = np.full(len(sums), _WILDCARD)
    indicators = {name: np.minimum(bigrams[name], 1) for name in ("n0", "n1")}
    marginals = [
        pa.table(bigrams | overrides)
        .group_by(["context", "event"], use_threads=False)
        .aggregate([("n0", "sum"), ("n1", "sum")])
        .rename_columns(list(column_map))
        for overrides in ({"event": wildcards}, {"context": wildcards} | indicators)
    ]
    frequent = pa.table(bigrams).filter(bigrams["n0"] + bigrams["n1"] >= min_count)
    return pa.concat_tables([frequent, *marginals])


def _sum_counts_by_key(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(*(F.sum(f"n{c}").alias(f"n{c}") for c in _CLASSES))


def _interpolate(
    counts: DataFrame,
    all_counts: DataFrame,
    min_evidence: float,
    *,
    smoothing: SmoothingConfig,
    stored: Callable[[DataFrame], DataFrame],
    lower: DataFrame | None = None,
) -> DataFrame:
    """Estimate one level of both models: `p = own + backoff * lower` per `context` and `event`.

    Context totals are summed from `all_counts`. Without a `lower` level, both classes back off to
    their pooled leftover counts. With one, only significant events are returned.
    """
    totals = _sum_counts_by_key(all_counts, "context").toDF(
        "context", "total0", "total1"
    )
    df = split_join(counts, totals, ["context"])
    df = df.withColumn("telling", _is_significant(smoothing, min_evidence))
    if lower is not None:
        df = split_join(df.filter("telling"), lower, ["event"])
    for c in _CLASSES:
        discounted = greatest(col(f"n{c}") - smoothing.discount, lit(0.0))
        df = df.withColumn(f"own{c}", when(col("telling"), discounted).otherwise(0.0))

    retained_sums = [F.sum(f"own{c}").alias(f"spent{c}") for c in _CLASSES]
    df = split_join(df, df.groupBy("context").agg(*retained_sums), ["context"])
    if lower is None:
        pooled_prob = expr(
            "(n0 + n1 - own0 - own1) / (total0 + total1 - spent0 - spent1)"
        )
        df = df.withColumns({"lower0": pooled_prob, "lower1": pooled_prob})
    estimates = []
    for c in _CLASSES:
        total = greatest(f"total{c}", lit(1))
        backoff = 1 - col(f"spent{c}") / total
        p = col(f"own{c}") / total + backoff * col(f"lower{c}")
        estimates += [p.alias(f"p{c}"), backoff.alias(f"backoff{c}"), f"lower{c}"]
    return stored(df.select("context", "event", "telling", *estimates))


def _is_significant(smoothing: SmoothingConfig, min_evidence: float) -> Column:
    """Check whether an event's rate in its context differs significantly by class (a G-test)."""
    pooled_rate = expr("(n0 + n1) / (total0 + total1)")
    rates = [col(f"n{c}") / greatest(f"total{c}", lit(1)) for c in _CLASSES]
    evidence = sum(
        zeroifnull(col(f"n{c}") * log(rates[c] / pooled_rate)) for c in _CLASSES
    )
    return (
        (col("n0") + col("n1") >= smoothing.min_count)
        & (greatest(*rates) >= smoothing.min_ratio * least(*rates))
        & (evidence >= min_evidence)
    )


def _log_ratio_terms(estimates: DataFrame, level: int) -> DataFrame:
    """Return the per-context and per-event terms a level adds to the lower level's log ratio."""
    significant = estimates.filter("telling").withColumn("level", lit(level))
    context_terms = significant.groupBy(
        "level", "context", lit(_WILDCARD).alias("event")
    ).agg(F.max(expr("ln(backoff1 / backoff0)")).alias("weight"))
    event_weight = "ln(p1 / (backoff1 * lower1)) - ln(p0 / (backoff0 * lower0))"
    return context_terms.union(
        significant.selectExpr("level", "context", "event", event_weight)
    )


def _term_keys(
    level: np.ndarray | int, context: np.ndarray, event: np.ndarray | int
) -> np.ndarray:
    return combine(combine(mix64(context.astype(np.int64)), event), level).view(
        np.int64
    )


def _keyed_terms(terms: pa.RecordBatch) -> pa.RecordBatch:
    keys = _term_keys(
        *(terms[name].to_numpy() for name in ("level", "context", "event"))
    )
    return pa.record_batch({"key": keys, "weight": terms["weight"]})


def _log_ratios(docs: DataFrame, weights: DataFrame, prior_pairs: int) -> DataFrame:
    """Compute each text's log ratio. A fixed-size bitmap prunes most unknown terms pre-join."""
    slots = (
        weights.select(pmod("key", lit(_FILTER_SIZE)).cast("int")).distinct().toArrow()
    )
    bitmap = np.zeros(_FILTER_SIZE, bool)
    bitmap[slots[0].to_numpy()] = True
    extract_terms = partial(
        _extract_candidate_terms,
        occupied=docs.sparkSession.sparkContext.broadcast(bitmap),
    )
    terms = map_chunks(
        docs, extract_terms, "doc_id long, key long, times long, pairs long"
    )
    total = zeroifnull(F.sum(col("times") * col("weight")))
    ratio = total / greatest(F.max("pairs") + prior_pairs, lit(1))
    return (
        lookup(terms, weights, ["key"], "left")
        .groupBy("doc_id")
        .agg(ratio.alias("log_ratio"))
    )


def _extract_candidate_terms(chunk: pa.RecordBatch, occupied: Broadcast) -> dict:
    rows, previous, word = _distinct_bigrams(chunk["text"])
    stem = word >> _HASH_BITS
    bigram_counts = np.bincount(rows, minlength=len(chunk))
    keys = np.stack(
        [
            _term_keys(_STEM_LEVEL, np.zeros(1), stem),
            _term_keys(_WORD_LEVEL, stem, _WILDCARD),
            _term_keys(_WORD_LEVEL, stem, word),
            _term_keys(_PAIR_LEVEL, previous, _WILDCARD),
            _term_keys(_PAIR_LEVEL, previous, word),
        ]
    )
    is_candidate = occupied.value[keys & _FILTER_SIZE - 1]
    keys, rows = keys[is_candidate], np.broadcast_to(rows, keys.shape)[is_candidate]
    order = np.lexsort((keys, rows))
    offsets = run_offsets(rows[order], keys[order])
    unique_idx = order[offsets[:-1]]

    # The stem level's single context term applies to every bigram and guarantees a row per text.
    rows = np.concatenate((rows[unique_idx], np.arange(len(chunk))))
    return {
        "doc_id": chunk["doc_id"].take(rows),
        "key": np.concatenate(
            (keys[unique_idx], _term_keys(_STEM_LEVEL, np.zeros(len(chunk)), _WILDCARD))
        ),
        "times": np.concatenate((np.diff(offsets), bigram_counts)),
        "pairs": bigram_counts[rows],
    }


def _calibrate(examples: DataFrame) -> Calibration:
    """Fit the calibration on a histogram of all examples; the log scale keeps the bin count low."""
    bins = examples.groupBy(F.round("log_ratio", 3).alias("bin"), "toxic").count()
    histogram = bins.toArrow().sort_by([("bin", "ascending"), ("toxic", "ascending")])
    return Calibration.fit(*(column.to_numpy() for column in histogram.columns))
