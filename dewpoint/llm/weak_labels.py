"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates each one's
accuracy from their agreement across the whole corpus (Dawid and Skene, Applied Statistics 1979).
The posterior labels then train a linear scorer on hashed word features, which generalises
beyond the heuristics' thresholds (Ratner et al., "Data programming", NeurIPS 2016).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, xxhash64

from dewpoint.llm.arrays import (
    sizes_to_offsets,
    combine,
    mix64,
    row_indices,
    row_sums,
    to_struct_list_array,
)
from dewpoint.llm.corpus import documents, map_chunks
from dewpoint.llm.labellers import (
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    MEASURES_SCHEMA,
    LabellingFunction,
    measure_texts,
)
from dewpoint.llm.logistic import fit_logistic, sigmoid
from dewpoint.llm.words import Words
from dewpoint.operators.lookup import lookup
from dewpoint.sources.scratch import temporary_tables

_FEATURE_BITS = 18
_L2_PENALTY = 0.02
_MAX_EM_STEPS = 200

# Map each byte to its word-shape class: uppercase, other letter, digit, or the byte itself.
_LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[list(string.ascii_uppercase.encode())] = ord("A")
_SHAPES[list(_LOWERCASE_BYTES)] = ord("a")
_SHAPES[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with class priors `prior[label]`, where label 0 is bad and 1 is good.

    `chances[label, labeller, vote]` is the probability of a vote given the true label.
    """

    prior: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model from the vote patterns in `votes` and their document `counts`."""
        one_hot_votes = np.eye(3)[votes]
        p_good = 0.25 ** (votes == BAD).sum(axis=1)
        for _ in range(_MAX_EM_STEPS):
            class_counts = np.stack((1 - p_good, p_good)) * counts
            # Pseudocounts encode the prior that a labeller is right more often than wrong.
            vote_counts = (
                np.einsum("tp,plv->tlv", class_counts, one_hot_votes)
                + 0.5
                + np.eye(3)[[BAD, GOOD], None]
            )
            prior = (class_counts.sum(axis=1) + 1) / (counts.sum() + 2)
            model = cls(prior, vote_counts / vote_counts.sum(axis=2, keepdims=True))
            p_good, previous_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, previous_p_good, atol=1e-7):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.prior[:, None, None] * self.chances
        return (joint[0, :, BAD] + joint[1, :, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(0, 2)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of `votes`."""
        log_ratios = np.log(self.chances[1] / self.chances[0])[
            np.arange(votes.shape[1]), votes
        ]
        return sigmoid(np.log(self.prior[1] / self.prior[0]) + log_ratios.sum(axis=1))


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted `label_model` and the `weights` of the linear scorer trained on its labels."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        sample_documents: int = 20_000,
        sample_words: int = 3_000_000,
    ) -> "QualityClassifier":
        """Fit the label model on all documents, and the scorer on a bounded sample of them.

        Documents are sampled by a hash of `doc_id`. The sample has at most `sample_documents`
        documents and, excluding the last document, at most `sample_words` words.
        """
        docs = documents(docs)
        text_metrics = map_chunks(
            docs,
            lambda chunk: {"doc_id": chunk["doc_id"], **measure_texts(chunk["text"])},
            f"doc_id long, {MEASURES_SCHEMA}",
        )
        votes_col = array(*(labeller.vote() for labeller in labellers)).alias("votes")
        with temporary_tables(docs.sparkSession) as stored:
            votes = stored(text_metrics.select("doc_id", "words", votes_col))
            patterns = votes.groupBy("votes").count().orderBy("votes").toArrow()
            candidates = (
                votes.orderBy(xxhash64("doc_id")).limit(sample_documents).toArrow()
            )
        shape = (-1, len(labellers))
        model = LabelModel.fit(
            _flatten_to_numpy(patterns["votes"]).reshape(shape), patterns[1].to_numpy()
        )
        sample = candidates.filter(
            sizes_to_offsets(candidates["words"].to_numpy())[:-1] <= sample_words
        )
        sample = sample.sort_by("doc_id")
        targets = model.posterior(_flatten_to_numpy(sample["votes"]).reshape(shape))
        return cls(model, _train_scorer(docs, sample.select(["doc_id"]), targets))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return one row per document (see `corpus.documents`): `doc_id`, `score` and `kept`.

        `score` is the probability that the document is good, and `kept` is `score >= threshold`.
        Null or empty text scores 0, text is never truncated, and empty input returns no rows.
        """
        score_chunk = partial(
            _score_chunk, weights=docs.sparkSession.sparkContext.broadcast(self.weights)
        )
        scores = map_chunks(documents(docs), score_chunk, "doc_id long, score double")
        return scores.withColumn("kept", col("score") >= threshold)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _train_scorer(docs: DataFrame, sample: pa.Table, targets: np.ndarray) -> np.ndarray:
    """Fit the weights on the documents in `sample`; `targets` must be ordered by `doc_id`."""
    sample_ids = docs.sparkSession.createDataFrame(sample)
    examples = lookup(docs, sample_ids, ["doc_id"], "left_semi", table_rows=len(sample))
    schema = "doc_id long, features array<struct<slot: int, value: float>>"
    matrix = (
        map_chunks(examples, _extract_sparse_features, schema)
        .toArrow()
        .sort_by("doc_id")
    )
    features = matrix["features"].combine_chunks()
    slots, values = (field.to_numpy() for field in features.flatten().flatten())
    sizes, slots = features.value_lengths().to_numpy(), slots.astype(np.intp)
    offsets = sizes_to_offsets(sizes)
    return fit_logistic(
        lambda weights: row_sums(weights[slots] * values, offsets),
        lambda errors: np.bincount(
            slots, np.repeat(errors, sizes) * values, 1 << _FEATURE_BITS
        ),
        targets,
        penalty=_L2_PENALTY,
        steps=40,
    )


def _hash_features(words: Words) -> np.ndarray:
    """Return four hashed features per word; a text's feature vector is the mean over its words.

    The features are the word itself, the shapes of the word and its predecessor, whether it is part
    of a trigram repeated in the text, and the order of magnitude of the text's length.
    """
    second = np.minimum(words.starts + 1, words.ends - 1)
    first, second, last = (
        _SHAPES[words.data[idx]] for idx in (words.starts, second, words.ends - 1)
    )
    shapes = first << 16 | second << 8 | last
    previous_shapes = np.roll(shapes, 1)
    previous_shapes[words.bounds[:-1][words.counts > 0]] = 0
    magnitudes = np.repeat(np.frexp(words.counts)[1], words.counts)
    features = (
        words.hashes,
        shapes << 24 | previous_shapes,
        words.in_repeats(3),
        magnitudes,
    )
    hashed = [
        combine(mix64(values.astype(np.uint64)), salt)
        for salt, values in enumerate(features)
    ]
    return (np.stack(hashed) >> 64 - _FEATURE_BITS).view(np.int64)


def _extract_sparse_features(chunk: pa.RecordBatch) -> dict:
    words = Words.verbatim(chunk["text"])
    flat_idx = row_indices(words.counts) << _FEATURE_BITS | _hash_features(words)
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    rows, slots = np.divmod(flat_idx, 1 << _FEATURE_BITS)
    features = to_struct_list_array(
        np.searchsorted(rows, np.arange(len(chunk) + 1)),
        slot=slots.astype(np.int32),
        value=(counts / words.counts[rows]).astype(np.float32),
    )
    return {"doc_id": chunk["doc_id"], "features": features}


def _score_chunk(chunk: pa.RecordBatch, weights: Broadcast) -> dict:
    words = Words.verbatim(chunk["text"])
    totals = row_sums(weights.value[_hash_features(words)].sum(axis=0), words.bounds)
    scores = sigmoid(totals / np.maximum(words.counts, 1)) * (words.counts > 0)
    return {"doc_id": chunk["doc_id"], "score": scores}
