"""Gradient-boosted trees for binary classification, fit on a bounded sample and run on executors.

Split gains and leaf weights follow Chen and Guestrin (KDD 2016). Trees are oblivious, as in
Prokhorenkova et al. (NeurIPS 2018): all nodes at the same depth share a split, so evaluating a tree
takes a few comparisons and a leaf lookup.
"""

from dataclasses import dataclass

import numpy as np

from dewpoint.llm.logistic import sigmoid

_BINS = 32
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious decision trees.

    At each depth, tree `t` tests whether feature `features[t, depth]` exceeds `cuts[t, depth]`.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Minimize logistic loss on the feature matrix `samples` and its 0/1 `labels`."""
        bin_edges = np.quantile(
            samples, np.linspace(0, 1, _BINS), axis=0, method="lower"
        ).T
        binned = [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T)
        ]
        model = cls(
            np.zeros((num_trees, depth), int),
            np.zeros((num_trees, depth)),
            np.zeros((num_trees, 1 << depth)),
        )
        margins = np.zeros(len(samples))
        for tree in range(num_trees):
            probs, nodes = sigmoid(margins), np.zeros(len(samples), int)
            residuals, hessians = labels - probs, probs * (1 - probs)
            for level in range(depth):
                gains = [
                    _split_gains(nodes * _BINS + bins, residuals, hessians, level)
                    for bins in binned
                ]
                feature, split_bin = divmod(np.argmax(gains), _BINS)
                model.features[tree, level], model.cuts[tree, level] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                nodes |= (samples[:, feature] > bin_edges[feature, split_bin]) << level
            residual_sums, hessian_sums = (
                np.bincount(nodes, x, 1 << depth) for x in (residuals, hessians)
            )
            model.leaves[tree] = (
                learning_rate * residual_sums / (hessian_sums + _LEAF_PENALTY)
            )
            margins += model.leaves[tree, nodes]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each sample."""
        nodes = (samples[:, self.features] > self.cuts) @ (
            1 << np.arange(self.cuts.shape[1])
        )
        return self.leaves[np.arange(len(self.leaves)), nodes].sum(axis=1)


def _split_gains(
    node_bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, level: int
) -> np.ndarray:
    """Return the gain from splitting after each bin of one feature, summed over all nodes."""
    cum_residual, cum_hessian = (
        np.bincount(node_bins, values, _BINS << level).reshape(-1, _BINS).cumsum(axis=1)
        for values in (residuals, hessians)
    )
    child_sums = (
        (cum_residual, cum_hessian),
        (cum_residual[:, -1:] - cum_residual, cum_hessian[:, -1:] - cum_hessian),
    )
    return sum(
        residual**2 / (hessian + _LEAF_PENALTY) for residual, hessian in child_sums
    ).sum(axis=0)
