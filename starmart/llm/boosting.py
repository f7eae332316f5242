"""Gradient-boosted decision trees for binary classification.

The trees are oblivious: all nodes on a level share the same split. Evaluating one takes a few
vectorized comparisons and a table lookup, so NumPy can score millions of rows per second in the
same task that parsed them.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from starmart.llm.networks import sigmoid

_BINS = 16
_ROWS_PER_TREE = 2000
_LEAF_L2_PENALTY = 2.0


class Tree(NamedTuple):
    """An oblivious tree with one (feature, threshold) split per level and one value per leaf."""

    tests: list[tuple[int, float]]
    values: np.ndarray

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return each example's leaf index, whose bits encode the split outcomes."""
        leaves = np.zeros(features.shape[1], np.uint8)
        for feature, threshold in self.tests:
            leaves += leaves + (features[feature] > threshold)
        return leaves


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose outputs sum to log odds. Input matrices have one row per feature."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 100,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> Self:
        """Fit the ensemble by Newton boosting on the logistic loss. ``depth`` must be at most 8.

        Splits are chosen on a sample weighted towards large residuals, while leaf values are
        fitted on all examples. Empty input gives an empty ensemble.
        """
        if not len(labels):
            return cls([])
        rng = np.random.default_rng(0)
        edges = np.array([_compute_bin_edges(values) for values in features])
        binned = np.array(
            [row.searchsorted(values) for row, values in zip(edges, features)], "u1"
        )
        trees, logits = [], np.zeros(len(labels))
        for _ in range(n_trees):
            predicted = sigmoid(logits)
            residuals, hessians = labels - predicted, predicted * (1 - predicted)
            p_sample = np.minimum(
                np.abs(residuals) * _ROWS_PER_TREE / np.abs(residuals).sum(), 1
            )
            sample_idx = np.flatnonzero(rng.random(len(labels)) < p_sample)
            sample = (
                values[sample_idx] / p_sample[sample_idx]
                for values in (residuals, hessians)
            )
            splits = _find_best_splits(binned[:, sample_idx], *sample, depth)
            tree = Tree(
                [(row, edges[row, edge]) for row, edge in splits], np.zeros(2**depth)
            )
            leaves = tree.leaves(features)
            sums = [
                np.bincount(leaves, values, 2**depth)
                for values in (residuals, hessians)
            ]
            tree.values[:] = learning_rate * sums[0] / (sums[1] + _LEAF_L2_PENALTY)
            logits += tree.values[leaves]
            trees.append(tree)
        return cls(trees)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each example."""
        values = (tree.values.take(tree.leaves(features)) for tree in self.trees)
        return sum(values, np.zeros(features.shape[1]))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the minimum and quantiles of the larger values, so a rare flag gets its own bin."""
    above_min = np.sort(values[values > values.min()])
    sorted_values = np.r_[values.min(), above_min]
    return sorted_values[np.arange(_BINS - 1) * len(sorted_values) // (_BINS - 1)]


def _find_best_splits(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """Greedily choose the feature and upper bin edge with the highest split gain at each level."""
    n_features, n_examples = binned.shape
    bin_offsets = binned.astype(np.intp) * n_features + np.arange(n_features)[:, None]
    weights = [np.tile(values, n_features) for values in (residuals, hessians)]
    leaves, splits = np.zeros(n_examples, np.intp), []
    for level in range(depth):
        shape = (2**level, _BINS, n_features)
        histogram_idx = (bin_offsets + leaves * _BINS * n_features).ravel()
        cum_res, cum_hess = (
            np.bincount(histogram_idx, values, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=1)
            for values in weights
        )
        gain = cum_res**2 / (cum_hess + _LEAF_L2_PENALTY)
        gain += (cum_res[:, -1:] - cum_res) ** 2 / (
            cum_hess[:, -1:] - cum_hess + _LEAF_L2_PENALTY
        )
        edge, feature = divmod(int(gain.sum(axis=0)[:-1].argmax()), n_features)
        leaves = 2 * leaves + (binned[feature] > edge)
        splits.append((feature, edge))
    return splits
