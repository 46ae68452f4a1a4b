"""Gradient-boosted trees for binary classification, small enough to serialise with a task and score on executors.

The trees are oblivious (all nodes at a level share the same split), so scoring takes only a few array operations.
"""

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.label_model import sigmoid

_BINS = 32
_LEARNING_RATE = 0.5
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble with split ``columns`` and ``thresholds`` per tree and level, and leaf values per tree."""

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        bit_weights = 1 << np.arange(self.columns.shape[1])[::-1]
        leaf_ids = (features[:, self.columns] > self.thresholds) @ bit_weights
        return self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(axis=1)


def _split_points(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _find_best_split(
    bins: np.ndarray, leaf: np.ndarray, residuals: np.ndarray, hess: np.ndarray
) -> tuple[int, int]:
    """Return the column and bin that maximise the second-order split gain summed over all leaves."""
    shape = (leaf.max() + 1, bins.shape[1], _BINS)
    flat_indices = (
        (leaf[:, None] * shape[1] + np.arange(shape[1])) * _BINS + bins
    ).ravel()
    cum_resid, cum_hess = (
        np.bincount(flat_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hess)
    )
    left_gain = cum_resid**2 / (cum_hess + _L2_REGULARIZATION)
    right_gain = (cum_resid[..., -1:] - cum_resid) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _L2_REGULARIZATION
    )
    return divmod(int((left_gain + right_gain).sum(axis=0).argmax()), _BINS)


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 5
) -> BoostedTrees:
    """Fit the ensemble to 0/1 labels using logistic loss. Training is deterministic."""
    bin_edges = np.array([_split_points(column) for column in features.T])
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, features.T)
        ],
        axis=1,
    )
    model = BoostedTrees(
        np.zeros((trees, depth), int),
        np.zeros((trees, depth)),
        np.zeros((trees, 2**depth)),
    )
    margins = np.zeros(len(labels))
    for tree in range(trees):
        probs = sigmoid(margins)
        residuals = labels - probs
        hess = probs * (1 - probs)
        leaf = np.zeros(len(labels), int)
        for level in range(depth):
            column, split_bin = _find_best_split(bins, leaf, residuals, hess)
            model.columns[tree, level], model.thresholds[tree, level] = (
                column,
                bin_edges[column, split_bin],
            )
            leaf = 2 * leaf + (bins[:, column] > split_bin)
        leaf_values = np.bincount(leaf, residuals, 2**depth) / (
            np.bincount(leaf, hess, 2**depth) + _L2_REGULARIZATION
        )
        model.leaves[tree] = _LEARNING_RATE * leaf_values
        margins += model.leaves[tree, leaf]
    return model


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log-odds on held-out rows (Platt, 1999)."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefficients)
        hess = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + np.eye(2)
        coefficients += np.linalg.solve(hess, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])
