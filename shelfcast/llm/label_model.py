"""Combine noisy labellers without ground truth, using expectation-maximisation (Dawid and Skene, 1979).

Each labeller has separate accuracies on bad and good documents; abstentions are treated as uninformative. Fitting
needs only the count of each vote pattern, which is a small table regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

BAD, GOOD, ABSTAIN = 0, 1, 2

# Prior pseudo-counts for votes on bad and good documents. They anchor the meaning of both classes when a corpus
# contains only one of them, and allow for rare kinds of low-quality document.
_PRIOR_VOTES = np.array([[0.6, 0.4], [0.01, 0.99]])
_PRIOR_SHARE = 0.003
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def _one_hot_votes(votes: np.ndarray) -> np.ndarray:
    return votes[..., None] == (BAD, GOOD)


@dataclass(frozen=True)
class LabelModel:
    """Class prior (``good_share``) and vote probabilities (``chances``) indexed by true class, labeller and vote."""

    good_share: float
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_ratios = _one_hot_votes(votes) * np.log(
            self.chances[GOOD] / self.chances[BAD]
        )
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + log_ratios.sum(axis=(-2, -1))
        )

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labeller, excluding abstentions."""
        return (
            self.good_share * self.chances[GOOD, :, GOOD]
            + (1 - self.good_share) * self.chances[BAD, :, BAD]
        )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit on distinct vote patterns and their ``counts``, initialising any pattern with a ``BAD`` vote as bad."""
    pseudo_count = max(_PRIOR_SHARE * counts.sum(), 1.0)
    p_good = (patterns != BAD).all(axis=1).astype(float)
    for _ in range(_MAX_ITERATIONS):
        weights = np.stack([1 - p_good, p_good]) * counts
        class_sizes = weights.sum(axis=1) + pseudo_count
        n_votes = (
            np.einsum("cp,plv->clv", weights, _one_hot_votes(patterns))
            + pseudo_count * _PRIOR_VOTES[:, None, :]
        )
        model = LabelModel(
            class_sizes[GOOD] / class_sizes.sum(),
            n_votes / n_votes.sum(axis=2, keepdims=True),
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model
