"""PII candidate classification with boosted trees, calibrated and thresholded on a holdout set."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from shelfcast.llm.label_model import sigmoid
from shelfcast.llm.pii.boosting import BoostedTrees, fit_boosted_trees, fit_calibration
from shelfcast.llm.pii.candidates import (
    MODEL_KINDS,
    Candidate,
    extract_features,
    generate_candidates,
)
from shelfcast.llm.pii.examples import Example, generate_synthetic_examples
from shelfcast.llm.pii.formats import Span, find_format_spans

MAX_EXAMPLES = 3000

_HOLDOUT_INTERVAL = 4
_CANDIDATE_BATCH_SIZE = 4096

# Cost of a false negative (missed PII) relative to a false positive (unnecessary redaction).
_FALSE_NEGATIVE_COST = 2


@dataclass(frozen=True)
class SpanModel:
    """A PII span classifier: boosted trees, margin calibration parameters and per-kind redaction thresholds."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, text: str, candidates: list[Candidate]) -> np.ndarray:
        """Return the probability that each candidate is PII with exactly its offsets and kind.

        ``candidates`` must not be empty.
        """
        features = np.array(
            [extract_features(text, candidate) for candidate in candidates], float
        )
        return sigmoid(self.slope * self.trees.margins(features) + self.intercept)

    def find(self, text: str) -> list[Span]:
        """Return fixed-format spans followed by model spans, each ordered by kind and start offset.

        Overlapping candidates are resolved by highest probability. Candidates fully covered by fixed-format spans
        are skipped, and a fragment of a secret never replaces the full secret.
        """
        format_spans = find_format_spans(text)
        covered = np.zeros(len(text), bool)
        for span in format_spans:
            covered[span.start : span.end] = True
        uncovered = (
            c for c in generate_candidates(text) if not covered[c.start : c.end].all()
        )
        accepted = []
        while candidates := list(islice(uncovered, _CANDIDATE_BATCH_SIZE)):
            for candidate, probability in zip(
                candidates, self.probabilities(text, candidates).tolist()
            ):
                if probability >= self.thresholds[candidate.kind]:
                    accepted.append(
                        Span(
                            candidate.kind, candidate.start, candidate.end, probability
                        )
                    )
        occupied = np.zeros(len(text), bool)
        model_spans = []
        for span in sorted(
            _drop_secret_fragments(accepted),
            key=lambda span: (-span.probability, span.start - span.end, span),
        ):
            if not occupied[span.start : span.end].any():
                occupied[span.start : span.end] = True
                model_spans.append(span)
        return format_spans + sorted(model_spans)


def _drop_secret_fragments(spans: list[Span]) -> Iterator[Span]:
    """Filter out spans that are contained in a secret span and end before it does."""
    secret_end = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end >= secret_end:
            yield span
            if span.kind == "secret":
                secret_end = span.end


def _min_cost_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold that minimizes misclassification cost.

    Ties go to the threshold closest to the theoretical optimum for calibrated probabilities.
    """

    def cost(threshold: float) -> tuple[int, float]:
        redacted = probabilities >= threshold
        error_cost = _FALSE_NEGATIVE_COST * np.sum(labels & ~redacted) + np.sum(
            redacted & ~labels
        )
        return error_cost, abs(threshold - 1 / (1 + _FALSE_NEGATIVE_COST))

    return min((percent / 100 for percent in range(20, 85, 5)), key=cost)


def train_span_model(
    examples: Iterable[Example] | None = None, max_examples: int = MAX_EXAMPLES
) -> SpanModel:
    """Train on the first ``max_examples`` annotated texts (synthetic by default), holding out every fourth."""
    rows = []
    examples = (
        generate_synthetic_examples(max_examples) if examples is None else examples
    )
    for example_idx, (text, spans) in enumerate(islice(examples, max_examples)):
        true_spans = {tuple(span[:3]) for span in spans}
        for candidate in generate_candidates(text):
            is_pii = (candidate.kind, candidate.start, candidate.end) in true_spans
            rows.append(
                (
                    extract_features(text, candidate),
                    is_pii,
                    candidate.kind,
                    example_idx % _HOLDOUT_INTERVAL == 0,
                )
            )
    if len({(is_pii, is_held_out) for _, is_pii, _, is_held_out in rows}) < 4:
        raise ValueError(
            "both the training and the held-out examples need personal data and look-alikes"
        )
    features, labels, kinds, holdout_mask = map(np.array, zip(*rows))
    trees = fit_boosted_trees(features[~holdout_mask], labels[~holdout_mask])
    margins, labels, kinds = (
        trees.margins(features[holdout_mask]),
        labels[holdout_mask],
        kinds[holdout_mask],
    )
    slope, intercept = fit_calibration(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _min_cost_threshold(probs[kinds == kind], labels[kinds == kind])
        for kind in MODEL_KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)
