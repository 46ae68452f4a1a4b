"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document, and a label model estimates their accuracies from their
agreement. Its posterior labels train a linear scorer over hashed features, which also covers texts on which the
labelling functions abstain.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit, pmod, xxhash64

from shelfcast.llm.batches import map_rows, whole_text, with_struct_fields
from shelfcast.llm.frames import document_key
from shelfcast.llm.label_model import BAD, LabelModel, fit_label_model, sigmoid
from shelfcast.llm.quality_signals import FEATURE_BUCKETS, LABELLERS, TextProfiler

MAX_EXAMPLES = 10_000
MIN_SCORE = 0.5

_EPOCHS = 4
_MIN_STEPS = 10_000
_LEARNING_RATE = 1.0
_SEED = 42
_QUALITY_SCHEMA = "quality_score double, weak_label double, objections array<string>"


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model (``labels``) and the linear scorer's per-bucket ``weights`` and ``bias``."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def _make_vote_encoder() -> Callable[[str], bytes]:
    profiler = TextProfiler()
    return lambda text: bytes(profiler(text).votes())


def _decode_votes(encoded_votes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(encoded_votes), np.uint8).reshape(-1, len(LABELLERS))


def _make_example_builder() -> Callable[[str], list[tuple]]:
    profiler = TextProfiler()

    def build_examples(text: str) -> list[tuple]:
        profile = profiler(text)
        return (
            [(bytes(profile.votes()), *profile.features())]
            if len(profile.words)
            else []
        )

    return build_examples


def _sample_examples(docs: DataFrame, n_docs: int, max_examples: int) -> pa.Table:
    """Return ``votes``, ``buckets`` and ``values`` for a deterministic sample of up to ``max_examples`` documents."""
    schema = "array<struct<votes: binary, buckets: array<short>, values: array<float>>>"
    hashed_docs = docs.select(
        xxhash64(document_key()).alias("ticket"), whole_text().alias("text")
    )
    sampled_docs = hashed_docs.filter(
        pmod("ticket", lit(max(n_docs, 1))) < max_examples
    ).distinct()
    examples = sampled_docs.select(
        "ticket", inline(map_rows(_make_example_builder, schema, "text"))
    )
    return examples.orderBy("ticket", "votes", "buckets").limit(max_examples).toArrow()


def _fit_scorer(examples: pa.Table, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit logistic regression to soft targets using SGD with linear learning rate decay."""
    rows = [
        (buckets.values.to_numpy(), values.values.to_numpy())
        for buckets, values in zip(examples["buckets"], examples["values"])
    ]
    weights, bias = np.zeros(FEATURE_BUCKETS), 0.0
    n_steps = max(_EPOCHS * len(rows), _MIN_STEPS) if rows else 0
    for step, sample_idx in enumerate(
        np.random.default_rng(_SEED).permutation(n_steps).tolist()
    ):
        buckets, values = rows[sample_idx % len(rows)]
        error = (
            sigmoid(weights[buckets] @ values + bias) - targets[sample_idx % len(rows)]
        )
        update = _LEARNING_RATE * (1 - step / n_steps) * error
        np.subtract.at(weights, buckets, update * values)
        bias -= update
    return weights, float(bias)


def train_quality_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit the label model on the votes of all documents, and the scorer on at most ``max_examples`` of them.

    For the label model, only the count of each vote pattern is collected to the driver (at most 3**10 rows).
    """
    doc_votes = docs.select(
        map_rows(_make_vote_encoder, "binary", whole_text()).alias("votes")
    )
    patterns = sorted(doc_votes.groupBy("votes").count().collect())
    counts = np.array([count for _, count in patterns], np.int64)
    label_model = fit_label_model(
        _decode_votes([votes for votes, _ in patterns]), counts
    )
    examples = _sample_examples(docs, int(counts.sum()), max_examples)
    return QualityModel(
        label_model,
        *_fit_scorer(
            examples,
            label_model.posterior(_decode_votes(examples["votes"].to_pylist())),
        ),
    )


def _make_scorer(model: QualityModel) -> Callable[[str], tuple]:
    profiler = TextProfiler()

    def score_text(text: str) -> tuple:
        profile = profiler(text)
        if not len(profile.words):
            return 0.0, 0.0, ["no_words"]
        votes, (buckets, values) = profile.votes(), profile.features()
        failed_checks = [
            labeller.measure for labeller, vote in zip(LABELLERS, votes) if vote == BAD
        ]
        score = sigmoid(model.weights[buckets] @ values + model.bias)
        return (
            float(score),
            float(model.labels.posterior(np.array(votes))),
            failed_checks,
        )

    return score_text


def _predict_quality(model: QualityModel) -> Column:
    return map_rows(partial(_make_scorer, model), _QUALITY_SCHEMA, whole_text())


def with_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and a ``keep`` flag that is true when the score is at least ``min_score``.

    Also add ``weak_label``, the label model's posterior probability, and ``objections``, the labelling functions
    that voted ``BAD``. Null texts and texts with no words score 0.
    """
    return with_struct_fields(
        docs, _predict_quality(model), _QUALITY_SCHEMA
    ).withColumn("keep", col("quality_score") >= min_score)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the rows that ``with_quality`` would flag as ``keep``, without adding columns."""
    return docs.filter(_predict_quality(model)["quality_score"] >= min_score)
