"""Data-parallel LSTM training using local Adam updates and parameter averaging.

In each epoch, every task starts from the same state and runs mini-batch Adam over its own shard in a new
random order. The resulting weights and moments are then averaged, weighted by shard size (Zinkevich et al.
2010; McMahan et al. 2017). An epoch is a regular Spark job with no communication between tasks, so a failed
task can be retried and produces the same result.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, FloatType, LongType

from shelfcast.models.network import Network
from shelfcast.models.scalers import Scalers
from shelfcast.models.tasks import iter_mini_batches, sum_over_partitions
from shelfcast.models.training_set import TrainingSet
from shelfcast.operators.sequences import build_sequence_chunks
from shelfcast.schemas import struct_of

# Adam's published defaults (Kingma and Ba 2015).
_MOMENTUM_DECAY = 0.9
_VARIANCE_DECAY = 0.999
_EPSILON = 1e-8

_STATE_VECTORS = ("weights", "momentum", "variance")
STATE_SCHEMA = struct_of(
    **dict.fromkeys(_STATE_VECTORS, ArrayType(FloatType())),
    steps=LongType(),
    sequences_per_shard=LongType(),
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The defaults are for training from scratch."""

    epochs: int = 12
    batch_size: int = 256
    learning_rate: float = 1e-3
    dropout: float = 0.2
    seed: int = 42
    # Sequences each task trains on between averaging rounds. Too few slow down convergence; too many let the tasks'
    # weights drift apart. This affects the trained model, so a saved state keeps its original value.
    sequences_per_shard: int = 16_384


@dataclass(frozen=True, eq=False)
class TrainingState:
    """The state needed to resume training: weights, Adam moments, step count and shard size."""

    weights: np.ndarray
    momentum: np.ndarray
    variance: np.ndarray
    steps: int
    sequences_per_shard: int

    @classmethod
    def starting_from(
        cls, weights: np.ndarray, settings: TrainingSettings = TrainingSettings()
    ) -> "TrainingState":
        """Create the initial state from ``weights``, with zeroed moments."""
        return cls(
            weights,
            np.zeros_like(weights),
            np.zeros_like(weights),
            0,
            settings.sequences_per_shard,
        )

    def after_step(self, gradient: np.ndarray, learning_rate: float) -> "TrainingState":
        """Return the state after one Adam update."""
        steps = self.steps + 1
        momentum = _MOMENTUM_DECAY * self.momentum + (1 - _MOMENTUM_DECAY) * gradient
        variance = (
            _VARIANCE_DECAY * self.variance
            + (1 - _VARIANCE_DECAY) * gradient * gradient
        )
        denominator = np.sqrt(variance / (1 - _VARIANCE_DECAY**steps)) + _EPSILON
        weights = (
            self.weights
            - learning_rate / (1 - _MOMENTUM_DECAY**steps) * momentum / denominator
        )
        return TrainingState(
            weights, momentum, variance, steps, self.sequences_per_shard
        )

    def to_record(self) -> dict[str, object]:
        """Serialise the state to a record matching ``STATE_SCHEMA``."""
        return {name: getattr(self, name) for name in STATE_SCHEMA.names}

    @classmethod
    def from_record(cls, record: Mapping[str, object]) -> "TrainingState":
        """Restore a state serialised by ``to_record``."""
        vectors = (np.array(record[name], np.float32) for name in _STATE_VECTORS)
        return cls(*vectors, record["steps"], record["sequences_per_shard"])


def shard_training_data(
    training_set: TrainingSet, state: TrainingState, settings: TrainingSettings
) -> DataFrame:
    """Distribute sequence chunks round-robin across balanced shards, one per partition, in deterministic order.

    Every shard samples all stores and seasons, so large stores do not cause data skew.
    """
    n_shards = training_set.shard_count(state.sequences_per_shard)
    first_shard = pmod(xxhash64("store_id", lit(settings.seed)), lit(n_shards))
    return (
        build_sequence_chunks(training_set.rows)
        .repartitionById(n_shards, (first_shard + col("stretch_no")).cast("int"))
        .sortWithinPartitions(xxhash64("store_id", "stretch_no"))
        .select("records", "is_target")
    )


def train_epoch(
    shards: DataFrame,
    scalers: Scalers,
    initial_state: TrainingState,
    epoch: int,
    settings: TrainingSettings,
) -> tuple[TrainingState, float]:
    """Train one epoch on the output of ``shard_training_data`` and return the new state and mean mini-batch loss."""

    def train_shard(shard: Iterator[pa.RecordBatch]) -> np.ndarray:
        rng = np.random.default_rng(
            [settings.seed, epoch, TaskContext.get().partitionId()]
        )
        network = Network()
        state = initial_state
        n_samples = 0
        loss_sum = 0.0
        for inputs, targets in iter_mini_batches(
            shard, scalers, settings.batch_size, rng
        ):
            loss, gradient = network.loss_and_gradient(
                state.weights, inputs, targets, settings.dropout, rng
            )
            state = state.after_step(gradient, settings.learning_rate)
            n_samples = n_samples + len(targets)
            loss_sum = loss_sum + loss * len(targets)
        flat_state = np.concatenate(
            [[state.steps], state.weights, state.momentum, state.variance]
        )
        return np.concatenate([[n_samples, loss_sum], n_samples * flat_state])

    totals = sum_over_partitions(shards, train_shard)
    if not np.isfinite(totals).all():
        raise FloatingPointError(f"training diverged in epoch {epoch}")
    (loss, steps), vectors = np.split(totals[1:] / totals[0], [2])
    averages = vectors.astype(np.float32).reshape(len(_STATE_VECTORS), -1)
    return TrainingState(
        *averages, round(steps), initial_state.sequences_per_shard
    ), float(loss)


def mean_loss(
    shards: DataFrame, scalers: Scalers, weights: np.ndarray, settings: TrainingSettings
) -> float:
    """Compute the mean squared error on the standardised target over all sequences, without dropout."""

    def evaluate_shard(shard: Iterator[pa.RecordBatch]) -> np.ndarray:
        network, totals = Network(), np.zeros(2)
        for inputs, targets in iter_mini_batches(shard, scalers, settings.batch_size):
            errors = network.outputs(weights, inputs) - targets
            totals += len(errors), errors @ errors
        return totals

    n_samples, squared_error_sum = sum_over_partitions(shards, evaluate_shard)
    return float(squared_error_sum / n_samples)
