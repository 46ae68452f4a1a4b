"""Fine-tune the deployed model on current sales, checkpointing after each epoch."""

import logging
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType

from shelfcast.models import lstm_training
from shelfcast.models.lstm import LstmForecaster, load_deployed_model
from shelfcast.models.lstm_training import STATE_SCHEMA, TrainingSettings, TrainingState
from shelfcast.models.training_set import TrainingSet
from shelfcast.operators.splits import is_train, with_fixed_split
from shelfcast.schemas import RELEASES_SCHEMA, struct_of
from shelfcast.session import cached
from shelfcast.sources.tables import Table, create_small_dataframe

log = logging.getLogger(__name__)

FINE_TUNING_SETTINGS = TrainingSettings(epochs=3, learning_rate=1e-3, dropout=0.0)

LOSSES_SCHEMA = struct_of(
    epoch=IntegerType(),
    n_sequences=LongType(),
    start_loss=DoubleType(),
    loss=DoubleType(),
)
_EPOCHS_SCHEMA = struct_of(LOSSES_SCHEMA, STATE_SCHEMA)


def _run_epochs(
    base_model: LstmForecaster,
    train_set: TrainingSet,
    checkpoints: Table,
    settings: TrainingSettings,
) -> np.ndarray:
    """Train and checkpoint the remaining epochs, and return the final weights."""
    last_epoch = next(
        epoch for epoch in count() if not checkpoints.has(f"epoch-{epoch + 1}")
    )
    checkpoint = (
        checkpoints.read_appended(f"epoch-{last_epoch}").first() if last_epoch else None
    )
    state = (
        TrainingState.from_record(checkpoint)
        if checkpoint
        else TrainingState.starting_from(base_model.weights, settings)
    )
    with cached(
        lstm_training.shard_training_data(train_set, state, settings)
    ) as shards:
        if checkpoint is None:
            # Compute the baseline loss in double precision to match how the release is served.
            start_loss = lstm_training.mean_loss(
                shards,
                base_model.scalers,
                base_model.weights.astype(np.float64),
                settings,
            )
        else:
            start_loss = checkpoint.start_loss
        for epoch in range(last_epoch + 1, settings.epochs + 1):
            state, _ = lstm_training.train_epoch(
                shards, base_model.scalers, state, epoch, settings
            )
            loss = lstm_training.mean_loss(
                shards, base_model.scalers, state.weights, settings
            )
            metrics = {
                "epoch": epoch,
                "n_sequences": train_set.size,
                "start_loss": start_loss,
                "loss": loss,
            }
            checkpoints.append(
                create_small_dataframe(
                    checkpoints.spark, _EPOCHS_SCHEMA, metrics | state.to_record()
                ),
                f"epoch-{epoch}",
            )
            log.info("epoch %(epoch)d: loss %(loss).5f, from %(start_loss).5f", metrics)
    return state.weights


def fine_tune(
    features: DataFrame,
    releases: DataFrame,
    output_dir: str,
    settings: TrainingSettings = FINE_TUNING_SETTINGS,
) -> DataFrame:
    """Fine-tune the deployed release, reusing its scalers, and return the loss after each epoch.

    Weights and optimiser state are checkpointed under ``epochs/<new model_id>`` after every epoch, so a rerun resumes
    from the last checkpoint and reaches the same weights. The new model is appended to ``<output_dir>/releases``.
    """
    spark = features.sparkSession
    base_model = load_deployed_model(releases)
    model_id = base_model.model_id + 1
    checkpoints = Table(spark, f"{output_dir}/epochs/{model_id}", _EPOCHS_SCHEMA)
    train_set = TrainingSet.of(
        with_fixed_split(features).filter(is_train()), base_model.scalers
    )
    if train_set is not None:
        tuned_model = LstmForecaster(
            base_model.scalers,
            _run_epochs(base_model, train_set, checkpoints, settings),
            model_id,
        )
        Table(spark, f"{output_dir}/releases", RELEASES_SCHEMA).append(
            tuned_model.to_release(spark), f"model-{model_id}"
        )
    return checkpoints.read().select(*LOSSES_SCHEMA.names)
