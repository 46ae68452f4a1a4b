"""The LSTM forecaster and its serialisation to and from the model releases table."""

import datetime
import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, desc

from shelfcast.models import network
from shelfcast.models.lstm_training import (
    TrainingSettings,
    TrainingState,
    shard_training_data,
    train_epoch,
)
from shelfcast.models.scalers import Scalers
from shelfcast.models.tasks import as_matrix
from shelfcast.models.training_set import TrainingSet
from shelfcast.schemas import INPUT_WIDTH, RELEASES_SCHEMA, WEIGHT_SHAPES
from shelfcast.session import cached
from shelfcast.sources.tables import create_small_dataframe, publish

log = logging.getLogger(__name__)

# Histories per scoring batch, kept small enough for one time step to fit in the CPU cache.
_SCORING_BATCH_SIZE = 128


@dataclass(frozen=True, eq=False)
class LstmForecaster:
    """An LSTM network with its scalers. Its 54,337 weights (a fixed 217 kB) are serialised in the task closure."""

    scalers: Scalers
    weights: np.ndarray
    model_id: int = 1

    @classmethod
    def fit(
        cls, training_set: TrainingSet, settings: TrainingSettings = TrainingSettings()
    ) -> "LstmForecaster":
        """Train from random weights on all sequences, logging the loss of every epoch."""
        state = TrainingState.starting_from(
            network.initialise_weights(np.random.default_rng(settings.seed)), settings
        )
        with cached(shard_training_data(training_set, state, settings)) as shards:
            for epoch in range(1, settings.epochs + 1):
                state, loss = train_epoch(
                    shards, training_set.scalers, state, epoch, settings
                )
                log.info(
                    "epoch %d of %d: training loss %.5f", epoch, settings.epochs, loss
                )
        return cls(training_set.scalers, state.weights)

    def forecast(self, inputs: np.ndarray) -> np.ndarray:
        """Predict next-day units from a matrix of unscaled, flattened histories, in float64 and without clipping."""
        net = network.Network()
        weights = self.weights.astype(np.float64)
        outputs = np.empty(len(inputs))
        for start in range(0, len(inputs), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            outputs[batch] = net.outputs(
                weights, self.scalers.scale_records(inputs[batch])
            )
        return self.scalers.to_units(outputs)

    def prediction(self, inputs: Column) -> Column:
        """Apply ``forecast`` to a column as an Arrow UDF. Null inputs are skipped and return null."""

        @arrow_udf("double")
        def lstm_forecast(histories: pa.Array) -> pa.Array:
            is_null = histories.is_null().to_numpy(zero_copy_only=False)
            units = np.zeros(len(histories))
            units[~is_null] = self.forecast(as_matrix(histories, INPUT_WIDTH))
            return pa.array(units, mask=is_null)

        return lstm_forecast(inputs)

    def predict(self, histories: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from ``inputs``."""
        return histories.withColumn("prediction", self.prediction(col("inputs")))

    def to_release(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row of the releases table, with ``released_at`` set to the current time."""
        release = {
            "model_id": self.model_id,
            "released_at": datetime.datetime.now(datetime.timezone.utc).replace(
                tzinfo=None
            ),
            "x_mean": self.scalers.x_mean,
            "x_scale": self.scalers.x_scale,
            "y_mean": self.scalers.y_mean,
            "y_scale": self.scalers.y_scale,
            **{
                name: values.ravel()
                for name, values in network.unflatten_weights(self.weights).items()
            },
        }
        return create_small_dataframe(spark, RELEASES_SCHEMA, release)

    @classmethod
    def from_release(cls, release: Mapping[str, object]) -> "LstmForecaster":
        """Deserialise a model from a row of the releases table."""
        x_mean = tuple(release["x_mean"])
        x_scale = tuple(release["x_scale"])
        weights = np.concatenate(
            [np.array(release[name], np.float32) for name in WEIGHT_SHAPES]
        )
        if len(weights) != network.N_WEIGHTS:
            raise ValueError(
                f"release {release['model_id']} does not have the network's shape"
            )
        return cls(
            Scalers(x_mean, x_scale, release["y_mean"], release["y_scale"]),
            weights,
            release["model_id"],
        )

    def write(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a dedicated directory as a single-row releases table."""
        publish(self.to_release(spark), model_dir)

    @classmethod
    def read(cls, spark: SparkSession, model_dir: str) -> "LstmForecaster":
        """Load a model saved by ``write``."""
        return load_deployed_model(
            spark.read.schema(RELEASES_SCHEMA).parquet(model_dir)
        )


def load_deployed_model(releases: DataFrame) -> LstmForecaster:
    """Load the deployed model, which is the release with the highest ``model_id``."""
    release = releases.orderBy(desc("model_id")).first()
    if release is None:
        raise LookupError("no model has been released")
    return LstmForecaster.from_release(release.asDict())
