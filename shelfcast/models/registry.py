"""Registry of forecaster types that take a 14-day history, with helpers to save and load them."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType
from shelfcast.models.lstm import LstmForecaster, load_deployed_model
from shelfcast.schemas import RELEASES_SCHEMA, struct_of
from shelfcast.sources.inputs import read_parquet
from shelfcast.sources.tables import Table, create_small_dataframe


class Forecaster(Protocol):
    """The model interface required by the training and scoring jobs."""

    def predict(self, histories: DataFrame) -> DataFrame:
        """Add ``prediction``, in units, from the unscaled, flattened history in ``inputs``. Nulls propagate."""

    def write(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model and any scalers to a dedicated directory."""


FORECASTER_TYPES = {"lstm": LstmForecaster}


def _model_kind_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path}/kind", struct_of(kind=StringType()))


def save_forecaster(
    spark: SparkSession, model: Forecaster, path: str, label: str = ""
) -> None:
    """Save or overwrite the model under ``path``. Its kind is committed last, so a partial write is never loaded."""
    (kind,) = (
        name
        for name, model_class in FORECASTER_TYPES.items()
        if isinstance(model, model_class)
    )
    kind_table = _model_kind_table(spark, path)
    if kind_table.exists():
        kind_table.replace(create_small_dataframe(spark, kind_table.schema))
    model.write(spark, f"{path}/{kind}")
    kind_table.replace(
        create_small_dataframe(spark, kind_table.schema, {"kind": kind}), label
    )


def has_forecaster(spark: SparkSession, path: str, label: str) -> bool:
    """Return whether the model under ``path`` was saved with ``label``."""
    return _model_kind_table(spark, path).has(label)


def _find_saved_model(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """Return the kind and directory of the model saved under ``path``, or None if there is no saved model."""
    kind_table = _model_kind_table(spark, path)
    if not kind_table.exists():
        return None
    for (kind,) in kind_table.read().collect():
        return kind, f"{path}/{kind}"
    raise FileNotFoundError(f"saving the model under {path} was not finished")


def read_releases(spark: SparkSession, path: str) -> DataFrame:
    """Read a releases table. A saved LSTM model is read as a single-row releases table."""
    kind, model_dir = _find_saved_model(spark, path) or ("lstm", path)
    if kind != "lstm":
        raise ValueError(
            f"{path} holds a {kind} model, but only networks can be released"
        )
    return read_parquet(spark, model_dir, RELEASES_SCHEMA)


def load_forecaster(spark: SparkSession, path: str) -> Forecaster:
    """Load the model saved under ``path``, or the deployed model if ``path`` is a releases table."""
    saved_model = _find_saved_model(spark, path)
    if saved_model is None:
        return load_deployed_model(read_releases(spark, path))
    kind, model_dir = saved_model
    return FORECASTER_TYPES[kind].read(spark, model_dir)
