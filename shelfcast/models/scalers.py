"""Standardisation of the eight features and of the target."""

import math
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when
from pyspark.sql.types import DoubleType, LongType, StringType

from shelfcast.operators.splits import is_train
from shelfcast.schemas import FEATURE_NAMES, struct_of
from shelfcast.sources.tables import create_small_dataframe

SCALER_SCHEMA = struct_of(
    scaler=StringType(),
    feature=StringType(),
    n_rows=LongType(),
    mean=DoubleType(),
    scale=DoubleType(),
)
TARGET = "total_units"

Values = TypeVar("Values", Column, np.ndarray)


@dataclass(frozen=True)
class Scalers:
    """Mean and scale of each feature (``x``, in feature order) and of the target (``y``)."""

    x_mean: tuple[float, ...]
    x_scale: tuple[float, ...]
    y_mean: float
    y_scale: float
    n_rows: int | None = None

    @classmethod
    def fit(cls, train: DataFrame) -> "Scalers | None":
        """Fit the scalers on feature rows in a single aggregation, or return None if the input is empty.

        The scale is the population standard deviation, whereas Spark ML's scaler uses the sample one. Constant
        features get scale 1. They are detected by min == max, since a computed deviation is rarely exactly 0.
        """
        scales = (
            when(F.min(x) == F.max(x), 1.0).otherwise(stddev_pop(x))
            for x in FEATURE_NAMES
        )
        means = (avg(x) for x in FEATURE_NAMES)
        n_rows, x_mean, x_scale = train.agg(
            count("*"), array(*means), array(*scales)
        ).first()
        if n_rows == 0:
            return None
        target_index = FEATURE_NAMES.index(TARGET)
        return cls(
            tuple(x_mean),
            tuple(x_scale),
            x_mean[target_index],
            x_scale[target_index],
            n_rows,
        )

    def z_scores(self) -> dict[str, Column]:
        """Return a z-score expression for each feature, keyed by feature name."""
        parameters = zip(FEATURE_NAMES, self.x_mean, self.x_scale, strict=True)
        return {name: (col(name) - mean) / scale for name, mean, scale in parameters}

    def scale_records(self, values: np.ndarray) -> np.ndarray:
        """Standardise a matrix in which each row is a single record or a flattened history of records."""
        return (
            (values.reshape(-1, len(FEATURE_NAMES)) - self.x_mean) / self.x_scale
        ).reshape(values.shape)

    def scale_target(self, units: Values) -> Values:
        """Standardise demand given in units."""
        return (units - self.y_mean) / self.y_scale

    def to_units(self, scaled: Values) -> Values:
        """Convert standardised demand back to units."""
        return scaled * self.y_scale + self.y_mean

    def blind_to(self, feature: str) -> "Scalers":
        """Return scalers that mask ``feature``: an infinite scale makes every value equivalent to the mean."""
        scales = (
            math.inf if name == feature else scale
            for name, scale in zip(FEATURE_NAMES, self.x_scale)
        )
        return replace(self, x_scale=tuple(scales))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise to a DataFrame with one row per scaler and feature."""
        values = [
            ("x", *row)
            for row in zip(FEATURE_NAMES, self.x_mean, self.x_scale, strict=True)
        ]
        values.append(("y", TARGET, self.y_mean, self.y_scale))
        records = (
            {
                "scaler": scaler,
                "feature": feature,
                "n_rows": self.n_rows,
                "mean": mean,
                "scale": scale,
            }
            for scaler, feature, mean, scale in values
        )
        return create_small_dataframe(spark, SCALER_SCHEMA, *records)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scalers":
        """Load scalers from a DataFrame produced by ``to_frame``."""
        rows = {(row.scaler, row.feature): row for row in df.collect()}
        x = [rows["x", name] for name in FEATURE_NAMES]
        y = rows["y", TARGET]
        return cls(
            tuple(row.mean for row in x),
            tuple(row.scale for row in x),
            y.mean,
            y.scale,
            y.n_rows,
        )


def standardise_split(split_df: DataFrame) -> DataFrame:
    """Standardise all rows with scalers fitted on the training split.

    Returns one ``z_`` column per feature and the inverse-transformed target as ``restored_units``. These columns
    are null if there are no training rows.
    """
    scalers = Scalers.fit(split_df.filter(is_train()))
    null_double = lit(None).cast("double")
    z_scores = (
        scalers.z_scores() if scalers else dict.fromkeys(FEATURE_NAMES, null_double)
    )
    restored = (
        F.round(scalers.to_units(z_scores[TARGET]), 6) if scalers else null_double
    )
    scaled_cols = (z.alias(f"z_{name}") for name, z in z_scores.items())
    return split_df.select(
        "store_id", "date", "split", *scaled_cols, restored.alias("restored_units")
    )
