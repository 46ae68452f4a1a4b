"""Training data for a forecaster: feature rows, their sequence count and their scalers."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from shelfcast.models.scalers import Scalers
from shelfcast.operators.daily import series_window
from shelfcast.operators.sequences import sequence_count_expr, with_finite_features
from shelfcast.schemas import HISTORY_ROWS


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Feature ``rows`` with finite values, containing ``size`` sequences (at least one).

    A row is a sequence target if it has 14 preceding rows and ``is_target`` is true. Rows are never removed from
    a series, because histories would then span the resulting gap.
    """

    rows: DataFrame
    size: int
    scalers: Scalers

    @classmethod
    def of(
        cls,
        train: DataFrame,
        scalers: Scalers | None = None,
        target_filter: Column | None = None,
    ) -> "TrainingSet | None":
        """Build a training set, or return None if ``train`` has no sequences. Scalers are fitted unless provided.

        Rows that do not match ``target_filter``, if given, are used as history but not as targets.
        """
        df = with_finite_features(train)
        if target_filter is None:
            df = df.withColumn("is_target", lit(True))
            (n_sequences,) = (
                df.groupBy("store_id")
                .count()
                .agg(F.sum(sequence_count_expr(col("count"))))
                .first()
            )
        else:
            df = df.withColumn(
                "is_target",
                target_filter & (row_number().over(series_window()) > HISTORY_ROWS),
            )
            n_sequences = df.filter("is_target").count()
        return cls(df, n_sequences, scalers or Scalers.fit(df)) if n_sequences else None

    def shard_count(self, sequences_per_shard: int) -> int:
        """Return the number of training shards. Cluster size is ignored so that it cannot affect the model."""
        return max(2, math.ceil(self.size / sequences_per_shard))
