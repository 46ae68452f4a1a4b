"""One model for all store-SKU series: per weekday, a linear blend of a row's own lags and means.

Every term is proportional to the series' demand and there is no intercept, so the same weights suit a slow
article and a best seller, and a series that is new in the holdout needs no fit of its own. The model is a table
of at most seven rows, and both fitting and predicting stay in generated code.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, greatest, lit
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from shelfcast.functions.histories import finite_features
from shelfcast.operators.sequences import with_finite_features
from shelfcast.schemas import PAST_DEMAND_FEATURES, struct_of
from shelfcast.sources.tables import create_small_dataframe

TERMS = PAST_DEMAND_FEATURES
WEEKDAY_WEIGHTS_SCHEMA = struct_of(dow=IntegerType(), weights=ArrayType(DoubleType()))

# Where the data says little, the weights stay near these: the four-week mean alone.
_PRIOR_WEIGHTS = np.array([0.0, 0.0, 0.0, 1.0])


def fit_store_sku_model(train: DataFrame) -> DataFrame:
    """Solve each weekday's normal equations, summed in one pass. Dividing by the level tames best sellers."""
    level = 1 + col("roll_mean_28")
    sums = (
        F.sum(col(a) * col(b) / level) for a in TERMS for b in (*TERMS, "total_units")
    )
    weekdays = []
    for dow, values in (
        with_finite_features(train).groupBy("dow").agg(array(*sums)).collect()
    ):
        products = np.reshape(values, (len(TERMS), -1))
        weights = np.linalg.lstsq(
            products[:, :-1] + np.eye(len(TERMS)), products[:, -1] + _PRIOR_WEIGHTS
        )[0]
        weekdays.append({"dow": dow, "weights": weights})
    return create_small_dataframe(train.sparkSession, WEEKDAY_WEIGHTS_SCHEMA, *weekdays)


def predict_store_sku(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``prediction``, never below 0, to store-SKU feature rows."""
    weights = coalesce("weights", lit(_PRIOR_WEIGHTS))
    features = finite_features()
    blend = sum(weights[index] * features[term] for index, term in enumerate(TERMS))
    prediction = greatest(blend, lit(0.0)).alias("prediction")
    return rows.join(broadcast(model), "dow", "left").select(*rows.columns, prediction)
