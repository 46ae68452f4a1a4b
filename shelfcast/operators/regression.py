"""Per-store regression models fitted on daily rows."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType

from shelfcast.functions.calendar import is_weekend
from shelfcast.schemas import STORE_KEYS, struct_of

RIDGE_PENALTY = 1.0


def fit_lag7_lines(train: DataFrame, keys: Sequence[str] = STORE_KEYS) -> DataFrame:
    """Fit a linear regression of ``total_units`` on ``lag_7`` per series; the fit is null if ``lag_7`` is constant."""

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    y, x = "total_units", "lag_7"
    return train.groupBy(*keys).agg(
        count("*").alias("n_train"),
        when(has_variance(x), regr_slope(y, x)).alias("slope"),
        when(has_variance(x), regr_intercept(y, x)).alias("intercept"),
        when(has_variance(x) & has_variance(y), regr_r2(y, x)).alias("r2"),
    )


def predict_with_lines(
    df: DataFrame, models: DataFrame, keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Add ``prediction`` from each series' linear model, falling back to ``lag_7`` with ``fitted`` set to false."""
    prediction = col("intercept") + col("slope") * col("lag_7")
    return df.join(models, list(keys), "left").select(
        *df.columns,
        coalesce(prediction, "lag_7").alias("prediction"),
        prediction.isNotNull().alias("fitted"),
    )


def _solve_least_squares(
    x: np.ndarray, y: np.ndarray, penalty: float
) -> list[float] | None:
    """Return the intercept, weights and RMSE, or None if the inputs are non-finite or the solution is not unique."""
    if not (np.isfinite(x).all() and np.isfinite(y).all()):
        return None
    n_features = x.shape[1]
    # Centring leaves the intercept unpenalised; the augmented rows apply the L2 penalty to the weights.
    design = np.vstack([x - x.mean(axis=0), np.sqrt(penalty) * np.eye(n_features)])
    weights, _, rank, _ = np.linalg.lstsq(
        design, np.append(y - y.mean(), np.zeros(n_features))
    )
    if rank < n_features and penalty == 0:
        return None
    intercept = y.mean() - x.mean(axis=0) @ weights
    return [intercept, *weights, np.sqrt(np.mean((y - intercept - x @ weights) ** 2))]


def fit_per_store(
    store_days: DataFrame, terms: Mapping[str, Column], penalty: float = 0.0
) -> DataFrame:
    """Regress ``total_units`` on ``terms`` per store, returning ``n_days``, ``intercept``, term weights and ``rmse``.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared weights. Each group has one
    row per date, so it stays small for any store.
    """
    term_names = list(terms)
    estimate_cols = ["intercept", *term_names, "rmse"]
    schema = struct_of(
        store_id=LongType(),
        n_days=LongType(),
        **dict.fromkeys(estimate_cols, DoubleType()),
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_store(group: pa.Table) -> pa.Table:
        x = np.column_stack([group[name].to_numpy() for name in term_names])
        solution = (
            _solve_least_squares(x, group["total_units"].to_numpy(), penalty) or []
        )
        row = {
            "store_id": group["store_id"][0].as_py(),
            "n_days": len(x),
            **dict(zip(estimate_cols, solution)),
        }
        return pa.Table.from_pylist([row], arrow_schema)

    regressors = (term.cast("double").alias(name) for name, term in terms.items())
    return (
        store_days.select("store_id", "total_units", *regressors)
        .groupBy("store_id")
        .applyInArrow(fit_store, schema)
    )


def _ridge_terms() -> dict[str, Column]:
    lag_terms = {
        f"{name}_weight": col(name)
        for name in ("lag_1", "lag_7", "roll_mean_7", "roll_mean_28")
    }
    return {**lag_terms, "weekend_weight": is_weekend(col("dow")).cast("double")}


def fit_ridge_models(train: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit a per-store ridge regression of ``total_units`` on unscaled lags, rolling means and a weekend indicator."""
    return fit_per_store(train, _ridge_terms(), penalty)


def predict_with_ridge_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``prediction`` from each store's ridge model, falling back to ``lag_7`` for stores without one."""
    ridge_prediction = sum(
        (col(name) * term for name, term in _ridge_terms().items()), col("intercept")
    )
    prediction = coalesce(ridge_prediction, "lag_7").alias("prediction")
    return df.join(models, "store_id", "left").select(*df.columns, prediction)
