"""Batch inference: request scoring, holdout predictions, and next-day and multi-step forecasts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    col,
    concat,
    date_add,
    dayofweek,
    lit,
    posexplode,
    sequence,
    transform,
)

from shelfcast.functions.common import with_pushdown_barrier
from shelfcast.functions.histories import finite_features, model_inputs
from shelfcast.models.lstm import LstmForecaster
from shelfcast.models.registry import Forecaster
from shelfcast.models.tasks import to_arrow_lists, as_matrix, repartition_by_keys
from shelfcast.operators.evaluation import to_forecast_rows
from shelfcast.operators.features import CONTEXT_ROWS
from shelfcast.operators.requests import validate
from shelfcast.operators.sequences import (
    get_latest_histories,
    build_forecast_inputs,
    with_histories,
)
from shelfcast.operators.splits import holdout_with_context
from shelfcast.schemas import FEATURE_NAMES, INPUT_WIDTH


def score_requests(model: Forecaster, requests: DataFrame) -> DataFrame:
    """Validate requests and add ``predicted_units_next_day`` (null if rejected) in one pass with no shuffle."""
    scored = model.predict(
        validate(requests).withColumn(
            "inputs", with_pushdown_barrier(model_inputs(col("history")))
        )
    )
    return scored.withColumnRenamed("prediction", "predicted_units_next_day").drop(
        "inputs"
    )


def _build_samples(features: DataFrame) -> DataFrame:
    samples = with_histories(features, array(*finite_features().values()))
    return repartition_by_keys(
        samples.select("store_id", "date", *FEATURE_NAMES, "inputs"), "store_id", "date"
    )


def holdout_samples(split: DataFrame) -> DataFrame:
    """Return the test targets with their ``inputs``, repartitioned across all cores. Skips training histories."""
    return _build_samples(holdout_with_context(split))


def forecast_holdout(
    model: Forecaster, split: DataFrame, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Return ``actual``, the ``naive`` baseline and ``prediction`` for each test row with 14 preceding rows."""
    return to_forecast_rows(model.predict(holdout_samples(split)), keep=extra_columns)


def forecast_past(model: Forecaster, features: DataFrame) -> DataFrame:
    """Like ``forecast_holdout``, but score every feature row with 14 preceding rows."""
    return to_forecast_rows(model.predict(_build_samples(features)))


def forecast_tomorrow(model: Forecaster, latest_histories: DataFrame) -> DataFrame:
    """Forecast next-day units for each store with a full history in the output of ``get_latest_histories``."""
    return model.predict(build_forecast_inputs(latest_histories)).select(
        "store_id",
        col("end_date").alias("last_date"),
        date_add("end_date", 1).alias("forecast_date"),
        col("prediction").alias("predicted_units_next_day"),
    )


def _forecast_recursively(
    model: LstmForecaster,
    inputs: np.ndarray,
    totals: np.ndarray,
    dows: np.ndarray,
    months: np.ndarray,
) -> np.ndarray:
    """Forecast a batch of stores day by day. ``totals`` holds their last 28 daily totals, left-padded with NaN."""
    for dow, month in zip(dows.T, months.T, strict=True):
        units = np.maximum(model.forecast(inputs), 0.0)
        features = {
            "total_units": units,
            "any_promo": np.zeros_like(units),
            "dow": dow,
            "month": month,
            "lag_1": totals[:, -1],
            "lag_7": totals[:, -7],
            "roll_mean_7": totals[:, -7:].mean(axis=1),
            "roll_mean_28": np.nanmean(totals[:, -CONTEXT_ROWS:], axis=1),
        }
        inputs = np.column_stack(
            [inputs[:, len(features) :], *(features[name] for name in FEATURE_NAMES)]
        )
        totals = np.column_stack([totals, units])
    return totals[:, CONTEXT_ROWS:]


def forecast_days_ahead(
    model: LstmForecaster, features: DataFrame, days: int = 7
) -> DataFrame:
    """Forecast demand recursively per store and ``horizon``, feeding each prediction back as a non-promotion day.

    Spark assembles each store's latest 28 rows and future calendar features. All steps then run on the same Arrow
    batch, so a longer horizon adds no stages or shuffles.
    """

    @arrow_udf("array<double>")
    def recursive_forecast(
        inputs: pa.Array, totals: pa.Array, dows: pa.Array, months: pa.Array
    ) -> pa.Array:
        widths = (INPUT_WIDTH, CONTEXT_ROWS, days, days)
        return to_arrow_lists(
            _forecast_recursively(
                model, *map(as_matrix, (inputs, totals, dows, months), widths)
            )
        )

    padding = array_repeat(lit(float("nan")), CONTEXT_ROWS - col("n_records"))
    forecast_dates = transform(
        sequence(lit(1), lit(days)), lambda offset: date_add("end_date", offset)
    )
    forecasts = recursive_forecast(
        "inputs",
        concat(padding, "history.total_units"),
        transform(forecast_dates, lambda date: dayofweek(date)),
        transform(forecast_dates, lambda date: F.month(date)),
    )
    horizon = col("position") + 1
    return (
        repartition_by_keys(
            build_forecast_inputs(get_latest_histories(features, CONTEXT_ROWS)),
            "store_id",
            "end_date",
        )
        .select(
            "store_id",
            "end_date",
            posexplode(forecasts).alias("position", "predicted_units"),
        )
        .select(
            "store_id",
            horizon.alias("horizon"),
            date_add("end_date", horizon).alias("forecast_date"),
            "predicted_units",
        )
    )
