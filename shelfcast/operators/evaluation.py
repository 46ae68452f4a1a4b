"""Forecast evaluation against actual sales and a naive baseline (sales seven trading days earlier)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
)

from shelfcast.functions import metrics
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.regression import fit_lag7_lines, predict_with_lines
from shelfcast.operators.splits import is_test, is_train, last_date, split_label
from shelfcast.schemas import HOLDOUT_DAYS, STORE_KEYS
from shelfcast.session import checkpoint_rows


def to_forecast_rows(
    predictions: DataFrame, keys: Sequence[str] = STORE_KEYS, keep: Sequence[str] = ()
) -> DataFrame:
    """Project feature rows with a ``prediction`` to the reporting schema, including ``actual`` and ``naive``."""
    actual = col("total_units").alias("actual")
    naive = col("lag_7").alias("naive")
    return predictions.select(*keys, "date", actual, naive, "prediction", *keep)


def evaluate(forecasts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute error metrics and the improvement over the naive baseline, overall or per group."""
    return forecasts.groupBy(*group_cols).agg(*metrics.evaluation_metrics())


def baseline_errors(features: DataFrame) -> DataFrame:
    """Compute error metrics for the naive forecast, the baseline that every model is compared against."""
    forecasts = to_forecast_rows(features.withColumn("prediction", col("lag_7")))
    return forecasts.agg(count("*").alias("n"), *metrics.error_metrics())


def errors_by_store(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics per store. A ``mae_ratio`` above 1 means the model is worse than the naive baseline."""
    max_error = F.max(metrics.absolute_error()).alias("max_error")
    return (
        forecasts.groupBy("store_id")
        .agg(
            count("*").alias("n"),
            *metrics.error_metrics(),
            max_error,
            metrics.naive_mae()
        )
        .withColumn("mae_ratio", try_divide("mae", "naive_mae"))
    )


def errors_by_weekday_and_promotion(forecasts: DataFrame) -> DataFrame:
    """Compute error and bias over a cube of ``dow`` and ``any_promo``. Null keys mark subtotal rows."""
    return forecasts.cube("dow", "any_promo").agg(
        count("*").alias("n"),
        avg("actual").alias("mean_actual"),
        avg("prediction").alias("mean_prediction"),
        avg(metrics.absolute_error()).alias("mae"),
        metrics.naive_mae(),
    )


def errors_by_month(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics per calendar month, including ``bias`` (the mean of prediction minus actual)."""
    bias = avg(col("prediction") - col("actual")).alias("bias")
    return forecasts.groupBy(trunc("date", "month").alias("month_start")).agg(
        *metrics.evaluation_metrics(), bias
    )


def naive_intervals(split_df: DataFrame, coverage_pct: int = 90) -> DataFrame:
    """Compute a prediction interval around the naive forecast for each test row.

    The margin is the ``coverage_pct`` percentile of the store's absolute training errors, found by rank with a
    single sort per store.
    """
    error = F.abs(col("total_units") - col("lag_7"))
    naive = col("lag_7")
    margin = col("margin")
    by_error = Window.partitionBy("store_id").orderBy(
        col("past_error").asc_nulls_last()
    )
    store_window = by_error.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_target_rank = row_number().over(by_error) == ceil(
        coverage_pct * count("past_error").over(store_window) / 100
    )
    return (
        split_df.withColumn("past_error", when(is_train(), error))
        .withColumn("margin", when(is_target_rank, col("past_error")))
        .withColumn("margin", F.max(margin).over(store_window))
        .filter(is_test())
        .select(
            "store_id",
            "date",
            col("total_units").alias("actual"),
            naive.alias("prediction"),
            when(margin.isNotNull(), greatest(naive - margin, lit(0.0))).alias("low"),
            (naive + margin).alias("high"),
            (error <= margin).alias("covered"),
        )
    )


def lag7_forecasts(split_df: DataFrame, keys: Sequence[str] = STORE_KEYS) -> DataFrame:
    """Forecast the test rows with a lag-7 regression trained per series. ``fitted`` flags series that have a fit."""
    coefficients = fit_lag7_lines(split_df.filter(is_train()), keys)
    return to_forecast_rows(
        predict_with_lines(split_df.filter(is_test()), coefficients, keys),
        keys,
        keep=["fitted"],
    )


def backtest_lag7_lines(
    features: DataFrame, n_folds: int = 6, fold_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Backtest the per-store regressions: refit at successively earlier cutoffs and evaluate on the days after each.

    All folds run in a single query plan, with rows replicated per fold within their store's partition.
    """
    per_fold = (
        features.select("store_id", "date", "total_units", "lag_7")
        .withColumn("fold", explode(sequence(lit(1), lit(n_folds))))
        .withColumn("cutoff", date_sub(last_date(features), fold_days * col("fold")))
        .filter(col("date") <= date_add("cutoff", fold_days))
        .withColumn("split", split_label(col("cutoff")))
    )
    return evaluate(
        lag7_forecasts(per_fold, keys=("store_id", "fold", "cutoff")), "fold", "cutoff"
    )


def served_accuracy(responses: DataFrame, store_days: DataFrame) -> DataFrame:
    """Compare served predictions with actual store sales, per ``forecast_date``.

    The response log covers weeks while the sales cover years, so its date range is pushed down to the sales scan.
    """
    date = date_add("history_end", 1).alias("date")
    prediction = col("predicted_units_next_day").alias("prediction")
    served = checkpoint_rows(
        responses.filter(date.isNotNull()).select(
            "request_id", "store_id", date, prediction
        )
    )
    min_date, max_date = served.agg(F.min("date"), F.max("date")).first()
    days_in_range = store_days.filter(col("date").between(min_date, max_date))
    actuals = checkpoint_rows(
        days_in_range.select("store_id", "date", col("total_units").alias("actual"))
    )
    return (
        join_lookup(
            served, actuals, ["store_id", "date"], "request_id", "left", actuals.count()
        )
        .groupBy(col("date").alias("forecast_date"))
        .agg(
            count("*").alias("n_requests"),
            count("actual").alias("n_matched"),
            *metrics.error_metrics()
        )
    )
