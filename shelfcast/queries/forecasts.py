"""Forecasts from the deployed model, and accuracy metrics for it and alternative models."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.forecasting import (
    score_requests,
    forecast_days_ahead,
    forecast_holdout,
    forecast_past,
)
from shelfcast.models.hindsight import RUN_HOUR, replay_nightly_runs
from shelfcast.models.selection import compare_releases, rank_features
from shelfcast.operators import assortment, evaluation, sketches
from shelfcast.operators.requests import deduplicate_requests, is_accepted
from shelfcast.operators.splits import is_test, with_split
from shelfcast.plans.scoring import publish_next_day_forecasts
from shelfcast.queries import data
from shelfcast.session import create_scratch_dir
from shelfcast.sources.tables import publish


def _forecast_deployed_holdout(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    return forecast_holdout(
        data.load_serving_model(spark, data_dir),
        with_split(data.features(spark, data_dir)),
        keep,
    )


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly forecast, scoring each store's latest 14 days with the deployed model.

    One row per store with 14 feature rows, for the day after its ``last_date``. Other stores are reported separately.
    """
    model = data.load_serving_model(spark, data_dir)
    return publish_next_day_forecasts(
        data.features(spark, data_dir), model, create_scratch_dir(spark)
    )


def forecast_sku_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each store's nightly forecast to its SKUs by their share of sales over the last four weeks.

    One row per store and SKU with recent sales; a store's ``predicted_units`` sum to its forecast, or to 0 if that
    is negative. A store whose shares cannot be computed from recent sales has one row, with a null ``sku_id``.
    """
    return assortment.allocate_forecasts_to_skus(
        forecast_next_day(spark, data_dir), data.sales(spark, data_dir)
    )


def recursive_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days ahead per store by recursively feeding predictions back into the deployed model.

    One row per store and ``horizon``. Future days are assumed to have no promotion, and forecasts are floored at 0.
    """
    return forecast_days_ahead(
        data.load_serving_model(spark, data_dir), data.features(spark, data_dir)
    )


def replay_nightly_forecasts(
    spark: SparkSession, data_dir: str, run_hour: int = RUN_HOUR
) -> DataFrame:
    """Replay past nightly forecasts using only sales received by each run, to measure the impact of late data.

    One row per store and date, with the ``prediction`` of its run and the ``hindsight_prediction`` from all earlier
    sales. Either is null where the store had fewer than 14 feature rows available.
    """
    return replay_nightly_runs(
        data.load_serving_model(spark, data_dir), data.sales(spark, data_dir), run_hour
    )


def deployed_holdout_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's forecast for every holdout day, with the actual value and the naive baseline.

    One row per test row that has 14 preceding rows in its store.
    """
    return publish(
        _forecast_deployed_holdout(spark, data_dir),
        f"{create_scratch_dir(spark)}/holdout",
    )


def store_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed model's holdout errors with the naive baseline for each store.

    One row per store; an ``mae_ratio`` above 1 means the model underperforms the baseline.
    """
    return evaluation.errors_by_store(_forecast_deployed_holdout(spark, data_dir))


def error_by_weekday_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's holdout error and bias by weekday and promotion, with subtotals.

    One row per ``dow`` and ``any_promo`` of the forecast day; null in either marks a subtotal over that column.
    """
    return evaluation.errors_by_weekday_and_promotion(
        _forecast_deployed_holdout(spark, data_dir, ("dow", "any_promo"))
    )


def monthly_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's monthly error and bias over the full history to detect model drift.

    Every sequence of every store is scored. One row per month; a positive ``bias`` means forecasts were too high.
    """
    forecasts = forecast_past(
        data.load_serving_model(spark, data_dir), data.features(spark, data_dir)
    )
    return evaluation.errors_by_month(forecasts)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the deployed model's holdout error when each of the eight features is ablated.

    One row per ``feature``, with the ``mae_increase`` when that feature is replaced by its mean.
    """
    return rank_features(
        data.load_serving_model(spark, data_dir),
        with_split(data.features(spark, data_dir)),
    )


def compare_model_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every release on the same holdout set to decide which to deploy.

    One row of errors per ``model_id``; ``best`` flags the lowest MAE, with ties going to the newer release.
    """
    return compare_releases(
        data.read_model_releases(spark, data_dir),
        with_split(data.features(spark, data_dir)),
    )


def served_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare served forecasts with actual store sales, per day.

    One row per ``forecast_date``. Errors cover the ``n_matched`` requests whose store has sales on that day.
    """
    results = score_requests(
        data.load_serving_model(spark, data_dir), data.requests(spark, data_dir)
    )
    return evaluation.served_accuracy(
        deduplicate_requests(results.filter(is_accepted())),
        data.load_store_days(spark, data_dir),
    )


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout errors of the seasonal naive forecast, the baseline for every model.

    Always one row: the number of test rows, and the MAE, RMSE and MAPE of ``lag_7`` on them.
    """
    return evaluation.baseline_errors(
        with_split(data.features(spark, data_dir)).filter(is_test())
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% prediction intervals for the naive forecast from each store's past errors, and check coverage.

    One row per test row, with ``low``, ``high`` and ``covered``; null for a store without training rows.
    """
    return evaluation.naive_intervals(with_split(data.features(spark, data_dir)))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles of the naive forecast's absolute error.

    One row per month over all stores, with the exact ``mae`` and the approximate ``p50`` and ``p95``.
    """
    return sketches.naive_error_quantiles(data.features(spark, data_dir))


def lag7_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holdout errors of the per-store lag-7 regressions and their improvement over the naive baseline.

    Always one row, aggregated over the forecasts of ``forecast_lag7``.
    """
    return evaluation.evaluate(
        evaluation.lag7_forecasts(with_split(data.features(spark, data_dir)))
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the lag-7 regressions at six earlier cutoffs to check whether their improvement holds across seasons.

    One row of errors per ``fold``, which trains up to its ``cutoff`` and is tested on the next 60 days.
    """
    return evaluation.backtest_lag7_lines(data.features(spark, data_dir))
