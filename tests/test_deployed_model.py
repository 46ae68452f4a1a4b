"""Tests for forecasts and reports from released models, checked against the reference LSTM."""

import datetime as dt

import numpy as np

from shelfcast.models.lstm import LstmForecaster
from shelfcast.operators.daily import aggregate_store_days
from shelfcast.operators.features import feature_rows
from shelfcast.plans.scoring import (
    publish_payload_scores,
    publish_next_day_forecasts,
    publish_payloads,
)
from shelfcast.queries import data, forecasts
from shelfcast.sources.inputs import read_payloads
from tests import brute_force as brute
from tests import builders
from tests.comparing import assert_same_rows, collect_rows

REPORT_COLUMNS = ("n", "mae", "rmse", "mape", "naive_mae", "improvement_pct")


def compute_expected_next_day_forecasts(data_dir: str) -> list[dict]:
    release = brute.get_deployed_release(data_dir)
    eligible_series = [
        rows for rows in brute.feature_series(data_dir).values() if len(rows) >= 14
    ]
    return [
        {
            "store_id": rows[-1]["store_id"],
            "last_date": rows[-1]["date"],
            "forecast_date": rows[-1]["date"] + dt.timedelta(days=1),
            "model_id": release["model_id"],
            "predicted_units_next_day": units,
        }
        for rows, units in zip(
            eligible_series,
            brute.score(
                release, [brute.to_matrix(rows[-14:]) for rows in eligible_series]
            ),
        )
    ]


def test_nightly_forecasts_accumulate_without_duplicates(spark, tmp_path):
    model = LstmForecaster.from_release(builders.make_release(1))
    for last_day in (30, 31, 31):
        sales = builders.make_store_sales(
            1, range(last_day + 1)
        ) + builders.make_store_sales(2, range(12))
        features_df = feature_rows(
            aggregate_store_days(builders.to_dataframe(spark, sales))
        )
        forecasts_df = publish_next_day_forecasts(features_df, model, str(tmp_path))
    assert sorted(forecasts_df.select("store_id", "forecast_date").collect()) == [
        (1, builders.make_date(31)),
        (1, builders.make_date(32)),
    ]
    short_history_df = spark.read.parquet(f"{tmp_path}/short_stores")
    assert short_history_df.collect() == [(2, 5, builders.make_date(11))]


def test_sku_forecasts_cover_all_stores_despite_mistyped_year_or_infinite_units(
    spark, tmp_path
):
    outliers = [builders.sale(4000, 0), builders.sale(35, 1, builders.INFINITY)]
    input_dir = builders.write_data_folder(
        tmp_path, sales=builders.make_chain_sales(4, 40) + outliers
    )
    shares_df = forecasts.forecast_sku_next_day(spark, input_dir).select(
        "store_id", "sku_id", "share"
    )
    assert sorted(shares_df.collect()) == [
        (0, 100, 1),
        (1, None, 1),
        (2, 100, 1),
        (3, 100, 1),
    ]


def compute_expected_release_comparison(data_dir: str) -> list[dict]:
    reports = [
        {
            "model_id": release["model_id"],
            **brute.measures(
                brute.compute_holdout_forecasts(data_dir, release), *REPORT_COLUMNS
            ),
        }
        for release in brute.table(data_dir, "model_releases")
    ]
    return [
        report | {"best": bool(report["mae"] == min(other["mae"] for other in reports))}
        for report in reports
    ]


def test_no_release_is_marked_best_when_holdout_is_empty(spark, empty_dir):
    expected = [
        {**dict.fromkeys(REPORT_COLUMNS), "model_id": model_id, "n": 0, "best": False}
        for model_id in (3, 7, 11)
    ]
    assert_same_rows(
        collect_rows(forecasts.compare_model_releases(spark, empty_dir)), expected
    )
