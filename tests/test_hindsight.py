"""Tests for point-in-time and request forecasts against a Python reference that rebuilds each history from scratch."""

import datetime as dt
import math

import numpy as np

from shelfcast.queries.forecasts import replay_nightly_forecasts
from shelfcast.queries.requests import request_feature_skew
from tests import brute_force as brute
from tests import builders
from tests.builders import make_date, make_timestamp, sale, make_store_sales
from tests.comparing import assert_same_rows


def forecast_from_sales(
    release: dict, sales: list[dict]
) -> tuple[dt.date | None, float | None]:
    daily_sales = sorted(brute.group_rows(sales, lambda row: row["date"]).items())
    totals = [sum(row["units_sold"] for row in rows) for _, rows in daily_sales]
    features_by_date = {}
    for n, (date, rows) in enumerate(daily_sales[7:], 7):
        if promo_flags := [
            row["promo_flag"] for row in rows if row["promo_flag"] is not None
        ]:
            lag_features = (
                totals[n - 1],
                totals[n - 7],
                sum(totals[n - 7 : n]) / 7,
                sum(totals[:n][-28:]) / min(n, 28),
            )
            features_by_date[date] = [
                totals[n],
                max(promo_flags),
                brute.weekday(date),
                date.month,
                *lag_features,
            ]
    if len(features_by_date) < 14:
        return None, None
    return (
        max(features_by_date),
        brute.score(release, [np.array(list(features_by_date.values())[-14:])])[0],
    )


def test_replay_uses_only_sales_received_before_each_run(spark, tmp_path):
    early_sales = [
        row
        for row in builders.make_edge_case_sales()
        if row["date"] and make_date(0) <= row["date"] < make_date(55)
    ]
    boundary_sales = [
        sale(30, 50, 70.0, received=make_timestamp(31, 6)),
        sale(32, 50, 70.0, received=make_timestamp(33, 5.99)),
    ]
    null_promo_sales = [sale(n, 50, promo=None) for n in range(300, 345)]
    backfilled_sales = [
        row | {"received_at": make_timestamp(27)}
        for row in make_store_sales(51, range(30))
    ]
    sales = (
        early_sales
        + make_store_sales(50, range(40))
        + boundary_sales
        + null_promo_sales
        + backfilled_sales
    )
    input_dir = builders.write_data_folder(tmp_path, sales=sales)
    expected = []
    release = builders.make_release(brute.get_deployed_release(input_dir)["model_id"])
    non_null_sales = [
        row for row in sales if None not in (row["store_id"], row["units_sold"])
    ]
    for store, rows in brute.group_by_store(
        row for row in non_null_sales if row["units_sold"] >= 0
    ).items():
        for date, day_rows in brute.group_rows(rows, lambda row: row["date"]).items():
            history, run_time = [
                row for row in rows if row["date"] < date
            ], dt.datetime.combine(date, dt.time(6))
            last_date, prediction = forecast_from_sales(
                release, [row for row in history if row["received_at"] < run_time]
            )
            forecasts = {
                "prediction": prediction,
                "hindsight_prediction": forecast_from_sales(release, history)[1],
            }
            actual = sum(row["units_sold"] for row in day_rows)
            expected.append(
                {
                    "store_id": store,
                    "date": date,
                    "actual": actual,
                    "last_date": last_date,
                    **forecasts,
                }
            )
    assert_same_rows(replay_nightly_forecasts(spark, input_dir), expected)


def test_histories_are_built_and_scored_in_one_grouped_map(spark, awkward_dir):
    plan = (
        replay_nightly_forecasts(spark, awkward_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("FlatMapGroupsInArrow"), plan.count("ArrowEvalPython")) == (1, 0)


def compute_expected_skew(data_dir: str) -> list[dict]:
    release = brute.get_deployed_release(data_dir)
    expected = []
    for request in brute.get_accepted_requests(data_dir):
        rows = brute.feature_series(data_dir).get(request["store_id"], [])
        stored_history = [
            row
            for row in rows
            if request["history_end"] and row["date"] <= request["history_end"]
        ][-14:]
        comparison = dict.fromkeys(
            ("stored_end", "different_values", "stored_prediction")
        )
        if len(stored_history) == 14:
            value_pairs = zip(
                brute.to_matrix(request["records"]).ravel(),
                brute.to_matrix(stored_history).ravel(),
            )
            comparison = {
                "stored_end": stored_history[-1]["date"],
                "different_values": sum(
                    not math.isclose(*pair, rel_tol=1e-9) for pair in value_pairs
                ),
                "stored_prediction": brute.score(
                    release, [brute.to_matrix(stored_history)]
                )[0],
            }
        (key,) = brute.select_columns([request], "request_id", "store_id")
        expected.append(
            key | comparison | {"sent_prediction": request["predicted_units_next_day"]}
        )
    return expected
