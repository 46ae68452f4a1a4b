"""Tests for the feature job on hand-crafted rows, its output files and incremental table updates."""

import csv
import datetime as dt

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st

from shelfcast.models.scalers import Scalers
from shelfcast.operators.cleaning import filter_invalid_sales, filter_valid_sales
from shelfcast.operators.daily import aggregate_store_days
from shelfcast.operators.features import (
    compute_calendar_features,
    feature_rows,
    compute_point_in_time_features,
)
from shelfcast.operators.repairs import impute_store_day_totals
from shelfcast.plans.cleaning import (
    latest_sales_table,
    publish_clean_sales,
    sales_table,
    upsert_latest_sales,
)
from shelfcast.schemas import FEATURES_SCHEMA
from shelfcast.sources.tables import publish
from tests import builders
from tests.builders import INFINITY, NAN, to_dataframe, sale, make_store_sales
from tests.comparing import assert_same_rows, list_data_files, run_sql


def build_features(spark, sales: list[dict]):
    return feature_rows(aggregate_store_days(to_dataframe(spark, sales)))


def test_cleaning_keeps_zero_and_infinity_and_reports_first_rejection_reason(spark):
    valid_rows = [
        sale(0, units=0.0),
        sale(0, units=INFINITY),
        sale(0, sku=None, promo=None),
    ]
    invalid_rows = [
        sale(None, units=-1.0) | {"reason": "missing_key"},
        sale(0, store=None, units=None) | {"reason": "missing_key"},
        *(sale(0, units=units) | {"reason": "missing_units"} for units in (None, NAN)),
        *(
            sale(0, units=units) | {"reason": "negative_units"}
            for units in (-1e-9, -INFINITY)
        ),
    ]
    assert_same_rows(
        filter_valid_sales(to_dataframe(spark, valid_rows + invalid_rows)), valid_rows
    )
    assert_same_rows(
        filter_invalid_sales(to_dataframe(spark, valid_rows + invalid_rows)),
        invalid_rows,
    )


def test_first_feature_row_uses_row_based_window_across_date_gap(spark):
    first_week_sales = [sale(n, units=n + 1.0, promo=None) for n in range(7)]
    sunday_sales = [
        sale(11, units=5.0),
        sale(11, units=3.0, sku=None),
        sale(11, units=-1.0, promo=1),
    ]
    assert build_features(spark, first_week_sales + sunday_sales).collect() == [
        (1, dt.date(2023, 12, 31), 8, 0, 1, 12, 7, 1, 4, 4)
    ]


def test_reading_one_month_of_clean_sales_scans_only_its_partition(spark, tmp_path):
    publish_clean_sales(to_dataframe(spark, [sale(20), sale(50)]), str(tmp_path))
    publish_clean_sales(
        to_dataframe(spark, [sale(0), sale(20), sale(21, units=None)]), str(tmp_path)
    )
    assert spark.read.parquet(str(tmp_path)).count() == 2
    january_df = sales_table(spark, str(tmp_path)).read(["2024-01"])
    assert_same_rows(january_df, [sale(20)])
    assert all("2024-01" in path for path in january_df.inputFiles())


def test_scalers_use_population_stddev_and_round_trip(spark, tmp_path):
    rows = [
        record | {"total_units": 2.0**n, "lag_1": 0.1}
        for n, record in enumerate(builders.make_daily_records(3))
    ]
    scalers = Scalers.fit(to_dataframe(spark, rows, FEATURES_SCHEMA))
    assert scalers.y_scale == scalers.x_scale[0] == pytest.approx(1.247219129)
    assert scalers.x_scale[3:5] == (1.0, 1.0)
    assert (
        Scalers.from_frame(publish(scalers.to_frame(spark), str(tmp_path))) == scalers
    )


def test_point_in_time_features_differ_from_final_only_until_late_sale_arrives(spark):
    sales_df = to_dataframe(
        spark,
        [
            *make_store_sales(1, range(60)),
            sale(20, units=900.0, received=builders.make_timestamp(25)),
        ],
    )
    as_of_rows = compute_point_in_time_features(sales_df).collect()
    final_rows = compute_calendar_features(aggregate_store_days(sales_df)).collect()
    assert sorted(row.date for row in set(final_rows) - set(as_of_rows)) == [
        builders.make_date(n) for n in range(20, 24)
    ]


def test_imputes_invalid_day_unless_valid_record_was_resent(spark):
    wednesday, thursday, friday = 0, 1, 2
    daily_units = [(wednesday, 19.0), (thursday, 19.0), (thursday, -1.0), (friday, NAN)]
    sales = [sale(day_number, units=units) for day_number, units in daily_units]
    imputed_df = (
        impute_store_day_totals(to_dataframe(spark, sales))
        .orderBy("date")
        .select("repaired_skus", "total_units")
    )
    assert imputed_df.collect() == [(0, 19.0), (0, 19.0), (1, 25.0)]


SPARSE_SALES = st.lists(
    st.builds(
        sale,
        day_number=st.integers(0, 300),
        store=st.integers(1, 2),
        units=st.sampled_from([0.0, 2.5, -1.0]),
        promo=st.sampled_from([0, 1, None]),
    ),
    max_size=4,
)


def test_latest_sales_upsert_is_independent_of_batching(spark, awkward_dir, tmp_path):
    sales = builders.make_edge_case_sales()
    for batch in (sales[::2], sales[1::2], sales[::3]):
        upsert_latest_sales(to_dataframe(spark, batch), str(tmp_path))
    assert_same_rows(
        latest_sales_table(spark, str(tmp_path)).read(),
        run_sql("merge_latest_sales", awkward_dir),
    )


def test_late_sale_rewrites_only_its_day_partition(spark, tmp_path):
    upsert_latest_sales(
        to_dataframe(spark, builders.make_chain_sales(2, 20)), str(tmp_path)
    )
    files_before = set(list_data_files(tmp_path))
    upsert_latest_sales(
        to_dataframe(spark, [sale(3, units=9.0, received=builders.make_timestamp(30))]),
        str(tmp_path),
    )
    assert {
        file.parent.name for file in files_before ^ set(list_data_files(tmp_path))
    } == {f"day={builders.make_date(3)}"}
