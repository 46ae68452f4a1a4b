"""Tests for seasonal curves, store and SKU factors, and sketch-based estimates."""

import math
from collections import Counter
from operator import itemgetter

import numpy as np
from pyspark.sql.functions import col, lit

from shelfcast.operators.sketches import (
    estimate_active_series_counts,
    sku_sales_quantiles,
)
from shelfcast.queries import demand, sales
from tests import brute_force as brute
from tests import builders
from tests.comparing import assert_same_rows, collect_rows, run_sql


def test_missing_days_make_demand_intermittent_unless_store_was_closed(spark, tmp_path):
    open_days = [n for n in range(300) if builders.make_date(n).weekday() != 6]
    rows = [builders.sale(n) for n in open_days] + [
        builders.sale(n, sku=101) for n in open_days[::30]
    ]
    patterns_df = demand.sku_demand_patterns(
        spark, builders.write_data_folder(tmp_path, sales=rows)
    ).orderBy("sku_id")
    assert patterns_df.select("mean_interval", "pattern").collect() == [
        (1, "smooth"),
        (241 / 9, "intermittent"),
    ]


def test_seasonal_curves_match_least_squares_fit(spark, data_dir):
    columns = [
        "intercept",
        "yearly_trend",
        "sin_weight",
        "cos_weight",
        "weekend_effect",
        "rmse",
    ]
    expected = []
    for store, days in brute.group_by_store(
        collect_rows(run_sql("store_daily", data_dir))
    ).items():
        if len(days) < 365:
            continue
        dates, totals = [row["date"] for row in days], np.array(
            [row["total_units"] for row in days]
        )
        angles = (
            np.array([date.timetuple().tm_yday for date in dates]) * math.tau / 365.25
        )
        years = [(date - dates[0]).days / 365.25 for date in dates]
        weekends = [date.weekday() >= 4 for date in dates]
        design = np.column_stack(
            [np.ones(len(days)), years, np.sin(angles), np.cos(angles), weekends]
        )
        coefficients = np.linalg.pinv(design) @ totals
        estimates = [
            *coefficients,
            np.sqrt(np.mean((totals - design @ coefficients) ** 2)),
        ]
        if np.linalg.matrix_rank(design) < 5:
            estimates = [None] * len(columns)
        expected.append(
            {"store_id": store, "n_days": len(days), **dict(zip(columns, estimates))}
        )
    assert_same_rows(
        demand.fit_seasonal_curve(spark, data_dir), expected, tolerance=1e-8
    )


def test_store_and_sku_factors_match_reference(spark, data_dir):
    clean_sales = collect_rows(run_sql("clean_sales", data_dir))
    rows = [
        row
        for row in clean_sales
        if row["sku_id"] is not None and row["promo_flag"] == 0
    ]
    groups = {
        kind: brute.group_rows(rows, itemgetter(f"{kind}_id"))
        for kind in ("store", "sku")
    }
    factors = {("sku", sku): 1.0 for sku in groups["sku"]}
    for kind, other_kind in [("store", "sku"), ("sku", "store")] * 10:
        for entity, entity_rows in groups[kind].items():
            divisor = sum(
                factors[other_kind, row[f"{other_kind}_id"]] for row in entity_rows
            )
            factors[kind, entity] = (
                sum(row["units_sold"] for row in entity_rows) / divisor
                if divisor
                else 0.0
            )
    expected = [
        {
            "kind": kind,
            "entity_id": entity,
            "n_rows": len(groups[kind][entity]),
            "factor": factor,
        }
        for (kind, entity), factor in factors.items()
    ]
    assert_same_rows(demand.fit_store_sku_factors(spark, data_dir), expected)


def test_classifies_each_demand_pattern(spark, awkward_dir):
    patterns_df = demand.sku_demand_patterns(spark, awkward_dir).filter(
        "store_id IN (20, 21, 28)"
    )
    assert sorted(patterns_df.select("store_id", "sku_id", "pattern").collect()) == [
        (20, 100, "smooth"),
        (28, 100, "lumpy"),
        (28, 101, "intermittent"),
        (28, 102, "erratic"),
    ]


def assert_quantiles(row: dict, values: list[float], *percentiles: int) -> None:
    sorted_values = np.sort(values)
    rank_tolerance = 0.005 * len(values) + 1
    assert row["n"] == len(values)
    for percentile in percentiles:
        ranks = 1 + np.flatnonzero(sorted_values == row[f"p{percentile}"])
        assert np.abs(ranks - percentile / 100 * len(values)).min() <= rank_tolerance


def test_sku_quantiles_are_within_rank_tolerance(spark, data_dir):
    sales_by_sku = brute.group_rows(
        collect_rows(run_sql("clean_sales", data_dir)), lambda row: row["sku_id"]
    )
    result = collect_rows(sales.approx_sku_quantiles(spark, data_dir))
    assert Counter(row["sku_id"] for row in result) == Counter(
        sales_by_sku.keys() - {None}
    )
    for row in result:
        units = [sale["units_sold"] for sale in sales_by_sku[row["sku_id"]]]
        assert_quantiles(row, units, 50, 95, 99)
        assert row["p50"] <= row["p95"] <= row["p99"] <= row["max_units"] == max(units)


def test_series_counts_are_exact_at_low_cardinality(spark, data_dir):
    clean_sales = collect_rows(run_sql("clean_sales", data_dir))
    expected = []
    for period, rows in {
        **brute.group_rows(clean_sales, lambda row: f"{row['date']:%Y-%m}"),
        "all": clean_sales,
    }.items():
        series_keys = {
            (row["store_id"], row["sku_id"])
            for row in rows
            if row["sku_id"] is not None
        }
        counts = {
            "n_stores": len({row["store_id"] for row in rows}),
            "n_skus": len({sku for _, sku in series_keys}),
        }
        expected.append(
            {
                "period": period,
                "n_rows": len(rows),
                **counts,
                "n_series": len(series_keys),
            }
        )
    assert_same_rows(sales.approx_series_counts(spark, data_dir), expected)


def make_sales_range_df(spark, n_rows: int, **columns):
    defaults = {
        "date": lit(builders.make_date(0)),
        "store_id": col("id"),
        "sku_id": lit(1),
        "units_sold": lit(1.0),
    }
    return spark.range(n_rows, numPartitions=7).withColumns(defaults | columns)


def test_high_cardinality_series_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    sales_df = make_sales_range_df(
        spark, 300_000, store_id=col("id") % 50_021, sku_id=col("id") % 90_001
    )
    counts, counts_with_duplicates = (
        estimate_active_series_counts(df)
        .filter("period = 'all'")
        .select("n_stores", "n_skus", "n_series")
        .first()
        for df in (sales_df.coalesce(1), sales_df.union(sales_df.filter("id % 3 = 0")))
    )
    assert counts == counts_with_duplicates
    assert np.allclose(counts, [50_021, 90_001, 300_000], rtol=0.05)


def test_sku_quantiles_stay_accurate_when_merged_across_partitions(spark):
    sales_df = make_sales_range_df(
        spark, 400_009, units_sold=(col("id") * 7919 % 400_009).cast("double")
    )
    assert_quantiles(
        sku_sales_quantiles(sales_df).first().asDict(), list(range(400_009)), 50, 95, 99
    )
