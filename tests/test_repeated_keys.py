"""Tests for duplicate sales key detection on regular and skewed store-days."""

from shelfcast.operators import grouping
from shelfcast.operators.quality import find_duplicate_keys
from tests import builders
from tests.builders import sale
from tests.comparing import assert_same_rows, collect_rows


def test_duplicate_detection_shuffles_once_and_skew_handling_preserves_results(
    spark, monkeypatch
):
    skewed_day_sales = [sale(0, 9, float(n % 7)) for n in range(40)]
    sales_df = builders.to_dataframe(
        spark,
        [*skewed_day_sales, sale(1, 9, 2.0), sale(1, 9, 2.0, promo=None), sale(0, 8)],
    )
    duplicates_df = find_duplicate_keys(sales_df)
    assert (
        duplicates_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    expected = collect_rows(duplicates_df)
    assert sorted(
        (row["n_rows"], row["n_versions"], row["summed_units"]) for row in expected
    ) == [
        (2, 2, 4.0),
        (40, 7, 115.0),
    ]

    monkeypatch.setattr(grouping, "CROWDED_ROWS", 10)
    assert [df.count() for df in grouping.split_skewed_store_days(sales_df)] == [3, 40]
    assert_same_rows(find_duplicate_keys(sales_df), expected)
