"""Tests for sales defect injection and the global ranking operators that it and the table tail depend on."""

import csv
import random
from collections import Counter
from itertools import accumulate
from unittest import mock

import pytest
from pyspark.sql.functions import col, desc, xxhash64

from shelfcast.operators import grouping
from shelfcast.operators.defects import inject_sales_defects
from shelfcast.operators.ranking import values_at_ranks, with_running_offset
from shelfcast.plans.cleaning import publish_sales_with_defects
from shelfcast.queries.sales import inject_defects
from tests import brute_force as brute
from tests import builders
from tests.comparing import assert_same_rows, collect_rows, run_sql

KEYS = ("date", "store_id", "sku_id", "promo_flag")


def collect_corrupted_sales(sales_df, **options) -> list[dict]:
    with mock.patch.object(
        type(sales_df), "persist", side_effect=AssertionError("sales must not be held")
    ):
        return collect_rows(inject_sales_defects(sales_df, **options))


def test_corrupts_exactly_one_row_in_500_and_preserves_other_data(spark, data_dir):
    clean = collect_rows(run_sql("clean_sales", data_dir))
    corrupted = collect_rows(inject_defects(spark, data_dir))
    restored = (row | {"units_sold": row["original_units"]} for row in corrupted)
    assert_same_rows(
        brute.select_columns(restored, *KEYS, "units_sold"),
        brute.select_columns(clean, *KEYS, "units_sold"),
    )

    n_defects = len(clean) // 500
    expected = {
        "negative": n_defects // 2,
        "missing": n_defects - n_defects // 2,
        None: len(clean) - n_defects,
    }
    assert Counter(row["defect"] for row in corrupted) == expected
    for row in corrupted:
        assert (
            row["units_sold"]
            == {"negative": -1, "missing": None, None: row["original_units"]}[
                row["defect"]
            ]
        )


@pytest.mark.parametrize(
    ("rows", "defects"),
    [(499, []), (500, ["missing"]), (1000, ["missing", "negative"])],
)
def test_defects_at_row_count_boundaries(spark, rows, defects):
    corrupted = collect_corrupted_sales(
        builders.to_dataframe(spark, [builders.sale(0)] * rows)
    )
    assert sorted(row["defect"] for row in corrupted if row["defect"]) == defects


def test_sampling_is_unbiased_for_duplicates_and_depends_only_on_seed(spark):
    sales = (
        builders.make_chain_sales(2, 3000)
        + [builders.sale(0, store=9, sku=None)] * 3000
    )
    baseline = collect_corrupted_sales(
        builders.to_dataframe(spark, sales), rows_per_defect=10
    )
    defects_per_store = Counter(row["store_id"] for row in baseline if row["defect"])
    assert defects_per_store.total() == 900 and all(
        250 < defects_per_store[store] < 350 for store in (0, 1, 9)
    )

    reordered_df = builders.to_dataframe(spark, sales[::-1]).repartition(5)
    assert_same_rows(
        collect_corrupted_sales(reordered_df, rows_per_defect=10, copies_per_block=70),
        baseline,
    )
    with pytest.raises(AssertionError):
        assert_same_rows(
            collect_corrupted_sales(reordered_df, rows_per_defect=10, seed=1), baseline
        )


def test_injection_shuffles_once_and_skew_handling_preserves_sample(spark, monkeypatch):
    sales_df = builders.to_dataframe(
        spark,
        builders.make_chain_sales(2, 300) + [builders.sale(0, store=9, sku=None)] * 300,
    )
    assert (
        inject_sales_defects(sales_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    baseline = collect_corrupted_sales(sales_df, rows_per_defect=10)
    monkeypatch.setattr(grouping, "CROWDED_ROWS", 100)
    assert_same_rows(
        collect_corrupted_sales(sales_df, rows_per_defect=10, copies_per_block=70),
        baseline,
    )


def test_values_at_ranks_with_ties_clusters_and_extremes(spark):
    rng = random.Random(3)
    values = [
        -(2**63),
        2**63 - 1,
        *[5] * 17_000,
        *range(-300, 300),
        *(rng.getrandbits(64) - 2**63 for _ in range(900)),
    ]
    ranks = [1, 2, 600, 9000, 18_000, len(values)]
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    assert values_at_ranks(df, "value", ranks) == [
        sorted(values)[rank - 1] for rank in ranks
    ]
    with pytest.raises(ValueError, match="exceeds"):
        values_at_ranks(df, "value", [len(values) + 1])


def test_running_offset_across_range_partitions(spark):
    n_rows = 400_000
    df = spark.range(n_rows).withColumns(
        {"weight": col("id") % 5, "padding": xxhash64("id")}
    )
    offsets = (
        with_running_offset(df, desc("id"), "weight")
        .toArrow()
        .sort_by([("id", "descending")])
    )
    assert offsets["offset"].to_pylist() == list(
        accumulate((n % 5 for n in range(n_rows - 1, 0, -1)), initial=0)
    )
