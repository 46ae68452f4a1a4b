"""Daily time series and the model features derived from them."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.daily import fill_gaps, find_gaps, aggregate_store_sku_days
from shelfcast.operators.features import (
    compute_calendar_features,
    summarise_coverage,
    feature_rows,
    compute_point_in_time_features,
)
from shelfcast.operators.grouping import split_skewed_store_skus
from shelfcast.operators.repairs import impute_store_day_totals
from shelfcast.plans.features import (
    publish_features,
    read_store_features,
    run_csv_feature_job,
    run_feature_job,
)
from shelfcast.queries import data
from shelfcast.schemas import SALE_SCHEMA, STORE_SKU_KEYS
from shelfcast.session import create_scratch_dir
from shelfcast.sources.tables import publish
from shelfcast.streaming.replay import write_lines

WEB_SHOP_STORE_ID = 0


def store_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid sales by store and day, producing the base series for all features.

    One row per store and date with a valid sale: ``total_units``, ``any_promo`` and the source row count ``n_rows``.
    """
    return publish(
        data.load_store_days(spark, data_dir), f"{create_scratch_dir(spark)}/store_days"
    )


def repaired_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand per store and day, imputing invalid rows from the rest of their month.

    One row per store and date, where ``total_units`` is ``kept_units`` plus ``estimated_units``.
    """
    return impute_store_day_totals(data.sales(spark, data_dir))


def store_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the eight published model features per store and day.

    One row per store and date from the store's eighth day of sales on, except days without any promotion flag. Lags
    and rolling means use row-based windows per store and exclude the current day.
    """
    return publish_features(
        data.sales(spark, data_dir), f"{create_scratch_dir(spark)}/features"
    )


def feature_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature job's summary counts: rows read, rows dropped, stores and feature rows.

    Always one row. ``n_stores`` counts only the stores that have a feature row.
    """
    return run_feature_job(
        data.sales(spark, data_dir), f"{create_scratch_dir(spark)}/features"
    ).summary


def csv_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job with CSV input and output.

    The raw CSV lines are staged as files for the job to read. Returns the rows of the output files,
    which have the same columns as ``store_day_features``.
    """
    scratch_dir = create_scratch_dir(spark)
    source = write_lines(
        data.read_csv_lines(spark, data_dir), f"{scratch_dir}/delivered"
    )
    return run_csv_feature_job(spark, source, scratch_dir).result


def store_feature_lookup(
    spark: SparkSession, data_dir: str, store_id: int = WEB_SHOP_STORE_ID
) -> DataFrame:
    """Read one store's full series from the published feature table.

    The result is empty if the store has no feature rows.
    """
    path = f"{create_scratch_dir(spark)}/features"
    publish_features(data.sales(spark, data_dir), path)
    return read_store_features(spark, path, store_id)


def store_sku_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job with one series per store and SKU.

    One row per store, SKU and date, following the rules of ``store_day_features``. Sales without a SKU are excluded.
    """
    subsets = split_skewed_store_skus(data.sales(spark, data_dir))
    non_skewed_df, skewed_df = (
        feature_rows(aggregate_store_sku_days(df), STORE_SKU_KEYS) for df in subsets
    )
    return publish(
        non_skewed_df.unionByName(skewed_df),
        f"{create_scratch_dir(spark)}/store_sku_features",
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the completeness of each store's series and the number of lags shifted by gaps.

    One row per store. ``can_forecast`` indicates whether it has the 14 feature rows that a forecast needs.
    """
    return summarise_coverage(data.load_store_days(spark, data_dir))


def missing_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each store's series, distinguishing closures from days dropped during cleaning.

    One row per run of consecutive missing days between two days of sales. ``rejected_rows`` is 0 for a closure.
    """
    return find_gaps(data.sales(spark, data_dir))


def gap_filled_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing days in each store's series with zero demand.

    One row per store and calendar day from its first sale to its last; added days are marked ``filled``.
    """
    return fill_gaps(data.load_store_days(spark, data_dir))


def gap_filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model features after filling missing days with zero demand.

    With no gaps left, ``lag_7`` is always the same weekday. Added days are marked ``filled``.
    """
    return feature_rows(
        fill_gaps(data.load_store_days(spark, data_dir)), keep=["filled"]
    )


def calendar_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling means over calendar-day windows, which gaps cannot shift.

    One row per store-day. A lag is null if its day is missing, and a mean covers only the days that are present.
    """
    return compute_calendar_features(data.load_store_days(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar lags and means from sales received by a day after each date, for leakage-free backtests.

    The result has the columns of ``calendar_window_features``, and equals it when no sale is late. Dates with no
    sales received by that cutoff are omitted.
    """
    return compute_point_in_time_features(data.sales(spark, data_dir))


def sku_calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine per store and SKU with units sold, filling missing days with zero.

    One row per store, SKU and day from the pair's first sale to its last; added days are marked ``filled``.
    """
    subsets = split_skewed_store_skus(data.sales(spark, data_dir))
    non_skewed_df, skewed_df = (
        fill_gaps(aggregate_store_sku_days(df), STORE_SKU_KEYS) for df in subsets
    )
    spine = non_skewed_df.unionByName(skewed_df).withColumnsRenamed(
        {"total_units": "units_sold", "any_promo": "promo_flag"}
    )
    return spine.select(*SALE_SCHEMA.names, "filled")
