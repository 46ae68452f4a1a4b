"""Queries for sales ingestion, cleaning and data quality."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import daily, quality, sales_files, sketches
from shelfcast.plans import cleaning, loading
from shelfcast.queries import data
from shelfcast.schemas import SALE_SCHEMA
from shelfcast.session import create_scratch_dir


def parse_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered CSV line into five typed values, or flag it as malformed.

    Headers and empty lines are skipped. A ``malformed`` line has five nulls; a parseable line keeps its values even if
    cleaning would drop them.
    """
    parsed_df = sales_files.parse_lines(data.read_csv_lines(spark, data_dir))
    return parsed_df.select("file_id", "line_no", "malformed", *SALE_SCHEMA.names)


def sales_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's lines by outcome and detect duplicate files.

    Returns one row per ``file_id``, whose skipped, malformed, invalid and valid counts sum to ``n_lines``.
    ``duplicate_of`` identifies the first file with the same lines in the same order.
    """
    return sales_files.audit_files(data.read_csv_lines(spark, data_dir))


def union_sales_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store-day totals over the union of the sales table and the delivered files.

    Returns one row per store and date. ``table_rows`` and ``file_rows`` count the valid rows from each source; a
    sale present in both is counted twice.
    """
    file_sales_df = sales_files.parse_lines(data.read_csv_lines(spark, data_dir))
    return daily.aggregate_across_sources(data.sales(spark, data_dir), file_sales_df)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales rows that pass cleaning, partitioned by month.

    Rows are neither modified nor deduplicated, so their union with ``rejected_sales`` is exactly the raw table.
    """
    return cleaning.publish_clean_sales(
        data.sales(spark, data_dir), f"{create_scratch_dir(spark)}/clean"
    )


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the sales rows that cleaning drops, each with its rejection reason.

    ``reason`` is missing_key, missing_units or negative_units, whichever applies first.
    """
    return cleaning.publish_quarantine(
        data.sales(spark, data_dir), f"{create_scratch_dir(spark)}/quarantine"
    )


def store_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data quality by counting each store's rows by rejection reason.

    Returns one row per store, plus one for rows with a null store, with a ``dropped_ratio`` for ranking.
    """
    return quality.quality_by_store(data.sales(spark, data_dir))


def understated_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the store-days whose total or promotion flag is affected by cleaning.

    Returns one row per store and date with a dropped row. ``total_units`` is null if no valid rows remain, and
    ``promo_lost`` indicates that only dropped rows were on promotion.
    """
    return quality.find_understated_days(data.sales(spark, data_dir))


def repeated_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (date, store, SKU) keys, which inflate daily totals.

    ``n_versions`` is 1 for exact duplicates, and greater when the units or the promotion flag differ.
    """
    return quality.find_duplicate_keys(data.sales(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales arrival delays to show when a daily total can be considered complete.

    Returns one row per ``delay_days`` from sale date to receipt, with the ``cumulative_share`` of rows received by
    then and the store-days whose last row arrives with that delay.
    """
    return quality.summarise_arrival_delays(data.sales(spark, data_dir))


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt exactly 0.2% of clean sales at random and write the result as CSV test data for cleaning.

    Returns the ground truth: every valid sale with its ``original_units`` and its ``defect``, which is negative,
    missing or null. Sampling is deterministic for a given input.
    """
    return cleaning.publish_sales_with_defects(
        data.sales(spark, data_dir), create_scratch_dir(spark)
    )


def generate_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate four years of synthetic daily sales for the chain's assortment and write them as raw CSV.

    Returns one row per store, SKU and day, with the base levels, calendar factor, noise and promotion lift used to
    compute its units. Exactly 0.2% of the rows are corrupted. The output is deterministic for a given assortment.
    """
    return loading.generate_history(
        data.sales(spark, data_dir), f"{create_scratch_dir(spark)}/sales_csv"
    )


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active stores, SKUs and series, per month and overall.

    Returns one row per ``period``, a month or "all". Row counts are exact; the others have a standard error below 1%.
    """
    return sketches.estimate_active_series_counts(data.sales(spark, data_dir))


def approx_sku_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's median and upper quantiles of daily units sold per store.

    Returns one row per SKU, with its exact count and maximum. ``p50``, ``p95`` and ``p99`` are observed values within
    0.05% of the target rank.
    """
    return sketches.sku_sales_quantiles(data.sales(spark, data_dir))
