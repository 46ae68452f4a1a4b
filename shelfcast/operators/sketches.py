"""Approximate aggregations using mergeable sketches, with bounded memory per task regardless of skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from shelfcast.functions.calendar import format_month
from shelfcast.operators.cleaning import filter_valid_sales, filter_valid_sku_sales

# Theta sketches with 2**14 entries are exact up to that many distinct values, and within about 0.8% beyond. They
# retain the smallest hashes, so duplicates and row order do not affect the estimate.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1/2000.
_QUANTILE_ACCURACY = 2000


def estimate_active_series_counts(sales: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct stores, SKUs and series, per month and overall (``period`` "all")."""
    series_hash = when(col("sku_id").isNotNull(), xxhash64("store_id", "sku_id"))
    key_cols = {
        "n_stores": col("store_id"),
        "n_skus": col("sku_id"),
        "n_series": series_hash,
    }
    sketches = (
        theta_sketch_agg(value, _SKETCH_BITS).alias(name)
        for name, value in key_cols.items()
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in key_cols
    )
    return (
        filter_valid_sales(sales)
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(count("*").alias("n_rows"), *sketches)
        .withColumn("period", explode(array(format_month("month_start"), lit("all"))))
        .groupBy("period")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def _quantiles(value: Column, *percentiles: int) -> list[Column]:
    """Return one aggregate column per percentile, such as ``p50``. Spark builds their shared sketch only once."""
    quantiles = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def sku_sales_quantiles(sales: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of daily store-level units sold, per SKU."""
    units = col("units_sold")
    return (
        filter_valid_sku_sales(sales)
        .groupBy("sku_id")
        .agg(
            count("*").alias("n"),
            *_quantiles(units, 50, 95, 99),
            F.max(units).alias("max_units"),
        )
    )


def naive_error_quantiles(features: DataFrame) -> DataFrame:
    """Compute the monthly mean and approximate p50 and p95 of the naive ``lag_7`` forecast's absolute error."""
    abs_error = F.abs(col("total_units") - col("lag_7"))
    return features.groupBy(trunc("date", "month").alias("month_start")).agg(
        count("*").alias("n"),
        avg(abs_error).alias("mae"),
        *_quantiles(abs_error, 50, 95),
    )
