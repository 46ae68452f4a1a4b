"""Imputation of sales dropped by cleaning, so that a bad upload does not look like a fall in demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    lit,
    trunc,
    try_divide,
    when,
)

from shelfcast.functions.calendar import day_of_month_bit, weekly_factor
from shelfcast.functions.validity import has_store_and_date, is_valid_sale
from shelfcast.operators.daily import explode_day_bitmask, aggregate_store_days


def estimate_lost_sales(sales: DataFrame) -> DataFrame:
    """Return ``estimated_units`` for each (date, store, SKU) key reported only with invalid units.

    The estimate is the series' mean over its valid days in that month, adjusted for the weekend effect, or null
    if there are none. Sales are pre-aggregated to one row per series and month before the shuffle.
    """
    is_valid = is_valid_sale()
    date = col("date")
    valid_days_mask = col("kept_days")
    monthly_stats = (
        sales.filter(has_store_and_date() & col("sku_id").isNotNull())
        .groupBy("store_id", "sku_id", trunc(date, "month").alias("month_start"))
        .agg(
            bit_or(day_of_month_bit(date)).alias("reported_days"),
            bit_or(when(is_valid, day_of_month_bit(date)).otherwise(0)).alias(
                "kept_days"
            ),
            F.sum(when(is_valid, col("units_sold") / weekly_factor(date))).alias(
                "adjusted_units"
            ),
        )
    )
    estimate = try_divide("adjusted_units", bit_count(valid_days_mask)) * weekly_factor(
        date
    )
    dropped_days = explode_day_bitmask(
        monthly_stats, col("reported_days") - valid_days_mask
    )
    return dropped_days.select(
        date, "store_id", "sku_id", estimate.alias("estimated_units")
    )


def impute_store_day_totals(sales: DataFrame) -> DataFrame:
    """Compute store-day ``total_units`` as ``kept_units`` plus ``estimated_units`` for the day's ``repaired_skus``.

    A day dropped entirely by cleaning is restored if any of its rows can be imputed.
    """
    observed = aggregate_store_days(sales).select(
        "store_id", "date", col("total_units").alias("kept_units")
    )
    estimated = estimate_lost_sales(sales).filter(col("estimated_units").isNotNull())
    return (
        observed.unionByName(estimated, allowMissingColumns=True)
        .groupBy("store_id", "date")
        .agg(
            coalesce(F.sum("kept_units"), lit(0.0)).alias("kept_units"),
            count("sku_id").alias("repaired_skus"),
            coalesce(F.sum("estimated_units"), lit(0.0)).alias("estimated_units"),
        )
        .withColumn("total_units", col("kept_units") + col("estimated_units"))
    )
