"""Data quality reports for raw sales: dropped rows, duplicate keys and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, to_date

from shelfcast.functions import validity
from shelfcast.operators.cleaning import filter_valid_sales, filter_valid_sku_sales
from shelfcast.operators.daily import aggregate_store_day_stats
from shelfcast.operators.grouping import split_skewed_store_days


def quality_by_store(sales: DataFrame) -> DataFrame:
    """Count raw rows, clean rows and dropped rows by reason, per store. A null store forms its own group."""
    reason = col("reason")
    return (
        sales.withColumn("reason", validity.rejection_reason())
        .groupBy("store_id")
        .agg(
            count("*").alias("raw_rows"),
            count_if(reason == validity.MISSING_KEY).alias("missing_key_rows"),
            count_if(reason == validity.MISSING_UNITS).alias("missing_rows"),
            count_if(reason == validity.NEGATIVE_UNITS).alias("negative_rows"),
            count_if(reason.isNull()).alias("clean_rows"),
            (count(reason) / count("*")).alias("dropped_ratio"),
        )
    )


def find_understated_days(sales: DataFrame) -> DataFrame:
    """Return store-days with rows dropped by cleaning; ``total_units`` is null if no valid rows remain."""
    valid_row_count = col("n_rows").alias("kept_rows")
    return (
        aggregate_store_day_stats(sales.filter(validity.has_store_and_date()))
        .filter(col("dropped_rows") > 0)
        .select(
            "store_id",
            "date",
            "dropped_rows",
            valid_row_count,
            "total_units",
            "promo_lost",
        )
    )


def find_duplicate_keys(sales: DataFrame) -> DataFrame:
    """Return each (date, store, SKU) key with multiple valid rows, and its number of distinct versions.

    Aggregates by version and then by key, after one shuffle. Neither a heavily duplicated row nor a
    key with many versions is concentrated in a single task.
    """
    non_skewed, skewed = map(
        _count_duplicates, split_skewed_store_days(filter_valid_sku_sales(sales))
    )
    return non_skewed.unionByName(skewed)


def _count_duplicates(valid: DataFrame) -> DataFrame:
    keys = ("date", "store_id", "sku_id")
    versions = valid.groupBy(*keys, "units_sold", "promo_flag").agg(
        count("*").alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    per_key = versions.groupBy(*keys).agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_versions"),
        F.sum(col("copies") * col("units_sold")).alias("summed_units"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    return per_key.filter(col("n_rows") > 1)


def summarise_arrival_delays(sales: DataFrame) -> DataFrame:
    """Summarise valid rows, units, completed store-days and cumulative row share by arrival delay in days."""
    delay = datediff(to_date("received_at"), "date").alias("delay_days")
    max_delay = F.max("delay_days").over(Window.partitionBy("store_id", "date"))
    per_delay = (
        filter_valid_sales(sales)
        .groupBy("store_id", "date", delay)
        .agg(count("*").alias("n_rows"), F.sum("units_sold").alias("units"))
        .withColumn("completes_day", col("delay_days") == max_delay)
        .groupBy("delay_days")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("units").alias("units"),
            count_if("completes_day").alias("completed_store_days"),
        )
    )
    # An unpartitioned window is safe here: there is one row per distinct delay, bounded by the date range.
    cumulative_window = Window.orderBy("delay_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("n_rows").over(cumulative_window) / F.sum("n_rows").over(total_window)
    return per_delay.withColumn("cumulative_share", share)
