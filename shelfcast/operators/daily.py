"""Daily time series: aggregation, gap detection and gap filling.

Daily aggregation removes skew. Sums are partially aggregated before the shuffle, and each series ends up with one
row per date regardless of its input volume. Every window partition is therefore bounded by the number of dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    getbit,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from shelfcast.functions.validity import has_store_and_date, is_valid_sale
from shelfcast.operators.cleaning import filter_valid_sales, filter_valid_sku_sales
from shelfcast.schemas import SALE_SCHEMA, STORE_KEYS, STORE_DAYS_SCHEMA, STORE_SKU_KEYS


def series_window(keys: Sequence[str] = STORE_KEYS) -> WindowSpec:
    """Return a window over each series, ordered by date. Operators share it to reuse one shuffle and sort."""
    return Window.partitionBy(*keys).orderBy("date")


def aggregate_daily_totals(
    valid_sales: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate valid sales by series and date into ``total_units``, ``any_promo`` (max flag) and ``n_rows``."""
    return valid_sales.groupBy(*keys, "date").agg(
        F.sum("units_sold").alias("total_units"),
        F.max("promo_flag").alias("any_promo"),
        count("*").alias("n_rows"),
        *extra_aggs,
    )


def aggregate_store_days(sales: DataFrame) -> DataFrame:
    """Clean raw sales and aggregate them to daily totals per store."""
    return aggregate_daily_totals(filter_valid_sales(sales), STORE_KEYS)


def aggregate_store_sku_days(sales: DataFrame) -> DataFrame:
    """Clean raw sales and aggregate them to daily totals per store and SKU."""
    return aggregate_daily_totals(filter_valid_sku_sales(sales), STORE_SKU_KEYS)


def add_store_days(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two sets of store-day totals by re-aggregating on store and date."""
    return (
        stored.unionByName(new)
        .groupBy("store_id", "date")
        .agg(
            F.sum("total_units").alias("total_units"),
            F.max("any_promo").alias("any_promo"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def aggregate_across_sources(
    table_sales: DataFrame, file_sales: DataFrame
) -> DataFrame:
    """Compute store-day totals across the sales table and the delivered files, with a row count per source."""
    from_table = table_sales.select(*SALE_SCHEMA.names, lit(False).alias("from_file"))
    from_files = file_sales.select(*SALE_SCHEMA.names, lit(True).alias("from_file"))
    counts = count_if(~col("from_file")).alias("table_rows"), count_if(
        "from_file"
    ).alias("file_rows")
    return aggregate_daily_totals(
        filter_valid_sales(from_table.unionByName(from_files)), STORE_KEYS, *counts
    ).drop("n_rows")


def aggregate_store_day_stats(sales: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute store-day totals and dropped-row statistics in a single pass over the sales.

    Returns a row for every store and date in the input, including null keys. Each has the totals of its valid
    rows, ``dropped_rows``, and ``promo_lost``, which is true if the day had promotion rows and all were dropped.
    ``extra_keys`` are additional grouping columns.
    """
    is_valid = col("valid")
    is_promo = col("promo_flag").eqNullSafe(1)
    return (
        sales.withColumn("valid", is_valid_sale())
        .groupBy("store_id", "date", *extra_keys)
        .agg(
            F.sum(when(is_valid, col("units_sold"))).alias("total_units"),
            F.max(when(is_valid, col("promo_flag"))).alias("any_promo"),
            count_if(is_valid).alias("n_rows"),
            count_if(~is_valid).alias("dropped_rows"),
            (bool_or(is_promo & ~is_valid) & ~bool_or(is_promo & is_valid)).alias(
                "promo_lost"
            ),
        )
    )


def store_days_from_stats(stats: DataFrame) -> DataFrame:
    """Derive the output of ``aggregate_store_days`` from store-day statistics."""
    return stats.filter(col("n_rows") > 0).select(*STORE_DAYS_SCHEMA.names)


def fill_gaps(daily_df: DataFrame, keys: Sequence[str] = STORE_KEYS) -> DataFrame:
    """Zero-fill missing dates between each series' first and last day, flagging the added rows as ``filled``.

    Each row is exploded to cover the missing dates before the next row, which avoids a calendar join.
    """
    days_covered = coalesce(
        datediff(lead("date").over(series_window(keys)), "date"), lit(1)
    )
    is_filled = col("offset") > 0
    return (
        daily_df.withColumn("days_covered", days_covered)
        .withColumn("offset", explode(sequence(lit(0), col("days_covered") - 1)))
        .select(
            *keys,
            date_add("date", "offset").alias("date"),
            when(is_filled, 0.0).otherwise(col("total_units")).alias("total_units"),
            when(is_filled, 0).otherwise(col("any_promo")).alias("any_promo"),
            is_filled.alias("filled"),
        )
    )


def find_gaps(sales: DataFrame) -> DataFrame:
    """Find date ranges without valid sales within each store's series, and count their ``rejected_rows``.

    A gap without rejected rows is a store closure. Any other gap was at least partly caused by cleaning.
    """
    window = series_window()
    has_valid_sales = col("n_rows") > 0
    rejected_in_gap = when(has_valid_sales, 0).otherwise(col("dropped_rows"))
    gaps = (
        aggregate_store_day_stats(sales.filter(has_store_and_date()))
        .withColumn("lost_so_far", F.sum(rejected_in_gap).over(window))
        .filter(has_valid_sales)
        .select(
            "store_id",
            date_add(lag("date").over(window), 1).alias("gap_start"),
            date_sub("date", 1).alias("gap_end"),
            (datediff("date", lag("date").over(window)) - 1).alias("gap_days"),
            (col("lost_so_far") - lag("lost_so_far").over(window)).alias(
                "rejected_rows"
            ),
        )
    )
    return gaps.filter(col("gap_days") > 0)


def explode_day_bitmask(monthly_df: DataFrame, day_mask: Column) -> DataFrame:
    """Explode rows with a ``month_start`` into one row per ``date`` whose ``day_of_month_bit`` is in ``day_mask``."""
    return (
        monthly_df.filter(day_mask != 0)
        .withColumn("offset", explode(sequence(lit(0), lit(30))))
        .filter(getbit(day_mask, col("offset")) == 1)
        .select(*monthly_df.columns, date_add("month_start", "offset").alias("date"))
    )


def get_latest_rows(
    daily_df: DataFrame, n_rows: int, keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Return the latest ``n_rows`` rows of each series. Spark applies the limit before and after the shuffle."""
    newest_first = Window.partitionBy(*keys).orderBy(desc("date"))
    return (
        daily_df.withColumn("age", row_number().over(newest_first))
        .filter(col("age") <= n_rows)
        .drop("age")
    )
