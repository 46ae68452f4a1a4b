"""Skew-aware partitioning of sales for high-cardinality aggregations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    when,
    xxhash64,
)

from shelfcast.operators.cleaning import filter_valid_sku_sales
from shelfcast.schemas import STORE_SKU_KEYS
from shelfcast.session import checkpoint_rows, get_parallelism

# Skew threshold: a store-day with more rows than this is not sent to a single task.
CROWDED_ROWS = 100_000

# Target partition size, small enough for a task to hold all its groups in memory.
_ROWS_PER_TASK = 500_000
_STORE_DAY = ["date", "store_id"]

# Series partitions are smaller because their tasks also sort the groups.
_SERIES_ROWS_PER_TASK = 200_000

# Series are counted per hash bucket, which bounds the collected result regardless of the number of series.
_SERIES_BUCKETS = 1024


def split_skewed_store_days(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid sales into non-skewed store-days, repartitioned by date and store, and skewed store-days.

    Rows of a store-day are similar and compress well together, and a single shuffle serves every aggregation keyed
    on store and date. Skewed days use the aggregation's own shuffle, which combines duplicates and spreads the rest.
    """
    day_counts = valid.groupBy(*_STORE_DAY).count()
    skewed_key_cols = (
        when(col("count") > CROWDED_ROWS, col(name)).alias(name) for name in _STORE_DAY
    )
    skew_stats = checkpoint_rows(
        day_counts.groupBy(*skewed_key_cols).agg(F.sum("count").alias("n_rows"))
    )
    n_rows, n_skewed = skew_stats.agg(
        coalesce(F.sum("n_rows"), lit(0)), count("date")
    ).first()
    n_partitions = max(
        get_parallelism(valid.sparkSession), math.ceil(n_rows / _ROWS_PER_TASK)
    )
    if not n_skewed:
        return valid.repartition(n_partitions, *_STORE_DAY), valid.limit(0)
    skewed_keys = broadcast(skew_stats.select(*_STORE_DAY).dropna())
    non_skewed = valid.join(skewed_keys, _STORE_DAY, "left_anti").repartition(
        n_partitions, *_STORE_DAY
    )
    return non_skewed, valid.join(skewed_keys, _STORE_DAY, "left_semi")


def split_skewed_store_skus(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid SKU sales into non-skewed series, repartitioned by store and SKU, and skewed series.

    A typical series has about one row per day, so partial aggregation saves nothing, and one shuffle of its rows
    serves both its daily totals and the windows over them. Above two rows per day, shuffling totals twice is cheaper.
    Those series, including every hot key, use the aggregation's own shuffle, which pre-aggregates them map-side.

    One counting pass classifies whole series and sizes the partitions. Its estimates affect the plan, never results.
    """
    valid = filter_valid_sku_sales(sales)
    bucket = pmod(xxhash64(*STORE_SKU_KEYS), lit(_SERIES_BUCKETS))
    n_days = approx_count_distinct(xxhash64(*STORE_SKU_KEYS, "date"), rsd=0.1)
    stats = (
        valid.groupBy(bucket.alias("bucket"))
        .agg(count("*").alias("n_rows"), n_days.alias("n_days"))
        .collect()
    )
    skewed_buckets = [row.bucket for row in stats if row.n_rows > 2 * row.n_days]
    n_non_skewed_rows = sum(
        row.n_rows for row in stats if row.bucket not in skewed_buckets
    )
    n_partitions = max(
        get_parallelism(sales.sparkSession),
        math.ceil(n_non_skewed_rows / _SERIES_ROWS_PER_TASK),
    )
    is_skewed = bucket.isin(skewed_buckets)
    return valid.filter(~is_skewed).repartition(
        n_partitions, *STORE_SKU_KEYS
    ), valid.filter(is_skewed)
