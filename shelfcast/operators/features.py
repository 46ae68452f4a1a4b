"""The eight daily model features: total units, promotion flag, calendar fields, lags and rolling means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofweek,
    explode,
    greatest,
    lag,
    lit,
    month,
    sequence,
    to_date,
    unix_date,
    when,
)

from shelfcast.functions.calendar import bit_at
from shelfcast.operators.cleaning import filter_valid_sales
from shelfcast.operators.daily import series_window
from shelfcast.schemas import FEATURE_NAMES, HISTORY_ROWS, STORE_KEYS

# Lag offsets and rolling window sizes. The longest window is the maximum lookback any feature needs.
LAGS = (1, 7)
MEAN_LENGTHS = (7, 28)
CONTEXT_ROWS = max(MEAN_LENGTHS)


def with_features(daily_df: DataFrame, keys: Sequence[str] = STORE_KEYS) -> DataFrame:
    """Add the six derived features to daily totals, leaving nulls where a series has too little history.

    Lags and means are based on rows, not calendar days, so gaps shift them. Means exclude the current row and
    allow partial windows.
    """
    window = series_window(keys)
    lags = {f"lag_{n}": lag("total_units", n).over(window) for n in LAGS}
    means = {
        f"roll_mean_{n}": avg("total_units").over(window.rowsBetween(-n, -1))
        for n in MEAN_LENGTHS
    }
    return daily_df.withColumns(
        {"dow": dayofweek("date"), "month": month("date"), **lags, **means}
    )


def has_all_features() -> Column:
    """Check that no feature is null. Testing only the two columns that imply it lets Spark prune unused windows."""
    return col("lag_7").isNotNull() & col("any_promo").isNotNull()


def feature_rows(
    daily_df: DataFrame, keys: Sequence[str] = STORE_KEYS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that have all eight features. Dropped rows still contribute to later lags and means."""
    return (
        with_features(daily_df, keys)
        .filter(has_all_features())
        .select(*keys, "date", *FEATURE_NAMES, *keep)
    )


def build_sorted_features(store_days: DataFrame) -> DataFrame:
    """Build feature rows globally sorted by store and date, without an extra shuffle.

    Range partitioning by store satisfies the window just as hash partitioning does, and the window's sort orders
    the rows within each partition.
    """
    return feature_rows(store_days.repartitionByRange("store_id")).sortWithinPartitions(
        "store_id", "date"
    )


def compute_calendar_features(store_days: DataFrame) -> DataFrame:
    """Compute lags and rolling means by calendar day. Missing days give null lags and are excluded from means."""
    window = Window.partitionBy("store_id").orderBy(unix_date("date"))
    lags = (
        F.max("total_units").over(window.rangeBetween(-n, -n)).alias(f"lag_{n}")
        for n in LAGS
    )
    means = (
        avg("total_units").over(window.rangeBetween(-n, -1)).alias(f"roll_mean_{n}")
        for n in MEAN_LENGTHS
    )
    return store_days.select("store_id", "date", "total_units", *lags, *means)


def compute_point_in_time_features(sales: DataFrame, wait_days: int = 1) -> DataFrame:
    """Compute the features of ``compute_calendar_features`` as of forecast time, ``wait_days`` after each day.

    Features built retrospectively leak late-arriving sales and make backtests optimistic. Here, each arrival of
    a store-day's sales counts only towards the days on which it was already available. Arrivals are exploded
    to those days within their store's partition, so the exploded rows are never shuffled.
    """
    days_late = greatest(datediff(to_date("received_at"), "date") - wait_days, lit(0))
    age = col("age")

    def average_daily_units(min_age: int, max_age: int) -> Column:
        in_window = age.between(min_age, max_age)
        return F.sum(when(in_window, col("units"))) / bit_count(
            bit_or(when(in_window, bit_at(age)))
        )

    return (
        filter_valid_sales(sales)
        .filter(days_late <= CONTEXT_ROWS)
        .groupBy("store_id", "date", days_late.alias("days_late"))
        .agg(F.sum("units_sold").alias("units"))
        .repartition("store_id")
        .withColumn("age", explode(sequence("days_late", lit(CONTEXT_ROWS))))
        .groupBy("store_id", date_add("date", age).alias("date"))
        .agg(
            average_daily_units(0, 0).alias("total_units"),
            *(average_daily_units(days, days).alias(f"lag_{days}") for days in LAGS),
            *(
                average_daily_units(1, days).alias(f"roll_mean_{days}")
                for days in MEAN_LENGTHS
            ),
        )
        .filter(col("total_units").isNotNull())
    )


def summarise_coverage(store_days: DataFrame) -> DataFrame:
    """Summarise each store's date range, missing days, feature rows, and feature rows with lags shifted by a gap."""
    is_lag_shifted = datediff("date", lag("date", 7).over(series_window())) != 7
    n_days = count("*")
    n_feature_rows = count_if(has_all_features())
    return (
        with_features(store_days)
        .withColumn("shifted", is_lag_shifted)
        .groupBy("store_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            n_days.alias("n_days"),
            (datediff(F.max("date"), F.min("date")) + 1 - n_days).alias("missing_days"),
            n_feature_rows.alias("feature_rows"),
            count_if(has_all_features() & col("shifted")).alias("shifted_lag_rows"),
            (n_feature_rows >= HISTORY_ROWS).alias("can_forecast"),
        )
    )
