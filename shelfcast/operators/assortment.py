"""Assortment analytics: promotion lifts, demand patterns, SKU forecast allocation, and store and SKU factors.

Each operator first aggregates sales to one row per store and SKU, so the cost of a skewed store or SKU is bounded
by its number of store-SKU pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    greatest,
    lit,
    row_number,
    try_divide,
    var_pop,
    when,
)

from shelfcast.functions.common import is_finite
from shelfcast.operators.cleaning import filter_valid_sku_sales
from shelfcast.operators.daily import (
    series_window,
    aggregate_store_days,
    aggregate_store_sku_days,
)
from shelfcast.operators.joins import join_lookup
from shelfcast.session import checkpoint_rows

# Demand classification thresholds (Syntetos, Boylan and Croston 2005).
INTERMITTENT_DEMAND_INTERVAL = 1.32
ERRATIC_SQUARED_CV = 0.49

# Balances the cost of checkpoint writes against the cost of planning a growing lineage.
_ITERATIONS_PER_CHECKPOINT = 2


def compute_promotion_lifts(sales: DataFrame) -> DataFrame:
    """Compute each SKU's lift: promotion units divided by the same stores' baseline for as many regular days."""
    is_promo = col("promo_flag") == 1
    is_regular = col("promo_flag") == 0
    units = col("units_sold")
    pairs = (
        filter_valid_sku_sales(sales)
        .groupBy("store_id", "sku_id")
        .agg(
            count_if(is_promo).alias("promo_rows"),
            F.sum(when(is_promo, units)).alias("promo_units"),
            avg(when(is_regular, units)).alias("baseline"),
        )
    )
    return (
        pairs.filter((col("promo_rows") > 0) & col("baseline").isNotNull())
        .groupBy("sku_id")
        .agg(
            count("*").alias("n_stores"),
            F.sum("promo_rows").alias("promo_rows"),
            F.sum("promo_units").alias("promo_units"),
            F.sum(col("baseline") * col("promo_rows")).alias("baseline_units"),
        )
        .withColumn("lift", try_divide("promo_units", "baseline_units"))
    )


def _with_trading_days(series: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``trading_days``: the number of days the store has sales from the series' ``first`` to ``last`` date."""
    day_index = checkpoint_rows(
        aggregate_store_days(sales).select(
            "store_id", "date", row_number().over(series_window())
        )
    )
    n_days = day_index.count()
    for bound in ("first", "last"):
        lookup = day_index.toDF("store_id", bound, f"{bound}_no")
        series = join_lookup(
            series, lookup, ["store_id", bound], "sku_id", lookup_rows=n_days
        )
    return series.withColumn("trading_days", col("last_no") - col("first_no") + 1)


def classify_demand_patterns(sales: DataFrame) -> DataFrame:
    """Classify each store-SKU series with units sold by ``pattern``: smooth, erratic, intermittent or lumpy.

    The classification uses ``mean_interval`` (the store's trading days in the series' date range per selling day)
    and ``squared_cv`` (the squared coefficient of variation of units on selling days). A missing day therefore
    counts as zero demand unless the store was closed. Lag-based models suit smooth series but not lumpy ones.
    """
    positive_units = when(col("total_units") > 0, col("total_units"))
    series = (
        aggregate_store_sku_days(sales)
        .groupBy("store_id", "sku_id")
        .agg(
            count(positive_units).alias("selling_days"),
            try_divide(var_pop(positive_units), F.pow(avg(positive_units), 2)).alias(
                "squared_cv"
            ),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
    )
    is_sparse = col("mean_interval") >= INTERMITTENT_DEMAND_INTERVAL
    is_erratic = col("squared_cv") >= ERRATIC_SQUARED_CV
    pattern = (
        when(is_sparse & is_erratic, "lumpy")
        .when(is_sparse, "intermittent")
        .when(is_erratic, "erratic")
        .otherwise("smooth")
    )
    return (
        _with_trading_days(series.filter(col("selling_days") > 0), sales)
        .withColumn("mean_interval", col("trading_days") / col("selling_days"))
        .select(
            "store_id",
            "sku_id",
            "selling_days",
            "mean_interval",
            "squared_cv",
            pattern.alias("pattern"),
        )
    )


def allocate_forecasts_to_skus(
    forecasts: DataFrame, sales: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Allocate each store's next-day forecast to its SKUs by their ``share`` of recent units.

    Store totals are easier to forecast than individual SKUs, and top-down forecasts sum to the store total. Shares
    cover the ``lookback_days`` ending on each store's ``last_date``. If the store's units in that window are zero or
    infinite, the whole forecast goes to a null ``sku_id``. Materialise ``forecasts`` first, as it is read repeatedly.
    """
    n_stores, start_date = forecasts.agg(
        count("*"), date_sub(F.min("last_date"), lookback_days - 1)
    ).first()
    recent_sales = filter_valid_sku_sales(sales).filter(col("date") >= start_date)
    pairs = checkpoint_rows(
        join_lookup(
            recent_sales,
            forecasts.select("store_id", "last_date"),
            ["store_id"],
            "date",
            lookup_rows=n_stores,
        )
        .filter(datediff("last_date", "date").between(0, lookback_days - 1))
        .groupBy("store_id", "sku_id")
        .agg(F.sum("units_sold").alias("units"))
    )
    stores = forecasts.join(
        pairs.groupBy("store_id").agg(F.sum("units").alias("store_units")),
        "store_id",
        "left",
    )
    store_units = coalesce("store_units", lit(0.0))
    has_shares = (store_units > 0) & is_finite(store_units)
    allocatable = join_lookup(
        pairs, stores.filter(has_shares), ["store_id"], "sku_id", lookup_rows=n_stores
    )
    share = when(has_shares, try_divide("units", store_units)).otherwise(1.0)
    predicted_units = (share * greatest("predicted_units_next_day", lit(0.0))).alias(
        "predicted_units"
    )
    return allocatable.unionByName(
        stores.filter(~has_shares), allowMissingColumns=True
    ).select(
        "store_id", "sku_id", "forecast_date", share.alias("share"), predicted_units
    )


def _solve_factors(key: str, pairs: DataFrame) -> DataFrame:
    """Solve for one factor per ``key``, given store-SKU pairs with the other dimension's current ``factor``."""
    factor = try_divide(F.sum("units"), F.sum(col("pair_rows") * col("factor")))
    return pairs.groupBy(key).agg(
        F.sum("pair_rows").alias("n_rows"), coalesce(factor, lit(0.0)).alias("factor")
    )


def fit_store_and_sku_factors(sales: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Model regular sales as a store factor times a SKU factor, using iterative proportional fitting.

    SKU factors start at 1. Each iteration solves for the store factors and then the SKU factors. Factors stay in
    DataFrames and are broadcast only if their row count is small enough.
    """
    pairs = checkpoint_rows(
        filter_valid_sku_sales(sales)
        .filter(col("promo_flag") == 0)
        .groupBy("store_id", "sku_id")
        .agg(count("*").alias("pair_rows"), F.sum("units_sold").alias("units"))
    )
    n_stores, n_skus = pairs.agg(
        count_distinct("store_id"), count_distinct("sku_id")
    ).first()

    def solve_sku_factors(store_factors: DataFrame) -> DataFrame:
        return _solve_factors(
            "sku_id",
            join_lookup(
                pairs, store_factors, ["store_id"], "sku_id", lookup_rows=n_stores
            ),
        )

    def solve_store_factors(sku_factors: DataFrame) -> DataFrame:
        return _solve_factors(
            "store_id",
            join_lookup(pairs, sku_factors, ["sku_id"], "store_id", lookup_rows=n_skus),
        )

    store_factors = _solve_factors("store_id", pairs.withColumn("factor", lit(1.0)))
    for iteration in range(2, n_iterations + 1):
        store_factors = solve_store_factors(solve_sku_factors(store_factors))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            store_factors = checkpoint_rows(store_factors)

    def label_factors(factors: DataFrame, kind: str) -> DataFrame:
        entity_id = col(f"{kind}_id").alias("entity_id")
        return factors.select(lit(kind).alias("kind"), entity_id, "n_rows", "factor")

    return label_factors(store_factors, "store").unionByName(
        label_factors(solve_sku_factors(store_factors), "sku")
    )
