"""Demand analysis: seasonality, growth, promotions, store size and product popularity."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import assortment, seasonality
from shelfcast.queries import data


def season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planning calendar's daily factors alongside actual chain-wide sales.

    One row per day of the sales period, with the ``annual``, ``weekly`` and ``trend`` factors and ``chain_units``.
    """
    return seasonality.build_planning_calendar(data.sales(spark, data_dir))


def deseasonalised_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove annual seasonality, the weekend effect and trend from each store's daily demand.

    One row per store-day: ``level`` is ``total_units`` divided by the day's planning ``factor``.
    """
    return seasonality.deseasonalise(data.load_store_days(spark, data_dir))


def expected_sku_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project daily demand in whole units per store and SKU for the next week.

    Seven rows per store and SKU: its ``base`` level times each day's planning factor, rounded half to even.
    """
    return seasonality.project_sku_demand(data.sales(spark, data_dir))


def weekday_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's demand per weekday, relative to its mean.

    One row per store and ``dow`` with sales; a ``weekday_index`` of 1.25 is 25% above the store's daily mean.
    """
    return seasonality.compute_weekday_indices(data.load_store_days(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's monthly year-over-year growth.

    One row per store and month. Means are per trading day; ``growth_factor`` is null without prior-year sales.
    """
    return seasonality.compute_yearly_growth(data.load_store_days(spark, data_dir))


def fit_seasonal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trend, annual seasonality and weekend effect for each store with a year of sales.

    One row of least-squares coefficients per store, in units per day, with the ``rmse`` of the fit. They are null
    where the terms are collinear in the store's data.
    """
    return seasonality.fit_seasonal_curves(data.load_store_days(spark, data_dir))


def promo_lift_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's promotional lift over regular days in the same stores.

    One row per SKU, using stores with both promo and regular sales. ``lift`` is ``promo_units / baseline_units``.
    """
    return assortment.compute_promotion_lifts(data.sales(spark, data_dir))


def fit_store_sku_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multiplicative store size and SKU popularity factors to regular sales.

    One row per store and one per SKU, distinguished by ``kind``, with the ``factor`` after ten iterations.
    """
    return assortment.fit_store_and_sku_factors(data.sales(spark, data_dir))


def sku_demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each store-SKU series as smooth, erratic, intermittent or lumpy to indicate its forecastability.

    One row per store and SKU with any sales, with its ``pattern`` and the two metrics that determine it.
    """
    return assortment.classify_demand_patterns(data.sales(spark, data_dir))
