"""Apply the planning calendar to sales, and estimate per-store seasonality and trend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    cos,
    count,
    date_add,
    datediff,
    dayofweek,
    dayofyear,
    explode,
    greatest,
    lit,
    month,
    rint,
    sequence,
    sin,
    trunc,
    try_divide,
    year,
)

from shelfcast.functions import calendar
from shelfcast.operators.cleaning import filter_valid_sales
from shelfcast.operators.daily import explode_day_bitmask
from shelfcast.operators.regression import fit_per_store
from shelfcast.session import checkpoint_rows


def build_planning_calendar(sales: DataFrame) -> DataFrame:
    """Build a date spine for the sales period, with each day's planning factors and chain-wide units sold."""
    per_date = checkpoint_rows(
        filter_valid_sales(sales)
        .groupBy("date")
        .agg(F.sum("units_sold").alias("chain_units"))
    )
    period = per_date.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    offsets = period.withColumn(
        "offset", explode(sequence(lit(0), datediff("last_date", "first_date")))
    )
    date = col("date")
    first_year = year("first_date")
    return (
        offsets.withColumn("date", date_add("first_date", "offset"))
        .join(per_date, "date", "left")
        .select(
            date,
            dayofyear(date).alias("day_of_year"),
            (year(date) - first_year).alias("year_index"),
            calendar.annual_factor(date).alias("annual"),
            calendar.weekly_factor(date).alias("weekly"),
            calendar.trend_factor(date, first_year).alias("trend"),
            coalesce("chain_units", lit(0.0)).alias("chain_units"),
        )
    )


def deseasonalise(store_days: DataFrame) -> DataFrame:
    """Return each store-day's planning ``factor`` and its ``level``, the total divided by that factor."""
    daily_totals = checkpoint_rows(store_days.select("store_id", "date", "total_units"))
    first_year = daily_totals.agg(year(F.min("date"))).scalar()
    with_factor = daily_totals.withColumn(
        "factor", calendar.demand_factor(col("date"), first_year)
    )
    return with_factor.withColumn("level", col("total_units") / col("factor"))


def project_sku_demand(sales: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast daily demand per store and SKU as its ``base`` level times the day's factor, rounded to whole units.

    The base is the series' total units divided by the summed factors of its distinct selling days. Those days
    are tracked in a monthly bitmask, so sales are scanned and shuffled once, with no ``distinct`` step.
    """
    selling_days_mask = bit_or(calendar.day_of_month_bit(col("date"))).alias("day_bits")
    monthly_stats = checkpoint_rows(
        filter_valid_sales(sales)
        .groupBy("store_id", "sku_id", trunc("date", "month").alias("month_start"))
        .agg(
            F.sum("units_sold").alias("units"),
            selling_days_mask,
            F.max("date").alias("last"),
        )
    )
    first_year, last_date = monthly_stats.agg(
        year(F.min("month_start")), F.max("last")
    ).first()
    factor = calendar.demand_factor(col("date"), lit(first_year).cast("int"))

    units_per_selling_day = col("units") / bit_count("day_bits")
    base_levels = (
        explode_day_bitmask(
            monthly_stats.filter(col("sku_id").isNotNull()), col("day_bits")
        )
        .groupBy("store_id", "sku_id")
        .agg((F.sum(units_per_selling_day) / F.sum(factor)).alias("base"))
    )
    expected_units = rint(greatest(col("base") * factor, lit(0.0))).try_cast("long")
    return (
        base_levels.withColumn("ahead", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("date", date_add(lit(last_date).cast("date"), "ahead"))
        .select(
            "store_id", "sku_id", "date", "base", expected_units.alias("expected_units")
        )
    )


def compute_weekday_indices(store_days: DataFrame) -> DataFrame:
    """Compute mean demand per store and weekday, and its ratio to the store's overall mean as ``weekday_index``."""
    store_window = Window.partitionBy("store_id")
    mean_units = col("units") / col("n_days")
    store_mean = F.sum("units").over(store_window) / F.sum("n_days").over(store_window)
    return (
        store_days.groupBy("store_id", dayofweek("date").alias("dow"))
        .agg(count("*").alias("n_days"), F.sum("total_units").alias("units"))
        .select(
            "store_id",
            "dow",
            calendar.is_weekend(col("dow")).alias("is_weekend"),
            "n_days",
            mean_units.alias("mean_units"),
            try_divide(mean_units, store_mean).alias("weekday_index"),
        )
    )


def compute_yearly_growth(store_days: DataFrame) -> DataFrame:
    """Compute mean daily demand per store and month, and its year-over-year ratio."""
    month_index = 12 * year("month_start") + month("month_start")
    prior_year_window = (
        Window.partitionBy("store_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        store_days.groupBy("store_id", trunc("date", "month").alias("month_start"))
        .agg(count("*").alias("n_days"), avg("total_units").alias("mean_units"))
        .withColumn("prior_mean_units", F.max("mean_units").over(prior_year_window))
        .withColumn("growth_factor", try_divide("mean_units", "prior_mean_units"))
    )


def fit_seasonal_curves(store_days: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit trend, annual seasonality and weekend effect by least squares per store with at least ``min_days`` days."""
    window = Window.partitionBy("store_id")
    date = col("date")
    with_stats = store_days.withColumns(
        {"opened": F.min(date).over(window), "n_days": count("*").over(window)}
    )
    terms = {
        "yearly_trend": datediff(date, "opened") / calendar.DAYS_PER_YEAR,
        "sin_weight": sin(calendar.year_angle(date)),
        "cos_weight": cos(calendar.year_angle(date)),
        "weekend_effect": calendar.is_weekend(dayofweek(date)),
    }
    return fit_per_store(with_stats.filter(col("n_days") >= min_days), terms)
