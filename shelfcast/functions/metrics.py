"""Forecast error metrics, as aggregates over the columns ``actual``, ``prediction`` and ``naive``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, sqrt, try_divide

# Minimum MAPE denominator, to avoid division by zero on days without sales.
MAPE_FLOOR = 1.0


def absolute_error(forecast_col: str = "prediction") -> Column:
    """Return the per-row absolute error in units."""
    return F.abs(col("actual") - col(forecast_col))


def error_metrics(forecast_col: str = "prediction") -> list[Column]:
    """Return ``mae``, ``rmse`` and ``mape`` over the rows that have both a forecast and an actual."""
    error = absolute_error(forecast_col)
    return [
        avg(error).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        (100 * avg(error / greatest("actual", lit(MAPE_FLOOR)))).alias("mape"),
    ]


def naive_mae() -> Column:
    """Return the MAE of the seasonal naive baseline, which repeats the demand from seven trading days earlier."""
    return avg(absolute_error("naive")).alias("naive_mae")


def evaluation_metrics() -> list[Column]:
    """Return the row count ``n``, the error metrics, ``naive_mae`` and ``improvement_pct`` over that baseline."""
    mae_ratio = try_divide(avg(absolute_error()), avg(absolute_error("naive")))
    improvement = (100 * (1 - mae_ratio)).alias("improvement_pct")
    return [count("*").alias("n"), *error_metrics(), naive_mae(), improvement]
