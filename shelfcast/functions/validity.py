"""Validation rules for sales rows."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, when

MISSING_KEY = "missing_key"
MISSING_UNITS = "missing_units"
NEGATIVE_UNITS = "negative_units"


def has_store_and_date() -> Column:
    """Return whether the time series keys ``store_id`` and ``date`` are both non-null."""
    return col("store_id").isNotNull() & col("date").isNotNull()


def is_valid_sale() -> Column:
    """Check for a store, a date and non-negative units; never null. NaN >= 0 in Spark, so it needs its own check."""
    units = col("units_sold")
    return has_store_and_date() & units.isNotNull() & (units >= 0) & ~isnan(units)


def rejection_reason() -> Column:
    """Return the reason for a row's first validation failure, or null if the row is valid."""
    units = col("units_sold")
    return (
        when(~has_store_and_date(), MISSING_KEY)
        .when(units.isNull() | isnan(units), MISSING_UNITS)
        .when(units < 0, NEGATIVE_UNITS)
    )
