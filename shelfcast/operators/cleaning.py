"""Filters for valid and invalid sales. Cleaning drops rows; it never repairs or deduplicates them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.validity import is_valid_sale, rejection_reason


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Return the rows that have a store, a date and non-negative units, unchanged."""
    return sales.filter(is_valid_sale())


def filter_valid_sku_sales(sales: DataFrame) -> DataFrame:
    """Return the valid rows with a non-null ``sku_id``, for processing at store-SKU grain."""
    return filter_valid_sales(sales).filter(col("sku_id").isNotNull())


def filter_invalid_sales(sales: DataFrame) -> DataFrame:
    """Return exactly the rows that ``filter_valid_sales`` drops, each with its rejection ``reason``."""
    return sales.filter(~is_valid_sale()).withColumn("reason", rejection_reason())
