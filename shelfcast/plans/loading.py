"""Jobs that produce raw sales: importing CSV files of any column order, and generating a synthetic history."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from shelfcast.operators.csv_headers import parse_by_header
from shelfcast.operators.generation import FIRST_DAY, LAST_DAY, generate_synthetic_sales
from shelfcast.schemas import SALE_SCHEMA, STORE_SKU_KEYS
from shelfcast.session import checkpoint_rows, get_parallelism
from shelfcast.sources.inputs import read_headers, read_lines
from shelfcast.sources.tables import publish, publish_csv

log = logging.getLogger(__name__)

# Generated rows per task and file, which is about 100 MB of CSV.
_ROWS_PER_FILE = 3_000_000


def read_sales_by_header(spark: SparkSession, source: str) -> DataFrame:
    """Read the CSV files under ``source`` and parse them with ``parse_by_header``."""
    return parse_by_header(read_lines(spark, source), read_headers(spark, source))


def import_sales(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Write every data line under ``source`` as a typed row, uncleaned, with the ``header`` of its file.

    Malformed lines have nulls in all five sales columns and keep their raw text in ``unreadable_line``.
    """
    malformed_line = when(col("malformed"), col("line_text")).alias("unreadable_line")
    return publish(
        read_sales_by_header(spark, source).select(
            *SALE_SCHEMA.names, "header", malformed_line
        ),
        path,
    )


def generate_history(sales: DataFrame, path: str) -> DataFrame:
    """Write synthetic CSV sales for the store-SKU pairs in ``sales`` and return them with their demand components."""
    pairs = checkpoint_rows(sales.select(*STORE_SKU_KEYS).dropna().distinct())
    n_pairs, n_stores, n_skus = pairs.agg(
        count("*"), *map(count_distinct, STORE_SKU_KEYS)
    ).first()
    n_days = (LAST_DAY - FIRST_DAY).days + 1
    n_partitions = max(
        get_parallelism(sales.sparkSession),
        math.ceil(n_pairs * n_days / _ROWS_PER_FILE),
    )
    synthetic_sales = generate_synthetic_sales(
        pairs.repartition(n_partitions, *STORE_SKU_KEYS)
    )
    publish_csv(synthetic_sales.select(*SALE_SCHEMA.names), path, n_pairs * n_days)
    log.info(
        "generated %d rows for %d stores, %d SKUs and %d days",
        n_pairs * n_days,
        n_stores,
        n_skus,
        n_days,
    )
    return synthetic_sales
