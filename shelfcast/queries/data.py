"""Loaders for the input tables in a data directory and the two derived tables that most queries use."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.lstm import LstmForecaster, load_deployed_model
from shelfcast.operators.daily import aggregate_store_days
from shelfcast.operators.features import feature_rows
from shelfcast.schemas import (
    CSV_LINES_SCHEMA,
    FEATURES_SCHEMA,
    RAW_SALES_SCHEMA,
    RELEASES_SCHEMA,
    REQUESTS_SCHEMA,
)
from shelfcast.session import create_scratch_dir
from shelfcast.sources.inputs import repartition_small_scan, read_parquet
from shelfcast.sources.tables import Table


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales uploaded nightly by the chain's own stores."""
    return read_parquet(spark, f"{data_dir}/raw_sales.parquet", RAW_SALES_SCHEMA)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV lines delivered by franchise stores."""
    return repartition_small_scan(
        read_parquet(spark, f"{data_dir}/sales_csv_lines.parquet", CSV_LINES_SCHEMA)
    )


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring request log, including duplicates."""
    return repartition_small_scan(
        read_parquet(spark, f"{data_dir}/predict_requests.parquet", REQUESTS_SCHEMA)
    )


def read_model_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model releases table."""
    return read_parquet(spark, f"{data_dir}/model_releases.parquet", RELEASES_SCHEMA)


def load_serving_model(spark: SparkSession, data_dir: str) -> LstmForecaster:
    """Load the deployed model and its scalers."""
    return load_deployed_model(read_model_releases(spark, data_dir))


def load_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid sales aggregated by store and day."""
    return aggregate_store_days(sales(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows as a lazy plan, for queries with a single action."""
    return feature_rows(load_store_days(spark, data_dir))


def materialise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the features as a table so that queries with several actions scan the sales only once."""
    return Table(
        spark, f"{create_scratch_dir(spark)}/features", FEATURES_SCHEMA
    ).replace(features(spark, data_dir))
