"""Streaming jobs that ingest sales CSV files and incrementally update features and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from shelfcast.models.forecasting import forecast_tomorrow
from shelfcast.models.registry import Forecaster
from shelfcast.operators.cleaning import filter_valid_sales
from shelfcast.operators.daily import add_store_days, aggregate_store_days
from shelfcast.operators.incremental import latest_features_of
from shelfcast.operators.sales_files import parse_lines, get_quarantined_lines
from shelfcast.operators.sequences import get_latest_histories
from shelfcast.plans.maintenance import FeatureTables, store_day_table
from shelfcast.schemas import SALE_SCHEMA, struct_of
from shelfcast.session import cached
from shelfcast.sources.tables import Table, replace_by_key
from shelfcast.streaming.batches import for_each_batch

QUARANTINED_LINES_SCHEMA = struct_of(
    file=StringType(), line_text=StringType(), reason=StringType()
)
LIVE_FORECASTS_SCHEMA = struct_of(
    store_id=LongType(), last_date=DateType(), predicted_units_next_day=DoubleType()
)


def ingested_sales_table(spark: SparkSession, output: str) -> Table:
    """Return the table of valid sales that ``ingest_csv`` appends to."""
    return Table(spark, f"{output}/clean", SALE_SCHEMA)


def quarantined_lines_table(spark: SparkSession, output: str) -> Table:
    """Return the table of lines rejected by ``ingest_csv``, with their source file and rejection reason."""
    return Table(spark, f"{output}/quarantine", QUARANTINED_LINES_SCHEMA)


def ingest_csv(lines: DataFrame, output: str) -> DataStreamWriter:
    """Parse incoming CSV lines once, appending valid sales to ``clean`` and the rest to ``quarantine``."""
    clean_table = ingested_sales_table(lines.sparkSession, output)
    quarantine_table = quarantined_lines_table(lines.sparkSession, output)

    def write_batch(parsed_df: DataFrame, batch_label: str) -> None:
        with cached(parsed_df):
            clean_table.append(filter_valid_sales(parsed_df), batch_label)
            quarantine_table.append(get_quarantined_lines(parsed_df), batch_label)

    return for_each_batch(parse_lines(lines), output, write_batch)


def refresh_features(sales: DataFrame, output: str) -> DataStreamWriter:
    """Merge each micro-batch into the ``FeatureTables`` under ``output``.

    Sales may arrive arbitrarily late, so the state is the full history. It is kept in those tables, not in a state store.
    """
    return for_each_batch(
        sales, output, FeatureTables(sales.sparkSession, output).merge
    )


def live_forecasts_table(spark: SparkSession, output: str) -> Table:
    """Return the table maintained by ``refresh_forecasts``, with one next-day forecast per store."""
    return Table(spark, f"{output}/forecasts", LIVE_FORECASTS_SCHEMA)


def refresh_forecasts(
    sales: DataFrame, model: Forecaster, output: str
) -> DataStreamWriter:
    """Upsert each micro-batch into ``store_days`` and rescore the stores with valid sales in that batch."""
    store_days_table = store_day_table(sales.sparkSession, f"{output}/store_days")
    forecasts_table = live_forecasts_table(sales.sparkSession, output)

    def update_forecasts(batch_df: DataFrame, batch_label: str) -> None:
        with cached(aggregate_store_days(batch_df)) as new_days_df:
            store_days_table.upsert(new_days_df, add_store_days, batch_label)
            histories_df = get_latest_histories(
                latest_features_of(store_days_table.scan(), new_days_df)
            )
            forecasts_df = forecast_tomorrow(model, histories_df).select(
                *LIVE_FORECASTS_SCHEMA.names
            )
            forecasts_table.upsert(
                forecasts_df, replace_by_key("store_id"), batch_label
            )

    return for_each_batch(sales, output, update_forecasts)
