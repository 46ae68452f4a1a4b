"""Table maintenance. Each query starts from a snapshot of the tables as of one week before the last upload."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit

from shelfcast.operators.revisions import split_by_arrival
from shelfcast.plans.cleaning import latest_sales_table, upsert_latest_sales
from shelfcast.plans.features import (
    publish_features,
    publish_for_other_tools,
    publish_monthly_features,
    verify_features,
)
from shelfcast.plans.maintenance import FeatureTables, backfill_month
from shelfcast.queries import data
from shelfcast.session import create_scratch_dir

WEEK_HOURS = 168


def verify_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile last week's feature table, row by row, against a full recomputation from all sales.

    One row per store, counting missing, extra and mismatched rows; ``agrees`` is true if there are none.
    """
    sales = data.sales(spark, data_dir)
    scratch_dir = create_scratch_dir(spark)
    old_sales, _ = split_by_arrival(sales, WEEK_HOURS)
    return verify_features(
        sales,
        publish_features(old_sales, f"{scratch_dir}/features"),
        f"{scratch_dir}/report",
    ).result


def incremental_feature_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this week's sales into last week's feature table and return the inserts and updates.

    One row per changed store and date, with its new features and the ``action``. A late sale also changes the lags
    and means of up to 28 later rows.
    """
    old_sales, new_sales = split_by_arrival(data.sales(spark, data_dir), WEEK_HOURS)
    tables = FeatureTables(spark, create_scratch_dir(spark))
    tables.rebuild(old_sales)
    return tables.merge_and_list_changes(new_sales, load="this-week")


def backfill_feature_month(
    spark: SparkSession, data_dir: str, month: datetime.date | None = None
) -> DataFrame:
    """Backfill one month of last week's feature table, by default the month before its latest.

    Returns the whole table. Other month partitions are left unchanged, even if they are stale.
    """
    sales = data.sales(spark, data_dir)
    path = f"{create_scratch_dir(spark)}/features"
    old_sales, _ = split_by_arrival(sales, WEEK_HOURS)
    existing_features = publish_monthly_features(old_sales, path)
    month = month or existing_features.agg(add_months(F.max("date"), -1)).first()[0]
    return backfill_month(sales, path, month) if month else existing_features


def merge_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert this week's sales, including duplicates and corrections, keeping one row per date, store and SKU.

    The most recently received row is kept; ties are broken by highest units, then highest promotion flag.
    """
    old_sales, new_sales = split_by_arrival(data.sales(spark, data_dir), WEEK_HOURS)
    path = f"{create_scratch_dir(spark)}/latest_sales"
    upsert_latest_sales(old_sales, path)
    upsert_latest_sales(new_sales, path)
    return latest_sales_table(spark, path).read()


def publish_plain_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite last week's published tables with this week's and summarise what an external reader sees.

    One row per ``output_name`` and store, with the row count, first and last date, and total units.
    """
    sales = data.sales(spark, data_dir)
    scratch_dir = create_scratch_dir(spark)
    paths = {
        name: f"{scratch_dir}/{name}"
        for name in ("clean_sales", "features", "features_csv")
    }
    for snapshot in (split_by_arrival(sales, WEEK_HOURS)[0], sales):
        publish_for_other_tools(snapshot, *paths.values())

    def summarise_output(name: str) -> DataFrame:
        units_col = "units_sold" if name == "clean_sales" else "total_units"
        date_col = col("date").cast("date")
        if name == "features_csv":
            df = spark.read.csv(paths[name], header=True)
        else:
            df = spark.read.schema(
                f"store_id long, date date, {units_col} double"
            ).parquet(paths[name])
        return df.groupBy(
            lit(name).alias("output_name"),
            col("store_id").cast("long").alias("store_id"),
        ).agg(
            count("*").alias("n_rows"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.sum(col(units_col).cast("double")).alias("units"),
        )

    return reduce(DataFrame.union, map(summarise_output, paths))
