"""Row-level sales jobs: cleaning, quarantine, deduplication and test data with injected defects."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.cleaning import (
    filter_invalid_sales,
    filter_valid_sales,
    filter_valid_sku_sales,
)
from shelfcast.operators.defects import inject_sales_defects
from shelfcast.operators.revisions import latest_versions
from shelfcast.schemas import RAW_SALES_SCHEMA, SALE_SCHEMA, STORE_SKU_KEYS
from shelfcast.sources.tables import (
    Table,
    partition_by_day,
    partition_by_month,
    publish,
    publish_csv,
)

_INITIAL_LOAD_LABEL = "first-load"


def sales_table(spark: SparkSession, path: str) -> Table:
    """Return a sales table partitioned by month of sale."""
    return Table(spark, path, RAW_SALES_SCHEMA, partition_by_month("date"))


def publish_clean_sales(sales: DataFrame, path: str) -> DataFrame:
    """Write valid rows partitioned by month. Sales arrive nearly in date order, so no shuffle is needed."""
    return sales_table(sales.sparkSession, path).replace(filter_valid_sales(sales))


def publish_quarantine(sales: DataFrame, path: str) -> DataFrame:
    """Write invalid rows with their rejection reason."""
    return publish(filter_invalid_sales(sales), path)


def latest_sales_table(spark: SparkSession, path: str) -> Table:
    """Return the table keyed by date, store and SKU, partitioned by day so a late sale rewrites only one day."""
    return Table(
        spark,
        path,
        RAW_SALES_SCHEMA,
        partition_by_day("date"),
        cluster_by=STORE_SKU_KEYS,
    )


def upsert_latest_sales(sales: DataFrame, path: str) -> None:
    """Upsert a batch into ``latest_sales_table``, reading and rewriting only the affected partitions.

    Duplicates and corrections replace existing rows, so loads are idempotent and may arrive in any order.
    """
    table = latest_sales_table(sales.sparkSession, path)
    if table.has(_INITIAL_LOAD_LABEL):
        table.upsert(
            filter_valid_sku_sales(sales),
            lambda existing, new: latest_versions(existing.unionByName(new)),
        )
    else:
        table.overwrite(latest_versions(sales), _INITIAL_LOAD_LABEL)


def publish_sales_with_defects(sales: DataFrame, output_dir: str) -> DataFrame:
    """Write sales with injected defects to ``sales_csv`` and return the ground-truth ``answer_key`` table."""
    answer_key = publish(inject_sales_defects(sales), f"{output_dir}/answer_key")
    publish_csv(
        answer_key.select(*SALE_SCHEMA.names),
        f"{output_dir}/sales_csv",
        answer_key.count(),
    )
    return answer_key
