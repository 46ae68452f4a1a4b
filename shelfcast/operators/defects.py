"""Defect injection for clean sales, used to test cleaning at full scale against a known ground truth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from shelfcast.operators.cleaning import filter_valid_sales
from shelfcast.operators.grouping import split_skewed_store_days
from shelfcast.operators.ranking import values_at_ranks
from shelfcast.schemas import SALE_SCHEMA
from shelfcast.session import checkpoint_rows, get_parallelism

# One row in 500 is corrupted: half get units of -1 and the rest get null units.
ROWS_PER_DEFECT = 500
NEGATIVE_UNITS = -1.0

# On skewed store-days, duplicates of a row are numbered in blocks of this size, distributed across the cluster.
COPIES_PER_BLOCK = 100_000


def _with_sampling_hashes(
    valid_sales: DataFrame, seed: int, copies_per_block: int
) -> DataFrame:
    """Group identical sales and explode them again, so each duplicate gets its own sampling hash (``ticket``)."""
    regular, skewed = (
        df.groupBy(*SALE_SCHEMA.names).count()
        for df in split_skewed_store_days(valid_sales)
    )
    last_copy_no = col("count") - 1
    block_starts = explode(sequence(lit(0), last_copy_no, lit(copies_per_block)))
    regular_rows = regular.withColumn(
        "copy_no", explode(sequence(lit(0), last_copy_no))
    )
    block_end = least(col("block_start") + (copies_per_block - 1), last_copy_no)
    skewed_rows = (
        skewed.withColumn("block_start", block_starts)
        .repartition(
            get_parallelism(valid_sales.sparkSession), *SALE_SCHEMA.names, "block_start"
        )
        .withColumn("copy_no", explode(sequence("block_start", block_end)))
        .drop("block_start")
    )
    return regular_rows.unionByName(skewed_rows).select(
        *SALE_SCHEMA.names,
        xxhash64(lit(seed), *SALE_SCHEMA.names, "copy_no").alias("ticket"),
    )


def _find_defect_thresholds(df: DataFrame, rows_per_defect: int) -> dict[str, int]:
    """Return the exact, inclusive upper bound on the sampling hash for each defect type.

    Hashes are uniformly distributed, so a single pass counts the rows and keeps about twice as many low hashes as
    needed. That can only fall short on a tiny table, in which case the hash range is widened and the pass repeated.
    """
    row_hash = col("ticket")
    hash_range = 2**65 // rows_per_defect
    while True:
        candidate_hash = when(
            row_hash <= min(hash_range - 2**63, 2**63 - 1), row_hash
        ).alias("ticket")
        counts = checkpoint_rows(df.groupBy(candidate_hash).count())
        n_rows, n_candidates = counts.agg(
            coalesce(F.sum("count"), lit(0)), count(row_hash)
        ).first()
        n_defects = n_rows // rows_per_defect
        if n_candidates >= n_defects:
            break
        hash_range = 8 * hash_range + 1
    ranks = {
        name: rank
        for name, rank in (("missing", n_defects), ("negative", n_defects // 2))
        if rank
    }
    hashes = counts.dropna().select(
        explode(array_repeat(row_hash, col("count").cast("int"))).alias("ticket")
    )
    return dict(zip(ranks, values_at_ranks(hashes, "ticket", list(ranks.values()))))


def inject_defects_by_hash(
    df: DataFrame, rows_per_defect: int = ROWS_PER_DEFECT
) -> DataFrame:
    """Corrupt the units of exactly one row in ``rows_per_defect``, and add ``original_units`` and ``defect``.

    Selects the rows with the lowest ``ticket``, a 64-bit hash. ``df`` is evaluated twice and is not cached.
    """
    defect = lit(None).cast("string")
    for name, threshold in _find_defect_thresholds(df, rows_per_defect).items():
        defect = when(col("ticket") <= threshold, name).otherwise(defect)
    units = when(defect.isNull(), col("units_sold")).when(
        defect == "negative", NEGATIVE_UNITS
    )
    return df.withColumns(
        {"original_units": col("units_sold"), "units_sold": units, "defect": defect}
    )


def inject_sales_defects(
    sales: DataFrame,
    rows_per_defect: int = ROWS_PER_DEFECT,
    seed: int = 42,
    copies_per_block: int = COPIES_PER_BLOCK,
) -> DataFrame:
    """Return valid sales with exactly one in ``rows_per_defect`` corrupted, adding ``original_units`` and ``defect``.

    The sampling hash depends only on the seed, the row's values and its index among duplicates, so the sample is
    deterministic regardless of row order, partitioning or task retries.
    """
    hashed_sales = _with_sampling_hashes(
        filter_valid_sales(sales), seed, copies_per_block
    )
    return inject_defects_by_hash(hashed_sales, rows_per_defect).select(
        "date",
        "store_id",
        "sku_id",
        "promo_flag",
        "original_units",
        "units_sold",
        "defect",
    )
