"""Chronological train/test splits: feature rows up to a cutoff date are training data, later rows are test data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    lead,
    lit,
    row_number,
    when,
)

from shelfcast.operators.daily import series_window
from shelfcast.operators.ranking import with_running_offset
from shelfcast.schemas import HISTORY_ROWS, HOLDOUT_DAYS

TRAIN = "train"
TEST = "test"


def last_date(df: DataFrame) -> Column:
    """Return the latest date in ``df`` as a scalar subquery usable in any plan."""
    return df.agg(F.max("date")).scalar()


def split_label(cutoff: Column) -> Column:
    """Return a row's split label for ``cutoff``; the cutoff date itself belongs to the training set."""
    return when(col("date") <= cutoff, TRAIN).otherwise(TEST)


def is_train() -> Column:
    """Return whether a row is on or before its ``cutoff``. Unlike a filter on ``split``, this can be pushed down."""
    return col("date") <= col("cutoff")


def is_test() -> Column:
    """Return whether a row is after its ``cutoff``, and so in the test set."""
    return col("date") > col("cutoff")


def split_at(features: DataFrame, cutoff: Column) -> DataFrame:
    """Add the given ``cutoff`` and the resulting ``split`` label to each row."""
    return features.withColumn("cutoff", cutoff).withColumn(
        "split", split_label(col("cutoff"))
    )


def with_split(features: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Add ``cutoff`` and ``split``, holding out the last ``holdout_days`` of the whole table."""
    return split_at(features, date_sub(last_date(features), holdout_days))


def with_fixed_split(
    features: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Split like ``with_split``, computing the cutoff eagerly for pushdown into repeated scans of a stored table."""
    (cutoff,) = features.agg(date_sub(F.max("date"), holdout_days)).first()
    return split_at(features, lit(cutoff).cast("date"))


def with_split_per_store(
    features: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Hold out each store's last ``holdout_days``, setting ``differs_from_global`` where this changes the split."""
    store_cutoff = date_sub(
        F.max("date").over(Window.partitionBy("store_id")), holdout_days
    )
    store_split = split_label(col("cutoff"))
    return (
        with_split(features, holdout_days)
        .withColumn("cutoff", store_cutoff)
        .withColumn("differs_from_global", col("split") != store_split)
        .withColumn("split", store_split)
    )


def summarise_split(split_df: DataFrame) -> DataFrame:
    """Summarise the row count, store count, date range and mean demand of each split."""
    return split_df.groupBy("split").agg(
        count("*").alias("n_rows"),
        count_distinct("store_id").alias("n_stores"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.max("cutoff").alias("cutoff"),
        avg("total_units").alias("mean_units"),
    )


def holdout_with_context(split_df: DataFrame) -> DataFrame:
    """Return the test rows plus each store's last 14 training rows, needed as context for the first test histories."""
    lead_date = lead("date", HISTORY_ROWS).over(series_window())
    is_needed = coalesce(lead_date > col("cutoff"), lit(True))
    role = when(is_test(), TEST).otherwise("context")
    return (
        split_df.withColumn("needed", is_needed)
        .filter("needed")
        .drop("needed")
        .withColumn("role", role)
    )


def get_training_tail(
    split_df: DataFrame, rows_per_store: int = HISTORY_ROWS
) -> DataFrame:
    """Return the last (``rows_per_store`` x store count) training rows, ordered globally by store and date.

    This shows why ``holdout_with_context`` works per store: a global tail covers only the last few stores.
    Its size grows with the store count, so it uses per-store ranks plus an offset instead of ``limit``.
    """
    train_counts = split_df.groupBy("store_id").agg(
        count_if(is_train()).alias("train_rows")
    )
    offsets = with_running_offset(train_counts, desc("store_id"), "train_rows")
    tail_size = rows_per_store * offsets.count()
    rank = col("offset") + row_number().over(
        Window.partitionBy("store_id").orderBy(desc("date"))
    )
    return (
        split_df.filter(is_train())
        .join(offsets.filter(col("offset") < tail_size), "store_id")
        .select("store_id", "date", "total_units", rank.alias("rank_from_end"))
        .filter(col("rank_from_end") <= tail_size)
    )
