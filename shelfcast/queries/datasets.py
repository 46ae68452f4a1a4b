"""Training data preparation: splits, scalers and sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.models.scalers import standardise_split
from shelfcast.operators import sequences, splits
from shelfcast.plans.training import export_training_set, publish_scalers
from shelfcast.queries import data
from shelfcast.schemas import FEATURES_SCHEMA
from shelfcast.session import create_scratch_dir
from shelfcast.sources.tables import PartitionSpec, publish


def split_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feature rows to train or test using a global cutoff that holds out the last 60 days.

    ``split`` is train up to and including ``cutoff``, and test after it. The output is partitioned by split.
    """
    split_df = splits.with_split(data.features(spark, data_dir))
    assignments = split_df.select("store_id", "date", "total_units", "cutoff", "split")
    return publish(
        assignments,
        f"{create_scratch_dir(spark)}/split",
        parts=PartitionSpec("subset", col("split")),
    )


def split_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feature rows to train or test, holding out each store's own last 60 days.

    ``differs_from_global`` flags rows that a global cutoff would assign to the other split.
    """
    split_df = splits.with_split_per_store(data.features(spark, data_dir))
    return split_df.select("store_id", "date", "cutoff", "split", "differs_from_global")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rows, stores and dates in each split.

    One row per non-empty split, as a sanity check before training.
    """
    return splits.summarise_split(splits.with_split(data.features(spark, data_dir)))


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a self-contained test set from the test rows and each store's 14 preceding rows.

    Returns unmodified feature rows with a ``role`` of test or context.
    """
    holdout = splits.holdout_with_context(
        splits.with_split(data.features(spark, data_dir))
    )
    return holdout.select(*FEATURES_SCHEMA.names, "role")


def feature_table_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tail of the globally sorted training table, showing how few stores it provides context for.

    The last 14 x stores training rows, ordered by store and date and numbered by ``rank_from_end``.
    """
    return splits.get_training_tail(
        splits.with_fixed_split(data.materialise_features(spark, data_dir))
    )


def scaler_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mean and scale of each feature and of the target on training rows only.

    Eight rows for ``scaler`` x and one for y. The scale is the population standard deviation, or 1 for a constant.
    """
    return publish_scalers(
        data.features(spark, data_dir), f"{create_scratch_dir(spark)}/scalers"
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all feature rows with the training scalers, and inverse-transform their totals.

    One row per feature row, with a ``z_`` column per feature; ``restored_units`` shows that scaling is lossless.
    """
    return standardise_split(
        splits.with_fixed_split(data.materialise_features(spark, data_dir))
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 14-row sliding windows per store, with the next row's demand as the target.

    One row per store and ``target_date``, with the unscaled ``history`` oldest first and the target's ``split``.
    """
    samples = sequences.with_histories(
        splits.with_split(data.features(spark, data_dir))
    )
    renamed_df = samples.withColumnsRenamed(
        {"date": "target_date", "total_units": "target"}
    )
    return renamed_df.select(
        "store_id",
        "target_date",
        "start_date",
        "end_date",
        "history",
        "target",
        "split",
    )


def flat_scaled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export model-ready data: each history flattened to 112 standardised values, with its standardised target.

    ``inputs`` concatenates the records, oldest first. Train and test are written separately, alongside the scalers.
    """
    return export_training_set(
        data.materialise_features(spark, data_dir), create_scratch_dir(spark)
    )


def sequence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and sequences per store and split, the grain at which leakage into the test set is visible.

    One row per store and split. A store with 14 training rows has as many test sequences as test rows.
    """
    return sequences.count_sequences(splits.with_split(data.features(spark, data_dir)))
