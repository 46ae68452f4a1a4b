"""Sliding-window histories of consecutive feature rows, used for forecaster training and inference.

Histories are 14 times the size of their source rows, so they are built last, within each store's sorted partition.
Each history inherits the split of its target row, so a training day can never become a test target.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.histories import finite_features, model_inputs
from shelfcast.operators.daily import series_window, get_latest_rows
from shelfcast.operators.splits import is_test, is_train
from shelfcast.schemas import FEATURE_NAMES, HISTORY_ROWS

# Sequences per chunk: a whole number of weeks, small enough to spread each store across many training tasks.
TARGETS_PER_CHUNK = 28


def with_finite_features(features: DataFrame) -> DataFrame:
    """Replace the feature columns with their ``finite_features`` expressions."""
    return features.withColumns(finite_features())


def with_histories(features: DataFrame, record: Column | None = None) -> DataFrame:
    """Return each feature row that has 14 preceding rows in its store, with those rows attached as its history.

    Adds ``history`` (records) and ``inputs`` (112 unscaled values), ordered oldest first from ``start_date``
    to ``end_date``. Spark computes only the columns that are selected. If given, ``record`` overrides the
    array that represents each row in ``inputs``.
    """
    # Use a separate column so the record is built once per row rather than once per history containing it.
    with_records = features.withColumn(
        "record", array(*FEATURE_NAMES) if record is None else record
    )
    window = series_window()
    lookback_window = window.rowsBetween(-HISTORY_ROWS, -1)
    with_windows = with_records.withColumns(
        {
            "start_date": lag("date", HISTORY_ROWS).over(window),
            "end_date": lag("date").over(window),
            "history": collect_list(struct(*FEATURE_NAMES)).over(lookback_window),
            "inputs": flatten(collect_list("record").over(lookback_window)),
        }
    )
    return with_windows.filter(col("start_date").isNotNull()).drop("record")


def build_sequence_chunks(features: DataFrame) -> DataFrame:
    """Pack the sequences of ``with_histories`` into chunks a ninth of the size, for tasks to slice on demand.

    Each store's series is split into numbered chunks of at most 14 + 28 rows, with features flattened into the
    ``records`` array. Adjacent chunks overlap by 14 rows, so every sequence lies within exactly one chunk. The
    per-row ``is_target`` flags are collected into an array of the same name.
    """
    position = col("position")
    first_chunk, last_chunk = (
        floor(index / TARGETS_PER_CHUNK)
        for index in (position - HISTORY_ROWS, position)
    )
    sorted_rows = sort_array(
        collect_list(
            struct(position, array(*FEATURE_NAMES).alias("record"), "is_target")
        )
    )
    return (
        features.withColumn("position", row_number().over(series_window()) - 1)
        .withColumn("stretch_no", explode(sequence(first_chunk, last_chunk)))
        .groupBy("store_id", "stretch_no")
        .agg(
            flatten(sorted_rows["record"]).alias("records"),
            sorted_rows["is_target"].alias("is_target"),
        )
        .filter(
            array_contains(
                F.slice("is_target", HISTORY_ROWS + 1, TARGETS_PER_CHUNK), True
            )
        )
    )


def get_latest_histories(features: DataFrame, length: int = HISTORY_ROWS) -> DataFrame:
    """Collect up to ``length`` latest rows per store into ``history``, with ``n_records`` and the date range."""
    sorted_records = sort_array(
        collect_list(struct("date", struct(*FEATURE_NAMES).alias("record")))
    )
    return (
        get_latest_rows(features, length)
        .groupBy("store_id")
        .agg(
            count("*").cast("int").alias("n_records"),
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            sorted_records["record"].alias("history"),
        )
    )


def build_forecast_inputs(latest_histories: DataFrame) -> DataFrame:
    """Filter ``get_latest_histories`` output to stores with at least 14 records, adding the last 14 as ``inputs``."""
    inputs = model_inputs(F.slice("history", -HISTORY_ROWS, HISTORY_ROWS))
    return latest_histories.filter(col("n_records") >= HISTORY_ROWS).withColumn(
        "inputs", inputs
    )


def count_sequences(split_df: DataFrame) -> DataFrame:
    """Count rows and sequences per store and split, with the first and last target dates."""
    target_date = when(row_number().over(series_window()) > HISTORY_ROWS, col("date"))
    return (
        split_df.withColumn("target_date", target_date)
        .groupBy("store_id", "split")
        .agg(
            count("*").alias("n_rows"),
            count("target_date").alias("n_sequences"),
            F.min("target_date").alias("first_target"),
            F.max("target_date").alias("last_target"),
        )
    )


def sequence_count_expr(n_rows: Column) -> Column:
    """Return the number of sequences in a series of ``n_rows``; every row after the first 14 is a target."""
    return greatest(n_rows - HISTORY_ROWS, lit(0))


def count_split_sizes(split_df: DataFrame) -> DataFrame:
    """Return one row with ``train_rows``, ``test_rows``, ``train_sequences`` and ``n``, the test sequence count."""
    n_train, n_test = col("train"), col("test")
    sizes = {
        "train_rows": n_train,
        "test_rows": n_test,
        "train_sequences": sequence_count_expr(n_train),
        "n": sequence_count_expr(n_train + n_test) - sequence_count_expr(n_train),
    }
    return (
        split_df.groupBy("store_id")
        .agg(count_if(is_train()).alias("train"), count_if(is_test()).alias("test"))
        .agg(
            *(coalesce(F.sum(size), lit(0)).alias(name) for name, size in sizes.items())
        )
    )
