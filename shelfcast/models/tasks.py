"""Helpers for running model code in Spark tasks: Arrow/NumPy conversion and aggregation across partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.models.scalers import TARGET, Scalers
from shelfcast.schemas import FEATURE_NAMES, HISTORY_ROWS, INPUT_WIDTH
from shelfcast.session import get_parallelism

# Partition results are reduced on the executors to at most this many partial sums before being collected.
_PARTIAL_SUMS = 32


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per non-null list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_mini_batches(
    chunks: Iterator[pa.RecordBatch],
    scalers: Scalers,
    batch_size: int,
    rng: np.random.Generator | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield standardised inputs and targets for all sequences in a task's ``chunks``, up to ``batch_size`` at a time.

    If ``rng`` is given, sequences are shuffled within each Arrow batch.
    """
    for batch in chunks:
        records = as_matrix(batch["records"], len(FEATURE_NAMES))
        lengths = batch["records"].value_lengths().to_numpy() // len(FEATURE_NAMES)
        positions = np.arange(len(records)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        is_target = batch["is_target"].flatten().to_numpy(zero_copy_only=False)
        target_indices = np.flatnonzero(is_target & (positions >= HISTORY_ROWS))
        if rng is not None:
            rng.shuffle(target_indices)
        scaled = scalers.scale_records(records)
        targets = scalers.scale_target(records[:, FEATURE_NAMES.index(TARGET)])
        for start in range(0, len(target_indices), batch_size):
            indices = target_indices[start : start + batch_size]
            yield scaled[indices[:, None] + np.arange(-HISTORY_ROWS, 0)].reshape(
                -1, INPUT_WIDTH
            ), targets[indices]


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores by the unique ``keys``. Use before work that costs far more than a shuffle."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-length vectors that ``partition_fn`` returns for each partition. ``df`` must not be empty."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "vector": to_arrow_lists(
                    partition_fn(batches).astype(np.float64).reshape(1, -1)
                )
            }
        )

    partial_sums = df.mapInArrow(map_partition, "vector array<double>").withColumn(
        "slot", spark_partition_id()
    )
    # Getting the partition count of an uncached DataFrame would run its shuffles twice.
    if not df.is_cached or df.rdd.getNumPartitions() > _PARTIAL_SUMS:
        vector_sum = vector_to_array(Summarizer.sum(array_to_vector("vector"))).alias(
            "vector"
        )
        partial_sums = partial_sums.groupBy(
            (col("slot") % _PARTIAL_SUMS).alias("slot")
        ).agg(vector_sum)
    vectors = partial_sums.toArrow().sort_by("slot")["vector"].combine_chunks()
    return as_matrix(vectors, len(vectors[0])).sum(axis=0)
