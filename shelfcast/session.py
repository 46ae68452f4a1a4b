"""Spark session setup, shared scratch directories, and caching and checkpointing helpers."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# A sales row takes only a few bytes on disk, so Spark's default minimum partition sizes would leave most cores idle
# on a nightly load. Both sizes are lower bounds, so they do not affect large inputs.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SQL_DEFAULTS``, unless overridden by ``settings`` or ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound work, which adaptive query execution would size by bytes alone.

    With dynamic allocation, most executors may not have started yet, so the shuffle partition count is used as a
    proxy for their cores.
    """
    default_parallelism = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(
            default_parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return default_parallelism


def _create_unique_dir(spark: SparkSession, parent: str) -> str:
    path = f"{parent}/shelfcast-{uuid.uuid4().hex}"
    files.make_temp_dir(spark, path)
    return path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = _create_unique_dir(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique directory under the checkpoint directory. It is deleted when the application exits."""
    return _create_unique_dir(spark, get_checkpoint_dir(spark))


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _persist_with_adaptive_partitions(rows: DataFrame) -> None:
    """Persist ``rows`` with adaptive partition coalescing enabled.

    Otherwise a cached plan keeps every shuffle partition, and even a small batch is written as one file per partition.
    """
    with with_settings(rows.sparkSession, {_ADAPTIVE_CACHE_SETTING: "true"}):
        rows.persist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of the block; lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    _persist_with_adaptive_partitions(rows)
    try:
        yield rows
    finally:
        rows.unpersist()
