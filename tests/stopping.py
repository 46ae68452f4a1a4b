"""Fault injection at the worst-case point: after a write's files are in place but before the write is recorded."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from unittest import mock

from pyspark.sql import DataFrameWriter, SparkSession


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def _inject_fault_after_each_write(
    inject_fault: Callable[[str], None],
) -> AbstractContextManager:
    original_save = DataFrameWriter.save

    def save_then_inject_fault(writer, path: str, *args, **options) -> None:
        original_save(writer, path, *args, **options)
        inject_fault(path)

    return mock.patch.object(DataFrameWriter, "save", save_then_inject_fault)


def crash_after_write(path_substring: str) -> AbstractContextManager:
    """Return a context manager that crashes the job after a write to a path containing ``path_substring``.

    Staging writes match only if ``path_substring`` contains "staged".
    """

    def crash_if_path_matches(path: str) -> None:
        if path_substring in f"{path}/" and path.endswith("/staged") == (
            "staged" in path_substring
        ):
            raise SimulatedCrash(path)

    return _inject_fault_after_each_write(crash_if_path_matches)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by discarding all shuffle outputs and cached partitions."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def simulate_executor_loss_on_write(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that discards all executor data after each write."""
    return _inject_fault_after_each_write(lambda path: simulate_executor_loss(spark))
