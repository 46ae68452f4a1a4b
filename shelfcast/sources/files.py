"""File and directory helpers built on the Hadoop FileSystem API, which Spark uses for its own writes."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match ``pattern``, sorted by name."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def contents(spark: SparkSession, path: str) -> list[str]:
    """List the paths in a directory. Return the path itself for a file, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        [status.getPath().toString() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def make_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Raise FileExistsError if the path exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    make_dir(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique temporary directory under ``parent``, and delete only that directory when the block exits."""
    path = f"{parent}/shelfcast-{uuid.uuid4().hex}"
    make_temp_dir(spark, path)
    fs, hadoop_path = _resolve(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, source_path = _resolve(spark, source)
    if not fs.rename(source_path, _resolve(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")
