"""Output tables stored as plain directories of files, written by Spark's native writer and readable by any tool.

Jobs that need exactly-once loads write an empty commit marker named after the load's label under ``_loads``, which
readers ignore. Concurrent writers to a table are not supported.
"""

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from posixpath import basename
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from shelfcast.functions.calendar import (
    MONTH_PARTITION_COLUMN,
    format_day,
    format_month,
)
from shelfcast.schemas import struct_of
from shelfcast.session import cached
from shelfcast.sources import files

_WRITER_ARTIFACT_PATTERN = r"_SUCCESS|_temporary|_loads|\.spark-staging-.*|\..*\.crc"
_PENDING_PREFIX = "_pending-"
_FORMAT_OPTIONS = {"csv": {"header": "true"}}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Maximum row count that ``publish_csv`` writes uncompressed, about 370 MB of sales.
PLAIN_CSV_ROWS = 10_000_000

# Takes the stored rows and the new rows, and returns the merged rows to write.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class PartitionSpec(NamedTuple):
    """A table's partitioning: the partition column's ``name`` and the string expression for its ``value``."""

    name: str
    value: Column


def partition_by_month(column: str) -> PartitionSpec:
    """Partition by the calendar month of a date or timestamp column."""
    return PartitionSpec(MONTH_PARTITION_COLUMN, format_month(column))


def partition_by_day(column: str) -> PartitionSpec:
    """Partition by the day of a date or timestamp column."""
    return PartitionSpec("day", format_day(column))


def _commit_marker_path(path: str, label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
        raise ValueError(
            f"a label may hold only letters, digits, '.', '_' and '-', got {label!r}"
        )
    return f"{path}/_loads/_done-{label}"


def is_write_committed(spark: SparkSession, path: str, label: str) -> bool:
    """Return whether the write with this label is committed. Overwriting the table clears earlier commit markers."""
    return files.exists(spark, _commit_marker_path(path, label))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in order. Unlike ``DataFrame.to``, fail if a column is missing."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in schema
        )
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table stored at ``path``. ``cluster_by`` adds a shuffle to write well-sized, sorted files in each partition."""

    spark: SparkSession
    path: str
    schema: StructType
    parts: PartitionSpec | None = None
    cluster_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    gzipped: bool = False

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return files.exists(self.spark, self.path)

    def has(self, label: str) -> bool:
        """Return whether the write with this label is already committed."""
        return is_write_committed(self.spark, self.path, label)

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the others. A missing table reads as empty."""
        paths = (
            [self.path]
            if parts is None
            else [self._folder_of(partition) for partition in parts]
        )
        return self._load(paths, self.schema)

    def scan(self) -> DataFrame:
        """Read all rows with the partition column, so that filters on it enable partition pruning."""
        return self._load(
            [self.path], struct_of(self.schema, **{self.parts.name: StringType()})
        )

    def read_appended(self, label: str) -> DataFrame:
        """Read the rows that were appended under ``label``."""
        return self._load([f"{self.path}/load={label}"], self.schema)

    def overwrite(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the entire table with ``df``."""
        self._check_is_own()
        if self.exists() and not set(self.read().inputFiles()).isdisjoint(
            df.inputFiles()
        ):
            raise ValueError(
                f"{self.path} cannot be replaced by rows that are read from it"
            )
        self._write(df, "overwrite", partitionOverwriteMode="static")
        self._mark(label)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table and read it back, which lists all partitions."""
        self.overwrite(df, label)
        return self.read()

    def add(self, df: DataFrame) -> None:
        """Append rows to their partitions. A retry after a failure may duplicate them, so this suits sets of keys."""
        self._write(df, "append")

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` to an unpartitioned table in its own directory, unless ``label`` is already committed."""
        if not self.has(label):
            self._overwrite_folder(df, f"{self.path}/load={label}")
            self._mark(label)

    def replace_part(self, df: DataFrame, partition: str) -> None:
        """Overwrite one partition with the rows of ``df`` that belong to it, even if there are none."""
        self._check_is_own()
        self.recover()
        self._overwrite_folder(
            self._arranged(df.where(self.parts.value == partition)),
            self._folder_of(partition),
        )

    def upsert(self, df: DataFrame, merge_fn: MergeFunction, label: str = "") -> None:
        """Write ``merge_fn(stored, df)`` once per label, rewriting only the partitions present in ``df``.

        The result is fully staged before it overwrites the existing data, so after a failure at any point the next
        upsert either starts over or completes the copy. An unpartitioned table must be written only by upserts.
        """
        self.recover()
        if label and self.has(label):
            return
        with cached(df):
            affected_partitions = (
                [
                    partition
                    for (partition,) in df.select(self.parts.value).distinct().collect()
                ]
                if self.parts
                else None
            )
            self._overwrite_folder(
                merge_fn(self.read(affected_partitions), df), self._staging
            )
        files.touch(self.spark, f"{self._staging}/{_PENDING_PREFIX}{label}")
        self.recover()

    def recover(self) -> None:
        """Commit any pending upsert from the staging directory."""
        for pending_marker in files.glob(
            self.spark, f"{self._staging}/{_PENDING_PREFIX}*"
        ):
            staged_df = self._load([self._staging], self.schema)
            if self.parts:
                self._write(staged_df, "overwrite", partitionOverwriteMode="dynamic")
            else:
                self._overwrite_folder(staged_df, f"{self.path}/version=current")
            self._mark(basename(pending_marker).removeprefix(_PENDING_PREFIX))
            # Clear the staging directory with an empty partitioned write, which leaves no data files.
            self.spark.sql("SELECT 0 AS part, 0 LIMIT 0").write.save(
                self._staging, "json", "overwrite", "part"
            )

    @property
    def _staging(self) -> str:
        return f"{self.path}/_loads/staged"

    @property
    def _options(self) -> dict[str, str]:
        return _FORMAT_OPTIONS.get(self.file_format, {}) | (
            _GZIP_OPTIONS if self.gzipped else {}
        )

    def _check_is_own(self) -> None:
        """Check that the directory holds only this table's files, since Spark deletes its contents on overwrite."""
        data_pattern = (
            rf"{self.parts.name}=.*"
            if self.parts
            else rf"part-\d+-.*\.{self.file_format}(\.gz)?"
        )
        paths = [
            path
            for path in files.contents(self.spark, self.path)
            if not _basename_matches(path, _WRITER_ARTIFACT_PATTERN)
        ]
        if unexpected_names := [
            basename(path)
            for path in paths
            if not _basename_matches(path, data_pattern)
        ]:
            raise FileExistsError(
                f"{self.path} holds {unexpected_names[0]}, which is no part of this table"
            )
        if (
            paths
            and self.file_format == "parquet"
            and self.spark.read.parquet(paths[0]).columns != self.schema.names
        ):
            raise FileExistsError(f"{self.path} holds a table with other columns")

    def _folder_of(self, partition: str) -> str:
        return f"{self.path}/{self.parts.name}={partition}"

    def _mark(self, label: str) -> None:
        if label:
            files.touch(self.spark, _commit_marker_path(self.path, label))

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        return self.spark.read.load(
            existing_paths, self.file_format, schema, **self._options
        ).select(*schema.names)

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = conform_to_schema(df, self.schema)
        if self.parts is None:
            return df
        name, value = self.parts
        df = df.withColumn(name, value)
        return (
            df.hint("rebalance", name).sortWithinPartitions(name, *self.cluster_by)
            if self.cluster_by
            else df
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        partition_column = self.parts.name if self.parts else None
        self._arranged(df).write.save(
            self.path,
            self.file_format,
            mode,
            partition_column,
            **self._options,
            **options,
        )

    def _overwrite_folder(self, df: DataFrame, target_dir: str) -> None:
        conform_to_schema(df, self.schema).write.save(
            target_dir, self.file_format, "overwrite", **self._options
        )


def _basename_matches(path: str, pattern: str) -> bool:
    return bool(re.fullmatch(pattern, basename(path)))


def publish(df: DataFrame, path: str, label: str = "", **table_options) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back. ``table_options`` are passed to ``Table``."""
    return Table(df.sparkSession, path, df.schema, **table_options).replace(df, label)


def publish_csv(df: DataFrame, path: str, n_rows: int) -> None:
    """Overwrite the table at ``path`` as CSV, gzipped if the total row count ``n_rows`` exceeds ``PLAIN_CSV_ROWS``."""
    Table(
        df.sparkSession,
        path,
        df.schema,
        file_format="csv",
        gzipped=n_rows > PLAIN_CSV_ROWS,
    ).overwrite(df)


def replace_by_key(*keys: str) -> MergeFunction:
    """Return the standard upsert merge function, in which new rows replace stored rows with the same key."""
    return lambda stored, new: stored.join(new, list(keys), "left_anti").unionByName(
        new
    )


def replacing_all(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge by replacing all stored rows. Used for job state, which unlike output cannot be rebuilt after a failure."""
    return new


def create_small_dataframe(
    spark: SparkSession, schema: StructType, *records: Mapping[str, object]
) -> DataFrame:
    """Create a single-partition DataFrame from a few report or model records, so it is written as one file."""
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
