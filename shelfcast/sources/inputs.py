"""Batch and streaming readers for all job inputs, each with a declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    from_json,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.schemas import FEATURES_SCHEMA, SchemaError, struct_of
from shelfcast.session import checkpoint_rows, get_parallelism, with_settings
from shelfcast.sources import files
from shelfcast.sources.tables import conform_to_schema

# Source types that can be cast losslessly to each declared type.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}

# The partition size is large enough that no file is split, and each file's open cost fills a whole partition.
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def validate_schema(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise a SchemaError listing every column of ``source`` that is missing or has an incompatible type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != expected_type and actual_type not in _COMPATIBLE_TYPES.get(
            expected_type, ()
        ):
            errors.append(f"{field.name} is {actual_type}, expected {expected_type}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def _require_complete_write(spark: SparkSession, path: str) -> str:
    """Reject a directory with an in-progress or interrupted Spark write, which would read as empty or incomplete."""
    if files.exists(spark, f"{path}/_temporary") and not files.exists(
        spark, f"{path}/_SUCCESS"
    ):
        raise FileNotFoundError(f"{path} has no finished write")
    return path


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from the Parquet files at ``path``.

    The file schema is validated because Spark would fill a missing column with nulls, and cleaning
    would then silently drop every row.
    """
    df = spark.read.parquet(_require_complete_write(spark, path))
    validate_schema(df.schema, schema, path)
    return conform_to_schema(df, schema)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is expensive to parse, but only if its splits would use at most half the cores."""
    parallelism = get_parallelism(df.sparkSession)
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _with_file_names(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("line_text")
    )


def read_lines(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Read the text files under ``path`` as ``file`` and ``line_text``, with one row per line or per whole file."""
    lines_df = spark.read.text(
        _require_complete_write(spark, path),
        wholetext=whole_files,
        recursiveFileLookup=True,
    )
    return _with_file_names(lines_df)


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition.

    Spark plans a limit as a LocalLimit under a GlobalLimit. The DataFrame API does not expose LocalLimit on its own,
    so it is extracted from the analyzed plan.
    """
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.queryExecution().analyzed().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)


def _scan_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().analyzed().relation().location().sizeInBytes()


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    first_splits_df = _with_file_names(
        lines_df.filter(col("_metadata.file_block_start") == 0)
    )
    numbered_df = first_splits_df.withColumn("line_no", monotonically_increasing_id())
    return numbered_df.groupBy("file").agg(
        min_by("line_text", "line_no").alias("header")
    )


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Eagerly read and checkpoint the first line of each text file under ``path``, as ``file`` and ``header``.

    Each file gets its own task, which stops after the first line. A session that caps the partition count still packs
    files together, so the sizes of the files found are reconciled with the total scan size. Any file small enough to
    have been missed is scanned again without the row limit.
    """
    lines_df = spark.read.text(
        _require_complete_write(spark, path), recursiveFileLookup=True
    )
    with with_settings(spark, _ONE_TASK_PER_FILE):
        first_rows_df = _first_row_per_partition(lines_df.select("value", "_metadata"))
        header_rows_df = checkpoint_rows(
            first_rows_df.filter(col("_metadata.file_block_start") == 0).repartition(
                "_metadata.file_path"
            )
        )
    file_size = col("_metadata.file_size")
    missed_bytes = (
        _scan_size_bytes(lines_df)
        - header_rows_df.agg(coalesce(F.sum(file_size), lit(0))).first()[0]
    )
    headers_df = _with_file_names(
        header_rows_df.filter(file_size > missed_bytes)
    ).withColumnRenamed("line_text", "header")
    if not missed_bytes:
        return headers_df
    return checkpoint_rows(
        headers_df.unionByName(
            _extract_headers(lines_df.filter(file_size <= missed_bytes))
        )
    )


def _cast_or_raise(field: StructField) -> Column:
    message = format_string(
        f"feature CSV: {field.name} is not a {field.dataType.simpleString()}: %s",
        field.name,
    )
    return coalesce(
        col(field.name).try_cast(field.dataType), raise_error(message)
    ).alias(field.name)


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read feature CSV files as strings and cast each field to its declared type.

    The feature job writes complete rows, so a mismatched header or an empty or unparseable field means the
    table is corrupt. This fails the job rather than shifting a history by a day.
    """
    string_schema = struct_of(**dict.fromkeys(FEATURES_SCHEMA.names, StringType()))
    raw_df = spark.read.csv(
        _require_complete_write(spark, path),
        schema=string_schema,
        header=True,
        enforceSchema=False,
    )
    return raw_df.select(*map(_cast_or_raise, FEATURES_SCHEMA))


def read_payloads(
    spark: SparkSession, path: str, one_per_file: bool = False
) -> DataFrame:
    """Read one JSON payload per line or file as ``file``, ``body``, and optional ``store_id`` and ``history_end``."""
    payloads_df = read_lines(spark, path, one_per_file).withColumnRenamed(
        "line_text", "body"
    )
    return payloads_df.withColumn(
        "named", from_json("body", "store_id bigint, history_end date")
    ).select("file", "body", "named.*")


def _landing_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def stream_parquet(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files arriving anywhere under ``landing_dir``, reading at most ``max_files`` per trigger."""
    return _landing_reader(spark, max_files).schema(schema).parquet(landing_dir)


def stream_lines(
    spark: SparkSession, landing_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream the lines of text files as ``file`` and ``line_text``, discovering files as in ``stream_parquet``."""
    return _with_file_names(_landing_reader(spark, max_files).text(landing_dir))
