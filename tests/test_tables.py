"""Tests for table reads and writes, input validation, and the shared scratch directory."""

import shutil
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from shelfcast.schemas import FEATURES_SCHEMA, RAW_SALES_SCHEMA
from shelfcast.session import create_scratch_dir, get_checkpoint_dir
from shelfcast.sources import files
from shelfcast.sources.inputs import (
    SchemaError,
    read_feature_csv,
    read_lines,
    read_parquet,
)
from shelfcast.sources.tables import Table, partition_by_month, publish, replace_by_key
from tests import builders
from tests.comparing import assert_same_rows, list_data_files
from tests.stopping import SimulatedCrash, crash_after_write

DECEMBER = builders.sale(0)
JANUARY = builders.sale(20)
FEBRUARY = builders.sale(50)


@pytest.fixture
def plain(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a table", RAW_SALES_SCHEMA)


@pytest.fixture
def monthly(spark, tmp_path):
    table = Table(
        spark, f"{tmp_path}/monthly", RAW_SALES_SCHEMA, partition_by_month("date")
    )
    table.replace(builders.to_dataframe(spark, [DECEMBER, JANUARY]))
    return table


def test_unwritten_table_is_empty(plain):
    assert (
        not plain.exists()
        and plain.read().collect() == []
        and plain.read().schema == RAW_SALES_SCHEMA
    )


def adding(stored, new):
    return stored.union(new)


def assert_parquet_matches(table: Table, expected: list[dict]) -> None:
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        table.spark.read.parquet(table.path).select(*RAW_SALES_SCHEMA.names), expected
    )
    assert_same_rows(
        pq.read_table(table.path, columns=RAW_SALES_SCHEMA.names), expected
    )
    assert sum(
        pq.read_metadata(path).num_rows for path in list_data_files(table.path)
    ) == len(expected)


def test_replace_removes_all_existing_rows(spark, configure, plain, monthly):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    plain.replace(builders.to_dataframe(spark, [DECEMBER]))
    for table in (plain, monthly):
        table.replace(builders.to_dataframe(spark, [JANUARY]), "run-2")
        assert_parquet_matches(table, [JANUARY])


def test_append_retry_after_crash_is_idempotent(spark, plain):
    plain.append(builders.to_dataframe(spark, [DECEMBER]), "load-1")
    with crash_after_write("load-2"), pytest.raises(SimulatedCrash):
        plain.append(builders.to_dataframe(spark, [JANUARY]), "load-2")
    assert not plain.has("load-2")
    for rows in ([JANUARY], [FEBRUARY]):
        plain.append(builders.to_dataframe(spark, rows), "load-2")
    assert_parquet_matches(plain, [DECEMBER, JANUARY])
    assert_same_rows(plain.read_appended("load-2"), [JANUARY])


def test_uncommitted_table_is_not_read_as_plain_files(spark, tmp_path):
    (tmp_path / "sales" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no finished write"):
        read_lines(spark, f"{tmp_path}/sales")
    assert (
        publish(builders.to_dataframe(spark, [DECEMBER]), f"{tmp_path}/sales").count()
        == 1
    )


@pytest.mark.parametrize("moment", ["/staged/", "/monthly/"])
def test_interrupted_upsert_applies_exactly_once_regardless_of_load_order(
    spark, monthly, moment
):
    with crash_after_write(moment), pytest.raises(SimulatedCrash):
        monthly.upsert(
            builders.to_dataframe(spark, [DECEMBER, JANUARY]), adding, "load-1"
        )
    for label in ("load-2", "load-1", "load-1"):
        monthly.upsert(builders.to_dataframe(spark, [DECEMBER, JANUARY]), adding, label)
    assert_parquet_matches(monthly, [DECEMBER, JANUARY] * 3)


def test_recover_restores_partition_lost_during_swap(spark, monthly):
    with crash_after_write("/monthly/"), pytest.raises(SimulatedCrash):
        monthly.upsert(builders.to_dataframe(spark, [JANUARY]), adding)
    shutil.rmtree(Path(monthly.path, "year_month=2024-01"))
    monthly.recover()
    assert_parquet_matches(monthly, [DECEMBER, JANUARY, JANUARY])


def test_publish_does_not_overwrite_unrelated_files_or_another_table(
    spark, plain, tmp_path
):
    sales_df = plain.replace(builders.to_dataframe(spark, [DECEMBER]))
    with pytest.raises(FileExistsError, match="other columns"):
        publish(sales_df.select("date"), plain.path)
    Path(plain.path, "notes.txt").write_text("keep me")
    for path in (plain.path, str(tmp_path)):
        with pytest.raises(FileExistsError, match="no part of this table"):
            publish(sales_df, path)
    assert (
        Path(plain.path, "notes.txt").read_text() == "keep me" and sales_df.count() == 1
    )


def test_replace_rejects_dataframe_read_from_target_table(monthly):
    with pytest.raises(ValueError, match="read from it"):
        monthly.replace(monthly.read(["2024-01"]))
    assert_parquet_matches(monthly, [DECEMBER, JANUARY])


def test_publish_does_not_overwrite_single_file(spark, tmp_path):
    (tmp_path / "sales.parquet").write_text("keep me")
    with pytest.raises(FileExistsError):
        publish(builders.to_dataframe(spark, [DECEMBER]), f"{tmp_path}/sales.parquet")
    assert (tmp_path / "sales.parquet").read_text() == "keep me"


def test_upsert_rewrites_only_affected_partitions(spark, monthly):
    december_file, january_file = list_data_files(monthly.path)
    corrected = JANUARY | {"units_sold": 9.0}
    monthly.upsert(
        builders.to_dataframe(spark, [corrected, FEBRUARY]),
        replace_by_key("date", "store_id"),
    )
    assert_parquet_matches(monthly, [DECEMBER, corrected, FEBRUARY])
    assert_same_rows(monthly.read(["2024-01"]), [corrected])
    assert december_file.exists() and not january_file.exists()


def test_labelled_upsert_is_idempotent_until_table_is_replaced(spark, monthly):
    def upsert_and_count():
        monthly.upsert(builders.to_dataframe(spark, [JANUARY]), adding, "load-1")
        return monthly.read().count()

    assert [upsert_and_count(), upsert_and_count()] == [3, 3]
    monthly.replace(builders.to_dataframe(spark, []))
    assert upsert_and_count() == 1


def test_add_appends_to_partitions_and_replace_part_overwrites_one(spark, monthly):
    monthly.add(builders.to_dataframe(spark, [JANUARY, FEBRUARY]))
    assert_same_rows(monthly.read(["2024-01"]), [JANUARY, JANUARY])
    monthly.replace_part(builders.to_dataframe(spark, [JANUARY]), "2024-01")
    assert_parquet_matches(monthly, [DECEMBER, JANUARY, FEBRUARY])


def test_replace_part_empties_partition_when_no_rows_match(spark, monthly):
    monthly.replace_part(builders.to_dataframe(spark, [FEBRUARY]), "2024-01")
    assert_parquet_matches(monthly, [DECEMBER])


def test_replace_part_rejects_unpartitioned_table(spark, plain):
    plain.replace(builders.to_dataframe(spark, [DECEMBER]))
    with pytest.raises(FileExistsError, match="no part of this table"):
        Table(
            spark, plain.path, RAW_SALES_SCHEMA, partition_by_month("date")
        ).replace_part(plain.read(), "2023-12")


def test_append_rejects_path_traversal_in_label(spark, plain):
    with pytest.raises(ValueError, match="label"):
        plain.append(builders.to_dataframe(spark, []), "../elsewhere")


def test_schema_validation_reports_all_invalid_columns(spark, tmp_path):
    invalid_df = (
        builders.to_dataframe(spark, [DECEMBER])
        .drop("promo_flag")
        .withColumn("units_sold", lit("12"))
    )
    invalid_df.write.parquet(f"{tmp_path}/sales")
    with pytest.raises(
        SchemaError,
        match="units_sold is string, expected double; promo_flag is missing",
    ):
        read_parquet(spark, f"{tmp_path}/sales", RAW_SALES_SCHEMA)


def test_narrower_types_and_extra_columns_are_accepted(spark, tmp_path):
    overrides = {
        "store_id": col("store_id").cast("int"),
        "units_sold": lit(1),
        "till": lit(3),
    }
    builders.to_dataframe(spark, [DECEMBER]).withColumns(overrides).write.parquet(
        f"{tmp_path}/sales"
    )
    assert_same_rows(
        read_parquet(spark, f"{tmp_path}/sales", RAW_SALES_SCHEMA), [DECEMBER]
    )


@pytest.mark.parametrize(
    ("header", "line"),
    [
        (FEATURES_SCHEMA.names[::-1], "1,2024-01-01,1,0,2,1,1,1,1,1"),
        (FEATURES_SCHEMA.names, "1,2024-01-01,many,0,2,1,1,1,1,1"),
        (FEATURES_SCHEMA.names, "1,2024-01-01,1,0,2,1,1,1"),
    ],
)
def test_malformed_feature_csv_is_rejected(spark, tmp_path, header, line):
    # The malformed inputs are synthetic.
    (tmp_path / "features.csv").write_text(f"{','.join(header)}\n{line}\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_feature_csv(spark, str(tmp_path)).collect()


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first != second and first.startswith(f"{get_checkpoint_dir(spark)}/")
    with pytest.raises(FileExistsError):
        files.make_temp_dir(spark, first)


@pytest.mark.parametrize("setting", ["hdfs://cluster/shared/", None])
def test_cluster_requires_configured_checkpoint_dir(setting):
    session = mock.Mock()
    session.conf.get.return_value = setting
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    if setting:
        assert get_checkpoint_dir(session) == "hdfs://cluster/shared"
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(session)
