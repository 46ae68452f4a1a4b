"""Tests for header-based CSV import and synthetic history generation."""

import csv
import gzip
import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from shelfcast.plans.loading import generate_history, import_sales, read_sales_by_header
from shelfcast.schemas import SALE_SCHEMA, SchemaError
from shelfcast.sources import tables
from tests import brute_force as brute
from tests import builders
from tests.comparing import assert_same_rows, list_data_files, collect_rows

NEW_YEAR = dt.date(2024, 1, 1)


def run_sales_import(spark, tmp_path, **file_contents: str) -> list[dict]:
    (tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "in" / f"{name}.csv").write_bytes(text.encode())
    return collect_rows(import_sales(spark, f"{tmp_path}/in", f"{tmp_path}/sales"))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    # These files and their defects are synthetic test data.
    alt_header = 'note,"sku_id", store_id,promo_flag,units_sold,date'
    rows = run_sales_import(
        spark,
        tmp_path,
        usual=f"\ufeff{builders.HEADER}\r\n2024-01-01,1,2,NaN,0\r\n\r\n,,,,\r\n",
        other=f'{alt_header}\n"a, ""b""",2,1,1,-3,2024-01-01\n{alt_header}\n,2,1,,Infinity,2024-01-01\n2,1,1,3,2024-01-01',
        empty="",
        bare=builders.HEADER,
    )
    sale_key = {"date": NEW_YEAR, "store_id": 1, "sku_id": 2}
    null_row = dict.fromkeys([*SALE_SCHEMA.names, "unreadable_line"])
    expected = [
        null_row
        | sale_key
        | {"units_sold": math.nan, "promo_flag": 0, "header": builders.HEADER},
        null_row | {"header": builders.HEADER},
        null_row
        | sale_key
        | {"units_sold": -3.0, "promo_flag": 1, "header": alt_header},
        null_row | sale_key | {"units_sold": math.inf, "header": alt_header},
        null_row | {"header": alt_header, "unreadable_line": "2,1,1,3,2024-01-01"},
    ]
    assert_same_rows(rows, expected)


def test_header_applies_to_all_splits_of_large_file(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    lines = [
        "sku_id,store_id,date,units_sold,promo_flag",
        *(f"{sku},7,2024-01-01,1,0" for sku in range(1000)),
    ]
    rows = run_sales_import(spark, tmp_path, large="\n".join(lines))
    assert sorted((row["store_id"], row["sku_id"]) for row in rows) == [
        (7, sku) for sku in range(1000)
    ]


@pytest.mark.parametrize(
    "empty_files", [{}, {"empty.csv": b"", "empty.csv.gz": gzip.compress(b"")}]
)
def test_header_detection_does_not_rescan_file(spark, tmp_path, empty_files):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    for name, content in empty_files.items():
        (tmp_path / name).write_bytes(content)
    file_size = (tmp_path / "large.csv").write_text(
        f"{builders.HEADER}\n" + "2024-01-01,1,2,3,0\n" * 100_000
    )
    bytes_before = get_bytes_read()
    assert read_sales_by_header(spark, str(tmp_path)).count() == 100_000
    assert file_size <= get_bytes_read() - bytes_before < 1.25 * file_size


def test_single_task_import_of_edge_case_files_preserves_headers_nulls_and_duplicates(
    spark, request, tmp_path
):
    max_partitions_key = "spark.sql.files.maxPartitionNum"
    split_size_key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(max_partitions_key, "1")
    request.addfinalizer(lambda: spark.conf.unset(max_partitions_key))
    conf_before = {
        name: spark.conf.get(name) for name in (max_partitions_key, split_size_key)
    }

    # These files and their defects are synthetic test data.
    swapped_header = "date,sku_id,store_id,units_sold,promo_flag"
    source_dir = tmp_path / "in"
    (source_dir / "late").mkdir(parents=True)
    (source_dir / "100% north.csv").write_bytes(
        f"{builders.HEADER}\r2024-01-01,,2,3,0\r,1,,,".encode()
    )
    (source_dir / "late" / "south.csv.gz").write_bytes(
        gzip.compress(f"{swapped_header}\n2024-01-01,2,1,3,0\n".encode() * 2)
    )
    (source_dir / "late" / "nothing.csv.gz").write_bytes(gzip.compress(b""))

    null_row = dict.fromkeys([*SALE_SCHEMA.names, "unreadable_line"]) | {
        "header": builders.HEADER
    }
    null_store_row = null_row | {
        "date": NEW_YEAR,
        "sku_id": 2,
        "units_sold": 3.0,
        "promo_flag": 0,
    }
    expected = [
        null_store_row,
        null_row | {"store_id": 1},
        *[null_store_row | {"store_id": 1, "header": swapped_header}] * 2,
    ]
    assert_same_rows(
        import_sales(spark, str(source_dir), f"{tmp_path}/sales"), expected
    )
    assert {name: spark.conf.get(name) for name in conf_before} == conf_before


def test_header_detection_is_independent_of_file_splitting_and_packing(
    spark, monkeypatch, tmp_path
):
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.files.openCostInBytes": "1",
    }
    monkeypatch.setattr("shelfcast.sources.inputs._ONE_TASK_PER_FILE", small_split_conf)
    header = "sku_id,store_id,date,units_sold,promo_flag"
    rows_per_store = {1: 1000, 2: 5, 3: 5, 4: 1}
    file_contents = {
        f"store_{store}": "\n".join(
            [header, *(f"{sku},{store},2024-01-01,1,0" for sku in range(count))]
        )
        for store, count in rows_per_store.items()
    }
    assert (
        Counter(
            row["store_id"]
            for row in run_sales_import(spark, tmp_path, **file_contents)
        )
        == rows_per_store
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert run_sales_import(spark, tmp_path) == []


def test_blank_header_raises_error_naming_first_invalid_file(spark, tmp_path):
    with pytest.raises(
        SchemaError, match=rf"blank\.csv: .* {', '.join(SALE_SCHEMA.names)}$"
    ):
        run_sales_import(
            spark,
            tmp_path,
            all_sound=builders.HEADER,
            blank=f"\n{builders.HEADER}",
            short="date",
        )


@pytest.mark.parametrize(
    "header", ["date,store_id,units_sold,promo_flag", f"{builders.HEADER},sku_id"]
)
def test_missing_or_duplicate_column_raises_error_naming_file_and_column(
    spark, tmp_path, header
):
    with pytest.raises(SchemaError, match=r"faulty\.csv: .* sku_id$"):
        run_sales_import(spark, tmp_path, sound=builders.HEADER, faulty=header)
    assert not (tmp_path / "sales").exists()


def test_generated_history_matches_model_regardless_of_assortment_order(
    spark, tmp_path
):
    sales = [
        builders.sale(0, store, sku=100 + store % 20, units=None) for store in range(30)
    ]
    rows = collect_rows(
        generate_history(
            builders.to_dataframe(spark, [*sales, builders.sale(0, sku=None)]),
            str(tmp_path),
        )
    )
    rerun_df = generate_history(
        builders.to_dataframe(spark, sales[::-1] * 2), str(tmp_path)
    )
    assert {tuple(row.values()) for row in collect_rows(rerun_df)} == {
        tuple(row.values()) for row in rows
    }
    assert (
        len({(row["date"], row["store_id"]) for row in rows}) == len(rows) == 30 * 1461
    )

    terms = brute.to_matrix(rows, ["store_base", "sku_base", "factor", "noise", "lift"])
    expected_units = np.round(np.maximum(terms.prod(axis=1), 0))
    assert Counter(
        row["units_sold"]
        for row, expected in zip(rows, expected_units)
        if row["units_sold"] != expected
    ) == {-1: 43, None: 44}
    promo_flags = brute.to_matrix(rows, ["promo_flag"])[:, 0]
    assert (terms[promo_flags == 0, 4] == 1).all()
    for samples, mean, variance in (
        (np.unique(terms[:, 0]), 110, 180**2 / 12),
        (np.unique(terms[:, 1]), 2.75, 4.5**2 / 12),
        (terms[:, 3], 1, 0.15**2),
        ((terms[:, 3] - 1) ** 2, 0.15**2, 2 * 0.15**4),
        (promo_flags, 0.03, 0.03 * 0.97),
        (terms[promo_flags == 1, 4], 1.8, 0.8**2 / 12),
    ):
        assert abs(samples.mean() - mean) < 4 * math.sqrt(variance / len(samples))

    csv_rows = [
        csv_row
        for path in list_data_files(tmp_path)
        for csv_row in csv.DictReader(path.read_text().splitlines())
    ]
    assert (list(csv_rows[0]), len(csv_rows)) == (SALE_SCHEMA.names, len(rows))
    assert sum(csv_row["units_sold"] == "" for csv_row in csv_rows) == 44


def test_large_history_is_gzipped_with_same_content_and_overwritten_on_rerun(
    spark, tmp_path, monkeypatch
):
    sales_df = builders.to_dataframe(
        spark, [builders.sale(0, store) for store in range(3)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(tables, "PLAIN_CSV_ROWS", 1000)
        generate_history(sales_df, str(tmp_path))
    compressed = [path.read_bytes() for path in sorted(tmp_path.glob("part-*"))]
    generate_history(sales_df, str(tmp_path))
    uncompressed = [path.read_bytes() for path in sorted(tmp_path.glob("part-*"))]
    assert list(map(gzip.decompress, compressed)) == uncompressed
    assert 3 * sum(map(len, compressed)) < sum(map(len, uncompressed))
