"""Tests for streaming under restarts, mid-batch failures and late-arriving duplicates."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from shelfcast.queries import data
from shelfcast.schemas import RAW_SALES_SCHEMA
from shelfcast.sources import files
from shelfcast.sources.inputs import stream_lines, stream_parquet
from shelfcast.sources.tables import Table, partition_by_month, replace_by_key
from shelfcast.streaming import requests, sales
from tests import builders
from tests.builders import (
    make_date,
    make_timestamp,
    make_request,
    sale,
    make_store_sales,
)

VALID_BODY = builders.make_request_body(builders.make_daily_records())


class LandingZone:
    """A landing directory where tests write Parquet files for a streaming source to read."""

    def __init__(self, spark, parent: Path, schema):
        self.folder = parent / "landing"
        self.schema = schema
        self.output = str(parent / "output")
        self.folder.mkdir()
        self.stream = stream_parquet(spark, str(self.folder), schema)

    def add(self, *rows: dict) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            builders.to_arrow_table(rows, self.schema),
            self.folder / f"{file_index}.parquet",
        )


def test_file_listing_does_not_grow_with_batch_count(spark, tmp_path):
    log_table = Table(spark, f"{tmp_path}/log", RAW_SALES_SCHEMA)
    merged_table = Table(
        spark, f"{tmp_path}/merged", RAW_SALES_SCHEMA, partition_by_month("date")
    )
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )

    def count_paths_listed_in_batch(batch_id: int) -> int:
        batch_df = builders.to_dataframe(spark, [sale(batch_id % 10)])
        count_before = files_discovered.getCount()
        listed_paths = []

        def track_listing(list_paths):
            return (
                lambda *args: listed_paths.extend(paths := list_paths(*args)) or paths
            )

        with mock.patch.multiple(
            files,
            glob=track_listing(files.glob),
            contents=track_listing(files.contents),
        ):
            log_table.append(batch_df, f"batch-{batch_id}")
            merged_table.upsert(
                batch_df,
                lambda *dfs: replace_by_key("date")(*dfs).coalesce(1),
                f"batch-{batch_id}",
            )
        return len(listed_paths) + files_discovered.getCount() - count_before

    counts = [count_paths_listed_in_batch(batch_id) for batch_id in range(51)]
    assert 0 < counts[50] <= counts[3] and log_table.read().count() == 51
