"""Streaming jobs that score each request exactly once and count request outcomes.

A duplicate request may arrive at any time, so no watermark could bound the state of a streaming
``dropDuplicates``, which would also send all duplicates of an ID to one task. Instead, each micro-batch is
deduplicated before the shuffle and then anti-joined against the ``seen`` table of processed IDs. Duplicates
share the original's receipt time, so a batch reads only its own day partitions of that table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from shelfcast.functions.calendar import hour_start
from shelfcast.models.registry import Forecaster
from shelfcast.operators.requests import deduplicate_requests, is_accepted, validate
from shelfcast.plans.scoring import ScoringResultTables, build_scoring_results
from shelfcast.schemas import struct_of
from shelfcast.session import cached
from shelfcast.sources.tables import Table, partition_by_day, partition_by_month
from shelfcast.streaming.batches import for_each_batch

HOURLY_OUTCOMES_SCHEMA = struct_of(
    hour_start=TimestampNTZType(),
    status=StringType(),
    n_requests=LongType(),
    share=DoubleType(),
)
_SEEN_REQUESTS_SCHEMA = struct_of(request_id=LongType(), received_at=TimestampNTZType())


def _for_each_deduplicated_batch(
    stream_df: DataFrame,
    output_dir: str,
    batch_handler: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Wrap ``for_each_batch`` so that ``batch_handler`` receives one row per request not seen in an earlier batch."""
    seen_table = Table(
        stream_df.sparkSession,
        f"{output_dir}/seen",
        _SEEN_REQUESTS_SCHEMA,
        partition_by_day("received_at"),
        cluster_by=("request_id",),
    )

    def process_new_requests(batch_df: DataFrame, label: str) -> None:
        with cached(deduplicate_requests(batch_df)) as deduplicated_df:
            request_id = col("request_id")
            pruning_aggs = (
                collect_set(seen_table.parts.value),
                F.min(request_id),
                F.max(request_id),
            )
            days, min_id, max_id = deduplicated_df.agg(*pruning_aggs).first()
            new_df = deduplicated_df.join(
                seen_table.read(days).filter(request_id.between(min_id, max_id)),
                "request_id",
                "left_anti",
            )
            batch_handler(new_df, label)
            # Record the IDs last, so a batch retried after a failure between the writes sees the same requests as new.
            seen_table.add(new_df)

    return for_each_batch(stream_df, output_dir, process_new_requests)


def score_request_stream(
    requests_df: DataFrame, model: Forecaster, output_dir: str
) -> DataStreamWriter:
    """Validate and score requests as they arrive, appending to the ``ScoringResultTables`` under ``output_dir``."""
    tables = ScoringResultTables(requests_df.sparkSession, output_dir)

    def write_results(results_df: DataFrame, label: str) -> None:
        tables.responses.append(results_df.filter(is_accepted()), label)
        tables.rejects.append(results_df.filter(~is_accepted()), label)

    return _for_each_deduplicated_batch(
        build_scoring_results(model, requests_df), output_dir, write_results
    )


def hourly_outcomes_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table that ``count_outcomes`` maintains: request counts and hourly shares by hour and status."""
    return Table(
        spark,
        f"{output_dir}/hourly_outcomes",
        HOURLY_OUTCOMES_SCHEMA,
        partition_by_month("hour_start"),
    )


def _merge_outcome_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    return (
        stored.drop("share")
        .unionByName(counts)
        .groupBy("hour_start", "status")
        .agg(F.sum("n_requests").alias("n_requests"))
        .withColumn(
            "share",
            col("n_requests")
            / F.sum("n_requests").over(Window.partitionBy("hour_start")),
        )
    )


def count_outcomes(requests_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Add the counts of each micro-batch's new requests to ``hourly_outcomes_table``."""
    hourly_table = hourly_outcomes_table(requests_df.sparkSession, output_dir)
    hour = hour_start(col("received_at")).alias("hour_start")

    def upsert_counts(outcomes_df: DataFrame, label: str) -> None:
        hourly_table.upsert(
            outcomes_df.groupBy(hour, "status").agg(count("*").alias("n_requests")),
            _merge_outcome_counts,
            label,
        )

    return _for_each_deduplicated_batch(
        validate(requests_df).select(*_SEEN_REQUESTS_SCHEMA.names, "status"),
        output_dir,
        upsert_counts,
    )
