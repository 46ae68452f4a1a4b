"""Scoring jobs: payload generation, batch scoring of logged requests and the nightly forecast."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from shelfcast.models.forecasting import score_requests, forecast_tomorrow
from shelfcast.models.lstm import LstmForecaster
from shelfcast.models.registry import Forecaster
from shelfcast.operators.requests import (
    build_payloads,
    deduplicate_requests,
    is_accepted,
    validate,
)
from shelfcast.operators.sequences import get_latest_histories
from shelfcast.schemas import HISTORY_ROWS, struct_of
from shelfcast.session import cached, checkpoint_rows
from shelfcast.sources.tables import (
    PartitionSpec,
    Table,
    partition_by_month,
    publish,
    replace_by_key,
)

log = logging.getLogger(__name__)

_RESULT_BASE_SCHEMA = struct_of(
    request_id=LongType(), store_id=LongType(), status=StringType()
)
RESPONSES_SCHEMA = struct_of(_RESULT_BASE_SCHEMA, predicted_units_next_day=DoubleType())
REJECTS_SCHEMA = struct_of(
    _RESULT_BASE_SCHEMA,
    n_records=IntegerType(),
    length_error=StringType(),
    error=StringType(),
    body=StringType(),
)
FORECASTS_SCHEMA = struct_of(
    store_id=LongType(),
    last_date=DateType(),
    forecast_date=DateType(),
    model_id=LongType(),
    predicted_units_next_day=DoubleType(),
)


def _report_short_stores(histories: DataFrame, path: str, label: str = "") -> None:
    short_histories = histories.filter(col("n_records") < HISTORY_ROWS).select(
        "store_id", "n_records", "end_date"
    )
    n_stores = publish(short_histories, path, label).count()
    if n_stores:
        log.warning(
            "%d stores have fewer than %d feature rows; see %s",
            n_stores,
            HISTORY_ROWS,
            path,
        )


def publish_payloads(
    features: DataFrame, output_dir: str, label: str = ""
) -> DataFrame:
    """Write one JSON object per store to ``payloads``, and list stores with insufficient history in ``short_stores``.

    Each line is a valid request body: scoring ignores the extra store and date fields.
    """
    payloads = checkpoint_rows(build_payloads(features))
    _report_short_stores(payloads, f"{output_dir}/short_stores", label)
    history_end = col("end_date").alias("history_end")
    request_bodies = payloads.filter(col("error").isNull()).select(
        "store_id", history_end, "history"
    )
    publish(request_bodies, f"{output_dir}/payloads", label, file_format="json")
    return payloads


class ScoringResultTables:
    """Scoring output tables: ``responses`` holds forecasts, ``rejects`` holds error messages and request bodies."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.responses = Table(spark, f"{output_dir}/responses", RESPONSES_SCHEMA)
        self.rejects = Table(spark, f"{output_dir}/rejects", REJECTS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the union of responses and rejects, filling missing columns with nulls."""
        return self.responses.read().unionByName(
            self.rejects.read(), allowMissingColumns=True
        )


def build_scoring_results(model: Forecaster, requests: DataFrame) -> DataFrame:
    """Score requests and select the columns needed for ``ScoringResultTables``, which greatly reduces row size."""
    return score_requests(model, requests).select(
        *REJECTS_SCHEMA.names, "predicted_units_next_day", "received_at"
    )


def publish_request_scores(
    requests: DataFrame, model: Forecaster, output_dir: str
) -> DataFrame:
    """Write a forecast or a rejection for every distinct request, parsing each body once."""
    tables = ScoringResultTables(requests.sparkSession, output_dir)
    with cached(
        deduplicate_requests(build_scoring_results(model, requests))
    ) as results:
        tables.responses.replace(results.filter(is_accepted()))
        tables.rejects.replace(results.filter(~is_accepted()))
    return tables.read()


def publish_payload_scores(
    payloads: DataFrame, model: Forecaster, path: str
) -> DataFrame:
    """Score raw JSON payloads, identified by ``file`` instead of a request id, and write the results to one table."""
    results = score_requests(model, payloads)
    return publish(
        results.select(
            "file", "store_id", "status", "error", "predicted_units_next_day"
        ),
        path,
    )


def publish_validated_requests(requests: DataFrame, path: str) -> DataFrame:
    """Validate and deduplicate requests, writing the "accepted" and "rejected" partitions in one pass."""
    outcome = when(is_accepted(), "accepted").otherwise("rejected")
    return publish(
        deduplicate_requests(validate(requests)),
        path,
        parts=PartitionSpec("outcome", outcome),
    )


def publish_next_day_forecasts(
    features: DataFrame, model: LstmForecaster, output_dir: str
) -> DataFrame:
    """Upsert next-day forecasts into ``forecasts``, and list stores with insufficient history in ``short_stores``.

    Returns the whole table, including earlier nights' forecasts. A rerun replaces rows by store and forecast date.
    """
    table = Table(
        features.sparkSession,
        f"{output_dir}/forecasts",
        FORECASTS_SCHEMA,
        partition_by_month("forecast_date"),
    )
    with cached(get_latest_histories(features)) as histories:
        forecasts = forecast_tomorrow(model, histories).withColumn(
            "model_id", lit(model.model_id)
        )
        table.upsert(forecasts, replace_by_key("store_id", "forecast_date"))
        _report_short_stores(histories, f"{output_dir}/short_stores")
    return table.read()
