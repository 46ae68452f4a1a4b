"""Queries that build, validate and score requests."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.hindsight import compare_with_stored_histories
from shelfcast.operators import requests
from shelfcast.plans.features import publish_features
from shelfcast.plans.scoring import (
    publish_request_scores,
    publish_payloads,
    publish_validated_requests,
)
from shelfcast.queries import data
from shelfcast.session import create_scratch_dir
from shelfcast.sources.inputs import read_feature_csv


def _load_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate(data.requests(spark, data_dir)).filter(
        requests.is_accepted()
    )


def build_predict_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON scoring request from each store's latest 14 rows in the feature CSV.

    Returns one row per store, with its ``history`` and ``payload`` text, or an ``error`` if it has too few rows.
    """
    scratch_dir = create_scratch_dir(spark)
    publish_features(
        data.sales(spark, data_dir), f"{scratch_dir}/features", file_format="csv"
    )
    return publish_payloads(
        read_feature_csv(spark, f"{scratch_dir}/features"), scratch_dir
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged requests with the deployed model, rejecting invalid ones.

    Returns one row per ``request_id``, with the ``status`` from ``validate_requests`` and, if it is ok, the forecast.
    """
    model = data.load_serving_model(spark, data_dir)
    results_df = publish_request_scores(
        data.requests(spark, data_dir), model, create_scratch_dir(spark)
    )
    return results_df.select(
        "request_id", "store_id", "status", "predicted_units_next_day"
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and report the reason for any rejection.

    Returns one row per ``request_id``. ``status`` is malformed, invalid_field, wrong_length or ok, whichever applies
    first.
    """
    validated_df = publish_validated_requests(
        data.requests(spark, data_dir), f"{create_scratch_dir(spark)}/requests"
    )
    return validated_df.select("request_id", "status", "n_records", "length_error")


def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the request fields that are missing or have the wrong type.

    Returns one row per request, ``record_no`` and ``field``. ``reason`` is missing, not_numeric or not_integer.
    """
    return requests.find_field_errors(data.requests(spark, data_dir))


def request_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the daily records of accepted requests into a typed table.

    Returns 14 rows per request, numbered in payload order. Numbers sent as strings or booleans are cast.
    """
    return requests.explode_history_records(
        requests.deduplicate_requests(_load_accepted_requests(spark, data_dir))
    )


def request_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that accepted requests contain consecutive days, oldest first, which scoring assumes without verifying.

    Returns one row per accepted request, with its weekday and lag discontinuities and a ``verdict``: oldest_first,
    newest_first or irregular.
    """
    return requests.deduplicate_requests(
        requests.check_order(_load_accepted_requests(spark, data_dir))
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift of scoring inputs from the data the deployed scalers were fitted on.

    Returns one row per ``request_date`` and ``feature``. Inputs that match the training distribution have ``mean_z``
    near 0 and ``rms_z`` near 1.
    """
    z_scores = data.load_serving_model(spark, data_dir).scalers.z_scores()
    return requests.compute_input_drift(
        requests.deduplicate_requests(_load_accepted_requests(spark, data_dir)),
        z_scores,
    )


def request_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between request histories and the feature table, and its effect on the forecast.

    Returns one row per accepted request, compared with its store's 14 feature rows up to ``stored_end``. The stored
    values are null if the request has no store or date, or if fewer than 14 feature rows exist.
    """
    model = data.load_serving_model(spark, data_dir)
    accepted_df = requests.deduplicate_requests(
        _load_accepted_requests(spark, data_dir)
    )
    return compare_with_stored_histories(
        model, accepted_df, data.features(spark, data_dir)
    )


def request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that were retried under a new ID, and the time span of their attempts.

    Returns one row per logical request with more than one attempt, identified by ``first_request_id``.
    """
    return requests.find_retries(data.requests(spark, data_dir))
