"""Build scoring request payloads, validate them with the service's rules, and monitor their inputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    avg,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    posexplode,
    reverse,
    sha2,
    size,
    sqrt,
    struct,
    to_date,
    transform,
    when,
)

from shelfcast.functions import histories, request_json
from shelfcast.functions.common import with_pushdown_barrier
from shelfcast.operators.sequences import get_latest_histories
from shelfcast.schemas import HISTORY_ROWS

OK = "ok"
MALFORMED = "malformed"
INVALID_FIELD = "invalid_field"
WRONG_LENGTH = "wrong_length"

# Error messages shown to callers and operators.
MALFORMED_ERROR = "body must be a JSON object with a list named history"
FIELD_ERROR = "record %d, field %s: %s"
LENGTH_ERROR = f"history must contain exactly {HISTORY_ROWS} records, got %d"
SHORT_STORE_ERROR = f"expected {HISTORY_ROWS} rows, got %d"

OUTLIER_Z = 3.0


def build_payloads(features: DataFrame) -> DataFrame:
    """Build a request ``payload`` from each store's latest 14 feature rows, or set ``error`` if it has fewer."""
    is_complete = col("n_records") == HISTORY_ROWS
    return (
        get_latest_histories(features)
        .withColumn("history", when(is_complete, col("history")))
        .withColumn("payload", histories.request_body(col("history")))
        .withColumn(
            "error", when(~is_complete, format_string(SHORT_STORE_ERROR, "n_records"))
        )
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Duplicates are identical, and each task drops its own before the shuffle.

    Bodies are large and duplicates are rare, so apply this last to shuffle results rather than bodies.
    """
    return requests.dropDuplicates(["request_id"])


def validate(requests: DataFrame) -> DataFrame:
    """Validate requests, adding ``status``, ``n_records``, ``length_error``, ``error`` and, if valid, ``history``.

    Errors take precedence in this order: malformed body, invalid field, wrong length.
    Only rejected requests keep their ``body``; accepted requests carry the parsed history instead.
    """
    records = col("records")
    field_errors = col("faults")
    status = col("status")
    status_expr = (
        when(records.isNull(), MALFORMED)
        .when(size(field_errors) > 0, INVALID_FIELD)
        .when(size(records) != HISTORY_ROWS, WRONG_LENGTH)
        .otherwise(OK)
    )
    length_error = when(
        status == WRONG_LENGTH, format_string(LENGTH_ERROR, size(records))
    )
    field_messages = transform(
        field_errors,
        lambda err: format_string(
            FIELD_ERROR, err["record_no"], err["field"], err["reason"]
        ),
    )
    error = (
        when(status == MALFORMED, MALFORMED_ERROR)
        .when(status == INVALID_FIELD, array_join(field_messages, "; "))
        .otherwise(length_error)
    )
    return (
        requests.withColumn(
            "records", with_pushdown_barrier(request_json.parse_records(col("body")))
        )
        .withColumn("faults", with_pushdown_barrier(request_json.field_faults(records)))
        .withColumn("status", status_expr)
        .withColumns(
            {
                "n_records": array_size(records),
                "length_error": length_error,
                "error": error,
                "history": when(status == OK, request_json.as_history(records)),
                "body": when(status != OK, col("body")),
            }
        )
        .drop("records", "faults")
    )


def is_accepted() -> Column:
    """Return whether a validated request can be scored."""
    return col("status") == OK


def find_field_errors(requests: DataFrame) -> DataFrame:
    """Return one row per distinct request, record and invalid field, with the ``reason``."""
    field_errors = request_json.field_faults(request_json.parse_records(col("body")))
    return requests.select("request_id", inline(field_errors)).distinct()


def explode_history_records(
    accepted: DataFrame, keep: Sequence[str] = ("store_id",)
) -> DataFrame:
    """Explode accepted requests into one typed row per daily record, numbered from 1 in payload order."""
    records = accepted.select(
        "request_id", *keep, posexplode("history").alias("position", "record")
    )
    return records.select(
        "request_id", (col("position") + 1).alias("record_no"), *keep, "record.*"
    )


def check_order(accepted: DataFrame) -> DataFrame:
    """Check whether each accepted request has consecutive days, oldest first, based on its weekdays and lags."""
    history = col("history")
    rev_history = reverse("history")
    ordering = (
        when(col("dow_breaks") + col("lag_breaks") == 0, "oldest_first")
        .when(
            histories.count_weekday_breaks(rev_history)
            + histories.count_lag_breaks(rev_history)
            == 0,
            "newest_first",
        )
        .otherwise("irregular")
    )
    breaks = {
        "dow_breaks": histories.count_weekday_breaks(history),
        "lag_breaks": histories.count_lag_breaks(history),
    }
    return accepted.withColumns(breaks).select(
        "request_id", *breaks, ordering.alias("verdict")
    )


def find_retries(requests: DataFrame) -> DataFrame:
    """Find retries: requests with the same store, history end and body sent under multiple request IDs.

    Many attempts within seconds suggest a client timeout. Bodies are compared by SHA-256 digest to avoid
    shuffling them; requests with a null body are excluded.
    """
    retry_keys = ("store_id", "history_end", "body_digest")
    hashed = requests.filter(col("body").isNotNull()).withColumn(
        "body_digest", sha2("body", 256)
    )
    return (
        deduplicate_requests(hashed.select("request_id", *retry_keys, "received_at"))
        .groupBy(*retry_keys)
        .agg(
            F.min("request_id").alias("first_request_id"),
            count("*").alias("n_attempts"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(col("n_attempts") > 1)
        .drop("body_digest")
    )


def compute_input_drift(
    accepted: DataFrame, z_scores: Mapping[str, Column]
) -> DataFrame:
    """Measure input drift from a scaler's training data, per request date and feature.

    ``z_scores`` maps each feature name to its standardised value. All features are aggregated in one pass, and
    only the daily results are unpivoted into rows.
    """
    feature_stats = (
        struct(
            lit(name).alias("feature"),
            count("*").alias("n_values"),
            avg(name).alias("mean"),
            avg(z).alias("mean_z"),
            sqrt(avg(z * z)).alias("rms_z"),
            count_if(F.abs(z) > OUTLIER_Z).alias("n_outliers"),
        )
        for name, z in z_scores.items()
    )
    return (
        explode_history_records(accepted, keep=["received_at"])
        .groupBy(to_date("received_at").alias("request_date"))
        .agg(array(*feature_stats).alias("features"))
        .select("request_date", inline("features"))
    )
