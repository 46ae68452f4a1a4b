"""Compare forecasts from point-in-time data or request payloads with forecasts from the current feature table."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    collect_list,
    count,
    date_from_unix_date,
    dayofweek,
    explode,
    flatten,
    greatest,
    lit,
    make_dt_interval,
    month,
    to_date,
    unix_date,
    when,
    zip_with,
)

from shelfcast.functions.histories import finite_features, model_inputs
from shelfcast.models.lstm import LstmForecaster
from shelfcast.models.tasks import repartition_by_keys
from shelfcast.operators.cleaning import filter_valid_sales
from shelfcast.operators.daily import aggregate_daily_totals, series_window
from shelfcast.operators.features import CONTEXT_ROWS, LAGS, MEAN_LENGTHS
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.revisions import nearly_equal
from shelfcast.schemas import FEATURE_NAMES, HISTORY_ROWS, INPUT_WIDTH
from shelfcast.session import checkpoint_rows

RUN_HOUR = 6

_REPLAY_SCHEMA = "store_id long, day int, actual double, last_day int, prediction double, hindsight_prediction double"


class _PointInTimeSeries:
    """One store's daily totals as of a point in time, used to build the input history for a run."""

    def __init__(self, dows: np.ndarray, months: np.ndarray):
        self._dows, self._months = dows, months
        self.totals = np.zeros(len(dows))
        self._promos = np.full(len(dows), np.nan)
        self._is_known = np.zeros(len(dows), bool)

    def receive(
        self, row_indices: np.ndarray, units: np.ndarray, promos: np.ndarray
    ) -> None:
        self._is_known[row_indices] = True
        np.add.at(self.totals, row_indices, units)
        np.fmax.at(self._promos, row_indices, promos)

    def feature_rows(self, end_row: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of up to ``limit`` most recent feature rows before ``end_row``."""
        known_rows = np.flatnonzero(self._is_known[:end_row])
        positions = (
            np.flatnonzero(~np.isnan(self._promos[known_rows[max(LAGS) :]])) + max(LAGS)
        )[-limit:]
        row_indices = known_rows[positions]
        lag_positions = positions[:, None] - np.arange(1, CONTEXT_ROWS + 1)
        lagged_totals = np.where(
            lag_positions >= 0,
            self.totals[known_rows[np.maximum(lag_positions, 0)]],
            0.0,
        )
        features = {
            "total_units": self.totals[row_indices],
            "any_promo": self._promos[row_indices],
            "dow": self._dows[row_indices],
            "month": self._months[row_indices],
            **{f"lag_{n}": lagged_totals[:, n - 1] for n in LAGS},
            **{
                f"roll_mean_{n}": lagged_totals[:, :n].sum(axis=1)
                / np.minimum(positions, n)
                for n in MEAN_LENGTHS
            },
        }
        return row_indices, np.column_stack([features[name] for name in FEATURE_NAMES])


def _score_histories(model: LstmForecaster, histories: list[np.ndarray]) -> pa.Array:
    """Return a forecast for each history, or null if it is too short. Histories are deduplicated before scoring."""
    index_by_history: dict[bytes, int] = {}
    indices = [
        (
            index_by_history.setdefault(history.tobytes(), len(index_by_history))
            if len(history) == HISTORY_ROWS
            else None
        )
        for history in histories
    ]
    forecasts = model.forecast(
        np.frombuffer(b"".join(index_by_history)).reshape(-1, INPUT_WIDTH)
    )
    return pa.array(forecasts).take(pa.array(indices, pa.int32()))


def _replay_store_runs(model: LstmForecaster, arrivals: pa.Table) -> pa.Table:
    """Replay one store's nightly runs, applying its sales in arrival order."""
    arrivals = arrivals.sort_by([("known_on", "ascending"), ("day", "ascending")])
    columns = {name: arrivals[name].to_numpy() for name in arrivals.column_names}
    days, first_rows, row_indices = np.unique(
        columns["day"], return_index=True, return_inverse=True
    )
    as_of, current = (
        _PointInTimeSeries(columns["dow"][first_rows], columns["month"][first_rows])
        for _ in range(2)
    )
    sales = row_indices, columns["total_units"], columns["any_promo"].astype(float)
    current.receive(*sales)
    feature_indices, features = current.feature_rows(len(days), len(days))
    ends = np.searchsorted(feature_indices, np.arange(len(days)))
    hindsight_histories = [
        features[max(end - HISTORY_ROWS, 0) : end] for end in ends.tolist()
    ]

    # Only runs affected by late-arriving sales need a separate point-in-time history.
    complete_on = np.full(len(days) + 1, days[0])
    np.maximum.at(complete_on, row_indices + 1, columns["known_on"])
    histories = list(hindsight_histories)
    last_rows = np.append(0, feature_indices)[ends]
    n_received = 0
    for row in np.flatnonzero(np.maximum.accumulate(complete_on[:-1]) > days):
        new_arrivals = slice(
            n_received,
            n_received := np.searchsorted(columns["known_on"], days[row], side="right"),
        )
        as_of.receive(*(values[new_arrivals] for values in sales))
        history_indices, histories[row] = as_of.feature_rows(row, HISTORY_ROWS)
        last_rows[row] = history_indices.max(initial=0)

    predictions = _score_histories(model, histories + hindsight_histories)
    return pa.table(
        {
            "store_id": columns["store_id"][first_rows],
            "day": days,
            "actual": current.totals,
            "last_day": pa.array(
                days[last_rows],
                mask=np.array([len(history) < HISTORY_ROWS for history in histories]),
            ),
            "prediction": predictions[: len(days)],
            "hindsight_prediction": predictions[len(days) :],
        }
    )


def replay_nightly_runs(
    model: LstmForecaster, sales: DataFrame, run_hour: int = RUN_HOUR
) -> DataFrame:
    """Return ``actual``, that morning's ``prediction`` and the ``hindsight_prediction`` per store and date.

    A run sees sales from earlier dates that were received before ``run_hour``, and its history ends on ``last_date``.
    Sales are pre-aggregated by the first run to see them, so a store's row count is bounded by the date range.
    """
    first_run = (
        unix_date(to_date(col("received_at") - make_dt_interval(hours=lit(run_hour))))
        + 1
    )
    valid_sales = filter_valid_sales(sales).withColumn(
        "known_on", greatest(first_run, unix_date("date") + 1)
    )
    arrivals = aggregate_daily_totals(
        valid_sales, ["store_id", "known_on"]
    ).withColumns(
        {"day": unix_date("date"), "dow": dayofweek("date"), "month": month("date")}
    )
    by_store = repartition_by_keys(arrivals.drop("date", "n_rows"), "store_id").groupBy(
        "store_id"
    )
    runs = by_store.applyInArrow(
        lambda store_arrivals: _replay_store_runs(model, store_arrivals), _REPLAY_SCHEMA
    )
    return runs.select(
        "store_id",
        date_from_unix_date("day").alias("date"),
        "actual",
        date_from_unix_date("last_day").alias("last_date"),
        "prediction",
        "hindsight_prediction",
    )


def _histories_as_of(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest 14 feature rows as of each distinct ``store_id`` and ``history_end`` in ``requests``.

    Keys with fewer rows are dropped. The as-of join is a union followed by a sort within each store, so a single
    shuffle both matches the rows and builds the histories.
    """
    lookup_keys = (
        requests.select("store_id", col("history_end").alias("date"))
        .dropna()
        .distinct()
    )
    records = features.select(
        "store_id", "date", array(*finite_features().values()).alias("record")
    )
    is_lookup_key = col("record").isNull()
    cumulative_window = Window.partitionBy("store_id").orderBy("date", is_lookup_key)
    numbered_records = (
        records.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("row_no", count("record").over(cumulative_window))
        .groupBy("store_id", "row_no")
        .agg(
            F.min("date").alias("date"),
            flatten(collect_list("record")).alias("record"),
            collect_list(when(is_lookup_key, col("date"))).alias("asked"),
        )
    )
    stored_history = flatten(
        collect_list("record").over(series_window().rowsBetween(1 - HISTORY_ROWS, 0))
    )
    return (
        numbered_records.withColumn("stored", stored_history)
        .filter(col("row_no") >= HISTORY_ROWS)
        .select(
            "store_id",
            explode("asked").alias("history_end"),
            col("date").alias("stored_end"),
            "stored",
        )
    )


def compare_with_stored_histories(
    model: LstmForecaster, requests: DataFrame, features: DataFrame
) -> DataFrame:
    """For each accepted request, count how many of its 112 values differ from the feature table and score both."""
    join_keys = ["store_id", "history_end"]
    payloads = checkpoint_rows(
        requests.select(
            "request_id", *join_keys, model_inputs(col("history")).alias("sent")
        )
    )
    histories = _histories_as_of(features, payloads).withColumn(
        "stored_prediction", model.prediction(col("stored"))
    )
    stored = checkpoint_rows(histories)
    joined = join_lookup(
        payloads,
        stored,
        join_keys,
        "request_id",
        "left",
        lookup_rows=INPUT_WIDTH * stored.count(),
    )
    mismatch_count = array_size(
        array_remove(zip_with("sent", "stored", nearly_equal), True)
    )
    return joined.select(
        "request_id",
        "store_id",
        "stored_end",
        mismatch_count.alias("different_values"),
        model.prediction(col("sent")).alias("sent_prediction"),
        "stored_prediction",
    )
