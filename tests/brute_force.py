"""Python and NumPy reference implementations for logic SQL cannot express, independent of the library."""

import datetime as dt
import functools
import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow.parquet as pq

from tests.comparing import run_sql

FIELDS = [
    "total_units",
    "any_promo",
    "dow",
    "month",
    "lag_1",
    "lag_7",
    "roll_mean_7",
    "roll_mean_28",
]
INTEGER_FIELDS = ["any_promo", "dow", "month"]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def group_by_store(rows: Iterable[dict]) -> dict[int, list[dict]]:
    return group_rows(
        sorted(rows, key=lambda row: row["date"]), lambda row: row["store_id"]
    )


def to_matrix(
    rows: Iterable[dict], columns: Iterable[str] = tuple(FIELDS)
) -> np.ndarray:
    return np.array([[row[name] for name in columns] for row in rows], dtype=float)


def weekday(date: dt.date) -> int:
    return date.isoweekday() % 7 + 1


@functools.cache
def feature_series(data_dir: str) -> dict[int, list[dict]]:
    """Return each store's feature rows in date order, including ``cutoff`` and ``split``."""
    return group_by_store(run_sql("split_features", data_dir).to_pylist())


@functools.cache
def sequences(data_dir: str) -> list[dict]:
    """Return each feature row that has 14 preceding rows, with those rows as its ``history`` matrix."""
    result = []
    for rows in feature_series(data_dir).values():
        values = to_matrix(rows)
        result += [
            {**row, "history": values[n - 14 : n]}
            for n, row in enumerate(rows)
            if n >= 14
        ]
    return result


def get_split_sequences(data_dir: str, split: str) -> list[dict]:
    return [sequence for sequence in sequences(data_dir) if sequence["split"] == split]


def get_deployed_release(data_dir: str) -> dict:
    return max(
        table(data_dir, "model_releases"), key=lambda release: release["model_id"]
    )


def score(release: dict, histories: list[np.ndarray]) -> list[float]:
    """Score each history using the standard LSTM forward pass."""

    def sigmoid(x):
        return np.exp(-np.logaddexp(0, -x))

    def affine(weight_key: str, bias_key: str, x: np.ndarray) -> np.ndarray:
        return x @ np.array(release[weight_key], float).reshape(
            -1, x.shape[1]
        ).T + np.array(release[bias_key], float)

    scaled = (np.array(histories).reshape(-1, 14, 8) - release["x_mean"]) / release[
        "x_scale"
    ]
    steps = [scaled[:, step] for step in range(14)]
    for layer in ("l0", "l1"):
        h = c = np.zeros((len(scaled), 64))
        for step, x in enumerate(steps):
            input_projection = affine(f"weight_ih_{layer}", f"bias_ih_{layer}", x)
            i, f, g, o = np.hsplit(
                input_projection + affine(f"weight_hh_{layer}", f"bias_hh_{layer}", h),
                4,
            )
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = steps[step] = sigmoid(o) * np.tanh(c)
    z = affine(
        "output_weight",
        "output_bias",
        np.maximum(affine("dense_weight", "dense_bias", h), 0),
    )
    return (z[:, 0] * release["y_scale"] + release["y_mean"]).tolist()


def build_forecast_rows(
    targets: list[dict], predictions: Iterable[float], *extra_columns: str
) -> list[dict]:
    return [
        {
            **{name: target[name] for name in ("store_id", "date", *extra_columns)},
            **{
                "actual": target["total_units"],
                "naive": target["lag_7"],
                "prediction": float(prediction),
            },
        }
        for target, prediction in zip(targets, predictions, strict=True)
    ]


def compute_holdout_forecasts(
    data_dir: str, release: dict, *extra_columns: str
) -> list[dict]:
    targets = get_split_sequences(data_dir, "test")
    return build_forecast_rows(
        targets,
        score(release, [target["history"] for target in targets]),
        *extra_columns,
    )


def forecast_recursively(release: dict, rows: list[dict], days: int = 7) -> list[dict]:
    """Forecast a store's next ``days`` feature rows, feeding each prediction back as input."""
    rows = list(rows)
    for _ in range(days):
        totals = [row["total_units"] for row in rows]
        date = rows[-1]["date"] + dt.timedelta(days=1)
        units = max(score(release, [to_matrix(rows[-14:])])[0], 0.0)
        rolling_means = np.mean(totals[-7:]), np.mean(totals[-28:])
        values = [
            units,
            0,
            weekday(date),
            date.month,
            totals[-1],
            totals[-7],
            *rolling_means,
        ]
        rows.append({"date": date, **dict(zip(FIELDS, values))})
    return rows[-days:]


def measures(forecasts: list[dict], *metric_names: str) -> dict:
    actual, prediction = to_matrix(forecasts, ["actual", "prediction"]).T
    error = np.abs(actual - prediction)
    naive_mae = np.mean([abs(row["actual"] - row.get("naive", 0)) for row in forecasts])
    metrics = {
        "n": len(forecasts),
        "mae": error.mean(),
        "rmse": np.sqrt(np.mean(error**2)),
        "mape": 100 * np.mean(error / np.maximum(actual, 1)),
        "max_error": error.max(),
        "mean_actual": actual.mean(),
        "mean_prediction": prediction.mean(),
        "naive_mae": naive_mae,
        "mae_ratio": error.mean() / naive_mae if naive_mae else None,
        "improvement_pct": 100 * (1 - error.mean() / naive_mae) if naive_mae else None,
    }
    return {name: metrics[name] for name in metric_names}


def fit_ridge(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Return the intercept and weights that minimise the sum of squared errors plus an L2 penalty on the weights."""
    design = np.column_stack([np.ones(len(x)), x])
    return np.linalg.solve(
        design.T @ design + np.diag([0.0] + [penalty] * x.shape[1]), design.T @ y
    )


def compute_linear_forecasts(
    data_dir: str, train_end: dt.date, targets: list[dict], penalty: float
) -> list[dict]:
    rows = to_matrix(
        row
        for rows in feature_series(data_dir).values()
        for row in rows
        if row["date"] <= train_end
    )
    mean = rows.mean(axis=0)
    scale = np.where(np.ptp(rows, axis=0) == 0, 1, rows.std(axis=0))

    def scale_and_flatten(samples: list[dict]) -> np.ndarray:
        return np.array(
            [((sequence["history"] - mean) / scale).ravel() for sequence in samples]
        )

    train_set = [
        sequence for sequence in sequences(data_dir) if sequence["date"] <= train_end
    ]
    coefs = fit_ridge(
        scale_and_flatten(train_set),
        (to_matrix(train_set)[:, 0] - mean[0]) / scale[0],
        penalty * len(train_set),
    )
    return build_forecast_rows(
        targets,
        (coefs[0] + scale_and_flatten(targets) @ coefs[1:]) * scale[0] + mean[0],
    )


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def _to_finite_float(value) -> float | None:
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
    ):
        value = float(value)
    return (
        float(value)
        if isinstance(value, (bool, float)) and math.isfinite(value)
        else None
    )


def _get_field_error(record, field: str) -> str | None:
    if not isinstance(record, dict) or record.get(field) is None:
        return "missing"
    number = _to_finite_float(record[field])
    if number is None:
        return "not_numeric"
    if field in INTEGER_FIELDS and not (
        number.is_integer() and -(2**31) <= number < 2**31
    ):
        return "not_integer"
    return None


def validate_request_body(body: str | None) -> dict:
    """Validate a body and return its ``status``, ``n_records``, ``length_error``, ``faults`` and, if valid, ``records``."""
    result = {
        "status": "malformed",
        "n_records": None,
        "length_error": None,
        "faults": [],
        "records": None,
    }
    try:
        payload = json.loads(
            body or "", parse_constant=_reject_json_constant, parse_int=float
        )
    except ValueError:
        return result
    if not isinstance(payload, dict) or not isinstance(
        history := payload.get("history"), list
    ):
        return result
    result["n_records"] = len(history)
    field_errors = [
        {"record_no": record_no, "field": field, "reason": reason}
        for record_no, record in enumerate(history, 1)
        for field in FIELDS
        if (reason := _get_field_error(record, field))
    ]
    if field_errors:
        return result | {"status": "invalid_field", "faults": field_errors}
    if len(history) != 14:
        error = f"history must contain exactly 14 records, got {len(history)}"
        return result | {"status": "wrong_length", "length_error": error}
    records = [
        {
            f: (int if f in INTEGER_FIELDS else float)(_to_finite_float(record[f]))
            for f in FIELDS
        }
        for record in history
    ]
    return result | {"status": "ok", "records": records}


@functools.cache
def answered_requests(data_dir: str) -> list[dict]:
    """Return deduplicated requests with their validation results and ``predicted_units_next_day``."""
    deduplicated = {
        row["request_id"]: row for row in table(data_dir, "predict_requests")
    }.values()
    validated = [
        row | validate_request_body(row["body"]) | {"predicted_units_next_day": None}
        for row in deduplicated
    ]
    accepted = [row for row in validated if row["status"] == "ok"]
    for row, units in zip(
        accepted,
        score(
            get_deployed_release(data_dir),
            [to_matrix(row["records"]) for row in accepted],
        ),
    ):
        row["predicted_units_next_day"] = units
    return validated


def get_accepted_requests(data_dir: str) -> list[dict]:
    return [row for row in answered_requests(data_dir) if row["status"] == "ok"]


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]
