"""Expressions over a history: an array of daily records, oldest first."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    flatten,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from shelfcast.functions.common import is_finite
from shelfcast.schemas import FEATURE_NAMES, PAST_DEMAND_FEATURES


def finite_features(get_feature: Callable[[str], Column] = col) -> dict[str, Column]:
    """Return a record's features with non-finite demand imputed, as all models use them for training and inference.

    Cleaning does not filter out infinite units, and a single one would corrupt every weight. Non-finite demand
    values fall back to the record's finite rolling mean or lag with the longest window, or to 0 if there is none.
    """

    def finite_or_null(name: str) -> Column:
        return when(is_finite(get_feature(name)), get_feature(name))

    fallback = coalesce(*map(finite_or_null, reversed(PAST_DEMAND_FEATURES)), lit(0.0))
    demand = {
        name: coalesce(finite_or_null(name), fallback)
        for name in ("total_units", *PAST_DEMAND_FEATURES)
    }
    return {name: demand.get(name, get_feature(name)) for name in FEATURE_NAMES}


def model_inputs(history: Column) -> Column:
    """Flatten a history into the array of doubles that forecasters expect, ordered by record and then by feature."""
    return flatten(
        transform(
            history, lambda record: array(*finite_features(record.getField).values())
        )
    )


def request_body(history: Column) -> Column:
    """Serialize a history as a JSON scoring request, or return null if the history is null."""
    return when(history.isNotNull(), to_json(struct(history.alias("history"))))


def _count_breaks(history: Column, is_consecutive) -> Column:
    num_pairs = size(history) - 1
    pair_checks = zip_with(
        F.slice(history, 1, num_pairs), F.slice(history, 2, num_pairs), is_consecutive
    )
    return size(array_remove(pair_checks, True))


def count_weekday_breaks(history: Column) -> Column:
    """Count records whose day of the week does not directly follow the previous record's."""
    return _count_breaks(
        history,
        lambda prev, curr: prev["dow"].between(1, 7)
        & (curr["dow"] == prev["dow"] % 7 + 1),
    )


def count_lag_breaks(history: Column) -> Column:
    """Count records whose ``lag_1`` differs from the previous record's ``total_units``."""
    return _count_breaks(
        history, lambda prev, curr: curr["lag_1"] == prev["total_units"]
    )
