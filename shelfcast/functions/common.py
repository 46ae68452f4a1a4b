"""Expression helpers shared by parsers and reports."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, transform

# Decimal with optional sign, point and exponent. Possessive quantifiers avoid backtracking on long invalid input.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def is_finite(value: Column) -> Column:
    """Return whether a value is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse an expensive ``value`` instead of recomputing it."""
    return explode(array(value))
