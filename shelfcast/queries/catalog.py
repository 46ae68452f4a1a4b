"""Catalog of named queries, with independent DuckDB reference SQL for some of them."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    datasets,
    demand,
    features,
    forecasts,
    maintenance,
    requests,
    sales,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    sales,
    features,
    demand,
    datasets,
    training,
    forecasts,
    requests,
    maintenance,
    streams,
)

_SQL_FOLDER = resources.files("shelfcast.queries") / "sql"


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether ``sql/<name>.sql`` exists."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` as a self-contained query over the four input tables.

    A file may reference other files by name; these dependencies are prepended as common table expressions.
    """
    statements: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = (_SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency not in statements and has_sql(dependency):
                load_with_dependencies(dependency)
        statements[query_name] = sql

    load_with_dependencies(name)
    ctes = ",\n".join(f"{table} AS (\n{sql})" for table, sql in statements.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
