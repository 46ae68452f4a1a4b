"""Fixtures for edge-case and empty document DataFrames."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return ``EDGE_CASE_ROWS`` with extra columns, all set to "mine", to detect column name collisions."""
    return (
        make_documents_df(spark, EDGE_CASE_ROWS)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))
        .coalesce(2)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
