"""Shared test data and helpers. All texts, including their defects, are synthetic."""

import os
import random
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_STOP_WORDS = "the of and to a in is that it with".split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words mixed with real stop words. Outputs from different seeds share no long n-grams."""
    rng = random.Random(seed)

    def generate_word() -> str:
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        return rng.choice(_STOP_WORDS) if rng.random() < 0.35 else random_word

    return [generate_word() for _ in range(count)]


def make_prose(count: int, seed: int) -> str:
    """Generate ``count`` words with ``words`` and format them as eleven-word sentences."""
    tokens = words(count, seed)
    return " ".join(
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, count, 11)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([{"doc_id": i, "text": text} for i, text in rows], schema)
    )


def get_test_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_document_texts(data_dir: str) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


LONG_TEXT = make_prose(60_000, seed=1000)
DUPLICATE_TEXT = make_prose(70, seed=1001)

# Covers nulls, empty and very long texts, duplicate texts, a duplicate row, an ID with two texts, and min/max IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "x" * 300_000),
    (5, LONG_TEXT),
    (6, DUPLICATE_TEXT),
    (6, DUPLICATE_TEXT),
    (7, DUPLICATE_TEXT),
    (8, "İß \x00 日本語 😀 é"),
    (9, make_prose(60, seed=1002)),
    (9, make_prose(60, seed=1003)),
    (None, make_prose(60, seed=1004)),
    (None, None),
    (-(2**63), "one"),
    (2**63 - 1, "one two"),
]

# Names that collide with the operators' output and internal columns.
CONFLICTING_COLUMN_NAMES = "row key salt salts node rank version identity spans leaks fingerprint n_words keep length chains".split()
