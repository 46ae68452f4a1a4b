"""Arrow UDF helpers that apply Python functions to columns in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 18

_BYTES_PER_VALUE = 64


def whole_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def _row_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        return _BYTES_PER_VALUE + pc.binary_length(column).fill_null(
            0
        ).to_numpy().astype(np.int64)
    if pa.types.is_list(column.type):
        return _BYTES_PER_VALUE * pc.list_value_length(column).fill_null(
            1
        ).to_numpy().astype(np.int64)
    return np.full(len(column), _BYTES_PER_VALUE)


def _to_pylist(column: pa.Array) -> list:
    """Convert an Arrow array to a list field by field, several times faster than the per-value ``to_pylist``."""
    if pa.types.is_list(column.type):
        items = _to_pylist(column.flatten())
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        values = [
            items[start:stop]
            for start, stop in pairwise([0, *np.cumsum(lengths).tolist()])
        ]
    elif pa.types.is_struct(column.type):
        names = [field.name for field in column.type]
        values = [
            dict(zip(names, fields))
            for fields in zip(*map(_to_pylist, column.flatten()))
        ]
    elif pa.types.is_integer(column.type):
        values = column.fill_null(0).to_numpy().tolist()
    else:
        return column.to_pylist()
    for index in np.flatnonzero(
        column.is_null().to_numpy(zero_copy_only=False)
    ).tolist():
        values[index] = None
    return values


def iter_chunks(
    columns: Sequence[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[list]]:
    """Yield chunks of rows as one Python list per column. A chunk exceeds ``chunk_bytes`` by at most its last row."""
    sizes = sum(map(_row_sizes, columns))
    _, chunk_starts = np.unique(
        (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True
    )
    for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)]):
        yield [_to_pylist(column[start:stop]) for column in columns]


def map_chunks(
    make_func: Callable[[], Callable[..., Sequence]],
    return_type: str,
    *columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Map chunks to a ``return_type`` column. Each task calls ``make_func`` once to get a lists-to-list function."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        process_chunk = make_func()
        for batch in batches:
            for chunk in iter_chunks(
                batch if isinstance(batch, tuple) else (batch,), chunk_bytes
            ):
                yield pa.array(process_chunk(*chunk), arrow_type)
            pa.default_memory_pool().release_unused()

    return arrow_udf(evaluate, data_type)(*columns)


def map_rows(
    make_func: Callable[[], Callable], return_type: str, *columns: Column | str
) -> Column:
    """Like ``map_chunks``, but ``make_func`` returns a function that is applied to each row's values."""

    def make_chunk_func() -> Callable[..., list]:
        process_row = make_func()
        return lambda *chunk: list(map(process_row, *chunk))

    return map_chunks(make_chunk_func, return_type, *columns)


def with_struct_fields(df: DataFrame, struct_col: Column, schema: str) -> DataFrame:
    """Add the struct fields listed in the DDL ``schema`` as top-level columns. Spark evaluates the struct once."""
    return df.withColumns(
        {name: struct_col[name] for name in DataType.fromDDL(schema).names}
    )


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with ``0 <= j < counts[i]``, as two arrays."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
    )
