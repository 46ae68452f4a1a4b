"""Header-based parsing of sales CSV files. Columns are resolved by name per file to prevent misalignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    btrim,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from shelfcast.operators.joins import join_lookup
from shelfcast.operators.sales_files import with_parsed_sale
from shelfcast.schemas import SALE_SCHEMA, SchemaError

# Broadcast size estimate: one file's path and header are about as large as this many narrow numeric rows.
_LOOKUP_ROWS_PER_FILE = 10

_FIELD_PATTERN = r'\G((?:"[^"]*+"|[^,])*+),'


def _split_fields(line: Column) -> Column:
    """Split a CSV line on commas, except those inside double quotes."""
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def _resolve_file_layouts(headers: DataFrame) -> tuple[DataFrame, int]:
    """Return the layout of each ``file`` and the number of files.

    A layout holds the field count and the 1-based positions of the sales columns (``places``).
    """
    names = transform(_split_fields(col("header")), lambda name: btrim(name, lit(' "')))
    required = lit(list(SALE_SCHEMA.names))
    layouts = headers.select(
        "file",
        "header",
        size(names).alias("n_fields"),
        transform(required, lambda name: array_position(names, name).cast("int")).alias(
            "places"
        ),
        F.filter(
            required, lambda name: size(names) - size(array_remove(names, name)) != 1
        ).alias("unclear"),
    )
    header_error = when(size("unclear") > 0, struct("file", "unclear"))
    n_files, first_error = layouts.agg(count("*"), F.min(header_error)).first()
    if first_error:
        raise SchemaError(
            f"{first_error.file}: the header lacks or repeats {', '.join(first_error.unclear)}"
        )
    return layouts.drop("unclear"), n_files


def parse_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """As ``parse_lines``, with each ``file``'s columns in the order of its ``header``; other columns are ignored.

    A header that does not name each sales column exactly once raises a SchemaError before any line is parsed.
    ``headers`` is read twice and should be stored.
    """
    layouts, n_files = _resolve_file_layouts(headers)
    line = col("line_text")
    joined = join_lookup(
        lines,
        layouts,
        ["file"],
        "line_text",
        lookup_rows=_LOOKUP_ROWS_PER_FILE * n_files,
    )
    ordered_line = concat_ws(
        ",",
        *(get("fields", col("places")[index] - 1) for index in range(len(SALE_SCHEMA))),
    )
    # The line format has no infinity literal, but a number that overflows is parsed as infinity.
    normalised_line = replace(ordered_line, lit("Infinity"), lit("1e999"))
    normalised_df = (
        joined.filter((line != "") & (line != col("header")))
        .withColumn("fields", _split_fields(line))
        .select(
            *lines.columns,
            "header",
            when(size("fields") == col("n_fields"), normalised_line).alias("standard"),
        )
    )
    return with_parsed_sale(normalised_df, "standard").drop("standard")
