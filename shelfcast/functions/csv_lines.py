"""Strict parsing of individual sales CSV lines.

Spark's CSV reader is too permissive for incoming files: it accepts ``2025-7-1`` as a date and ``12d`` as a
number, and it cannot skip a header repeated mid-file. Here a single regex validates the line format, and
casts check that the values are valid and in range.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, split, when

from shelfcast.functions.common import DECIMAL_PATTERN
from shelfcast.schemas import SALE_SCHEMA

HEADER = ",".join(SALE_SCHEMA.names)

_VALUE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "double": rf"{DECIMAL_PATTERN}|NaN",
}


def _field_pattern(value_pattern: str) -> str:
    """Build the regex for a field that may be empty, double-quoted, or padded with spaces outside any quotes."""
    return rf' *+(?:{value_pattern}|"(?:{value_pattern})?")? *+'


_FIELD_PATTERNS = [
    _field_pattern(_VALUE_PATTERNS[field.dataType.simpleString()])
    for field in SALE_SCHEMA
]
_LINE_PATTERN = r"\A" + ",".join(_FIELD_PATTERNS) + r"\z"


def is_blank_or_header(line: Column) -> Column:
    """Return whether a line is empty or a header, regardless of its position in the file."""
    return line.isin("", HEADER)


def extract_fields(line: Column) -> Column:
    """Split a line into its five fields with quotes and spaces removed, or return null if it is malformed."""
    stripped = replace(replace(line, lit(" ")), lit('"'))
    return when(line.rlike(_LINE_PATTERN), split(stripped, ","))
