"""Parse the JSON body of a scoring request, with strict syntax checks and lenient numeric coercion.

``from_json`` has two limitations, each worked around by preprocessing the text:

* When parsed as strings, ``true`` and ``"true"`` are indistinguishable, so a space is inserted after every double
  quote. This does not affect JSON validity, but gives every string and every key a leading space.
* It ignores trailing content after the first value, so the body is wrapped in an array whose second element
  is an end sentinel. The body cannot spoof the sentinel, because the sentinel's key has no leading space.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    replace,
    rint,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructType,
)

from shelfcast.functions.common import DECIMAL_PATTERN, is_finite, let
from shelfcast.schemas import (
    DAY_RECORD_SCHEMA,
    FEATURE_NAMES,
    INTEGER_FEATURES,
    struct_of,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _record_type(value_type: DataType) -> StructType:
    return struct_of(**{f" {name}": value_type for name in FEATURE_NAMES})


def _parse_history_field(body: Column, field_type: DataType) -> Column:
    """Parse ``history``; return null unless the body is one strict JSON object and the field matches ``field_type``."""
    padded_body = replace(body, lit('"'), lit('" '))
    wrapped_body = concat(lit('{"items":['), padded_body, lit(',{"end":true}]}'))
    item_schema = struct_of(**{" history": field_type, "end": BooleanType()})
    envelope_schema = struct_of(items=ArrayType(item_schema), unreadable=StringType())

    def extract_history(envelope: Column) -> Column:
        items = envelope["items"]
        return when(
            envelope["unreadable"].isNull() & get(items, 1)["end"],
            get(items, 0)[" history"],
        )

    return let(
        from_json(wrapped_body, envelope_schema, _STRICT_JSON_OPTIONS), extract_history
    )


def _parse_number(text: Column) -> Column:
    return (
        when(text.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z"), text.try_cast("double"))
        .when(text == "true", 1.0)
        .when(text == "false", 0.0)
        .when(text.isNotNull(), float("nan"))
    )


def _to_feature_array(record: Column) -> Column:
    return array(*(record[f" {name}"] for name in FEATURE_NAMES))


def _parse_record(text: Column) -> Column:
    fields = from_json(when(text.startswith("{"), text), _record_type(StringType()))
    return transform(let(fields, _to_feature_array), _parse_number)


def parse_records(body: Column) -> Column:
    """Parse a request body into records of eight doubles in feature order, or return null if it is malformed.

    Missing or null fields become null, and non-numeric fields become non-finite. Bodies containing only
    numeric literals are parsed in one pass; the rest fall back to parsing each value separately.
    """
    numeric_records = transform(
        _parse_history_field(body, ArrayType(_record_type(DoubleType()))),
        _to_feature_array,
    )
    history_json = let(
        _parse_history_field(body, StringType()),
        lambda text: when(text.startswith("["), text),
    )
    return coalesce(
        numeric_records,
        transform(from_json(history_json, ArrayType(StringType())), _parse_record),
    )


def field_faults(records: Column) -> Column:
    """Return the validation errors in parsed records, as structs of ``record_no``, ``field`` and ``reason``."""

    def validate_field(value: Column, index: Column) -> Column:
        record_no = (index / len(FEATURE_NAMES) + 1).cast("int")
        field = lit(list(FEATURE_NAMES))[index % len(FEATURE_NAMES)]
        is_integer = (value == rint(value)) & value.between(-(2**31), 2**31 - 1)
        reason = (
            when(value.isNull(), "missing")
            .when(~is_finite(value), "not_numeric")
            .when(~is_integer & field.isin(*INTEGER_FEATURES), "not_integer")
        )
        error = struct(
            record_no.alias("record_no"), field.alias("field"), reason.alias("reason")
        )
        return when(reason.isNotNull(), error)

    return array_compact(transform(flatten(records), validate_field))


def as_history(records: Column) -> Column:
    """Cast validated records to a typed history array."""
    structs = transform(
        records,
        lambda values: struct(*(values[index] for index in range(len(FEATURE_NAMES)))),
    )
    return structs.cast(ArrayType(DAY_RECORD_SCHEMA))
