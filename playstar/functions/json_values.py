"""Strict JSON parsing using Spark's built-in JSON functions."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
NUMBER_TYPES = (*INTEGER_TYPES, "float", "double")

# Whitespace and number patterns from the JSON grammar.
_WHITESPACE = r"[ \t\n\r]"
_INTEGER = r"-?(?:0|[1-9][0-9]*)"
_NUMBER = _INTEGER + r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'

# Spark reformats decimals and exponents, and returns the same text for a JSON-encoded string as for an object.
_OPENING_BRACKET = r"[{\[]|\\u00[57][bB]"
_VALUE_TERMINATOR = rf"{_WHITESPACE}*+[,\]}}]"
_NEXT_LOSSY_VALUE_PATTERN = (
    rf'\G((?:[^"0-9-]++|"(?!{_OPENING_BRACKET}){_STRING_BODY}"|"{_STRING_BODY}"(?!{_VALUE_TERMINATOR})|(?!-0)-?[0-9]++(?![.eE]))*+)'
    rf'(?:({_NUMBER})|"({_STRING_BODY})")(?={_VALUE_TERMINATOR})'
)

# Randomized to avoid collisions with record contents.
_END_SENTINEL = f"end{secrets.token_hex(8)}"
_VALUE_MARKER = f"mark{secrets.token_hex(8)}"
_VALUES_FIELD = "__values__"
_CORRUPT_RECORD_FIELD = "__malformed__"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only JSON whitespace."""
    return ~text.startswith("{") & text.rlike(rf"\A{_WHITESPACE}*\z")


def _parse_wrapped_json(text: Column, element_type: DataType) -> Column:
    # Spark stops after the first value and ignores trailing content. Wrapping the text in an array
    # that ends with a sentinel forces it to parse the entire input, still in a single pass.
    wrapped = concat(
        lit(f'{{"{_VALUES_FIELD}":['), text, lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    schema = StructType(
        [
            StructField(_VALUES_FIELD, ArrayType(element_type)),
            StructField(_CORRUPT_RECORD_FIELD, StringType()),
        ]
    )
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def parse_keys(text: Column, keys: Iterable[str]) -> Column:
    """Parse the given top-level keys into string fields for :func:`extract_value`.

    Values that Spark would parse lossily are preserved as marker-prefixed strings. Select the result as a
    separate column so it is computed only once, then pass that column to :func:`get_single_object`.
    """
    fields = [
        StructField(key, StringType()) for key in dict.fromkeys([*keys, _END_SENTINEL])
    ]
    return _parse_wrapped_json(
        regexp_replace(text, _NEXT_LOSSY_VALUE_PATTERN, f'$1"{_VALUE_MARKER}$2$3"'),
        StructType(fields),
    )


def parse_entries(text: Column) -> Column:
    """Like :func:`parse_keys`, but parse the object into a map from every top-level key to a variant."""
    return _parse_wrapped_json(text, MapType(StringType(), VariantType()))


def get_single_object(parsed: Column) -> Column:
    """Return the parsed object if the input was exactly one JSON object, otherwise null."""
    values = parsed[_VALUES_FIELD]
    is_single_object = (
        parsed[_CORRUPT_RECORD_FIELD].isNull()
        & (size(values) == 2)
        & get(values, 1)[_END_SENTINEL].isNotNull()
    )
    return when(is_single_object, get(values, 0))


def extract_value(field: Column, subpath: str = "") -> Column:
    """Extract the value of a :func:`parse_keys` field, or the nested value at a ``subpath`` such as ``.a[0]``.

    Strings are returned unchanged, and other values as compact JSON with the original number formatting.
    Return null if the path does not exist or points to a JSON null.
    """
    value = field
    if subpath:
        nested_json = when(field.startswith("{") | field.startswith("["), field)
        json_path = f"${subpath}"
        value = get_json_object(nested_json, json_path)
        if subpath.rstrip("]")[-1].isdigit():
            # A null array element is returned as "null"; only the variant parser can distinguish it from a string.
            value = when(
                value == "null",
                try_variant_get(try_parse_json(nested_json), json_path, "string"),
            ).otherwise(value)
    unmarked = regexp_replace(
        value, f'"{_VALUE_MARKER}([-0-9][^"]*)"|{_VALUE_MARKER}', "$1"
    )
    return when(value.contains(_VALUE_MARKER), unmarked).otherwise(value)


def to_number(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``, returning null unless it is a finite JSON number that fits the type."""
    if data_type in INTEGER_TYPES:
        return when(text.rlike(rf"\A{_INTEGER}\z"), text.try_cast(data_type))
    number = text.try_cast(data_type)
    return when(text.rlike(rf"\A{_NUMBER}\z") & (F.abs(number) < float("inf")), number)


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type name: string, number, boolean, null, object or array."""
    spark_type = substring_index(schema_of_variant(variant), "<", 1)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type.isNull() | (spark_type == "VOID"), "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "OBJECT", "object")
        .when(spark_type == "ARRAY", "array")
        .otherwise("number")
    )
