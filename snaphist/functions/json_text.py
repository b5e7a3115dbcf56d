"""Parsing of JSON documents that may be truncated, hand-edited or loosely typed.

Declare the leaf fields of a schema as `variant` and read them with the `json_*` functions. A value
of the wrong type then becomes null without affecting other fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    from_json,
    lit,
    schema_of_variant,
    size,
    to_json,
    try_parse_json,
    when,
)

from snaphist.functions.columns import let
from snaphist.functions.numbers import coerce_number

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def parse_object(text: Column, schema: str) -> Column:
    """Parse a string into a `schema` struct, returning null unless it is exactly one complete JSON object.

    Spark's parsers stop after the first value, so the input is wrapped as the first of two array
    elements to detect trailing content. The variant parser rejects duplicate keys and NaN, so those
    documents fall back to `from_json`.
    """
    wrapped = concat(lit("["), text, lit(",{}]"))
    parsed = try_parse_json(wrapped).try_cast(f"array<{schema}>")
    variant_result = let(parsed, lambda values: when(size(values) == 2, values[0]))
    is_complete = size(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)) == 2
    fallback_result = when(is_complete, from_json(text, schema, _STRICT_JSON_OPTIONS))
    trimmed = btrim(text, lit(" \t\r\n"))
    return when(
        trimmed.startswith("{") & trimmed.endswith("}"),
        coalesce(variant_result, fallback_result),
    )


def json_string(value: Column) -> Column:
    """Extract a string from a variant, returning null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column, allow_text: bool = False) -> Column:
    """Extract an integer from a variant, or return null. `allow_text` also accepts quoted numbers."""
    return coerce_number(value.try_cast("string") if allow_text else to_json(value))
