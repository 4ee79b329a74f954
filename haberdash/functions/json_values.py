"""Parse untrusted JSON text with strict type checking.

`from_json` coerces input to fit a schema: it wraps a single object in an array and serializes
objects as strings. These helpers use VARIANT values instead and return null for unexpected input.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_extract,
    schema_of_variant,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from haberdash.functions.values import column

_NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")

# Randomly generated per process so that stored text cannot contain it.
_END_SENTINEL = secrets.token_hex(8)


def parse(text: Column | str) -> Column:
    """Parse one JSON document as a VARIANT; null if it is malformed or has trailing content."""

    def unwrap_document(pair: Column) -> Column:
        is_complete = try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        return when(is_complete, try_variant_get(pair, "$[0]", "variant"))

    # The parser stops after the first value, so wrap the text in an array ending with a sentinel.
    wrapped = concat(lit("["), column(text), lit(f',"{_END_SENTINEL}"]'))
    return transform(array(try_parse_json(wrapped)), unwrap_document)[0]


def member(value: Column, path: str) -> Column:
    """Return the value at a dotted path of case-sensitive keys."""
    return try_variant_get(value, f"$.{path}", "variant")


def elements(value: Column) -> Column:
    """Return the elements of an array, or null for any other value."""
    return value.try_cast("array<variant>")


def members(value: Column) -> Column:
    """Return the members of an object as a map, or null for any other value."""
    return value.try_cast("map<string,variant>")


def as_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_label(value: Column) -> Column:
    """Cast a JSON string or number to a string; null for any other type."""
    return when(_has_type(value, "STRING", *_NUMBER_TYPES), value.try_cast("string"))


def as_int(value: Column) -> Column:
    """Parse a quoted or unquoted 32-bit integer."""
    return regexp_extract(value.try_cast("string"), r"\A-?[0-9]+\z", 0).try_cast("int")


def as_whole_number(value: Column, max_digits: int) -> Column:
    """Parse an unquoted integer of at most `max_digits` digits."""
    number_text = when(_has_type(value, *_NUMBER_TYPES), value.try_cast("string"))
    return regexp_extract(number_text, rf"\A-?[0-9]{{1,{max_digits}}}\z", 0).try_cast(
        "bigint"
    )


def _has_type(value: Column, *types: str) -> Column:
    return substring_index(schema_of_variant(value), "(", 1).isin(*types)
