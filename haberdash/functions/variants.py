"""Parse and update the JSON array of size and colour variants that stores a product's stock."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    lit,
    map_concat,
    map_filter,
    parse_json,
    struct,
    to_json,
    transform,
    trim,
    try_element_at,
    when,
)

from haberdash.functions import json_values as js
from haberdash.functions.values import is_empty, is_true


def variant_elements(variants_json: Column | str = "variants") -> Column:
    """Return the raw array elements, or null if the input is not a JSON array."""
    return js.elements(js.parse(variants_json))


def variant_stock(element: Column) -> Column:
    return js.as_int(js.member(element, "stock"))


def parse_variants(
    variants_json: Column | str = "variants", with_label: bool = False
) -> Column:
    """Parse each element into a (size, color, stock) struct; return [] for non-array input.

    `with_label` adds color_label, the display name of a colour that is stored as a code.
    """

    def parse_element(element: Column) -> Column:
        fields = [
            js.as_label(js.member(element, "size")).alias("size"),
            js.as_label(js.member(element, "color")).alias("color"),
            variant_stock(element).alias("stock"),
        ]
        if with_label:
            fields.append(
                js.as_label(js.member(element, "colorLabel")).alias("color_label")
            )
        return struct(*fields)

    return coalesce(transform(variant_elements(variants_json), parse_element), array())


def serialize_variants(variants: Column | str) -> Column:
    """Serialize an array of variant structs to JSON, including null fields."""
    return to_json(variants, {"ignoreNullFields": "false"})


def transform_objects(
    elements: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Replace each JSON object in `elements` with the map returned by `func(members, pos)`.

    Non-object elements, and those for which `func` returns null, are left unchanged.
    """

    def transform_element(element: Column, pos: Column) -> Column:
        transformed = func(js.members(element), pos)
        return coalesce(parse_json(to_json(transformed)), element)

    return transform(elements, transform_element)


def with_stock(variants_json: Column | str, stock_by_pos: Column) -> Column:
    """Update the JSON's stock at the positions in `stock_by_pos`, preserving all other content."""

    def set_stock(members: Column, pos: Column) -> Column:
        stock = try_element_at(stock_by_pos, pos)
        other_members = map_filter(members, lambda key, _: key != "stock")
        updated = map_concat(
            other_members, create_map(lit("stock"), stock.cast("variant"))
        )
        return when(stock.isNotNull(), updated)

    return to_json(transform_objects(variant_elements(variants_json), set_stock))


def entries_to_variants(
    entries: Column | str = "entries", trimmed: bool = False
) -> Column:
    """Convert a request's entries to (size, color, stock) structs; return [] if it has none."""

    def to_variant(entry: Column) -> Column:
        string_fields = (
            (trim(entry[name]) if trimmed else entry[name]).alias(name)
            for name in ("size", "color")
        )
        return struct(*string_fields, entry["quantity"].alias("stock"))

    return coalesce(transform(entries, to_variant), array())


def is_incomplete(variant: Column) -> Column:
    """Return whether a variant is missing a size, a colour or a non-negative stock."""
    return (
        is_empty(variant["size"])
        | is_empty(variant["color"])
        | ~is_true(variant["stock"] >= 0)
    )
