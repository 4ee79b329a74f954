"""Column expressions for catalog rows and the order lines that reference them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    split,
    transform,
    trim,
    when,
)

from haberdash.functions import json_values as js
from haberdash.functions.values import column, first_match
from haberdash.vocabulary import KEY_COLUMNS


def in_table(*tables: str) -> Column:
    return col("source_table").isin(*tables)


def line_product_id() -> Column:
    """Return an order line's product id: its first non-null foreign key."""
    return coalesce(*KEY_COLUMNS.values())


def line_product_table() -> Column:
    """Return the table that `line_product_id` references, or null if the line has no key."""
    return first_match(
        *((col(key).isNotNull(), table) for table, key in KEY_COLUMNS.items())
    )


def line_key_columns() -> dict[str, Column]:
    """Build an order line's four foreign key columns from (source_table, product_id)."""
    return {
        key: when(in_table(table), col("product_id"))
        for table, key in KEY_COLUMNS.items()
    }


def line_value() -> Column:
    return col("quantity") * col("price")


def parse_image_list(text: Column | str) -> Column:
    """Parse image URLs from a JSON array, a comma-separated list or a single URL."""
    json_urls = array_compact(transform(js.elements(js.parse(text)), js.as_string))
    return coalesce(json_urls, transform(split(text, ","), lambda url: trim(url)))


def filter_hosted_images(urls: Column | str, host: str) -> Column:
    return F.filter(column(urls), lambda url: url.contains(host))
