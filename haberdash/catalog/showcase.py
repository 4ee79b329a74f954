"""Build the home page carousel of collections, each of which features one brand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    lit,
    lower,
    min_by,
    transform,
    when,
)

from haberdash.catalog.brands import with_brand_name
from haberdash.operators.changes import update_from
from haberdash.operators.joins import lookup_join
from haberdash.operators.paging import sort_key
from haberdash.operators.running import with_row_numbers
from haberdash.sources.shop import Shop

# Brand name substrings used to match a collection to a brand, most specific first.
BRAND_PATTERNS = ("kessal", "valdorne", "orsk", "élv", "nord", "sport", "atelier")


def link_collections(
    collections: DataFrame, brands: DataFrame, patterns: Sequence[str]
) -> DataFrame:
    """Fill null brand_ids using the first pattern found in both the collection and a brand name.

    Matching is case-insensitive. If several brands match the pattern, the lowest id is used.
    """
    lowercase_patterns = transform(
        lit(list(patterns)).cast("array<string>"), lambda text: lower(text)
    )

    def rank_if_matched(pattern: Column, rank: Column) -> Column:
        return when(lower("name").contains(pattern), rank)

    matched_rank = explode(
        array_compact(transform(lowercase_patterns, rank_if_matched))
    ).alias("pattern")
    brand_by_pattern = (
        brands.select("id", matched_rank)
        .groupBy("pattern")
        .agg(F.min("id").alias("brand_id"))
    )
    unlinked = collections.filter(col("brand_id").isNull()).select("id", matched_rank)
    grouped_matches = lookup_join(
        unlinked, brand_by_pattern, "pattern", "inner"
    ).groupBy("id")
    return update_from(
        collections,
        grouped_matches.agg(min_by("brand_id", "pattern").alias("brand_id")),
        "id",
    )


def build_carousel(
    collections: DataFrame, brands: DataFrame, products: DataFrame
) -> DataFrame:
    """Return active collections with their display position and brand's active product count.

    Products are counted across all stores.
    """
    counts = (
        products.filter("active")
        .groupBy("brand_id")
        .agg(count("*").alias("product_count"))
    )
    order_by = [sort_key("sort_order"), sort_key("created_at"), "id"]
    active_collections = with_brand_name(
        with_row_numbers(collections.filter("is_active"), order_by), brands
    )
    return (
        lookup_join(active_collections, counts, "brand_id")
        .fillna(0, "product_count")
        .withColumnRenamed("id", "collection_id")
        .select(
            "collection_id",
            "position",
            "name",
            "brand_id",
            "brand_name",
            "product_count",
        )
    )


def refresh_carousel(
    shop: Shop,
    collections: DataFrame,
    output_dir: str | None = None,
    patterns: Sequence[str] = BRAND_PATTERNS,
) -> DataFrame:
    """Link collections to brands, save them, and return the resulting carousel.

    `collections` has the columns id, name, brand_id, sort_order, is_active and created_at.
    """
    linked = link_collections(collections, shop.brands, patterns)
    return build_carousel(
        shop.save(output_dir, "collections", linked), shop.brands, shop.products
    )
