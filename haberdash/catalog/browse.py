"""Product filtering, search, pagination and lookup for the storefront pages."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collate, exists, lit, lower, regexp

from haberdash.catalog.tables import (
    resolve_products,
    filter_storefront_products,
    with_store_type,
)
from haberdash.functions.text import wildcard_pattern
from haberdash.functions.values import compute_once, is_true
from haberdash.functions.variants import parse_variants
from haberdash.operators.joins import flag_matching
from haberdash.operators.paging import paginate, select_fields, sort_key, top_k_rows
from haberdash.sources.shop import Shop
from haberdash.vocabulary import CATALOG_KEY, KIDS, MAIN, SNEAKERS

PAGE_SIZE = 50


def filter_catalog(
    products: DataFrame,
    *,
    store_type: str | None = None,
    category_id: int | None = None,
    brand_id: int | None = None,
    brand: str | None = None,
    min_price: Decimal | None = None,
    max_price: Decimal | None = None,
    featured: bool | None = None,
    active_only: bool = True,
) -> DataFrame:
    """Return the products that match all given filters.

    Price bounds are inclusive, and `brand_id` takes precedence over `brand`.
    """
    equality_filters = {
        "store_type": store_type,
        "category_id": category_id,
        "brand_id": brand_id,
        "brand": brand if brand_id is None else None,
        "featured": featured,
        "active": True if active_only else None,
    }
    conditions = [
        col(name) == value
        for name, value in equality_filters.items()
        if value not in (None, "")
    ]
    if min_price is not None:
        conditions.append(col("price") >= min_price)
    if max_price is not None:
        conditions.append(col("price") <= max_price)
    return reduce(lambda df, condition: df.filter(condition), conditions, products)


def search_catalog(
    products: DataFrame,
    term: str | None,
    columns: Sequence[str] = ("name", "description"),
) -> DataFrame:
    """Return the products that contain `term` in any of `columns`.

    Matching is case-insensitive, and % and _ are wildcards.
    """
    if not term:
        return products
    pattern = wildcard_pattern(lower(lit(term)))
    return products.filter(
        reduce(or_, (regexp(lower(name), pattern) for name in columns))
    )


def filter_by_variant(
    products: DataFrame,
    color: str | None = None,
    size: str | None = None,
    in_stock: bool = False,
) -> DataFrame:
    """Return the products for which each condition is met by at least one variant.

    Colour matching is case-insensitive. Adds a `same_variant` column that is true when a single
    variant meets all conditions.
    """
    predicates = []
    if color:
        predicates.append(lambda variant: lower(variant["color"]) == lower(lit(color)))
    if size:
        predicates.append(lambda variant: variant["size"] == size)
    if in_stock:
        predicates.append(lambda variant: variant["stock"] > 0)

    def matches_all(variant: Column) -> Column:
        return reduce(and_, (predicate(variant) for predicate in predicates), lit(True))

    each_has_match = reduce(
        and_, (exists("offered", predicate) for predicate in predicates), lit(True)
    )
    return (
        products.withColumn("offered", compute_once(parse_variants()))
        .filter(each_has_match)
        .withColumn("same_variant", is_true(exists("offered", matches_all)))
        .drop("offered")
    )


def paginate_products(
    products: DataFrame,
    fields: str | None,
    sort_by: str,
    descending: bool,
    page_size: int,
    page: int | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Paginate products, selecting the catalog key, `store_type` and the requested fields.

    Sorts by price if `sort_by` is 'price', and by name otherwise. Names sort by code point unless
    a `collation` such as 'fr' is given.
    """
    name = collate("name", collation) if collation else col("name")
    sort_value = col("price") if sort_by == "price" else name
    output_columns = select_fields(
        products, fields, [*CATALOG_KEY, "store_type"]
    ).columns
    sortable = products.select(*output_columns, sort_value.alias("sort_value"))
    order = [sort_key("sort_value", descending), *CATALOG_KEY]
    return paginate(sortable, order, page_size, page).drop("sort_value")


def flag_favorites(df: DataFrame, feedback: DataFrame) -> DataFrame:
    """Add `is_favorite`, which is true when the row's user_id has favourited its product_id."""
    favorites = feedback.filter(col("kind") == "favorite")
    return flag_matching(df, favorites, ["user_id", "product_id"], "is_favorite")


def storefront_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: str = "name,price,image_url",
    sort_by: str = "name",
    descending: bool = False,
    page_size: int = PAGE_SIZE,
    collation: str | None = None,
) -> DataFrame:
    """Paginate all active storefront products, selecting only the requested fields."""
    active_products = filter_catalog(
        filter_storefront_products(Shop.open(spark, data_dir).products)
    )
    pages = paginate_products(
        active_products, fields, sort_by, descending, page_size, collation=collation
    )
    return pages.drop("total_items")


def store_catalog_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    store_type: str = "cpcompany",
    term: str | None = None,
    category_id: int | None = None,
    brand_id: int | None = None,
    min_price: Decimal | None = None,
    max_price: Decimal | None = None,
    sort_by: str = "price",
    descending: bool = False,
    page_size: int = PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """Filter, search and paginate one store's active products. Defaults to the corner store."""
    products = filter_catalog(
        with_store_type(Shop.open(spark, data_dir).products),
        store_type=store_type,
        category_id=category_id,
        brand_id=brand_id,
        min_price=min_price,
        max_price=max_price,
    )
    matches = search_catalog(products, term)
    return paginate_products(
        matches, "name,price,old_price", sort_by, descending, page_size, page
    )


def product_finder(
    spark: SparkSession, data_dir: str, *, term: str = "veste", k: int = 10
) -> DataFrame:
    """Search products by store reference or name for the back office.

    Returns the first `k` matches per source table, ordered by id.
    """
    products = Shop.open(spark, data_dir).products.select(
        *CATALOG_KEY, "store_reference", "name"
    )
    matches = search_catalog(products, term, ["store_reference", "name"])
    return top_k_rows(matches, ["id"], k, ["source_table"])


def variant_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    color: str = "noir",
    size: str = "M",
    in_stock: bool = True,
) -> DataFrame:
    """Filter the active products of all stores by variant colour, size and stock."""
    active_products = filter_catalog(Shop.open(spark, data_dir).products)
    matches = filter_by_variant(active_products, color, size, in_stock)
    return matches.select(*CATALOG_KEY, "name", "price", "same_variant")


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve viewed product ids to storefront products and flag the caller's favourites."""
    shop = Shop.open(spark, data_dir)
    fields = ["store_type", "name", "price"]
    views = shop.requests("view_product").select("seq", "user_id", "product_id")
    resolved = resolve_products(
        views, filter_storefront_products(shop.products), (MAIN, SNEAKERS, KIDS), fields
    )
    return flag_favorites(resolved, shop.feedback).select(
        "seq", "product_id", "source_table", *fields, "is_favorite"
    )
