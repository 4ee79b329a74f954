"""Build the feed of sellable products for the payment provider."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    nullifzero,
    when,
)

from haberdash.catalog.brands import with_brand_name
from haberdash.functions.products import in_table
from haberdash.functions.values import first_match, is_true, index_in, translate
from haberdash.sources.shop import Shop
from haberdash.vocabulary import CORNER, MAIN

# Source tables in sync order, mapped to the product type that prefixes their product keys.
PRODUCT_TYPES = {CORNER: "corner", MAIN: "regular"}
MAX_IMAGES = 8


def product_key(product_id: str = "id") -> Column:
    return concat(translate("source_table", PRODUCT_TYPES), lit("_"), product_id)


def sync_sort_columns() -> list[Column]:
    return [index_in("source_table", PRODUCT_TYPES), col("id")]


def get_sellable_products(products: DataFrame) -> DataFrame:
    """Return active corner products and active, priced main products with their provider fields.

    Adds product_key, has_discount and collection, and limits `images` to those that are synced.
    """
    is_corner = in_table(CORNER)
    has_discount = is_true(is_corner & (col("old_price") > col("price")))
    collection = first_match(
        (col("is_new"), "Nouveautés"),
        (col("featured"), "Produits Vedettes"),
        (has_discount, "Promotions"),
        (is_corner, "The Corner"),
        otherwise="Standard",
    )
    images = coalesce(
        when(col("image_url") != "", array("image_url")),
        F.slice("images", 1, MAX_IMAGES),
        array(),
    )
    is_sellable = col("active") & (is_corner | (in_table(MAIN) & (col("price") > 0)))
    return products.filter(is_sellable).withColumns(
        {
            "product_key": product_key(),
            "has_discount": has_discount,
            "collection": collection,
            "images": images,
        }
    )


def metadata_columns() -> dict[str, Column]:
    """Map the sixteen metadata keys to string columns, using '' for missing values."""
    is_corner = in_table(CORNER)
    values = {
        "db_product_id": col("product_key"),
        "product_type": translate("source_table", PRODUCT_TYPES),
        "original_id": col("id"),
        "brand": when(is_corner, col("brand_name")).otherwise(col("brand")),
        "category": col("category"),
        "category_full": col("category"),
        "collection": col("collection"),
        "sku": col("sku"),
        "store_reference": col("store_reference"),
        "material": col("material"),
        "weight": nullifzero("weight"),
        "dimensions": col("dimensions"),
        "store_type": when(~is_corner, col("store_type")),
        "is_new": is_true("is_new"),
        "is_featured": is_true("featured"),
        "has_discount": col("has_discount"),
    }
    return {
        key: coalesce(value.cast("string"), lit("")) for key, value in values.items()
    }


def build_catalog_feed(
    products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build one row per sellable product: key, name, description, images and a metadata map."""
    category_names = categories.select("id", "name").toDF("category_id", "category")
    enriched = with_brand_name(get_sellable_products(products), brands)
    values = metadata_columns()
    metadata = map_from_arrays(lit(list(values)), array(*values.values()))
    return enriched.join(category_names, "category_id", "left").select(
        "product_key", "name", "description", "images", metadata.alias("metadata")
    )


def provider_product_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the provider's product feed, and return each product's metadata as columns."""
    shop = Shop.open(spark, data_dir)
    feed = build_catalog_feed(shop.products, shop.brands, shop.categories)
    saved_feed = shop.save(output_dir, "provider_feed", feed)
    return saved_feed.select(
        [col("metadata")[key].alias(key) for key in metadata_columns()]
    )
